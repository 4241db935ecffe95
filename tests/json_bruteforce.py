"""Brute-force Python staging of JSON records, used to check the Spark loader."""

from __future__ import annotations

import json
import math
from decimal import Decimal, InvalidOperation

INT_RANGES = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


class _Bad(Exception):
    pass


def _number_text(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, float)):
        return repr(value)
    return None


def convert(value, kind: str):
    """Typed value, or raise _Bad for a value that does not convert."""
    if value is None:
        return None
    if isinstance(value, str) and value == "":
        return None
    if kind == "string":
        if isinstance(value, str):
            return value
        if isinstance(value, bool):
            return "true" if value else "false"
        return json.dumps(value)
    if isinstance(value, bool) or isinstance(value, (dict, list)):
        raise _Bad
    if kind in INT_RANGES:
        try:
            d = Decimal(value.strip()) if isinstance(value, str) else Decimal(str(value))
        except (InvalidOperation, ValueError):
            raise _Bad
        if not d.is_finite() or d != d.to_integral_value():
            raise _Bad
        lo, hi = INT_RANGES[kind]
        if not lo <= d <= hi:
            raise _Bad
        return int(d)
    if kind == "double":
        try:
            x = float(value.strip()) if isinstance(value, str) else float(value)
        except ValueError:
            raise _Bad
        if math.isnan(x) or math.isinf(x):
            raise _Bad
        return x
    raise ValueError(kind)


def stage(text: str, fields: list[tuple[str, str, str, int | None]]):
    """(row, reason) for one record; fields are (column, key, kind, width)."""
    if text is None or text.strip(" \t\n\r") == "":
        return None, "blank"
    try:
        obj = json.loads(text)
    except ValueError:
        return None, "malformed"
    if not isinstance(obj, dict):
        return None, "malformed"
    row, type_bad = {}, False
    for col, key, kind, _ in fields:
        try:
            row[col] = convert(obj.get(key), kind)
        except _Bad:
            row[col] = None
            type_bad = True
    if type_bad:
        return None, "type"
    for col, _, kind, width in fields:
        if kind == "string" and row[col] is not None and len(row[col]) > width:
            return None, "width"
    return row, None
