"""Merged song ids, recovered plays, raw field inventory and peak listeners against plain versions of each."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from playmart import jobs
from playmart.plans import loading
from playmart.schemas import  STAGING_SONGS
from playmart.sources import staged as st
from tests.conftest import data_dir, rows_of


def _kind(value) -> str:
    if value is None:
        return "null"
    return {bool: "boolean", str: "string", dict: "object", list: "array"}.get(type(value), "number")


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_field_inventory_matches_plain_json(spark, which):
    folder = data_dir(which)
    keys = {r.json_path for r in st.event_paths(spark, folder).collect()}
    seen = defaultdict(list)
    for source, rows, text in (("log_lines", st.log_lines(spark, folder), "line"), ("song_docs", st.song_docs(spark, folder), "body")):
        for r in rows.collect():
            try:
                record = json.loads(r[text])
            except ValueError:
                continue
            for k, v in (record.items() if isinstance(record, dict) else ()):
                staged = f"$['{k}']" in keys if source == "log_lines" else k in STAGING_SONGS.columns
                seen[source, k, _kind(v), staged].append(r["path"])
    want = sorted((s, k, t, len(p), min(p), max(p), staged) for (s, k, t, staged), p in seen.items())
    assert sorted(map(tuple, jobs.raw_field_inventory(spark, folder).collect())) == want


def test_fields_with_quotes_and_nested_keys(spark):
    lines = spark.createDataFrame([("a", '{"it\'s": 1, "x": {"y": null}, "x ": [], "n": null}'), ("b", '{"x": 1e400} {}'), ("c", "[1]")], "path string, line string")
    paths = spark.createDataFrame([(1, "$['it\\'s']"), (2, "$['x']['y']"), (3, "$.n")], "position long, json_path string")
    docs = spark.createDataFrame([], "path string, body string")
    got = loading.raw_field_inventory(lines, paths, docs).select("field", "json_type", "staged")
    assert rows_of(got) == sorted([("it's", "number", True), ("x", "object", False), ("x ", "array", False), ("n", "null", True)], key=repr)


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]
