"""Chat transcripts repaired into legal turn orders and rendered.

A legal conversation is an optional system turn, then user and assistant turns in
alternation, ending with the assistant.  Each turn may be relabelled, merged into the turn
before it, or preceded by an empty turn; dynamic programming finds the cheapest mix.  A
conversation is worked on in segments: each segment is first reduced to the least cost
between its possible states before and after, those are chained, and then every segment is
repaired between the states chosen for it.  No step holds a whole long conversation's text.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLES = ("", "system", "user", "assistant")  # the states; the first is the start
_NEXT = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
MERGE, INSERT, RELABEL = 1.0, 2.0, 3.0
#: Cost of closing a conversation in each state, and the empty turns that do it.
_CLOSING = {0: (0.0, ()), 1: (2 * INSERT, (2, 3)), 2: (INSERT, (3,)), 3: (0.0, ())}
_NONE = 9  # no empty turn


@functools.lru_cache(maxsize=1)
def _steps() -> tuple[np.ndarray, np.ndarray]:
    """Least cost of a turn of each role between two states, and the empty turn put before it."""
    cost, empty = np.full((4, 4, 4), np.inf), np.full((4, 4, 4), _NONE)
    for role in range(4):
        for before in range(4):
            for after in (1, 2, 3):
                relabel = 0.0 if after == role else RELABEL
                ways = [(MERGE, _NONE)] if after == before else []
                ways += [(0.0, _NONE)] if after in _NEXT[before] else []
                ways += [(INSERT, m) for m in _NEXT[before] if after in _NEXT[m]]
                if ways:
                    best = min(ways)
                    cost[role, before, after], empty[role, before, after] = best[0] + relabel, best[1]
    return cost, empty


def _codes(roles: list[str | None]) -> list[int]:
    return [ROLES.index(r) if r in ROLES else 0 for r in roles]


def repair(codes: list[int], enter: int = 0, leave: int | None = None) -> tuple[float, list[int]]:
    """Cheapest states after each turn, from state ``enter`` to ``leave`` (or to a closed end)."""
    cost, _ = _steps()
    best = np.full(4, np.inf)
    best[enter] = 0
    back = []
    for role in codes:
        ways = best[:, None] + cost[role]
        back.append(ways.argmin(0))
        best = ways.min(0)
    ends = best + np.array([_CLOSING[s][0] for s in range(4)])
    state = int(ends.argmin()) if leave is None else leave
    total, path = float(ends[state] if leave is None else best[state]), []
    for choice in reversed(back):
        path.append(state)
        state = int(choice[state])
    return total, path[::-1]


def _segment_cost(roles: pa.Array) -> pa.Array:
    """Least cost between each pair of states over a segment's turns."""
    cost, _ = _steps()
    out = []
    for row in roles.to_pylist():
        total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
        for role in _codes(row):
            total = (total[:, :, None] + cost[role][None]).min(1)
        out.append(total.ravel())
    return pa.array(out, pa.list_(pa.float64()))


def _boundaries(costs: pa.Array) -> pa.Array:
    """States between the segments of each conversation, the start first."""
    out = []
    for row in costs.to_pylist():
        best, back = np.array([0.0, np.inf, np.inf, np.inf]), []
        for c in row:
            ways = best[:, None] + np.array(c).reshape(4, 4)
            back.append(ways.argmin(0))
            best = ways.min(0)
        state = int((best + np.array([_CLOSING[s][0] for s in range(4)])).argmin())
        states = [state]
        for choice in reversed(back):
            state = int(choice[state])
            states.append(state)
        out.append(states[::-1])
    return pa.array(out, pa.list_(pa.int32()))


def _trace(roles: pa.Array, enter: pa.Array, leave: pa.Array) -> pa.Array:
    """For each turn of a segment: its state, the state before it and the empty turn between."""
    _, empty = _steps()
    out = []
    for row, first, last in zip(roles.to_pylist(), enter.to_pylist(), leave.to_pylist(), strict=True):
        codes, turns, before = _codes(row), [], first
        for role, state in zip(codes, repair(codes, first, last)[1], strict=True):
            turns.append({"state": state, "before": before, "empty": int(empty[role, before, state])})
            before = state
        out.append(turns)
    return pa.array(out, pa.list_(pa.struct([("state", pa.int32()), ("before", pa.int32()), ("empty", pa.int32())])))


def _role(state: Column) -> Column:
    return F.when(state == 1, "system").when(state == 2, "user").when(state == 3, "assistant")


def format_chats(turns: DataFrame, segment: int = 1024) -> DataFrame:
    """One row per turn: its repaired ``role``, the ``action`` taken and its ``rendered`` text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out.
    Turns with equal numbers follow each other by role and text; a missing number comes
    first, a missing text is empty and an unknown role is relabelled.  ``position`` orders
    the rows of a conversation, and their ``rendered`` texts in that order, joined without
    anything between, are the conversation.  Markers inside a text are broken up.
    """
    segment_cost, boundaries = F.arrow_udf(_segment_cost, "array<double>"), F.arrow_udf(_boundaries, "array<int>")
    trace = F.arrow_udf(_trace, "array<struct<state:int,before:int,empty:int>>")
    part = F.coalesce(F.floor(F.col("turn") / segment), F.lit(-(2**53))).cast("bigint")
    segments = (turns.select("conv_id", part.alias("segment"), F.struct("turn", "role", F.coalesce("text", F.lit("")).alias("text")).alias("t"))
                .groupBy("conv_id", "segment").agg(F.sort_array(F.collect_list("t")).alias("turns")))
    costs = segments.select("conv_id", F.struct("segment", segment_cost(F.col("turns")["role"]).alias("cost")).alias("s"))
    chained = costs.groupBy("conv_id").agg(F.sort_array(F.collect_list("s")).alias("s")).withColumn("states", boundaries(F.col("s")["cost"]))
    n = F.col("at")
    bounds = (chained.select(F.col("conv_id").alias("c"), "states", F.posexplode(F.col("s")["segment"]).alias("at", "g"))
              .select("c", "g", F.get("states", n).alias("enter"), F.get("states", n + 1).alias("leave"), (n == F.size("states") - 2).alias("ends")))
    joined = segments.join(bounds, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("segment") == F.col("g")))
    traced = joined.withColumn("steps", trace(F.col("turns")["role"], F.col("enter"), F.col("leave")))
    rows = traced.select("conv_id", "segment", "ends", F.size("turns").alias("n"), F.posexplode(F.arrays_zip("turns", "steps")).alias("at", "x"))
    state, before, empty = F.col("x.steps.state"), F.col("x.steps.before"), F.col("x.steps.empty")
    merged = (state == before) & (empty == _NONE)
    old, text = F.col("x.turns.role"), F.replace(F.col("x.turns.text"), F.lit("<|"), F.lit("< |"))
    opening = F.concat(
        F.when(before == 0, "").otherwise("<|end|>\n"),
        F.when(empty == _NONE, "").otherwise(F.concat(F.lit("<|"), _role(empty), F.lit("|>\n<|end|>\n"))),
        F.lit("<|"), _role(state), F.lit("|>\n"))
    last = F.col("ends") & (F.col("at") == F.col("n") - 1)
    closing = F.when(~last, "").when(state == 1, "<|end|>\n<|user|>\n<|end|>\n<|assistant|>\n<|end|>\n").when(
        state == 2, "<|end|>\n<|assistant|>\n<|end|>\n").otherwise("<|end|>\n")
    relabelled = ~old.eqNullSafe(_role(state))
    action = F.concat_ws("+", F.when(relabelled, "relabel"), F.when(merged, "merge"), F.when(empty != _NONE, "insert"))
    return rows.select(
        "conv_id", F.struct("segment", "at").alias("position"), F.col("x.turns.turn").alias("turn"), old.alias("old_role"),
        _role(state).alias("role"), F.when(action == "", "keep").otherwise(action).alias("action"),
        F.concat(F.when(merged, "\n\n").otherwise(opening), text, closing).alias("rendered"))
