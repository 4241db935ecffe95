"""Property tests of the core operators against brute force, with generated rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from playmart.operators.ids import dense_ids_distinct
from playmart.operators.latest import latest_per_key

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.one_of(st.none(), st.integers(min_value=0, max_value=4))
orders = st.one_of(st.none(), st.integers(min_value=0, max_value=6))
labels = st.sampled_from(["a", "b", "B", "é", "é", None])
rows = st.lists(st.tuples(keys, orders, labels), min_size=0, max_size=40)


def _sort_key(v):
    return (v is None, v if v is not None else 0)


@SETTINGS
@given(data=rows, parts=st.integers(min_value=1, max_value=7))
def test_dense_ids_follow_total_order(spark, data, parts):
    df = spark.createDataFrame(data, "k int, o int, s string").repartition(parts)
    got = [tuple(r) for r in dense_ids_distinct(df, ["k", "o", "s"], "id").collect()]
    distinct = sorted(set(data), key=lambda r: tuple(_sort_key(x) if not isinstance(x, str) else (False, x.encode()) for x in r))
    assert sorted(got) == sorted((i + 1, *r) for i, r in enumerate(distinct))


@SETTINGS
@given(data=rows)
def test_latest_per_key_keeps_ties_and_repeats(spark, data):
    df = spark.createDataFrame(data, "k int, o int, s string")
    got = sorted(map(tuple, latest_per_key(df, "k", "o").collect()), key=repr)
    best = {}
    for k, o, _ in data:
        if k is not None and o is not None:
            best[k] = max(best.get(k, o), o)
    want = sorted((r for r in data if r[0] is not None and r[1] is not None and r[1] == best[r[0]]), key=repr)
    assert got == want
