"""The cancellation scores, judged by who cancelled later."""

from __future__ import annotations

from pyspark.sql import functions as F

from playmart.plans.cancellations import CANCELLED, DAY_MS, predict_cancellations
from playmart.sources import staged as st
from tests.conftest import data_dir, rows_of

NEW_YEAR_MS = 1546300800000


def test_later_cancellers_score_higher(spark):
    events = st.staged_events(spark, data_dir("sf0.1"))
    known = events.where(F.col("userid").isNotNull())
    earlier = known.where(F.col("ts") < NEW_YEAR_MS)
    gone = known.where(F.col("page") == CANCELLED)
    later = {r.userid for r in gone.where(F.col("ts") >= NEW_YEAR_MS).select("userid").distinct().collect()}
    scores = {r.userid: r.score for r in predict_cancellations(events, NEW_YEAR_MS).collect()}
    asked = earlier.select("userid").subtract(gone.where(F.col("ts") < NEW_YEAR_MS).select("userid"))
    assert set(scores) == {r.userid for r in asked.collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    pairs = [(scores[u], s) for u in later & set(scores) for v, s in scores.items() if v not in later]
    assert sum((a > b) + (a == b) / 2 for a, b in pairs) > 0.6 * len(pairs)


def test_later_events_change_nothing_and_no_example_gives_zero(spark, sf001):
    events = st.staged_events(spark, sf001)
    early = events.where((F.col("ts") < NEW_YEAR_MS - 20 * DAY_MS) & (F.col("page") != CANCELLED))
    scores = rows_of(predict_cancellations(early.union(events.where(F.col("ts") >= NEW_YEAR_MS)), NEW_YEAR_MS))
    assert scores == rows_of(early.where("userid is not null").select("userid", F.lit(0.0)).distinct())
    assert predict_cancellations(events.limit(0), NEW_YEAR_MS).isEmpty()
