"""Streaming jobs over files written by the tests, stopped and restarted midway."""

from __future__ import annotations

import datetime
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from playmart.plans import  pipeline
from playmart.schemas import STAGING_EVENTS
from playmart.sources import staged as st


def _write_chunks(spark, folder, target, parts):
    ev = st.read_parquet_table(spark, folder, "listen_events").select(
        *STAGING_EVENTS.columns, F.col("_metadata.row_index").alias("_row"))
    n = ev.count()
    size = -(-n // 4)
    for c in parts:
        ev.where(F.floor(F.col("_row") / size) == c).drop("_row").coalesce(1).write.mode("append").parquet(target)


def test_latest_users_are_found_without_shuffling_the_events(spark, sf01):
    events = st.staged_events(spark, sf01)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        plan = pipeline.users_state(events)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
