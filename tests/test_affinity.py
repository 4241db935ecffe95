"""Related songs, recommendations, artist groups, derived sessions and file accounts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from playmart import jobs
from playmart.plans import  pipeline
from playmart.schemas import STAGING_SONGS
from playmart.sources import staged as st


def _plain_groups(links):
    low = {}

    def root(x):
        while low.setdefault(x, x) != x:
            x = low[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        low[b] = a
    return {x: root(x) for x in low}


def test_recommendations_meet_later_plays(spark, sf01):
    got = jobs.recommend_songs(spark, sf01)
    facts = jobs._fact_rows(spark, sf01)
    split = F.lit("2019-01-01").cast("timestamp_ntz")
    early = {tuple(r) for r in facts.where(F.col("start_time") < split).select("user_id", "song_id").distinct().collect()}
    late = {tuple(r) for r in facts.where(F.col("start_time") >= split).select("user_id", "song_id").distinct().collect()}
    users, songs = {u for u, _ in early}, {s for _, s in early}
    heard = {u: sum(1 for v, _ in early if v == u) for u in users}
    rows = [(r["user_id"], r["song_id"], r["rank"]) for r in got.collect()]
    pairs = {(u, s) for u, s, _ in rows}
    assert len(rows) == len(pairs) and not pairs & early and {s for _, s in pairs} <= songs
    for u in users:
        assert sorted(n for v, _, n in rows if v == u) == list(range(1, min(10, len(songs) - heard[u]) + 1))
    possible = len(users) * len(songs) - len(early)
    chance = sum(1 for u, s in late - early if u in users and s in songs) / possible
    assert len(pairs & late) / len(pairs) >= 2 * chance


def test_every_log_line_is_accounted_for(spark, sf01):
    rows = jobs.load_reconciliation(spark, sf01).collect()
    assert {r["path"] for r in rows} == {r["path"] for r in st.log_lines(spark, sf01).select("path").distinct().collect()}
    assert all(r["lines"] == r["blank"] + r["rejected"] + r["staged"] and r["matched_plays"] <= r["plays"] <= r["staged"] for r in rows)
    report = {r["table_name"]: r for r in jobs.load_staging(spark, sf01).collect()}["staging_events"]
    assert (sum(r["staged"] for r in rows), sum(r["rejected"] for r in rows)) == (report["loaded_rows"], report["rejected_rows"])
    lines = st.log_lines(spark, sf01).collect()
    assert sum(r["blank"] for r in rows) == sum(not r["line"].strip(" \t\r\n") for r in lines)
    assert sum(r["facts"] for r in rows) >= pipeline.run_etl(jobs.new_warehouse(spark, "facts"), jobs._raw(spark, sf01)).where(
        "table_name = 'songplays'").first()["row_count"] > 0


def test_a_reset_leaves_the_declared_tables(spark, sf001):
    rows = {r["table_name"]: r for r in jobs.reset_schema(spark, sf001).collect()}
    assert rows["staging_events"]["rows_dropped"] == st.staged_events(spark, sf001).count()
    assert all(r["row_count"] == 0 for r in rows.values()) and rows["songplays"]["rows_dropped"] > 0
    wh = jobs.new_warehouse(spark, "absent")
    assert {r["rows_dropped"] for r in pipeline.reset_report(wh).collect()} == {0}
    for spec in pipeline.ETL_TABLES:
        assert [(f.name, f.dataType) for f in wh.read(spec.name).schema] == [(f.name, f.dataType) for f in spec.schema]
        assert rows[spec.name]["column_count"] == len(spec.columns)
    for name in ("songs", "songplays"):
        about = dict(tuple(r)[:2] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {wh.qualified(name)}").collect())
        assert about["Bucket Columns"] == about["Sort Columns"] == "[`song_id`]"
    assert wh.read(STAGING_SONGS.name).count() == 0
