"""Pipelines: end to end, rerun, restart, incremental loads, appends and merges."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from playmart import jobs
from playmart.plans import loading, pipeline, star
from playmart.schemas import ARTISTS, SONGPLAY_COLUMNS, SONGS, STAGING_EVENTS, TIME
from playmart.session import DataQualityError
from playmart.sources import staged as st
from tests.conftest import rows_of


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_end_to_end_rerun_and_restart_agree(spark, sf001):
    one = _counts(jobs.etl_end_to_end(spark, sf001))
    assert set(one) == {"staging_events", "staging_songs", "users_max_ts", "users", "songs",
                        "artists", "time", "songplays"}
    assert _counts(jobs.etl_rerun_replace(spark, sf001)) == one
    for stop in ("staging_events", "quarantine_log_lines", "users", "songplays"):
        assert _counts(jobs.etl_restart_after_stop(spark, sf001, stop_after=stop)) == one


def test_end_to_end_equals_staging_then_star(spark, sf001):
    parsed = loading.parse_log_lines(st.log_lines(spark, sf001), st.event_paths(spark, sf001))
    events = loading.staged_events(parsed)
    songs = loading.staged_songs(loading.parse_song_docs(st.song_docs(spark, sf001)))
    counts = _counts(jobs.etl_end_to_end(spark, sf001))
    assert counts["staging_events"] == events.count()
    assert counts["staging_songs"] == songs.count()
    assert counts["songplays"] == star.songplay_rows(events, songs).count()
    assert counts["time"] == star.dim_time(events).count()


def test_load_staging_report(spark, sf001):
    report = {r.table_name: (r.loaded_rows, r.rejected_rows) for r in jobs.load_staging(spark, sf001).collect()}
    bad_lines = jobs.quarantine_bad_log_lines(spark, sf001).count()
    bad_docs = jobs.quarantine_bad_song_docs(spark, sf001).count()
    assert report["staging_events"][1] == bad_lines
    assert report["staging_songs"][1] == bad_docs
    assert report["staging_events"][0] == jobs.load_staging_events(spark, sf001).count()
    assert report["staging_songs"][0] == jobs.load_staging_songs(spark, sf001).count()


def test_incremental_load_appends_only_new_files(spark, sf01):
    appended = jobs.incremental_log_load(spark, sf01)
    lines = st.log_lines(spark, sf01)
    late_files = lines.where(loading.file_date(F.col("path")) > F.lit("2018-12-31").cast("date"))
    want = loading.staged_events(loading.parse_log_lines(late_files, st.event_paths(spark, sf01)))
    assert rows_of(appended) == rows_of(want)


def test_append_batch_continues_ids(spark, sf01):
    ev, so = st.staged_events(spark, sf01), st.staged_songs(spark, sf01)
    before = star.songplay_rows(ev.where(F.col("ts") < jobs.BATCH_CUTOFF_MS), so).count()
    appended = jobs.append_songplays_batch(spark, sf01)
    ids = sorted(r.songplay_id for r in appended.collect())
    assert ids == list(range(before + 1, before + 1 + len(ids)))
    batch = star.songplay_rows(ev.where(F.col("ts") >= jobs.BATCH_CUTOFF_MS), so)
    assert rows_of(appended.select(*SONGPLAY_COLUMNS)) == rows_of(batch)


def test_appended_dimensions_equal_a_full_build(spark, sf001):
    events, songs = st.staged_events(spark, sf001), st.staged_songs(spark, sf001)
    late, second = F.col("ts") >= jobs.BATCH_CUTOFF_MS, F.pmod(F.xxhash64("song_id"), F.lit(3)) == 0
    wh = jobs.new_warehouse(spark, "append_dims")
    for df, spec in ((star.dim_time(events.where(~late)), TIME), (star.dim_songs(songs.where(~second)), SONGS),
                     (star.dim_artists(songs.where(~second)), ARTISTS)):
        wh.replace(df, spec, pipeline.LAYOUTS[spec.name])
    pipeline.append_times(wh, events)  # also holds times stored before
    pipeline.append_catalog(wh, songs.where(second))
    for want, spec in ((star.dim_time(events), TIME), (star.dim_songs(songs), SONGS), (star.dim_artists(songs), ARTISTS)):
        assert rows_of(wh.read(spec.name)) == rows_of(want), spec.name


def test_upsert_users_equals_users_over_all_events(spark, sf01):
    merged = jobs.upsert_users_dim(spark, sf01)
    assert rows_of(merged) == rows_of(star.dim_users(st.staged_events(spark, sf01)))


def test_merge_ignores_late_rows_and_keeps_ties(spark):
    # Made-up events: user 1 gets a newer row, user 2 a tie, user 3 a late older row.
    cols = "userid int, ts bigint, firstname string, lastname string, gender string, level string"
    old = spark.createDataFrame(
        [(1, 10, "A", "a", "F", "free"), (2, 20, "B", "b", "M", "free"), (3, 30, "C", "c", None, "paid")], cols)
    batch = spark.createDataFrame(
        [(1, 11, "A", "a", "F", "paid"), (2, 20, "B", "b", "M", "paid"), (3, 5, "C", "c", None, "free"),
         (4, 40, "D", "d", "F", "free")], cols)
    merged = pipeline.latest_users(pipeline.users_state(old).union(pipeline.users_state(batch)))
    got = sorted((r.user_id, r.level, r.ts) for r in merged.collect())
    assert got == [(1, "paid", 11), (2, "free", 20), (2, "paid", 20), (3, "paid", 30), (4, "free", 40)]


def test_quarantine_summary_counts_the_quarantines(spark, sf01):
    got = {(r.source, r.reason): r.records for r in jobs.quarantine_summary(spark, sf01).collect()}
    want = {}
    for source, df in (("log_lines", jobs.quarantine_bad_log_lines(spark, sf01)),
                       ("song_docs", jobs.quarantine_bad_song_docs(spark, sf01))):
        for r in df.collect():
            want[(source, r.reason)] = want.get((source, r.reason), 0) + 1
    assert got == want


def test_staging_jobs_agree(spark, sf001):
    coerced = jobs.load_coerce(spark, sf001)
    good = coerced.where("reason IS NULL").drop("path", "line_no", "reason")
    assert rows_of(good) == rows_of(jobs.json_load_paths(spark, sf001))
    assert rows_of(coerced.where("reason IS NOT NULL").select("path", "line_no", "reason")) == \
        rows_of(jobs.quarantine_bad_log_lines(spark, sf001))
    assert rows_of(jobs.json_load_auto(spark, sf001)) == rows_of(jobs.load_staging_songs(spark, sf001))


def test_stop_inside_a_table_write_then_restart(spark, sf001, monkeypatch):
    from playmart.sources.tables import Warehouse
    uninterrupted = _counts(jobs.etl_end_to_end(spark, sf001))
    wh = jobs.new_warehouse(spark, "stop_inside")
    raw = jobs._raw(spark, sf001)
    real_stage = Warehouse.stage

    def stage_then_stop(self, df, spec, layout="plain", run_id=None):
        name = real_stage(self, df, spec, layout, run_id)
        if spec.name == "time":
            raise pipeline.StopRequested("stopped while writing time")
        return name

    monkeypatch.setattr(Warehouse, "stage", stage_then_stop)
    try:
        pipeline.run_etl(wh, raw)
    except pipeline.StopRequested:
        pass
    monkeypatch.setattr(Warehouse, "stage", real_stage)
    # The half-built star was never published: the public tables are the empty ones.
    assert wh.read("songplays").count() == 0
    assert _counts(pipeline.run_etl(wh, raw, resume=True)) == uninterrupted


def test_full_run_leaves_no_orphans(spark, sf01):
    assert {r.foreign_key: r.orphans for r in jobs.audit_foreign_key(spark, sf01).collect()} == {
        "start_time": 0, "user_id": 0, "song_id": 0, "artist_id": 0}


def test_restart_leaves_the_tables_of_an_uninterrupted_run(spark, sf001):
    raw = jobs._raw(spark, sf001)
    clean = jobs.new_warehouse(spark, "clean")
    pipeline.run_etl(clean, raw)
    stopped = jobs.new_warehouse(spark, "stopped")

    def stop(name):
        if name == "artists":
            raise pipeline.StopRequested(name)

    try:
        pipeline.run_etl(stopped, raw, on_publish=stop)
    except pipeline.StopRequested:
        pass
    pipeline.run_etl(stopped, raw, resume=True)
    assert spark.sql(f"SHOW TABLES IN {stopped.database} LIKE '*incoming*'").count() == 0
    for spec in pipeline.ETL_TABLES + pipeline.QUARANTINES:
        assert rows_of(stopped.read(spec.name)) == rows_of(clean.read(spec.name)), spec.name


def test_run_ids_follow_the_rows(spark):
    # Made-up records: what counts is the rows, neither their order nor the files they come from.
    def run_id(*lines):
        rows = spark.createDataFrame(lines, "path string, line_no int, line string")
        paths = spark.createDataFrame([], "position int, column_name string, json_path string")
        return pipeline.RawInputs(rows, paths, spark.createDataFrame([("s", "{}")], "path string, body string")).fingerprint()

    a, b = ("f", 1, "{}"), ("f", 2, None)
    assert run_id(a, b) == run_id(b, a)
    assert len({run_id(a, b), run_id(a), run_id(a, a), run_id(a, b, b), run_id(a, ("f", 2, "")), run_id(a, ("f", 2, "x"))}) == 6


def test_a_merged_batch_of_users_can_be_run_again(spark):
    # Made-up events: batch 1 builds three users, batch 2 updates user 1 only.
    cols = "userid int, ts bigint, firstname string, lastname string, gender string, level string"
    first = spark.createDataFrame([(1, 10, "A", "a", "F", "free"), (2, 20, "B", "b", "M", "free"),
                                   (3, 30, "C", "c", None, "paid")], cols)
    second = spark.createDataFrame([(1, 11, "A", "a", "F", "paid"), (1, 11, "A", "a", "F", "paid")], cols)
    wh = jobs.new_warehouse(spark, "merge")
    pipeline.merge_users(wh, first, "a")
    for _ in range(2):
        pipeline.merge_users(wh, second, "b")
    got = sorted((r.user_id, r.level) for r in pipeline.publish_users(wh).collect())
    assert got == [(1, "paid"), (1, "paid"), (2, "free"), (3, "paid")]
    assert wh.read("users").count() == 4


def test_a_name_missing_in_an_early_batch_may_come_later(spark):
    # Made-up events: the first one lacks the first name.
    cols = "userid int, ts bigint, firstname string, lastname string, gender string, level string"
    wh = jobs.new_warehouse(spark, "late_name")
    pipeline.merge_users(wh, spark.createDataFrame([(1, 10, None, "a", "F", "free")], cols), "000000000001")
    with pytest.raises(DataQualityError):
        pipeline.publish_users(wh)
    assert not wh.exists("users")
    pipeline.merge_users(wh, spark.createDataFrame([(1, 11, "A", "a", "F", "free")], cols), "000000000002")
    pipeline.publish_users(wh)
    assert rows_of(wh.read("users")) == [(1, "A", "a", "F", "free")]


def test_incremental_load_rerun_appends_nothing(spark, sf001):
    wh = jobs.new_warehouse(spark, "incr_rerun")
    lines, paths = st.log_lines(spark, sf001), st.event_paths(spark, sf001)
    first = pipeline.load_new_log_files(wh, pipeline.log_files_up_to(lines, "2018-12-31"), paths)
    second = pipeline.load_new_log_files(wh, lines, paths)
    assert pipeline.load_new_log_files(wh, lines, paths).count() == 0
    total = wh.read(STAGING_EVENTS.name)
    assert total.count() == first.count() + second.count()
    assert rows_of(total) == rows_of(jobs.json_load_paths(spark, sf001))


def test_files_arriving_after_a_stopped_load_are_loaded_once(spark, sf001, monkeypatch):
    from playmart.sources.tables import Warehouse
    wh = jobs.new_warehouse(spark, "incr_stop")
    lines, paths = st.log_lines(spark, sf001), st.event_paths(spark, sf001)
    real = Warehouse.add_batch

    def stop_before_the_last_step(self, folder, spec, batch):
        if spec.name == STAGING_EVENTS.name:
            raise pipeline.StopRequested("stopped")
        return real(self, folder, spec, batch)

    monkeypatch.setattr(Warehouse, "add_batch", stop_before_the_last_step)
    with pytest.raises(pipeline.StopRequested):
        pipeline.load_new_log_files(wh, pipeline.log_files_up_to(lines, "2018-12-31"), paths)
    monkeypatch.setattr(Warehouse, "add_batch", real)
    pipeline.load_new_log_files(wh, lines, paths)
    assert rows_of(wh.read(STAGING_EVENTS.name)) == rows_of(jobs.json_load_paths(spark, sf001))
    assert rows_of(wh.read("quarantine_log_lines")) == rows_of(jobs.quarantine_bad_log_lines(spark, sf001))


def test_creating_an_existing_table_fails(spark):
    wh = jobs.new_warehouse(spark, "create_twice")
    pipeline.reset_schema(wh)
    with pytest.raises(AnalysisException):
        wh.create_empty(STAGING_EVENTS, "batches")


def test_a_failed_build_writes_no_table(spark, odd, tmp_path):
    import glob
    from playmart.sources.tables import Warehouse
    wh = Warehouse(spark, "failed_build", str(tmp_path))
    with pytest.raises(DataQualityError, match="songplays: .*user_id is null"):
        pipeline.build_star(wh, st.staged_events(spark, odd), st.staged_songs(spark, odd))
    assert glob.glob(f"{tmp_path}/**/*.parquet", recursive=True) == []
