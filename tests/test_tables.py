"""Stored layouts and plan shapes: co-located joins, broadcasts, sort order, appends."""

from __future__ import annotations

import glob
import tempfile
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.plans import analytics, star
from playmart.schemas import SONGPLAYS, SONGS, TIME, USERS, TableSpec, struct_of
from playmart.sources import staged as st
from playmart.sources import tables
from playmart.sources.tables import Warehouse
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def wh(spark, sf01):
    w = Warehouse(spark, f"layout_{uuid.uuid4().hex[:8]}", tempfile.mkdtemp(prefix="playmart-wh-"), num_buckets=4)
    ev, so = st.staged_events(spark, sf01), st.staged_songs(spark, sf01)
    w.replace(star.fact_songplays(ev, so), SONGPLAYS, "bucketed")
    w.replace(star.dim_songs(so), SONGS, "bucketed")
    w.replace(star.dim_time(ev), TIME, "sorted")
    w.replace(star.dim_users(ev), USERS, "sorted")
    return w


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_colocated_join_has_no_exchange_below_the_join(spark, wh):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact, songs = wh.read("songplays"), wh.read("songs")
        joined = fact.select("song_id").join(songs.select("song_id", "title"), "song_id")
        plan = _plan(joined)
        assert "SortMergeJoin" in plan
        assert "Exchange" not in plan
        counts = analytics.plays_by_title_colocated(fact, songs)
        assert counts.count() > 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_small_users_dimension_is_broadcast(spark, wh):
    fact, users = wh.read("songplays"), wh.read("users")
    plan = _plan(analytics.plays_by_current_level(fact, users))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = _plan(analytics.plays_by_current_level(fact, users))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastExchange" not in big and "SortMergeJoin" in big


def test_sorted_tables_read_in_key_order(wh):
    for name, key in (("time", "start_time"), ("users", "user_id")):
        loc = wh.spark.sql(f"DESCRIBE TABLE EXTENDED {wh.qualified(name)}").where("col_name = 'Location'").first()[1]
        files = sorted(glob.glob(loc.replace("file:", "") + "/*.parquet"))
        keys = []
        for f in files:
            keys.extend(pq.read_table(f, columns=[key]).column(0).to_pylist())
        assert keys == sorted(keys)
        assert len(keys) == wh.read(name).count()


def test_bucketed_files_sorted_within_buckets(wh):
    loc = wh.spark.sql(f"DESCRIBE TABLE EXTENDED {wh.qualified('songplays')}").where("col_name = 'Location'").first()[1]
    files = glob.glob(loc.replace("file:", "") + "/*.parquet")
    assert 1 <= len(files) <= 4
    for f in files:
        ids = pq.read_table(f, columns=["song_id"]).column(0).to_pylist()
        assert ids == sorted(ids)


def test_append_matches_columns_by_name(spark, wh, sf001):
    songs = star.dim_songs(st.staged_songs(spark, sf001))
    w = Warehouse(spark, f"append_{uuid.uuid4().hex[:8]}", tempfile.mkdtemp(prefix="playmart-wh-"))
    w.replace(songs, SONGS, "plain")
    out = w.append(songs.select(*reversed(songs.columns)), "songs")
    before = sorted(map(tuple, songs.collect()), key=repr)
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(before + before, key=repr)


def test_failed_write_leaves_table_unchanged(spark, sf001):
    from pyspark.sql import functions as F
    w = Warehouse(spark, f"atomic_{uuid.uuid4().hex[:8]}", tempfile.mkdtemp(prefix="playmart-wh-"))
    songs = star.dim_songs(st.staged_songs(spark, sf001))
    w.replace(songs, SONGS, "plain")
    broken = songs.withColumn("year", F.raise_error(F.lit("stop inside the write")).cast("int"))
    with pytest.raises(Exception):
        w.replace(broken, SONGS, "plain")
    assert w.read("songs").count() == songs.count()


def test_pipeline_plans_have_no_python_udf(spark, sf01):
    ev, so = st.staged_events(spark, sf01), st.staged_songs(spark, sf01)
    for df in (star.songplay_rows(ev, so), star.dim_users(ev), star.dim_time(ev),
               analytics.top_songs(star.songplay_rows(ev, so), so)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scans_prune_columns_and_push_filters(spark, sf01):
    ev, so = st.staged_events(spark, sf01), st.staged_songs(spark, sf01)
    plan = _plan(star.songplay_rows(ev, so))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)" in plan
    assert "auth" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_increments_combine_and_the_last_can_be_run_again(spark, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_EVERY", 2)
    spec = TableSpec(name="counts", schema=struct_of(("k", T.StringType()), ("n", T.LongType())))
    wh = Warehouse(spark, f"inc_{uuid.uuid4().hex[:8]}", tempfile.mkdtemp(prefix="playmart-inc-"))

    def total(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    for batch in "abbcddef":  # b and d run twice
        wh.add_increment(spark.createDataFrame([(batch, 1), ("all", 1)], spec.schema), spec, batch, total)
        assert len(wh.batches("counts")) <= 3
    assert rows_of(total(wh.read("counts"))) == rows_of(spark.createDataFrame([("all", 6)] + [(x, 1) for x in "abcdef"], spec.schema))


def test_colocated_counts_equal_plain_join(spark, sf01):
    from playmart import jobs
    ev, so = st.staged_events(spark, sf01), st.staged_songs(spark, sf01)
    want = sorted(tuple(r) for r in analytics.top_songs_counts(star.songplay_rows(ev, so), so).collect())
    assert sorted(tuple(r) for r in jobs.join_colocated(spark, sf01).collect()) == want


def test_recommended_settings_are_valid_spark_settings(spark, sf001):
    from playmart import jobs
    from playmart.session import recommended_conf
    conf = recommended_conf("/shared/checkpoints", cores=4, input_bytes=10 * 2**30)
    assert conf["spark.sql.shuffle.partitions"] == "40"
    previous = {k: spark.conf.get(k, None) for k in conf if k != "spark.checkpoint.dir"}
    try:
        for k, v in conf.items():
            if k != "spark.checkpoint.dir":
                spark.conf.set(k, v)
        assert jobs.top_locations(spark, sf001).count() == 10
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_a_hot_keys_bucket_is_written_in_several_parts(spark):
    wh = Warehouse(spark, f"hot_{uuid.uuid4().hex[:8]}", tempfile.mkdtemp(prefix="playmart-wh-"), num_buckets=4)
    settings = {"spark.sql.adaptive.enabled": "true", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    before = {k: spark.conf.get(k) for k in settings}
    songs = spark.range(60000).select(
        F.when(F.col("id") % 3 > 0, "hot").otherwise(F.concat(F.lit("s"), "id")).alias("song_id"), F.sha2(F.col("id").cast("string"), 256).alias("title"),
        F.lit("a").alias("artist_id"), F.lit(0).alias("year"), F.lit(1.0).alias("duration"))
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        stored = wh.replace(songs, SONGS, "bucketed")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert stored.where("song_id = 'hot'").select(F.input_file_name()).distinct().count() > 1
    assert stored.count() == 60000 and stored.exceptAll(songs.select(*stored.columns)).isEmpty()
