"""Runnable jobs: each takes a session and an input folder and returns a DataFrame.

The input folder holds Parquet datasets named after their tables:
``listen_events`` and ``song_catalog`` (already staged rows), ``log_lines``,
``event_paths`` and ``song_docs`` (raw JSON records).  Jobs that store
tables write them into a fresh warehouse database below the session's
checkpoint folder and return what was stored, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators import matching, quality
from playmart.operators.ids import dense_ids_distinct
from playmart.operators.latest import latest_per_key as _latest_rows
from playmart.plans import activity, affinity, analytics, approx, cancellations, loading, pipeline, refresh, repair, star
from playmart.schemas import (
    ARTISTS, SONGPLAYS, SONGS, STAGING_EVENTS, STAGING_SONGS, TIME, USERS, USERS_MAX_TS,
)
from playmart.session import scratch_location, shuffle_partitions
from playmart.sources import staged as st
from playmart.sources.tables import Warehouse

# Events before this instant (2019-01-01 00:00:00 UTC) form the "existing"
# part of the log in the batch-append and merge jobs.
BATCH_CUTOFF_MS = 1546300800000
# Log files dated up to this day form the first run of the incremental load.
FIRST_LOAD_LAST_DAY = "2018-12-31"


def _events(spark, folder):
    return st.staged_events(spark, folder)


def _songs(spark, folder):
    return st.staged_songs(spark, folder)


def _fact_rows(spark, folder):
    return star.songplay_rows(_events(spark, folder), _songs(spark, folder))


def _raw(spark, folder) -> pipeline.RawInputs:
    return pipeline.RawInputs(st.log_lines(spark, folder), st.event_paths(spark, folder),
                              st.song_docs(spark, folder))


def new_warehouse(spark: SparkSession, label: str, num_buckets: int | None = None) -> Warehouse:
    """A fresh database whose tables live below the checkpoint folder."""
    partitions = shuffle_partitions(spark)
    buckets = num_buckets or partitions
    name = f"playmart_{label}_{uuid.uuid4().hex[:10]}"
    return Warehouse(spark, name, scratch_location(spark, label), num_buckets=buckets,
                     files_per_bucket=max(1, partitions // buckets))


def _store(wh: Warehouse, df: DataFrame, spec, layout: str | None = None) -> DataFrame:
    """Stage, validate and publish one table; return it from storage."""
    name = wh.stage(df, spec, layout or pipeline.LAYOUTS[spec.name])
    try:
        quality.require_valid(wh.read(name), spec)
    except Exception:
        wh.discard(name)
        raise
    wh.publish(name, spec.name)
    return wh.read(spec.name)


# --------------------------------------------------------------- analytics
def top_songs(spark, folder):
    """Ten most played titles (joined fact rows per title), ties by title."""
    return analytics.top_songs(_fact_rows(spark, folder), star.dim_songs(_songs(spark, folder)))


def top_locations(spark, folder):
    """Ten locations with the most fact rows; NULL is a group, ranked last on ties."""
    return analytics.top_locations(_fact_rows(spark, folder))


def users_by_level(spark, folder):
    """Users-dimension rows per subscription level."""
    return analytics.users_by_level(star.dim_users(_events(spark, folder)))


def top_artists(spark, folder):
    """Ten artist ids with the most fact rows, ties by artist id."""
    return analytics.top_artists(_fact_rows(spark, folder))


def plays_per_day(spark, folder):
    """Per date: fact rows, distinct users and distinct (user, session) pairs."""
    return analytics.plays_per_day(_fact_rows(spark, folder))


def plays_by_hour_weekday(spark, folder):
    """Fact rows per (weekday, hour) as the time dimension labels them."""
    return analytics.plays_by_hour_weekday(_fact_rows(spark, folder), star.dim_time(_events(spark, folder)))


def plays_by_week(spark, folder):
    """Fact rows per (calendar year, ISO week) of the time dimension."""
    return analytics.plays_by_week(_fact_rows(spark, folder), star.dim_time(_events(spark, folder)))


def top_songs_by_level(spark, folder):
    """Five most played song ids within each subscription level."""
    return analytics.top_songs_by_level(_fact_rows(spark, folder))


def user_play_counts(spark, folder):
    """Per user: fact rows, distinct songs, first and last play second."""
    return analytics.user_play_counts(_fact_rows(spark, folder))


def paid_share_by_location(spark, folder):
    """Per location: fact rows, paid fact rows and their share."""
    return analytics.paid_share_by_location(_fact_rows(spark, folder))


def songs_never_played(spark, folder):
    """Catalog song ids that no fact row references."""
    return analytics.songs_never_played(_songs(spark, folder), _fact_rows(spark, folder))


def top_locations_by_month(spark, folder):
    """Three locations with the most fact rows in each calendar month."""
    return analytics.top_locations_by_month(_fact_rows(spark, folder))


def registration_cohorts(spark, folder):
    """Known users and their fact rows by UTC month of registration."""
    return activity.registration_cohorts(_events(spark, folder), _fact_rows(spark, folder))


def join_broadcast(spark, folder):
    """Fact rows per users-dimension level, joining to a size-checked broadcast of users."""
    return analytics.plays_by_current_level(_fact_rows(spark, folder), star.dim_users(_events(spark, folder)))


def join_colocated(spark, folder):
    """Plays per title from the stored bucketed fact and songs tables."""
    wh = new_warehouse(spark, "colocated")
    fact = _store(wh, star.fact_songplays(_events(spark, folder), _songs(spark, folder)), SONGPLAYS)
    songs = _store(wh, star.dim_songs(_songs(spark, folder)), SONGS)
    return analytics.plays_by_title_colocated(fact, songs)


# --------------------------------------------------------------- affinity
def related_songs(spark, folder):
    """For each song, the ten songs most often played in the same sessions."""
    return affinity.related_songs(_fact_rows(spark, folder), _songs(spark, folder))


def recommend_songs(spark, folder):
    """Ten unheard songs for each listener, learned from the plays before 2019."""
    before = F.col("start_time") < F.lit("2019-01-01 00:00:00").cast("timestamp_ntz")
    return affinity.recommend_songs(_fact_rows(spark, folder).where(before))


def predict_cancellations(spark, folder):
    """How likely each listener is to cancel from 2019 on, learned from the events before."""
    return cancellations.predict_cancellations(_events(spark, folder), BATCH_CUTOFF_MS)


def artist_identity_groups(spark, folder):
    """Artist ids that stand for one artist because they share names, directly or through other ids."""
    return affinity.artist_identity_groups(_songs(spark, folder))


# ------------------------------------------------------------ event log
def daily_active_users(spark, folder):
    """Distinct known users per day and how many of them were paid that day."""
    return activity.daily_active_users(_events(spark, folder))


def session_summary(spark, folder):
    """Per (user, session): events, plays, first and last ts and the span in seconds."""
    return activity.session_summary(_events(spark, folder))


def sessionize_events(spark, folder):
    """Sessions by gaps of over 30 minutes in each user's events, compared with the logged session ids."""
    return activity.sessionize(_events(spark, folder))


def peak_concurrent_listeners(spark, folder):
    """For each day, the most users listening at the same moment, and when that was."""
    return activity.peak_concurrent_listeners(_events(spark, folder))


def duplicate_event_rows(spark, folder):
    """Staged event rows occurring more than once, with their copy counts."""
    return activity.duplicate_event_rows(_events(spark, folder))


def page_funnel(spark, folder):
    """Events and distinct known users per (auth, page)."""
    return activity.page_funnel(_events(spark, folder))


def listening_time_per_user(spark, folder):
    """Play rows and total seconds of play length per known user."""
    return activity.listening_time_per_user(_events(spark, folder))


def new_users_per_day(spark, folder):
    """Known users counted on the UTC day of their first event."""
    return activity.new_users_per_day(_events(spark, folder))


def level_changes(spark, folder):
    """Each change of a user's level between consecutive events."""
    return activity.level_changes(_events(spark, folder))


def user_level_history(spark, folder):
    """Validity intervals of each user's subscription level."""
    return activity.user_level_history(_events(spark, folder))


# ------------------------------------------------------------- matching
def unmatched_plays(spark, folder):
    """Plays with no exact catalog match, per (song, artist, length)."""
    return matching.unmatched_play_counts(_events(spark, folder), _songs(spark, folder))


def multi_match_plays(spark, folder):
    """Play keys whose exact match covers two or more distinct song ids."""
    return matching.multi_match_counts(_events(spark, folder), _songs(spark, folder))


def near_miss_song_matches(spark, folder):
    """Unmatched plays that match once case, outer spaces, Unicode form and tiny length gaps are ignored."""
    return matching.near_miss_counts(_events(spark, folder), _songs(spark, folder))


def match_rate_by_day(spark, folder):
    """Daily share of plays that match the catalog exactly (a health check of the join)."""
    return matching.match_rate_by_day(_events(spark, folder), _songs(spark, folder))


def artist_listeners(spark, folder):
    """Per artist id: fact rows and distinct listening users."""
    return analytics.artist_listeners(_fact_rows(spark, folder))


def quarantine_summary(spark, folder):
    """Bad raw records per source and reason."""
    bad_lines = _staged_lines(spark, folder)[1].select(F.lit("log_lines").alias("source"), "reason")
    bad_docs = loading.stage_song_docs(st.song_docs(spark, folder), scratch_location(spark, "parsed_docs"))[1]
    both = bad_lines.unionByName(bad_docs.select(F.lit("song_docs").alias("source"), "reason"))
    return both.groupBy("source", "reason").agg(F.count("*").alias("records"))


# ---------------------------------------------------------- approximate
def approx_distinct_listeners_daily(spark, folder):
    """Approximate distinct listeners per day (HyperLogLog++)."""
    return approx.approx_distinct_listeners_daily(_events(spark, folder))


def approx_top_songs(spark, folder):
    """Titles with at least 1% of all joined fact rows, with their counts."""
    return approx.heavy_hitter_titles(_fact_rows(spark, folder), star.dim_songs(_songs(spark, folder)))


def approx_session_length_quantiles(spark, folder):
    """Approximate median, 90th and 99th percentile of events per session."""
    return approx.approx_session_length_quantiles(_events(spark, folder))


def approx_play_length_quantiles(spark, folder):
    """Approximate quartiles and 99th percentile of play length."""
    return approx.approx_play_length_quantiles(_events(spark, folder))


# ------------------------------------------------------------ operators
def latest_per_key(spark, folder):
    """Every song row of each artist id at its highest year, ties kept."""
    songs = _songs(spark, folder)
    rows = songs.where(F.col("artist_id").isNotNull() & F.col("year").isNotNull())
    return _latest_rows(rows, "artist_id", "year").select(*STAGING_SONGS.columns)


SURROGATE_ORDER = [
    "song_id", "title", "artist_id", "artist_name", "artist_location", "artist_latitude",
    "artist_longitude", "duration", "year", "num_songs",
]


def surrogate_key(spark, folder):
    """Distinct song rows numbered 1..n in a fixed total order."""
    numbered = dense_ids_distinct(_songs(spark, folder), SURROGATE_ORDER, "row_id", first=False)
    return numbered.select(*STAGING_SONGS.columns, "row_id")


def table_append(spark, folder):
    """Append songs rows (columns in another order) to a table already holding them."""
    wh = new_warehouse(spark, "append")
    songs = star.dim_songs(_songs(spark, folder))
    _store(wh, songs, SONGS, "plain")
    shuffled = songs.select(*reversed(songs.columns))
    quality.require_valid(shuffled, SONGS)
    return wh.append(shuffled, SONGS.name)


# ------------------------------------------------------ single operators
def filter_equals(spark, folder):
    """Play events: rows whose page is exactly NextSong."""
    return matching.plays(_events(spark, folder))


def filter_not_null(spark, folder):
    """Events of known users: rows with a userid."""
    return _events(spark, folder).where(F.col("userid").isNotNull())


def join_composite_key(spark, folder):
    """Every (play, matching catalog row) pair as fact columns, before deduplication."""
    return star.songplay_candidates(_events(spark, folder), _songs(spark, folder))


def join_to_aggregate(spark, folder):
    """Events joined back to their user's latest time: the rows the users dimension keeps."""
    events = _events(spark, folder).select("userid", "ts", "firstname", "lastname", "gender", "level")
    return _latest_rows(events, "userid", "ts", maxima=star.users_max_ts(events), max_col="mx_ts")


def join_fact_dimension(spark, folder):
    """Numbered facts joined to the songs dimension: (songplay_id, song_id, title)."""
    fact = star.fact_songplays(_events(spark, folder), _songs(spark, folder))
    songs = star.dim_songs(_songs(spark, folder))
    return fact.select("songplay_id", "song_id").join(songs.select("song_id", "title"), "song_id")


def json_load_paths(spark, folder):
    """Log lines staged through the key-path list (good lines only)."""
    good, _ = _staged_lines(spark, folder)
    return good.select(*STAGING_EVENTS.columns)


def json_load_auto(spark, folder):
    """Song files staged by matching keys to column names (good files only)."""
    good, _ = loading.stage_song_docs(st.song_docs(spark, folder), scratch_location(spark, "parsed_docs"))
    return good.select(*STAGING_SONGS.columns)


def load_coerce(spark, folder):
    """Every non-blank log line with its typed values and its reason (NULL when good)."""
    location = scratch_location(spark, "coerce")
    loading.stage_log_lines(st.log_lines(spark, folder), st.event_paths(spark, folder), location)
    return spark.read.parquet(location).select(*loading.LINE_KEYS, *STAGING_EVENTS.columns, "reason")


# --------------------------------------------------------------- builders
def users_max_ts(spark, folder):
    """Store and return the latest event time of each known user."""
    wh = new_warehouse(spark, "users_max_ts")
    return _store(wh, star.users_max_ts(_events(spark, folder)), USERS_MAX_TS)


def dim_users(spark, folder):
    """Store and return the users dimension (attributes at each user's latest event)."""
    wh = new_warehouse(spark, "users")
    return _store(wh, star.dim_users(_events(spark, folder)), USERS)


def dim_songs(spark, folder):
    """Store and return the songs dimension, bucketed and sorted on song_id."""
    wh = new_warehouse(spark, "songs")
    return _store(wh, star.dim_songs(_songs(spark, folder)), SONGS)


def dim_artists(spark, folder):
    """Store and return the distinct artist descriptions, sorted by artist_id."""
    wh = new_warehouse(spark, "artists")
    return _store(wh, star.dim_artists(_songs(spark, folder)), ARTISTS)


def dim_time(spark, folder):
    """Store and return the calendar fields of every distinct event second."""
    wh = new_warehouse(spark, "time")
    return _store(wh, star.dim_time(_events(spark, folder)), TIME)


def fact_songplays(spark, folder):
    """Store and return the numbered fact of distinct matched plays, bucketed on song_id."""
    wh = new_warehouse(spark, "songplays")
    return _store(wh, star.fact_songplays(_events(spark, folder), _songs(spark, folder)), SONGPLAYS)


def write_bucketed(spark, folder):
    """Store songplays and songs bucketed alike on song_id; return songplays."""
    wh = new_warehouse(spark, "bucketed")
    _store(wh, star.dim_songs(_songs(spark, folder)), SONGS)
    return _store(wh, star.fact_songplays(_events(spark, folder), _songs(spark, folder)), SONGPLAYS)


def write_sorted(spark, folder):
    """Store each dimension range-sorted on its key; report row counts."""
    wh = new_warehouse(spark, "sorted")
    events, songs = _events(spark, folder), _songs(spark, folder)
    tables = [
        (USERS, star.dim_users(events)),
        (SONGS, star.dim_songs(songs)),
        (ARTISTS, star.dim_artists(songs)),
        (TIME, star.dim_time(events)),
        (USERS_MAX_TS, star.users_max_ts(events)),
    ]
    rows = []
    for spec, df in tables:
        stored = _store(wh, df, spec, "sorted")
        rows.append((spec.name, stored.count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def build_star(spark, folder):
    """Build, validate and store the six star tables; report their row counts."""
    wh = new_warehouse(spark, "star")
    return pipeline.build_star(wh, _events(spark, folder), _songs(spark, folder))


# ---------------------------------------------------------------- quality
def check_not_null(spark, folder):
    """NULL counts of every required column of the six star tables."""
    events, songs = _events(spark, folder), _songs(spark, folder)
    built = [
        (USERS_MAX_TS, star.users_max_ts(events)),
        (USERS, star.dim_users(events)),
        (SONGS, star.dim_songs(songs)),
        (ARTISTS, star.dim_artists(songs)),
        (TIME, star.dim_time(events)),
        (SONGPLAYS, star.incomplete_songplays(events, songs)),
    ]
    parts = [quality.null_counts(df, spec.name, list(spec.required)) for spec, df in built]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_width(spark, folder):
    """Over-wide string values in the staged events and songs."""
    ev = quality.width_counts(_events(spark, folder), "listen_events", STAGING_EVENTS.string_widths())
    so = quality.width_counts(_songs(spark, folder), "song_catalog", STAGING_SONGS.string_widths())
    return ev.unionByName(so)


def audit_primary_key(spark, folder):
    """Key values that repeat in the dimensions and the fact."""
    events, songs = _events(spark, folder), _songs(spark, folder)
    parts = [
        quality.duplicate_keys(star.dim_users(events), "users", "user_id"),
        quality.duplicate_keys(star.dim_songs(songs), "songs", "song_id"),
        quality.duplicate_keys(star.dim_artists(songs), "artists", "artist_id"),
        quality.duplicate_keys(star.dim_time(events), "time", "start_time", "yyyy-MM-dd HH:mm:ss"),
        quality.duplicate_keys(star.fact_songplays(events, songs), "songplays", "songplay_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_foreign_key(spark, folder):
    """Fact rows whose keys have no row in the matching dimension."""
    events, songs = _events(spark, folder), _songs(spark, folder)
    fact = star.songplay_rows(events, songs)
    parts = [
        quality.orphan_count(fact, "start_time", star.dim_time(events), "start_time", "start_time"),
        quality.orphan_count(fact, "user_id", star.dim_users(events), "user_id", "user_id"),
        quality.orphan_count(fact, "song_id", star.dim_songs(songs), "song_id", "song_id"),
        quality.orphan_count(fact, "artist_id", star.dim_artists(songs), "artist_id", "artist_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- loading
def _staged_lines(spark, folder):
    location = scratch_location(spark, "parsed_lines")
    return loading.stage_log_lines(st.log_lines(spark, folder), st.event_paths(spark, folder), location)


def quarantine_bad_log_lines(spark, folder):
    """Log lines that cannot be staged, with the reason."""
    return _staged_lines(spark, folder)[1]


def quarantine_bad_song_docs(spark, folder):
    """Song files that cannot be staged, with the reason."""
    return loading.stage_song_docs(st.song_docs(spark, folder), scratch_location(spark, "parsed_docs"))[1]


def late_log_lines(spark, folder):
    """Good log lines filed under a later day than their event date."""
    return loading.late_log_lines(_staged_lines(spark, folder)[0])


def load_staging_events(spark, folder):
    """Stage the raw log lines into staging_events, quarantining bad lines."""
    wh = new_warehouse(spark, "stage_events")
    return pipeline.load_staging_events(wh, st.log_lines(spark, folder), st.event_paths(spark, folder))


def load_staging_songs(spark, folder):
    """Stage the raw song files into staging_songs, quarantining bad files."""
    wh = new_warehouse(spark, "stage_songs")
    return pipeline.load_staging_songs(wh, st.song_docs(spark, folder))


def load_staging(spark, folder):
    """Stage both raw datasets and report loaded and rejected counts."""
    wh = new_warehouse(spark, "staging")
    return pipeline.load_staging(wh, _raw(spark, folder))


def load_reconciliation(spark, folder):
    """What became of the lines of each log file, from delivery to the fact table."""
    good, bad = _staged_lines(spark, folder)
    return loading.reconcile_log_files(st.log_lines(spark, folder), good, bad, json_load_auto(spark, folder))


def raw_field_inventory(spark, folder):
    """Every field that the raw log lines and song files carry, with its types."""
    raw = _raw(spark, folder)
    return loading.raw_field_inventory(raw.lines, raw.paths, raw.docs)


def _filled_warehouse(spark, folder, label: str) -> Warehouse:
    """A new warehouse with the given events and songs as staged rows, and the star built from them."""
    wh = new_warehouse(spark, label)
    pipeline.reset_schema(wh)
    for df, spec in ((_events(spark, folder), STAGING_EVENTS), (_songs(spark, folder), STAGING_SONGS)):
        wh.replace(df, spec)
    pipeline.build_star(wh, wh.read(STAGING_EVENTS.name), wh.read(STAGING_SONGS.name))
    return wh


def reset_schema(spark, folder):
    """Fill the staging and star tables, then drop them and create them again empty."""
    return pipeline.reset_report(_filled_warehouse(spark, folder, "reset"))


def erase_users(spark, folder):
    """Remove every trace of users who cancelled their account: rows lost and left in each table."""
    wh = _filled_warehouse(spark, folder, "erase")
    before = pipeline.row_counts(wh, pipeline.ETL_TABLES).withColumnRenamed("row_count", "before")
    cancelled = wh.read(STAGING_EVENTS.name).where(F.col("page") == "Cancellation Confirmation").select("userid")
    after = refresh.erase_users(wh, cancelled)
    return before.join(after, "table_name").select("table_name", (F.col("before") - F.col("row_count")).alias("removed_rows"), "row_count")


def clean_up_storage(spark, folder):
    """Run the end-to-end job, stop a second run midway, finish it, then delete what is no longer needed."""
    wh = new_warehouse(spark, "clean_up")
    raw = _raw(spark, folder)
    pipeline.run_etl(wh, raw)

    def stop(name: str) -> None:
        if name == "users":
            raise pipeline.StopRequested(name)

    try:
        pipeline.run_etl(wh, raw, on_publish=stop)
    except pipeline.StopRequested:
        pass
    pipeline.run_etl(wh, raw, resume=True)
    return refresh.clean_up(wh)


# --------------------------------------------------------------- pipelines
def etl_end_to_end(spark, folder):
    """Raw JSON records to populated staging and star tables in one run."""
    wh = new_warehouse(spark, "etl")
    return pipeline.run_etl(wh, _raw(spark, folder))


def etl_rerun_replace(spark, folder):
    """Run the end-to-end job twice; the second run replaces, never appends."""
    wh = new_warehouse(spark, "etl_rerun")
    raw = _raw(spark, folder)
    pipeline.run_etl(wh, raw)
    return pipeline.run_etl(wh, raw)


def etl_restart_after_stop(spark, folder, stop_after: str = "users"):
    """Stop a run right after ``stop_after`` is published, then restart it."""
    wh = new_warehouse(spark, "etl_restart")
    raw = _raw(spark, folder)

    def stop(name: str) -> None:
        if name == stop_after:
            raise pipeline.StopRequested(name)

    try:
        pipeline.run_etl(wh, raw, on_publish=stop)
    except pipeline.StopRequested:
        pass
    return pipeline.run_etl(wh, raw, resume=True)


def incremental_log_load(spark, folder):
    """Load early log files, then all files; return what the second run appended."""
    wh = new_warehouse(spark, "incremental")
    lines, paths = st.log_lines(spark, folder), st.event_paths(spark, folder)
    early = pipeline.log_files_up_to(lines, FIRST_LOAD_LAST_DAY)
    pipeline.load_new_log_files(wh, early, paths)
    appended = pipeline.load_new_log_files(wh, lines, paths)
    pipeline.load_new_log_files(wh, lines, paths)
    return appended


# Song files whose path sorts before this one form the first run of the incremental refresh.
FIRST_REFRESH_DOCS_BEFORE = "song_data/I"


def refresh_star(spark, folder):
    """Load early log and song files, then all files: rows of each table before and after."""
    wh = new_warehouse(spark, "refresh")
    raw = _raw(spark, folder)
    early = pipeline.RawInputs(pipeline.log_files_up_to(raw.lines, FIRST_LOAD_LAST_DAY), raw.paths,
                               raw.docs.where(F.col("path") < FIRST_REFRESH_DOCS_BEFORE))
    before = pipeline.run_etl(wh, early).withColumnRenamed("row_count", "rows_before")
    return before.join(refresh.take_in_new_files(wh, raw), "table_name").select("table_name", "rows_before", "row_count")


def append_songplays_batch(spark, folder):
    """Facts of the events from 2019 on, appended after the facts of 2018."""
    wh = new_warehouse(spark, "append_batch")
    events, songs = _events(spark, folder), _songs(spark, folder)
    before = events.where(F.col("ts") < F.lit(BATCH_CUTOFF_MS))
    batch = events.where(F.col("ts") >= F.lit(BATCH_CUTOFF_MS))
    _store(wh, star.fact_songplays(before, songs), SONGPLAYS)
    return pipeline.append_songplays(wh, batch, songs)


def merge_duplicate_songs(spark, folder):
    """Song ids of one recording merged in a stored star; the recordings that had several."""
    wh = new_warehouse(spark, "merge_songs")
    events, songs = _events(spark, folder), _songs(spark, folder)
    pipeline.build_star(wh, events, songs)
    return repair.merge_duplicate_songs(wh, songs)


def recover_unmatched_plays(spark, folder):
    """Facts of plays that spell their song differently from the catalog, added to the stored fact."""
    wh = new_warehouse(spark, "recover")
    events, songs = _events(spark, folder), _songs(spark, folder)
    _store(wh, star.fact_songplays(events, songs), SONGPLAYS)
    return repair.recover_unmatched_plays(wh, events, songs)


def upsert_users_dim(spark, folder):
    """Users built from 2018 events, then merged with the 2019 batch."""
    wh = new_warehouse(spark, "upsert")
    events = _events(spark, folder)
    before = events.where(F.col("ts") < F.lit(BATCH_CUTOFF_MS))
    batch = events.where(F.col("ts") >= F.lit(BATCH_CUTOFF_MS))
    pipeline.merge_users(wh, before, "2018")
    pipeline.publish_users(wh)
    pipeline.merge_users(wh, batch, "2019")
    return pipeline.publish_users(wh)


# ------------------------------------------- the same results in DuckDB SQL
# Statements over ``listen_events`` and ``song_catalog`` stating what the
# composite jobs above return; the tests compare each job with them.
def _star_ctes() -> str:
    return (
        f"users_max_ts AS ({star.USERS_MAX_TS_SQL}), users AS ({star.DIM_USERS_SQL}), "
        f"songs AS ({star.DIM_SONGS_SQL}), artists AS ({star.DIM_ARTISTS_SQL}), "
        f"time AS ({star.DIM_TIME_SQL}), songplays AS ({star.FACT_SONGPLAYS_SQL})"
    )


FILTER_EQUALS_SQL = "SELECT * FROM listen_events WHERE page = 'NextSong'"

FILTER_NOT_NULL_SQL = "SELECT * FROM listen_events WHERE userid IS NOT NULL"

JOIN_COMPOSITE_KEY_SQL = star.SONGPLAY_ROWS_SQL.replace("SELECT DISTINCT", "SELECT", 1)

JOIN_TO_AGGREGATE_SQL = f"""
SELECT e.userid, e.ts, e.firstname, e.lastname, e.gender, e.level
FROM listen_events e JOIN ({star.USERS_MAX_TS_SQL}) m ON e.userid = m.userid AND e.ts = m.mx_ts
"""

TITLED_PLAYS_SQL = f"""
SELECT f.song_id, s.title
FROM ({star.SONGPLAY_ROWS_SQL}) f JOIN song_catalog s ON f.song_id = s.song_id
"""

LATEST_PER_KEY_SQL = """
SELECT s.* FROM song_catalog s
JOIN (SELECT artist_id, max(year) AS y FROM song_catalog
      WHERE artist_id IS NOT NULL AND year IS NOT NULL GROUP BY artist_id) m
  ON s.artist_id = m.artist_id AND s.year = m.y
"""

SURROGATE_KEY_SQL = f"""
SELECT num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name,
       song_id, title, duration, year,
       CAST(row_number() OVER (ORDER BY {", ".join(c + " NULLS LAST" for c in SURROGATE_ORDER)})
            AS BIGINT) AS row_id
FROM (SELECT DISTINCT * FROM song_catalog)
"""

TABLE_APPEND_SQL = f"""
SELECT * FROM ({star.DIM_SONGS_SQL}) UNION ALL SELECT * FROM ({star.DIM_SONGS_SQL})
"""

CHECK_WIDTH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, {width} AS max_width, "
    f"count(*) FILTER (WHERE length({col}) > {width}) AS over_count FROM {table}"
    for table, spec in (("listen_events", STAGING_EVENTS), ("song_catalog", STAGING_SONGS))
    for col, width in spec.string_widths().items()
)

CHECK_NOT_NULL_SQL = f"WITH {_star_ctes()}\n" + "\nUNION ALL\n".join(
    f"SELECT '{spec.name}' AS table_name, '{col}' AS column_name, "
    f"count(*) FILTER (WHERE {col} IS NULL) AS null_count FROM {spec.name}"
    for spec in (USERS_MAX_TS, USERS, SONGS, ARTISTS, TIME, SONGPLAYS)
    for col in spec.required
)

AUDIT_PRIMARY_KEY_SQL = f"WITH {_star_ctes()}\n" + "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, {text} AS key_value, count(*) AS occurrences "
    f"FROM {table} GROUP BY {key} HAVING count(*) > 1"
    for table, key, text in (
        ("users", "user_id", "CAST(user_id AS VARCHAR)"),
        ("songs", "song_id", "song_id"),
        ("artists", "artist_id", "artist_id"),
        ("time", "start_time", "strftime(start_time, '%Y-%m-%d %H:%M:%S')"),
        ("songplays", "songplay_id", "CAST(songplay_id AS VARCHAR)"),
    )
)

AUDIT_FOREIGN_KEY_SQL = f"WITH {_star_ctes()}\n" + "\nUNION ALL\n".join(
    f"SELECT '{col}' AS foreign_key, count(*) AS orphans FROM songplays f "
    f"WHERE NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{col} = f.{col})"
    for col, dim in (("start_time", "time"), ("user_id", "users"), ("song_id", "songs"),
                     ("artist_id", "artists"))
)

BUILD_STAR_SQL = f"WITH {_star_ctes()}\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ("users_max_ts", "users", "songs", "artists", "time", "songplays")
)

WRITE_SORTED_SQL = f"WITH {_star_ctes()}\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ("users", "songs", "artists", "time", "users_max_ts")
)
