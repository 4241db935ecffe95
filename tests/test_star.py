"""Star builders against their DuckDB statements, plus id and time-zone properties."""

from __future__ import annotations


from playmart.operators import matching
from playmart.plans import star
from playmart.schemas import SONGPLAY_COLUMNS, STAGING_EVENTS
from playmart.sources import staged as st
from tests.conftest import assert_numbered_rows, assert_same_rows, rows_of


def test_builders_match_sql(spark, sf01):
    ev, so = st.staged_events(spark, sf01), st.staged_songs(spark, sf01)
    assert_same_rows(star.users_max_ts(ev), sf01, star.USERS_MAX_TS_SQL)
    assert_same_rows(star.dim_users(ev), sf01, star.DIM_USERS_SQL)
    assert_same_rows(star.dim_songs(so), sf01, star.DIM_SONGS_SQL)
    assert_same_rows(star.dim_artists(so), sf01, star.DIM_ARTISTS_SQL)
    assert_same_rows(star.dim_time(ev), sf01, star.DIM_TIME_SQL)


def test_numbered_facts_match_sql_however_partitioned(spark, sf01):
    ev, so = st.staged_events(spark, sf01), st.staged_songs(spark, sf01)
    assert_numbered_rows(star.fact_songplays(ev, so), sf01, star.SONGPLAY_ROWS_SQL)
    assert_numbered_rows(star.fact_songplays(ev.repartition(17), so.repartition(5)), sf01, star.SONGPLAY_ROWS_SQL)


def test_ids_continue_from_start(spark, sf001):
    ev, so = st.staged_events(spark, sf001), st.staged_songs(spark, sf001)
    ids = sorted(r[0] for r in star.fact_songplays(ev, so, first_id=101).select("songplay_id").collect())
    assert ids == list(range(101, 101 + len(ids)))


def test_fact_rows_are_the_numbered_fact_without_ids(spark, sf001):
    ev, so = st.staged_events(spark, sf001), st.staged_songs(spark, sf001)
    numbered = star.fact_songplays(ev, so).select(*SONGPLAY_COLUMNS)
    assert rows_of(numbered) == rows_of(star.songplay_rows(ev, so))


def test_results_ignore_session_time_zone(spark, sf001):
    ev = st.staged_events(spark, sf001)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = rows_of(star.dim_time(ev))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        ist = rows_of(star.dim_time(ev))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == ist


def test_dim_users_keeps_ties_and_latest_level(spark):
    # Made-up events for the test: user 2 has two rows at its latest ts.
    rows = [
        (1, 1000, "Ann", "A", "F", "free"),
        (1, 2000, "Ann", "A", "F", "paid"),
        (2, 5000, "Bo", "B", "M", "free"),
        (2, 5000, "Bo", "B", "M", "paid"),
        (2, 4000, "Bo", "B", "M", "paid"),
        (None, 9000, None, None, None, "free"),
        (3, None, "Cy", "C", None, "free"),
    ]
    ev = spark.createDataFrame(rows, "userid int, ts bigint, firstname string, lastname string, gender string, level string")
    got = sorted((r.user_id, r.level) for r in star.dim_users(ev).collect())
    assert got == [(1, "paid"), (2, "free"), (2, "paid")]
    mx = sorted(tuple(r) for r in star.users_max_ts(ev).collect())
    assert mx == [(1, 2000), (2, 5000), (3, None)]


def test_time_fields_at_year_edges(spark):
    # Made-up epoch milliseconds around year ends.
    ts = [1546300799999, 1609459200000, 1541289600100]
    ev = spark.createDataFrame([(t,) for t in ts], "ts bigint")
    got = sorted(tuple(r)[1:] for r in star.dim_time(ev).collect())
    assert (23, 31, 1, 12, 2018, 1) in got      # 2018-12-31 is ISO week 1 of calendar 2018
    assert (0, 1, 53, 1, 2021, 5) in got        # 2021-01-01 is ISO week 53, a Friday
    assert (0, 4, 44, 11, 2018, 0) in got       # 2018-11-04 is a Sunday
    got_start = {r.start_time.isoformat() for r in star.dim_time(ev).collect()}
    assert "2018-12-31T23:59:59" in got_start


def test_only_plays_that_lack_a_value_are_checked_for_nulls(spark):
    # Plays made up for the test: one whole, one without a level that comes twice.
    event = dict.fromkeys(STAGING_EVENTS.columns) | {"page": "NextSong", "song": "s", "artist": "a", "length": 1.0, "ts": 1000,
                                                    "userid": 1, "level": "free", "sessionid": 1, "useragent": "u"}
    rows = [event, event | {"level": None}, event | {"level": None}]
    events = spark.createDataFrame([tuple(r[c] for c in STAGING_EVENTS.columns) for r in rows], STAGING_EVENTS.schema)
    songs = spark.createDataFrame([("s", "a", 1.0, "S1", "A1")], "title string, artist_name string, duration double, song_id string, artist_id string")
    got = star.incomplete_songplays(events, songs).collect()
    assert [(r["songplay_id"], r["level"], r["song_id"]) for r in got] == [(1, None, "S1")]


def test_long_logs_get_more_tasks_and_large_catalogs_are_not_sorted(spark, sf001, monkeypatch):
    monkeypatch.setattr(star, "EVENTS_PER_TASK", 100)
    monkeypatch.setattr(matching, "SMALL_CATALOG", 10)
    ev, so = st.staged_events(spark, sf001), st.staged_songs(spark, sf001)
    rows = star.songplay_rows(ev, so)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert f", {-(-ev.count() // 100)}), REPARTITION_BY_NUM" in plan
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert_same_rows(rows, sf001, star.SONGPLAY_ROWS_SQL)
