"""Star-schema builders: staged events and songs to the fact and dimensions.

Each builder is a pure DataFrame plan over the staging frames; validating
and storing the result is the pipeline's job (``playmart.plans.pipeline``).

* ``users_max_ts``  latest event time of each known user, any page.
* ``dim_users``     the user's attributes at that time, ties kept.
* ``dim_songs``     song attributes of every staged song row.
* ``dim_artists``   distinct artist descriptions.
* ``dim_time``      calendar fields of every distinct event second.
* ``fact_songplays`` distinct matched plays at second precision, numbered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.time import calendar_fields, start_time
from playmart.operators.ids import assign_dense_ids
from playmart.operators.latest import latest_per_key, max_per_key
from playmart.operators.matching import match_songs, plays
from playmart.schemas import SONGPLAY_COLUMNS, SONGPLAYS
from playmart.session import more_tasks

# Removing repeats holds all plays of a task in memory, so a task gets about this many events.
EVENTS_PER_TASK = 500_000


def users_max_ts(events: DataFrame) -> DataFrame:
    """``(userid, mx_ts)``: largest ``ts`` per non-null ``userid`` over all pages."""
    return max_per_key(events.select("userid", "ts"), "userid", "ts", "mx_ts")


def dim_users(events: DataFrame, max_ts: DataFrame | None = None) -> DataFrame:
    """Every event row at its user's latest ``ts``; a user can appear repeatedly."""
    rows = events.select("userid", "ts", "firstname", "lastname", "gender", "level")
    latest = latest_per_key(rows, "userid", "ts", maxima=max_ts, max_col="mx_ts")
    return latest.select(
        F.col("userid").alias("user_id"),
        F.col("firstname").alias("first_name"),
        F.col("lastname").alias("last_name"),
        "gender",
        "level",
    )


def dim_songs(songs: DataFrame) -> DataFrame:
    """Song attributes of every staged song row, duplicates kept."""
    return songs.select("song_id", "title", "artist_id", "year", "duration")


def dim_artists(songs: DataFrame) -> DataFrame:
    """Distinct artist descriptions; one id with two spellings gives two rows."""
    return songs.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def dim_time(events: DataFrame) -> DataFrame:
    """Calendar fields for each distinct event second (any page, any user)."""
    seconds = events.select(start_time("ts").alias("start_time")).distinct()
    return seconds.select("start_time", *calendar_fields(F.col("start_time")))


def songplay_candidates(events: DataFrame, songs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (play, matching song row), before deduplication; ``keep`` names event columns to carry along."""
    p = plays(events).select(
        *keep, "song", "artist", "length", "ts", "userid", "level", "sessionid", "location", "useragent"
    )
    c = songs.select("title", "artist_name", "duration", "song_id", "artist_id")
    return match_songs(p, c).select(
        *keep,
        start_time("ts").alias("start_time"),
        F.col("userid").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionid").alias("session_id"),
        "location",
        F.col("useragent").alias("user_agent"),
    )


def fact_songplays(events: DataFrame, songs: DataFrame, first_id: int | Column = 1) -> DataFrame:
    """Distinct matched plays, numbered from ``first_id`` without gaps in no particular order."""
    return assign_dense_ids(songplay_rows(events, songs).select(*SONGPLAY_COLUMNS), "songplay_id", start=first_id)


def incomplete_songplays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """The rows of ``fact_songplays`` that lack a required value, numbered among themselves.

    Only these are compared with each other and stored, not all plays.
    """
    required = [c for c in SONGPLAYS.required if c in SONGPLAY_COLUMNS]
    rows = songplay_candidates(events, songs).where(" or ".join(f"{c} is null" for c in required))
    return assign_dense_ids(rows.select(*SONGPLAY_COLUMNS).distinct(), "songplay_id")


def songplay_rows(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Fact rows without the generated id: the distinct matched candidates.

    Hardly any play repeats, so the rows are dealt out before repeats are removed: combining
    them in each scan task first would fill its memory and save nothing.  A long log is dealt
    out to more tasks than the session's usual number, not to larger ones.
    """
    number = more_tasks(events.sparkSession, events.count(), EVENTS_PER_TASK)
    return songplay_candidates(events, songs).repartition(*number, "start_time", "user_id", "song_id").distinct()


# DuckDB statements of the same results, over the staged tables ``listen_events`` and
# ``song_catalog``; the tests compare each builder with these statements.
USERS_MAX_TS_SQL = """
SELECT userid, max(ts) AS mx_ts
FROM listen_events
WHERE userid IS NOT NULL
GROUP BY userid
"""

DIM_USERS_SQL = f"""
SELECT e.userid AS user_id, e.firstname AS first_name, e.lastname AS last_name,
       e.gender, e.level
FROM listen_events e
JOIN ({USERS_MAX_TS_SQL}) m ON e.userid = m.userid AND e.ts = m.mx_ts
"""

DIM_SONGS_SQL = """
SELECT song_id, title, artist_id, year, duration FROM song_catalog
"""

DIM_ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_catalog
"""

DIM_TIME_SQL = """
SELECT start_time,
       CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(day(start_time) AS INTEGER) AS day,
       CAST(week(start_time) AS INTEGER) AS week,
       CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year,
       CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS start_time FROM listen_events)
"""

SONGPLAY_ROWS_SQL = """
SELECT DISTINCT make_timestamp((e.ts // 1000) * 1000000) AS start_time,
       e.userid AS user_id, e.level, s.song_id, s.artist_id,
       e.sessionid AS session_id, e.location, e.useragent AS user_agent
FROM listen_events e
JOIN song_catalog s
  ON s.title = e.song AND s.duration = e.length AND s.artist_name = e.artist
WHERE e.page = 'NextSong'
"""

FACT_SONGPLAYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY start_time NULLS LAST, user_id NULLS LAST,
            level NULLS LAST, song_id NULLS LAST, artist_id NULLS LAST,
            session_id NULLS LAST, location NULLS LAST, user_agent NULLS LAST) AS BIGINT)
         AS songplay_id,
       start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM ({SONGPLAY_ROWS_SQL}) r
"""
