"""Analytical queries over the star schema.

Each query takes star-schema frames (stored tables or freshly built plans).
Counts are pushed below joins wherever the result allows: facts are
aggregated per join key first, so a join sees one row per key instead of
one per play, and hot songs or users are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.topk import top_k, top_k_per_group
from playmart.plans.star import DIM_TIME_SQL, DIM_USERS_SQL, SONGPLAY_ROWS_SQL



def top_songs_counts(fact: DataFrame, songs: DataFrame) -> DataFrame:
    """Joined fact rows per title (a song id listed twice counts each fact twice)."""
    per_song = fact.groupBy("song_id").agg(F.count("*").alias("n"))
    joined = per_song.join(songs.select("song_id", "title"), "song_id", "inner")
    return joined.groupBy("title").agg(F.sum("n").cast("long").alias("play_count"))


def top_songs(fact: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played titles, ties by title (code-point order)."""
    return top_k(top_songs_counts(fact, songs), k, "play_count", ["title"])


def top_locations(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` locations with most fact rows; NULL is a group, sorted last."""
    counts = fact.groupBy("location").agg(F.count("*").alias("play_count"))
    return top_k(counts, k, "play_count", ["location"])


def users_by_level(users: DataFrame) -> DataFrame:
    """Users-dimension rows per level; a repeated user counts once per row."""
    return users.groupBy("level").agg(F.count("user_id").alias("user_count"))


def top_artists(fact: DataFrame, k: int = 10) -> DataFrame:
    counts = fact.groupBy("artist_id").agg(F.count("*").alias("play_count"))
    return top_k(counts, k, "play_count", ["artist_id"])


def plays_per_day(fact: DataFrame) -> DataFrame:
    """Per date: fact rows, distinct users and distinct (user, session) pairs.

    Distinct counts are computed by nesting plain aggregates (session, then
    user, then day) rather than an Expand over several distinct columns.
    As in ``count(DISTINCT ...)``, NULL users and incomplete pairs are not
    counted.
    """
    per_session = fact.groupBy(F.to_date("start_time").alias("day"), "user_id", "session_id").agg(
        F.count("*").alias("n")
    )
    per_user = per_session.groupBy("day", "user_id").agg(
        F.sum("n").alias("n"), F.count("session_id").alias("s")
    )
    return per_user.groupBy("day").agg(
        F.sum("n").cast("long").alias("plays"),
        F.count("user_id").alias("users"),
        F.coalesce(F.sum(F.when(F.col("user_id").isNotNull(), F.col("s"))), F.lit(0)).cast("long").alias("sessions"),
    )


def _per_second(fact: DataFrame) -> DataFrame:
    return fact.groupBy("start_time").agg(F.count("*").alias("n"))


def plays_by_hour_weekday(fact: DataFrame, time: DataFrame) -> DataFrame:
    """Fact rows per (weekday, hour) as the time dimension labels them."""
    joined = _per_second(fact).join(time.select("start_time", "weekday", "hour"), "start_time")
    return joined.groupBy("weekday", "hour").agg(F.sum("n").cast("long").alias("plays"))


def plays_by_week(fact: DataFrame, time: DataFrame) -> DataFrame:
    """Fact rows per (calendar year, ISO week) of the time dimension."""
    joined = _per_second(fact).join(time.select("start_time", "year", "week"), "start_time")
    return joined.groupBy("year", "week").agg(F.sum("n").cast("long").alias("plays"))


def top_songs_by_level(fact: DataFrame, k: int = 5) -> DataFrame:
    counts = fact.groupBy("level", "song_id").agg(F.count("*").alias("play_count"))
    ranked = top_k_per_group(counts, ["level"], k, "play_count", ["song_id"])
    return ranked.select("level", F.col("rank").cast("int"), "song_id", "play_count")


def user_play_counts(fact: DataFrame) -> DataFrame:
    """Per user: fact rows, distinct songs, first and last play second."""
    per_song = fact.groupBy("user_id", "song_id").agg(
        F.count("*").alias("n"), F.min("start_time").alias("f"), F.max("start_time").alias("l")
    )
    return per_song.groupBy("user_id").agg(
        F.sum("n").cast("long").alias("plays"),
        F.count("song_id").alias("songs"),
        F.min("f").alias("first_play"),
        F.max("l").alias("last_play"),
    )


def paid_share_by_location(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("location").agg(
        F.count("*").alias("plays"),
        F.count_if(F.col("level") == F.lit("paid")).alias("paid_plays"),
    )
    return agg.withColumn("paid_share", F.col("paid_plays").cast("double") / F.col("plays"))


def songs_never_played(songs: DataFrame, fact: DataFrame) -> DataFrame:
    ids = songs.select("song_id").where(F.col("song_id").isNotNull()).distinct()
    played = fact.select("song_id").distinct()
    return ids.join(played, "song_id", "left_anti")


def top_locations_by_month(fact: DataFrame, k: int = 3) -> DataFrame:
    counts = fact.groupBy(
        F.year("start_time").alias("year"), F.month("start_time").alias("month"), "location"
    ).agg(F.count("*").alias("plays"))
    ranked = top_k_per_group(counts, ["year", "month"], k, "plays", ["location"])
    return ranked.select("year", "month", F.col("rank").cast("int"), "location", "plays")


def plays_by_current_level(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Facts counted by the user's level in the users dimension.

    Facts are counted per user first, so the join sees one row per user however active
    one is.  Spark broadcasts the users dimension if its measured size allows.
    """
    per_user = fact.groupBy("user_id").agg(F.count("*").alias("n"))
    joined = per_user.join(users.select("user_id", "level"), "user_id", "inner")
    return joined.groupBy(F.col("level").alias("current_level")).agg(F.sum("n").alias("plays"))


def plays_by_title_colocated(fact: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays per title from a join on ``song_id`` of two tables bucketed on it."""
    per_song = fact.groupBy("song_id").agg(F.count("*").alias("n"))  # inside the buckets
    joined = per_song.join(songs.select("song_id", "title").hint("merge"), "song_id", "inner")
    return joined.groupBy("title").agg(F.sum("n").alias("play_count"))


def artist_listeners(fact: DataFrame) -> DataFrame:
    """Per artist id: fact rows and distinct listening users."""
    per_user = fact.groupBy("artist_id", "user_id").agg(F.count("*").alias("n"))
    return per_user.groupBy("artist_id").agg(
        F.sum("n").cast("long").alias("plays"), F.count("user_id").alias("listeners")
    )


# DuckDB statements of the same results, over ``listen_events`` and ``song_catalog``.
_FACT = f"songplays AS ({SONGPLAY_ROWS_SQL})"

TOP_SONGS_SQL = f"""
WITH {_FACT}
SELECT s.title, count(*) AS play_count
FROM songplays f JOIN song_catalog s ON f.song_id = s.song_id
GROUP BY s.title
ORDER BY play_count DESC, title ASC NULLS LAST
LIMIT 10
"""

TOP_LOCATIONS_SQL = f"""
WITH {_FACT}
SELECT location, count(*) AS play_count FROM songplays
GROUP BY location ORDER BY play_count DESC, location ASC NULLS LAST LIMIT 10
"""

USERS_BY_LEVEL_SQL = f"""
SELECT level, count(user_id) AS user_count FROM ({DIM_USERS_SQL}) GROUP BY level
"""

TOP_ARTISTS_SQL = f"""
WITH {_FACT}
SELECT artist_id, count(*) AS play_count FROM songplays
GROUP BY artist_id ORDER BY play_count DESC, artist_id ASC NULLS LAST LIMIT 10
"""

PLAYS_PER_DAY_SQL = f"""
WITH {_FACT}
SELECT CAST(start_time AS DATE) AS day, count(*) AS plays,
       count(DISTINCT user_id) AS users,
       count(DISTINCT CASE WHEN user_id IS NOT NULL AND session_id IS NOT NULL
                           THEN (user_id, session_id) END) AS sessions
FROM songplays GROUP BY 1
"""

PLAYS_BY_HOUR_WEEKDAY_SQL = f"""
WITH {_FACT}, time AS ({DIM_TIME_SQL})
SELECT t.weekday, t.hour, count(*) AS plays
FROM songplays f JOIN time t ON f.start_time = t.start_time
GROUP BY t.weekday, t.hour
"""

PLAYS_BY_WEEK_SQL = f"""
WITH {_FACT}, time AS ({DIM_TIME_SQL})
SELECT t.year, t.week, count(*) AS plays
FROM songplays f JOIN time t ON f.start_time = t.start_time
GROUP BY t.year, t.week
"""

TOP_SONGS_BY_LEVEL_SQL = f"""
WITH {_FACT},
counts AS (SELECT level, song_id, count(*) AS play_count FROM songplays GROUP BY level, song_id),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY level
           ORDER BY play_count DESC, song_id ASC NULLS LAST) AS INTEGER) AS rank FROM counts)
SELECT level, rank, song_id, play_count FROM ranked WHERE rank <= 5
"""

USER_PLAY_COUNTS_SQL = f"""
WITH {_FACT}
SELECT user_id, count(*) AS plays, count(DISTINCT song_id) AS songs,
       min(start_time) AS first_play, max(start_time) AS last_play
FROM songplays GROUP BY user_id
"""

PAID_SHARE_BY_LOCATION_SQL = f"""
WITH {_FACT}
SELECT location, count(*) AS plays, count(*) FILTER (WHERE level = 'paid') AS paid_plays,
       CAST(count(*) FILTER (WHERE level = 'paid') AS DOUBLE) / count(*) AS paid_share
FROM songplays GROUP BY location
"""

SONGS_NEVER_PLAYED_SQL = f"""
WITH {_FACT}
SELECT DISTINCT song_id FROM song_catalog c
WHERE song_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM songplays f WHERE f.song_id = c.song_id)
"""

TOP_LOCATIONS_BY_MONTH_SQL = f"""
WITH {_FACT},
counts AS (SELECT CAST(year(start_time) AS INTEGER) AS year,
                  CAST(month(start_time) AS INTEGER) AS month, location, count(*) AS plays
           FROM songplays GROUP BY 1, 2, 3),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY year, month
           ORDER BY plays DESC, location ASC NULLS LAST) AS INTEGER) AS rank FROM counts)
SELECT year, month, rank, location, plays FROM ranked WHERE rank <= 3
"""

PLAYS_BY_CURRENT_LEVEL_SQL = f"""
WITH {_FACT}
SELECT u.level AS current_level, count(*) AS plays
FROM songplays f JOIN ({DIM_USERS_SQL}) u ON f.user_id = u.user_id
GROUP BY u.level
"""

ARTIST_LISTENERS_SQL = f"""
WITH {_FACT}
SELECT artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM songplays GROUP BY artist_id
"""
