"""Matching play events to catalog songs on (title, artist name, duration).

The match is an exact inner equi-join: case, spaces and Unicode form count,
doubles compare exactly and NULLs never match.  Diagnostics first collapse
plays to one row per distinct ``(song, artist, length)`` with a count, so
hot songs are combined map-side and the join sees each key once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import loose_text_key
from playmart.functions.time import millis_to_date

PLAY_PAGE = "NextSong"
PLAY_KEYS = ["song", "artist", "length"]
CATALOG_KEYS = ["title", "artist_name", "duration"]
NEAR_LENGTH_GAP = 0.01
# Catalogs of more songs than this are too large to send to every task.
SMALL_CATALOG = 100_000


def plays(events: DataFrame) -> DataFrame:
    """Events that are song plays: ``page`` is exactly ``NextSong``."""
    return events.where(F.col("page") == F.lit(PLAY_PAGE))


def match_condition(p: DataFrame, c: DataFrame):
    return (
        (p["song"] == c["title"])
        & (p["artist"] == c["artist_name"])
        & (p["length"] == c["duration"])
    )


def match_songs(play_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per (play, matching catalog row); unmatched plays vanish.

    With a large catalog, each task holds its share of the songs and lets the plays pass by.
    Sorting both sides instead would hold the plays, of which there are far more.
    """
    if catalog.count() > SMALL_CATALOG:
        catalog = catalog.hint("shuffle_hash")
    return play_rows.join(catalog, match_condition(play_rows, catalog), "inner")


def play_key_counts(play_rows: DataFrame) -> DataFrame:
    """Distinct (song, artist, length) of plays with their row counts."""
    return play_rows.groupBy(*PLAY_KEYS).agg(F.count(F.lit(1)).alias("events"))


def unmatched_play_counts(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays with no exact catalog match, counted per (song, artist, length)."""
    keys = play_key_counts(plays(events))
    cat = catalog.select(*CATALOG_KEYS).distinct()
    return keys.join(cat, match_condition(keys, cat), "left_anti").select(*PLAY_KEYS, "events")


def multi_match_counts(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Play keys that match two or more distinct song ids."""
    keys = play_key_counts(plays(events))
    cat = catalog.select(*CATALOG_KEYS, "song_id").where(F.col("song_id").isNotNull()).distinct()
    ids = (
        cat.groupBy(*CATALOG_KEYS)
        .agg(F.count("song_id").alias("song_ids"))
        .where(F.col("song_ids") >= 2)
    )
    return keys.join(ids, match_condition(keys, ids), "inner").select(
        *PLAY_KEYS, "song_ids", "events"
    )


def match_rate_by_day(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per UTC day: plays, plays with at least one exact catalog match, and their share.

    Plays are first counted per (day, song, artist, length), so the join
    to the catalog's distinct match keys sees each key once per day.
    """
    keys = plays(events).groupBy(millis_to_date("ts").alias("day"), *PLAY_KEYS).agg(
        F.count("*").alias("events")
    )
    cat = catalog.select(*CATALOG_KEYS).distinct().withColumn("_hit", F.lit(True))
    flagged = keys.join(cat, match_condition(keys, cat), "left")
    out = flagged.groupBy("day").agg(
        F.sum("events").cast("long").alias("plays"),
        F.coalesce(F.sum(F.when(F.col("_hit"), F.col("events"))), F.lit(0)).cast("long").alias("matched_plays"),
    )
    return out.withColumn("match_rate", F.col("matched_plays").cast("double") / F.col("plays"))


def near_miss_counts(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Unmatched play keys that match once names are compared loosely.

    Names are NFC-normalised, trimmed and case-folded on both sides, and the
    lengths may differ by at most ``NEAR_LENGTH_GAP`` seconds.  The loose
    names form an equi-join key; the length gap is a residual filter.
    """
    missing = unmatched_play_counts(events, catalog)
    probe = missing.select(
        *PLAY_KEYS, "events",
        loose_text_key("song").alias("_ls"),
        loose_text_key("artist").alias("_la"),
    )
    cat = (
        catalog.select("title", "artist_name", "duration")
        .where(F.col("duration").isNotNull())
        .distinct()
        .select(
            loose_text_key("title").alias("_lt"),
            loose_text_key("artist_name").alias("_ln"),
            "duration",
        )
    )
    cond = (
        (probe["_ls"] == cat["_lt"])
        & (probe["_la"] == cat["_ln"])
        & (F.abs(probe["length"] - cat["duration"]) <= F.lit(NEAR_LENGTH_GAP))
    )
    return probe.join(cat, cond, "left_semi").select(*PLAY_KEYS, "events")


# DuckDB statements of the same results, over ``listen_events`` and ``song_catalog``.
UNMATCHED_PLAYS_SQL = """
SELECT song, artist, length, count(*) AS events
FROM listen_events e
WHERE page = 'NextSong' AND NOT EXISTS (
  SELECT 1 FROM song_catalog s
  WHERE s.title = e.song AND s.artist_name = e.artist AND s.duration = e.length)
GROUP BY song, artist, length
"""

MULTI_MATCH_PLAYS_SQL = """
WITH ids AS (
  SELECT title, artist_name, duration, count(DISTINCT song_id) AS song_ids
  FROM song_catalog GROUP BY title, artist_name, duration HAVING count(DISTINCT song_id) >= 2)
SELECT e.song, e.artist, e.length, any_value(i.song_ids) AS song_ids, count(*) AS events
FROM listen_events e
JOIN ids i ON i.title = e.song AND i.artist_name = e.artist AND i.duration = e.length
WHERE e.page = 'NextSong'
GROUP BY e.song, e.artist, e.length
"""

MATCH_RATE_BY_DAY_SQL = """
SELECT CAST(make_timestamp((ts // 1000) * 1000000) AS DATE) AS day, count(*) AS plays,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM song_catalog s WHERE s.title = e.song
                                      AND s.artist_name = e.artist AND s.duration = e.length))
         AS matched_plays,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM song_catalog s WHERE s.title = e.song
                                      AND s.artist_name = e.artist AND s.duration = e.length))
            AS DOUBLE) / count(*) AS match_rate
FROM listen_events e WHERE page = 'NextSong' GROUP BY 1
"""
