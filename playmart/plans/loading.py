"""Staging loads: raw log lines and song files to typed staging rows.

* events: the n-th JSON path of the key-path list feeds the n-th staged
  column, because log keys are camelCase while staged columns are not;
* songs: keys are matched to the staged column names directly.

Both keep bad records aside with their reason (see
``playmart.sources.json_records``).  The key-path list is a small fixed
configuration table (one row per staged column) and is read to the
driver to build the column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.time import start_time
from playmart.operators.matching import CATALOG_KEYS, match_condition, plays
from playmart.plans.star import songplay_candidates
from playmart.schemas import STAGING_EVENTS, STAGING_SONGS
from playmart.sources.files import file_date
from playmart.sources.json_records import bad_rows, good_rows, key_path, object_shape, parse_records, split_by_reason

LINE_KEYS = ["path", "line_no"]
DOC_KEYS = ["path"]


def event_path_map(paths: DataFrame) -> dict[str, str]:
    """Staged column name -> JSON path, by position in the key-path list."""
    cols = STAGING_EVENTS.columns
    rows = paths.select("position", "json_path").orderBy("position").limit(len(cols) + 1).collect()
    if [r["position"] for r in rows] != list(range(1, len(cols) + 1)):
        raise ValueError(f"the key-path list must have one path for each position from 1 to {len(cols)}")
    return {c: r["json_path"] for c, r in zip(cols, rows, strict=True)}


def parse_log_lines(lines: DataFrame, paths: DataFrame | dict[str, str]) -> DataFrame:
    """Every non-blank line with its typed event columns and its reason."""
    mapping = paths if isinstance(paths, dict) else event_path_map(paths)
    return parse_records(lines, "line", STAGING_EVENTS, mapping, LINE_KEYS)


def parse_song_docs(docs: DataFrame) -> DataFrame:
    """Every song file with its typed song columns and its reason."""
    mapping = {c: key_path(c) for c in STAGING_SONGS.columns}
    return parse_records(docs, "body", STAGING_SONGS, mapping, DOC_KEYS)


def stage_log_lines(lines: DataFrame, paths: DataFrame | dict[str, str], location: str):
    """Parse log lines once into ``location``; return (good lines, bad lines).

    Good lines keep ``path`` and ``line_no`` beside the staged columns; bad
    lines are ``(path, line_no, reason)``.
    """
    return split_by_reason(parse_log_lines(lines, paths), STAGING_EVENTS, LINE_KEYS, location)


def stage_song_docs(docs: DataFrame, location: str):
    """Parse song files once into ``location``; return (good files, bad files)."""
    return split_by_reason(parse_song_docs(docs), STAGING_SONGS, DOC_KEYS, location)


def reconcile_log_files(lines: DataFrame, good: DataFrame, bad: DataFrame, songs: DataFrame) -> DataFrame:
    """What became of the lines of each log file, from delivery to the fact table.

    ``good`` and ``bad`` are what ``stage_log_lines`` made of ``lines``; ``songs`` are the staged songs.
    Every file appears, and its lines are blank, rejected or staged.
    """
    catalog = songs.select(*CATALOG_KEYS).distinct()
    played = plays(good)
    parts = {
        "lines": lines, "rejected": bad, "staged": good, "plays": played,
        "matched_plays": played.join(catalog, match_condition(played, catalog), "left_semi"),
        "facts": songplay_candidates(good, songs, keep=("path",)).distinct(),
    }
    counted = [df.groupBy("path").agg(F.count("*").alias("n")).withColumn("part", F.lit(name)) for name, df in parts.items()]
    totals = reduce(DataFrame.unionByName, counted).groupBy("path").agg(
        *[F.coalesce(F.sum(F.when(F.col("part") == name, F.col("n"))), F.lit(0)).cast("bigint").alias(name) for name in parts])
    return totals.select("path", "lines", (F.col("lines") - F.col("rejected") - F.col("staged")).alias("blank"),
                         "rejected", "staged", "plays", "matched_plays", "facts")


def staged_events(parsed_lines: DataFrame) -> DataFrame:
    return good_rows(parsed_lines, STAGING_EVENTS)


def staged_songs(parsed_docs: DataFrame) -> DataFrame:
    return good_rows(parsed_docs, STAGING_SONGS)


def bad_log_lines(parsed_lines: DataFrame) -> DataFrame:
    """``(path, line_no, reason)`` of lines that cannot be staged."""
    return bad_rows(parsed_lines, LINE_KEYS)


def bad_song_docs(parsed_docs: DataFrame) -> DataFrame:
    """``(path, reason)`` of song files that cannot be staged."""
    return bad_rows(parsed_docs, DOC_KEYS)


def late_log_lines(good_lines: DataFrame) -> DataFrame:
    """Good lines filed under a later day than their event's UTC date."""
    good = good_lines.where(F.col("ts").isNotNull())
    dated = good.select(
        "path",
        "line_no",
        F.to_date(start_time("ts")).alias("event_date"),
        file_date(F.col("path")).alias("file_date"),
    )
    return dated.where(F.col("event_date") < F.col("file_date")).withColumn(
        "days_late", F.datediff("file_date", "event_date").cast("int")
    )


# ---------------------------------------------------------------- raw fields
def raw_fields(records: DataFrame, text_col: str, staged: Column) -> DataFrame:
    """Every field of the JSON objects in ``text_col``, by type: how many have it, and the first and last path.

    ``staged`` says whether the column ``field`` feeds a staged column.  A key that repeats within an
    object counts with its last value.
    """
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    objects = records.where(object_shape(F.col(text_col))).select("path", F.try_parse_json(text_col).alias("_object"))
    fields = objects.lateralJoin(records.sparkSession.tvf.variant_explode(F.col("_object").outer())).select("path", F.col("key").alias("field"), "value")
    found = F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
    names = {"VOID": "null", "STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array"}
    json_type = F.lit("number")
    for name, said in names.items():
        json_type = F.when(found == name, said).otherwise(json_type)
    counts = fields.groupBy("field", json_type.alias("json_type")).agg(
        F.count("*").alias("records"), F.min("path").alias("first_path"), F.max("path").alias("last_path"))
    return counts.withColumn("staged", staged)


def raw_field_inventory(lines: DataFrame, paths: DataFrame, docs: DataFrame) -> DataFrame:
    """The fields that raw log lines and song files carry, so that new, dropped or retyped ones show."""
    key = F.replace(F.replace(F.col("field"), F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("\\'"))
    listed = [r["json_path"] for r in paths.select("json_path").distinct().collect()]
    named = F.concat(F.lit("$['"), key, F.lit("']")).isin(*listed) | F.concat(F.lit("$."), "field").isin(*listed)
    events = raw_fields(lines, "line", named).select(F.lit("log_lines").alias("source"), "*")
    songs = raw_fields(docs, "body", F.col("field").isin(*STAGING_SONGS.columns)).select(F.lit("song_docs").alias("source"), "*")
    return events.unionByName(songs)
