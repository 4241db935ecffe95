"""Reading staged Parquet tables from a folder of ``<name>.parquet`` datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.schemas import STAGING_EVENTS, STAGING_SONGS, TableSpec
from playmart.session import path_join

# Names of the staged and raw datasets inside an input folder.
LISTEN_EVENTS = "listen_events"
SONG_CATALOG = "song_catalog"
LOG_LINES = "log_lines"
SONG_DOCS = "song_docs"
EVENT_PATHS = "event_paths"


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(path_join(folder, f"{name}.parquet"))


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the spec's columns in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def staged_events(spark: SparkSession, folder: str) -> DataFrame:
    """Staged listening-log rows (the ``staging_events`` layout)."""
    return conform(read_parquet_table(spark, folder, LISTEN_EVENTS), STAGING_EVENTS)


def staged_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Staged song-catalog rows (the ``staging_songs`` layout)."""
    return conform(read_parquet_table(spark, folder, SONG_CATALOG), STAGING_SONGS)


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, LOG_LINES).select("path", "line_no", "line")


def song_docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, SONG_DOCS).select("path", "body")


def event_paths(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, EVENT_PATHS).select("position", "column_name", "json_path")
