"""Bringing the stored tables up to date without building them again.

``take_in_new_files`` loads log and song files that arrived since the last run.
``reload_log_files`` replaces what log files contributed after they were delivered again.
Both leave exactly the rows that a full load of the current files would give; facts that
stay keep their ids.

Every table is kept in load batches.  New rows are written as a batch of their own; where
stored rows must go, only the batches that hold some of them are written again.  Nothing
changes for readers until all new batches are written and checked; then one release changes
all tables, and a run stopped within it is completed by the next one.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.functions.time import start_time
from playmart.operators.ids import assign_dense_ids, written
from playmart.operators.quality import require_all_valid
from playmart.plans import loading, star
from playmart.plans.pipeline import (
    DOC_QUARANTINE, ETL_TABLES, LAYOUTS, LINE_QUARANTINE, LOADED_FILES, QUARANTINES, RawInputs, row_counts, unseen_facts, users_state,
)
from playmart.schemas import (
    ARTISTS, SONGPLAY_COLUMNS, SONGPLAYS, SONGS, STAGING_EVENTS, STAGING_SONGS, TIME, USERS, USERS_MAX_TS, TableSpec,
)
from playmart.sources.tables import BATCH_COLUMN, Warehouse

# Columns that tell which record a staged row came from; its files hold them beside the table's own.
_ORIGIN = {
    STAGING_EVENTS.name: [T.StructField("path", T.StringType()), T.StructField("line_no", T.IntegerType())],
    STAGING_SONGS.name: [T.StructField("path", T.StringType())],
}


@dataclass
class _Changes:
    """Batches written for a release, and the rows that must be valid before it."""

    wh: Warehouse
    batch: str = field(default_factory=lambda: uuid.uuid4().hex)
    steps: list[tuple[TableSpec, str, str | None]] = field(default_factory=list)
    checks: list[tuple[DataFrame, TableSpec]] = field(default_factory=list)

    def add(self, df: DataFrame, spec: TableSpec, suffix: str = "") -> DataFrame:
        """Write new rows of a table; return them as stored."""
        folder = self.wh.write_batch(df, spec, LAYOUTS[spec.name])
        self.steps.append((spec, self.batch + suffix, folder))
        rows = self.wh.spark.read.schema(spec.schema).parquet(folder)
        self.checks.append((rows, spec))
        return rows

    def adopt(self, folder: str, spec: TableSpec, suffix: str = "") -> None:
        """Add rows that are written already."""
        self.steps.append((spec, self.batch + suffix, folder))

    def drop(self, spec: TableSpec, batches: set[str]) -> None:
        self.steps.extend((spec, old, None) for old in sorted(batches))

    def take_out(self, gone: DataFrame, spec: TableSpec) -> None:
        """Write the batches that hold any of the rows ``gone`` again without these; nulls are equal."""
        stored = self.wh.read_batches(spec.name)
        same = _equal(stored, gone, gone.columns)
        hit = {r[0] for r in stored.join(gone, same, "left_semi").select(BATCH_COLUMN).distinct().collect()}
        if hit:
            self.add(stored.where(F.col(BATCH_COLUMN).isin(*hit)).join(gone, same, "left_anti"), spec, "-kept")
            self.drop(spec, hit)

    def rewrite(self, rows: DataFrame, spec: TableSpec, batches: set[str]) -> None:
        """Put ``rows`` in place of what the ``batches`` of a table hold; the batches keep their names."""
        folder = self.wh.new_version_path(spec.name)
        rows.where(F.col(BATCH_COLUMN).isin(*batches)).write.partitionBy(BATCH_COLUMN).parquet(folder)
        self.steps.extend((spec, b, f"{folder}/{BATCH_COLUMN}={b}") for b in sorted(batches))

    def release(self) -> None:
        require_all_valid(self.checks)
        self.wh.release(self.steps)


def _equal(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    condition = F.lit(True)
    for c in columns:
        condition = condition & left[c].eqNullSafe(right[c])
    return condition


def _prepare(wh: Warehouse) -> None:
    wh.finish_release()
    wh.discard_unpublished()
    for spec in ETL_TABLES + QUARANTINES + (LOADED_FILES,):
        wh.keep_in_batches(spec, LAYOUTS[spec.name])


def rows_by_file(wh: Warehouse, spec: TableSpec) -> DataFrame:
    """The rows of a staging table with the file (and line) that each came from, and its batch."""
    traced = replace(spec, name=f"{spec.name}_by_file", schema=T.StructType(_ORIGIN[spec.name] + spec.schema.fields))
    if not wh.exists(traced.name):
        wh.create_empty(traced, batched=True)
    current, known = wh.batches(spec.name), wh.batches(traced.name)
    wh.forget_batches(traced.name, known - current)
    for batch in sorted(current):
        wh.add_batch(wh.batch_folder(spec.name, batch), traced, batch)
    return wh.read_batches(traced.name)


def _store_facts(changes: _Changes, candidates: DataFrame) -> None:
    """Add those of the distinct fact rows that are not stored yet, ids after the highest stored one."""
    stored = changes.wh.read(SONGPLAYS.name)
    last = stored.agg(F.coalesce(F.max("songplay_id"), F.lit(0))).first()[0]
    found = written(candidates.distinct(), "songplays")
    changes.add(assign_dense_ids(unseen_facts(found, stored), "songplay_id", start=int(last) + 1), SONGPLAYS)


def _store_users(changes: _Changes, state: DataFrame, kept: DataFrame | None = None) -> None:
    """Replace the users and their latest times by ``state`` and what the tables hold of the users ``kept``."""
    wh = changes.wh
    state = written(state, "users_state")
    users = state.select(*USERS.columns)
    latest = state.groupBy(F.col("user_id").alias("userid")).agg(F.max("ts").alias("mx_ts"))
    if kept is not None:
        users = users.unionByName(wh.read(USERS.name).join(kept, "user_id", "left_semi"))
        latest = latest.unionByName(wh.read(USERS_MAX_TS.name).join(kept.withColumnRenamed("user_id", "userid"), "userid", "left_semi"))
    for rows, spec in ((users, USERS), (latest, USERS_MAX_TS)):
        old = wh.batches(spec.name)
        changes.add(rows, spec)
        changes.drop(spec, old)


def take_in_new_files(wh: Warehouse, raw: RawInputs) -> DataFrame:
    """Load the log and song files not loaded before into all tables; return the row count of each table.

    A play counts once its song is known, whichever arrives first.  If a required column would
    hold a null, ``DataQualityError`` is raised and no table changes.
    """
    _prepare(wh)
    spark = wh.spark
    loaded_docs = rows_by_file(wh, STAGING_SONGS).select("path").union(wh.read(DOC_QUARANTINE.name).select("path"))
    files = written(raw.lines.select("path").distinct().join(wh.read(LOADED_FILES.name), "path", "left_anti"), "new_log_files")
    docs = raw.docs.join(loaded_docs.distinct(), "path", "left_anti")
    changes = _Changes(wh)

    lines_at, docs_at = wh.new_version_path(STAGING_EVENTS.name), wh.new_version_path(STAGING_SONGS.name)
    events, _ = loading.stage_log_lines(raw.lines.join(files, "path", "left_semi"), raw.paths, lines_at)
    songs, _ = loading.stage_song_docs(docs, docs_at)
    changes.add(files, LOADED_FILES)
    for folder, good, bad in ((lines_at, STAGING_EVENTS, LINE_QUARANTINE), (docs_at, STAGING_SONGS, DOC_QUARANTINE)):
        changes.adopt(f"{folder}/_good=true", good)
        changes.adopt(f"{folder}/_good=false", bad)
    if files.isEmpty() and spark.read.schema(songs.schema).parquet(docs_at).isEmpty():
        return row_counts(wh, ETL_TABLES)

    changes.add(star.dim_songs(songs), SONGS)
    changes.add(star.dim_artists(songs).subtract(wh.read(ARTISTS.name)), ARTISTS)
    changes.add(star.dim_time(events).join(wh.read(TIME.name).select("start_time"), "start_time", "left_anti"), TIME)
    old_events, old_songs = wh.read(STAGING_EVENTS.name), wh.read(STAGING_SONGS.name)
    _store_facts(changes, star.songplay_candidates(events, old_songs.unionByName(songs.select(*STAGING_SONGS.columns)))
                 .unionByName(star.songplay_candidates(old_events, songs)))

    # A user whose latest event is new takes its rows; at an equal time both rows count.
    stored = wh.read(USERS_MAX_TS.name).select(F.col("userid").alias("user_id"), "mx_ts")
    arrived = users_state(events).join(stored, "user_id", "left").where(F.coalesce(F.col("ts") >= F.col("mx_ts"), F.lit(True))).drop("mx_ts")
    arrived = written(arrived, "arrived_users")
    newer = arrived.join(stored, "user_id").where(F.col("ts") > F.col("mx_ts")).select("user_id").distinct()
    kept = stored.select("user_id").join(newer, "user_id", "left_anti")
    old_rows = wh.read(USERS.name).join(kept, "user_id", "left_semi").join(stored, "user_id").withColumnRenamed("mx_ts", "ts")
    _store_users(changes, arrived.unionByName(old_rows))
    changes.release()
    return row_counts(wh, ETL_TABLES)


def reload_log_files(wh: Warehouse, files: DataFrame, lines: DataFrame, paths: DataFrame) -> DataFrame:
    """Replace the log files named in ``files`` (``path``) by ``lines``; return the row count of each table.

    A file without lines is withdrawn.  Rows that rested only on withdrawn lines go, and
    rows that another line supports stay.
    """
    _prepare(wh)
    changes = _Changes(wh)
    files = written(files.select("path").distinct(), "corrected_files")
    lines_at = wh.new_version_path(STAGING_EVENTS.name)
    events, _ = loading.stage_log_lines(lines.join(files, "path", "left_semi"), paths, lines_at)

    staged = rows_by_file(wh, STAGING_EVENTS)
    withdrawn = written(staged.join(files, "path", "left_semi"), "withdrawn_lines")
    left = staged.join(files, "path", "left_anti").select(*STAGING_EVENTS.columns).unionByName(events.select(*STAGING_EVENTS.columns))
    # The tables of one log file share their batches, so these are written again together.
    loaded, rejected = wh.read_batches(LOADED_FILES.name), wh.read_batches(LINE_QUARANTINE.name)
    hit = {r[0] for r in loaded.join(files, "path", "left_semi").select(BATCH_COLUMN).distinct().collect()}
    for spec, rows in ((STAGING_EVENTS, staged), (LOADED_FILES, loaded), (LINE_QUARANTINE, rejected)):
        if hit:
            kept_at = wh.new_version_path(spec.name)
            rows.where(F.col(BATCH_COLUMN).isin(*hit)).drop(BATCH_COLUMN).join(files, "path", "left_anti").write.parquet(kept_at)
            changes.adopt(kept_at, spec, "-kept")
            changes.drop(spec, hit & wh.batches(spec.name))
    changes.adopt(f"{lines_at}/_good=true", STAGING_EVENTS)
    changes.adopt(f"{lines_at}/_good=false", LINE_QUARANTINE)
    changes.add(files, LOADED_FILES)

    songs = wh.read(STAGING_SONGS.name)
    seconds = withdrawn.select(start_time("ts").alias("start_time")).distinct()
    # What the withdrawn seconds still hold decides which of their rows have to go.
    support = written(left.withColumn("_second", start_time("ts")).join(
        seconds, F.col("_second").eqNullSafe(F.col("start_time")), "left_semi").drop("_second"), "supporting_lines")
    changes.take_out(seconds.subtract(support.select(start_time("ts").alias("start_time"))), TIME)
    changes.add(star.dim_time(events).join(wh.read(TIME.name).select("start_time"), "start_time", "left_anti"), TIME)
    gone = written(star.songplay_rows(withdrawn, songs).subtract(star.songplay_rows(support, songs)), "withdrawn_plays")
    changes.take_out(gone, SONGPLAYS)
    _store_facts(changes, star.songplay_candidates(events, songs))

    touched = withdrawn.select("userid").union(events.select("userid")).where("userid is not null").distinct()
    state = users_state(left.join(touched, "userid", "left_semi"))
    kept = wh.read(USERS_MAX_TS.name).select(F.col("userid").alias("user_id")).join(touched, F.col("user_id") == F.col("userid"), "left_anti")
    _store_users(changes, state, kept)
    changes.release()
    return row_counts(wh, ETL_TABLES)


def erase_users(wh: Warehouse, users: DataFrame) -> DataFrame:
    """Remove all rows of the ``users`` (``userid``) from all tables, then every file that still holds any.

    Returns the row count of each table.  Times that no other event needs go too; facts that
    stay keep their ids.
    """
    _prepare(wh)
    changes = _Changes(wh)
    users = written(users.select("userid").where("userid is not null").distinct(), "erased_users")
    staged = rows_by_file(wh, STAGING_EVENTS)
    erased = written(staged.join(users, "userid", "left_semi").select("ts", BATCH_COLUMN), "erased_events")
    hit = {r[0] for r in erased.select(BATCH_COLUMN).distinct().collect()}
    if hit:
        left = staged.join(users, "userid", "left_anti").select(staged.columns)
        changes.rewrite(left, STAGING_EVENTS, hit)
        seconds = erased.select(start_time("ts").alias("start_time")).distinct()
        changes.take_out(seconds.subtract(left.select(start_time("ts").alias("start_time"))), TIME)
        for spec, column in ((USERS_MAX_TS, "userid"), (USERS, "user_id"), (SONGPLAYS, "user_id")):
            changes.take_out(users.select(F.col("userid").alias(column)), spec)
        changes.release()
    clean_up(wh)
    return row_counts(wh, ETL_TABLES)


def clean_up(wh: Warehouse) -> DataFrame:
    """Delete old table versions, leftovers of stopped runs and scratch files: rows and deleted files of each table."""
    for spec in (STAGING_EVENTS, STAGING_SONGS):
        wh.drop(f"{spec.name}_by_file")  # made again when needed; it would hold on to old files
    deleted = wh.delete_old_files()
    rows = [(spec.name, wh.read(spec.name).count(), deleted.get(spec.name, 0)) for spec in ETL_TABLES]
    return wh.spark.createDataFrame(rows, "table_name string, row_count bigint, deleted_files bigint")
