"""The end-to-end job: reset, load staging, build and validate, write the star.

Every table write goes through ``Warehouse.stage`` + ``publish`` so a table
is replaced as a whole or not at all.  The star tables are validated before any
of them is written: a NULL in a required column fails the run and leaves every
table as it was.

Re-running replaces (never appends), so two runs leave what one run
leaves.  Tables record the run id that wrote them, so a restarted run with
``resume=True`` skips steps whose tables were already published by that
same run and redoes the rest.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.operators.ids import written
from playmart.operators.latest import latest_per_key
from playmart.operators.quality import require_all_valid, require_valid
from playmart.plans import loading, star
from playmart.schemas import (
    ARTISTS, SONGPLAY_COLUMNS, SONGPLAYS, SONGS, STAGING_EVENTS, STAGING_SONGS, STAGING_TABLES, STAR_TABLES, TIME,
    USERS, USERS_MAX_TS, TableSpec, struct_of,
)
from playmart.sources.files import file_date
from playmart.session import DataQualityError
from playmart.sources.tables import FULL_LOAD, RELEASE, Warehouse

S, I, L = T.StringType(), T.IntegerType(), T.LongType()

# Bad records of one raw dataset, as loaded on their own.
LINE_QUARANTINE = TableSpec(
    name="quarantine_log_lines", schema=struct_of(("path", S), ("line_no", I), ("reason", S))
)
DOC_QUARANTINE = TableSpec(name="quarantine_song_docs", schema=struct_of(("path", S), ("reason", S)))
# Log files whose lines are staged.
LOADED_FILES = TableSpec(name="loaded_log_files", schema=struct_of(("path", S)))
# The users dimension together with the event time its rows describe.
USERS_STATE = TableSpec(
    name="users_state",
    schema=struct_of(*[(f.name, f.dataType) for f in USERS.schema.fields], ("ts", L)),
    key="user_id",
    sort_key="user_id",
)

# Storage layout of each table: the fact and songs are co-located on
# song_id; the other dimensions are stored in key order.
LAYOUTS = {
    LINE_QUARANTINE.name: "batches",
    DOC_QUARANTINE.name: "plain",
    LOADED_FILES.name: "batches",
    STAGING_EVENTS.name: "batches",
    STAGING_SONGS.name: "plain",
    USERS_MAX_TS.name: "sorted",
    USERS.name: "sorted",
    SONGS.name: "bucketed",
    ARTISTS.name: "sorted",
    TIME.name: "sorted",
    SONGPLAYS.name: "bucketed",
}

STAGING_ORDER = STAGING_TABLES
QUARANTINES = (LINE_QUARANTINE, DOC_QUARANTINE)
STAR_ORDER = STAR_TABLES
ETL_TABLES = STAGING_ORDER + STAR_ORDER
# Tables that a batch of log files goes to; the last one makes the batch count.
LINE_TABLES = (LINE_QUARANTINE, LOADED_FILES, STAGING_EVENTS)


@dataclass
class RawInputs:
    """Raw records: log lines ``(path, line_no, line)``, the key-path list
    ``(position, column_name, json_path)`` and song files ``(path, body)``."""

    lines: DataFrame
    paths: DataFrame
    docs: DataFrame

    def fingerprint(self) -> str:
        """A run id derived from the rows of the inputs, in any order; one more pass over them."""
        digests = []
        for i, df in enumerate((self.lines, self.paths, self.docs)):
            row = F.xxhash64(*df.columns).cast("decimal(20,0)")
            digests.append(df.agg(F.lit(i).alias("input"), F.count("*"), F.sum(row)))
        found = digests[0].union(digests[1]).union(digests[2]).collect()
        return hashlib.sha1(repr(sorted(tuple(map(str, r)) for r in found)).encode()).hexdigest()[:16]


def _notify(on_publish: Callable[[str], None] | None, name: str) -> None:
    if on_publish is not None:
        on_publish(name)


def reset_schema(wh: Warehouse) -> None:
    """Drop the eight tables, the quarantines and the list of loaded files, then create them empty."""
    wh.drop(RELEASE)
    for spec in ETL_TABLES + QUARANTINES + (LOADED_FILES,):
        wh.drop(spec.name)
    for spec in ETL_TABLES + QUARANTINES + (LOADED_FILES,):
        wh.create_empty(spec, LAYOUTS[spec.name])


def reset_report(wh: Warehouse) -> DataFrame:
    """Reset the schema; for each table the rows it held, the rows it holds and its columns."""
    dropped = {spec.name: wh.read(spec.name).count() if wh.exists(spec.name) else 0 for spec in ETL_TABLES}
    reset_schema(wh)
    rows = [(name, n, wh.read(name).count(), len(wh.read(name).columns)) for name, n in dropped.items()]
    return wh.spark.createDataFrame(rows, "table_name string, rows_dropped bigint, row_count bigint, column_count int")


def load_staging_events(
    wh: Warehouse, lines: DataFrame, paths: DataFrame, run_id: str | None = None,
    on_publish: Callable[[str], None] | None = None,
) -> DataFrame:
    """Stage log lines into ``staging_events`` and ``quarantine_log_lines``, replacing all rows.

    The lines are parsed and written once; both tables then hold one half of that write.
    """
    stage_lines(wh, lines, paths, lines.select("path").distinct(), FULL_LOAD)
    for spec in LINE_TABLES:
        wh.forget_batches(spec.name, wh.batches(spec.name) - {FULL_LOAD})
    for spec in (LINE_QUARANTINE, STAGING_EVENTS):
        wh.set_run_id(spec.name, run_id)
        _notify(on_publish, spec.name)
    return wh.read(STAGING_EVENTS.name)


def stage_lines(wh: Warehouse, lines: DataFrame, paths: DataFrame | dict[str, str], files: DataFrame, batch: str) -> DataFrame:
    """Stage ``lines`` as one batch of the line tables; return its good rows."""
    listed, parsed = wh.new_version_path(LOADED_FILES.name), wh.new_version_path(STAGING_EVENTS.name)
    files.write.parquet(listed)
    loading.stage_log_lines(lines, paths, parsed)
    wh.add_batch(f"{parsed}/_good=false", LINE_QUARANTINE, batch)
    wh.add_batch(listed, LOADED_FILES, batch)
    return wh.add_batch(f"{parsed}/_good=true", STAGING_EVENTS, batch)


def load_staging_songs(
    wh: Warehouse, docs: DataFrame, run_id: str | None = None,
    on_publish: Callable[[str], None] | None = None,
) -> DataFrame:
    """Stage song files into ``staging_songs`` and ``quarantine_song_docs``."""
    location = wh.new_version_path(STAGING_SONGS.name)
    loading.stage_song_docs(docs, location)
    wh.adopt(f"{location}/_good=false", DOC_QUARANTINE, run_id)
    _notify(on_publish, DOC_QUARANTINE.name)
    staged = wh.adopt(f"{location}/_good=true", STAGING_SONGS, run_id)
    _notify(on_publish, STAGING_SONGS.name)
    return staged


def load_staging(
    wh: Warehouse,
    raw: RawInputs,
    run_id: str | None = None,
    on_publish: Callable[[str], None] | None = None,
) -> DataFrame:
    """Stage events, then songs, quarantining bad records.

    Returns ``(table_name, loaded_rows, rejected_rows)``.
    """
    load_staging_events(wh, raw.lines, raw.paths, run_id, on_publish)
    load_staging_songs(wh, raw.docs, run_id, on_publish)
    return staging_report(wh)


def staging_report(wh: Warehouse) -> DataFrame:
    """Rows loaded into each staging table and records rejected for it."""
    rows = [
        (STAGING_EVENTS.name, wh.read(STAGING_EVENTS.name).count(), wh.read(LINE_QUARANTINE.name).count()),
        (STAGING_SONGS.name, wh.read(STAGING_SONGS.name).count(), wh.read(DOC_QUARANTINE.name).count()),
    ]
    return wh.spark.createDataFrame(rows, "table_name string, loaded_rows bigint, rejected_rows bigint")


def build_star(
    wh: Warehouse,
    events: DataFrame,
    songs: DataFrame,
    run_id: str | None = None,
    on_publish: Callable[[str], None] | None = None,
) -> DataFrame:
    """Build, validate and publish the six star tables; return their row counts.

    Required columns are checked before any table is written: the dimensions by aggregates
    over the staged rows, the fact over its numbered rows in the scratch folder.  All tables
    are then written under staging names before the first is published.
    """
    facts = star.fact_songplays(events, songs)
    # Only rows with a null can fail, so the repeats of all others need not be removed first.
    bad_artist = F.col("artist_id").isNull() | F.col("artist_name").isNull()
    require_all_valid([
        (star.dim_users(events), USERS), (star.dim_songs(songs), SONGS), (star.dim_artists(songs.where(bad_artist)), ARTISTS),
        (star.dim_time(events.where(F.col("ts").isNull())), TIME), (facts, SONGPLAYS), (star.users_max_ts(events), USERS_MAX_TS)])
    staged: dict[str, str] = {}

    def stage(df: DataFrame, spec: TableSpec) -> DataFrame:
        name = wh.stage(df, spec, LAYOUTS[spec.name], run_id)
        staged[spec.name] = name
        return wh.read(name)

    max_ts = stage(star.users_max_ts(events), USERS_MAX_TS)
    stage(star.dim_users(events, max_ts=max_ts), USERS)
    stage(star.dim_songs(songs), SONGS)
    stage(star.dim_artists(songs), ARTISTS)
    stage(star.dim_time(events), TIME)
    stage(facts, SONGPLAYS)
    for spec in STAR_ORDER:
        wh.publish(staged[spec.name], spec.name)
        _notify(on_publish, spec.name)
    return row_counts(wh, STAR_ORDER)


def row_counts(wh: Warehouse, specs) -> DataFrame:
    rows = [(s.name, wh.read(s.name).count()) for s in specs]
    return wh.spark.createDataFrame(rows, "table_name string, row_count bigint")


def run_etl(
    wh: Warehouse,
    raw: RawInputs,
    run_id: str | None = None,
    resume: bool = False,
    on_publish: Callable[[str], None] | None = None,
) -> DataFrame:
    """JSON records to populated staging and star tables in one run.

    With ``resume=False`` the schema is reset first.  With ``resume=True``
    (restarting a stopped run) the reset is skipped and any step whose
    tables already carry ``run_id`` is skipped too.
    """
    run_id = run_id or raw.fingerprint()

    def done(specs) -> bool:
        return all(wh.run_id_of(s.name) == run_id for s in specs)

    wh.discard_unpublished()
    if not resume:
        reset_schema(wh)
    if not (resume and done(STAGING_ORDER + QUARANTINES)):
        load_staging(wh, raw, run_id, on_publish)
    if not (resume and done(STAR_ORDER)):
        events = wh.read(STAGING_EVENTS.name)
        songs = wh.read(STAGING_SONGS.name)
        build_star(wh, events, songs, run_id, on_publish)
    return row_counts(wh, ETL_TABLES)


class StopRequested(RuntimeError):
    """Raised by a publish callback to stop a run between table writes."""


# ------------------------------------------------------- incremental loads
def load_new_log_files(wh: Warehouse, lines: DataFrame, paths: DataFrame) -> DataFrame:
    """Append the lines of log files not loaded before to ``staging_events``; return them.

    Exactly once, also after a stop: a batch counts only when ``staging_events`` holds it,
    which is its last step.  What a stopped load left in the other tables is taken out
    first, so its files are new again, together with any that arrived since.
    """
    for spec in LINE_TABLES:
        if not wh.exists(spec.name):
            wh.create_empty(spec, LAYOUTS[spec.name])
    complete = wh.batches(STAGING_EVENTS.name)
    for spec in (LINE_QUARANTINE, LOADED_FILES):
        wh.forget_batches(spec.name, wh.batches(spec.name) - complete)
    new_files = lines.select("path").distinct().join(wh.read(LOADED_FILES.name), "path", "left_anti")
    if new_files.isEmpty():
        return wh.spark.createDataFrame([], STAGING_EVENTS.schema)
    location = wh.new_version_path("new_log_files")
    new_files.write.parquet(location)
    found = wh.spark.read.schema(LOADED_FILES.schema).parquet(location)
    return stage_lines(wh, lines.join(found, "path", "left_semi"), paths, found, uuid.uuid4().hex)


def log_files_up_to(lines: DataFrame, last_day: str) -> DataFrame:
    """Lines of the log files dated on or before ``last_day`` (``YYYY-MM-DD``)."""
    return lines.where(file_date(F.col("path")) <= F.lit(last_day).cast("date"))


# ----------------------------------------------------------- fact appends
def append_songplays(wh: Warehouse, batch_events: DataFrame, songs: DataFrame) -> DataFrame:
    """Append the facts of a new event batch, ids continuing from the stored maximum.

    The batch's facts are deduplicated within the batch, validated, and
    added to the bucketed table as new files; stored rows are not touched.
    """
    stored = wh.read(SONGPLAYS.name)
    start = stored.agg(F.coalesce(F.max("songplay_id"), F.lit(0)) + F.lit(1)).first()[0]
    facts = star.fact_songplays(batch_events, songs, first_id=int(start))
    require_valid(facts, SONGPLAYS)
    return wh.append(facts, SONGPLAYS.name).where(F.col("songplay_id") >= int(start))


def unseen_facts(found: DataFrame, stored: DataFrame) -> DataFrame:
    """Those of the distinct fact rows ``found`` that are not stored yet; nulls are equal."""
    # Only facts of the same song and second can be equal; that leaves few of the stored ones to compare.
    near = stored.join(found.select("start_time", "song_id").distinct(), ["start_time", "song_id"], "left_semi")
    return found.select(*SONGPLAY_COLUMNS).subtract(near.select(*SONGPLAY_COLUMNS))


def append_times(wh: Warehouse, batch_events: DataFrame) -> None:
    """Append the event times of a batch that ``time`` does not hold yet.

    Run it before ``append_songplays``, so that every fact finds its time.
    """
    new = star.dim_time(batch_events).join(wh.read(TIME.name).select("start_time"), "start_time", "left_anti")
    require_valid(new, TIME)
    wh.append(new, TIME.name)


def append_catalog(wh: Warehouse, new_songs: DataFrame) -> None:
    """Append newly staged songs to ``songs``, and artist descriptions not stored yet to ``artists``.

    ``songs`` keeps repeated rows, as in a full build, so each batch must be appended once.
    """
    songs = star.dim_songs(new_songs)
    artists = star.dim_artists(new_songs).subtract(wh.read(ARTISTS.name))
    require_all_valid([(songs, SONGS), (artists, ARTISTS)])
    wh.append(songs, SONGS.name)
    wh.append(artists, ARTISTS.name)


# ------------------------------------------------------------ user merges
def users_state(events: DataFrame) -> DataFrame:
    """Each user's rows at their latest event time, with that time.

    The latest times are written first: they are few, which Spark knows from the files only.
    It then sends them to the events instead of shuffling all events to meet them.
    """
    rows = events.select("userid", "ts", "firstname", "lastname", "gender", "level")
    latest = latest_per_key(rows, "userid", "ts", written(star.users_max_ts(events), "latest-times"), "mx_ts")
    return latest.select(
        F.col("userid").alias("user_id"),
        F.col("firstname").alias("first_name"),
        F.col("lastname").alias("last_name"),
        "gender",
        "level",
        "ts",
    )


def latest_users(state: DataFrame) -> DataFrame:
    """Each user's state rows at their latest event time: later rows win, equal times stay side by side."""
    return latest_per_key(state, "user_id", "ts").select(*USERS_STATE.columns)


def merge_users(wh: Warehouse, batch_events: DataFrame, batch: str) -> None:
    """Add a batch of events to the users state; ``publish_users`` then updates ``users``.

    Each batch stores only its own users.  Running the last batch again gives the same
    result.  The state may lack a required value that a later event supplies; only
    published rows are checked.
    """
    wh.add_increment(users_state(batch_events), USERS_STATE, batch, latest_users)


def publish_users(wh: Warehouse) -> DataFrame:
    """Make the latest rows of the users state the table ``users``, once they are valid."""
    staged = wh.stage(latest_users(wh.read(USERS_STATE.name)).select(*USERS.columns), USERS, LAYOUTS[USERS.name])
    try:
        require_valid(wh.read(staged), USERS)
    except DataQualityError:
        wh.discard(staged)
        raise
    wh.publish(staged, USERS.name)
    return wh.read(USERS.name)
