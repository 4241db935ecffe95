"""Catalog tables: create, drop, append and replace with a physical layout.

A ``Warehouse`` is one database of the session catalog whose tables live
below one root folder.  Each write goes to a new version folder and is
registered under a staging name first; the public name is switched to it
only after the write has committed, so a job stopped at any point never
leaves a half-written table under the public name.  Old version folders
stay, as running queries may still read them, until ``delete_old_files``.

Layouts mirror the warehouse declarations of the original schema:

* ``bucketed``  hash-distributed on a key into a fixed number of buckets
  and sorted within each bucket, so two tables bucketed alike join on the
  key without an exchange (``DISTKEY`` + ``SORTKEY``).
* ``sorted``    range-partitioned and sorted on a key, so Parquet min/max
  statistics let key-range filters skip files and row groups (``SORTKEY``).
* ``plain``     written as produced.
* ``batches``   one partition per load batch, each with a folder of its own.  Adding the
  partition to the catalog is what makes a batch visible; a retried batch takes its place.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.schemas import TableSpec
from playmart.session import delete_scratch, delete_unused, path_join, scratch_count

RUN_PROPERTY = "playmart.run_id"
BATCH_COLUMN = "load_batch"
FULL_LOAD = "full"
RELEASE = "pending_release"
_INCOMING = "__incoming_"
# Once a running result has this many earlier increments, they are combined into one.
FOLD_EVERY = 16


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_type(dtype) -> str:
    return dtype.simpleString()


@dataclass
class Warehouse:
    spark: SparkSession
    database: str
    root: str
    num_buckets: int = 8
    # Parts in which each bucket is written at least, if it has the rows; adaptive
    # execution splits large ones further.
    files_per_bucket: int = 1
    # Version folders that this object made, with their table.
    _made: list[tuple[str, str]] = field(default_factory=list, repr=False)

    def __post_init__(self) -> None:
        self._scratch_before = scratch_count()
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote(self.database)} LOCATION '{self.root}'"
        )

    # ----------------------------------------------------------------- names
    def qualified(self, name: str) -> str:
        return f"{quote(self.database)}.{quote(name)}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{quote(self.database)}.{quote(name)}")

    def read(self, name: str) -> DataFrame:
        """The rows of a table, without the batch that loaded them."""
        return self.read_batches(name).drop(BATCH_COLUMN)

    def read_batches(self, name: str) -> DataFrame:
        """The rows of a table, with ``load_batch`` if it is loaded in batches."""
        return self.spark.table(self.qualified(name))

    def run_id_of(self, name: str) -> str | None:
        if not self.exists(name):
            return None
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()
        props = {r["key"]: r["value"] for r in rows}
        return props.get(RUN_PROPERTY) or None

    def set_run_id(self, name: str, run_id: str | None) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET TBLPROPERTIES ('{RUN_PROPERTY}' = '{run_id or ''}')")

    def _description(self, name: str) -> tuple[list, str]:
        """What must be equal for two tables to differ in their folder only, and the folder."""
        rows = [(r["col_name"], r["data_type"]) for r in
                self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()]
        details = rows.index(("# Detailed Table Information", ""))
        kept = ("Num Buckets", "Bucket Columns", "Sort Columns", "Provider")
        return rows[:details] + [r for r in rows[details:] if r[0] in kept], dict(rows[details:])["Location"]

    # ------------------------------------------------------------------- DDL
    def drop(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def _version_path(self, name: str, token: str) -> str:
        folder = path_join(self.root, name, f"v-{token}")
        self._made.append((name, folder))
        return folder

    def create_empty(self, spec: TableSpec, layout: str = "plain", batched: bool = False) -> None:
        """Create an empty typed table; fails if the table already exists.

        ``batched`` tables of any layout take their rows in load batches.
        """
        cols = ", ".join(f"{quote(f.name)} {_sql_type(f.dataType)}" for f in spec.schema.fields)
        clause = ""
        if batched or layout == "batches":
            cols += f", {BATCH_COLUMN} string"
            clause = f" PARTITIONED BY ({BATCH_COLUMN})"
        if layout == "bucketed" and spec.bucket_key:
            k = quote(spec.bucket_key)
            clause += f" CLUSTERED BY ({k}) SORTED BY ({k}) INTO {self.num_buckets} BUCKETS"
        path = self._version_path(spec.name, uuid.uuid4().hex[:12])
        self.spark.sql(
            f"CREATE TABLE {self.qualified(spec.name)} ({cols}) USING parquet{clause} "
            f"LOCATION '{path}'"
        )

    # -------------------------------------------------------------- clean-up
    def _folders_in_use(self) -> set[str]:
        """Where the rows of all tables lie."""
        folders = []
        for row in self.spark.sql(f"SHOW TABLES IN {quote(self.database)}").where("not isTemporary").collect():
            name = row["tableName"]
            if self.is_batched(name):
                folders += [self.batch_folder(name, batch) for batch in self.batches(name)]
            else:
                folders.append(self._description(name)[1])
        return {urlparse(f).path.rstrip("/") for f in folders}

    def delete_old_files(self) -> dict[str, int]:
        """Delete what this object wrote and no table needs any more; the files deleted for each table.

        That is older versions, leftovers of stopped runs and scratch files.  What other
        processes wrote stays.  No run may be writing, and queries that started before
        must have ended.
        """
        self.finish_release()
        self.discard_unpublished()
        used, deleted = self._folders_in_use(), {}
        for name, folder in self._made:
            deleted[name] = deleted.get(name, 0) + delete_unused(self.spark, folder, used)
        delete_scratch(self.spark, self._scratch_before, keep=self.root)
        return deleted

    # ---------------------------------------------------------------- writes
    def _layout(self, df: DataFrame, spec: TableSpec, layout: str):
        if layout == "bucketed":
            key = spec.bucket_key
            # Spark assigns bucket pmod(murmur3(key), n); partitioning on that id plus a salt
            # keeps buckets together.  Rebalancing splits what a hot key makes too large for a task.
            bucket = F.pmod(F.hash(F.col(key)), F.lit(self.num_buckets))
            salt = F.pmod(F.hash(*[F.col(c) for c in df.columns]), F.lit(self.files_per_bucket))
            placed = df.withColumns({"_bucket": bucket, "_salt": salt})
            data = placed.hint("rebalance", self.num_buckets * self.files_per_bucket, "_bucket", "_salt").drop("_bucket", "_salt")
            return data.write.bucketBy(self.num_buckets, key).sortBy(key)
        if layout == "sorted":
            key = spec.sort_key
            order = F.col(key).asc_nulls_last()
            return df.repartitionByRange(order).sortWithinPartitions(order).write
        return df.write

    def stage(self, df: DataFrame, spec: TableSpec, layout: str = "plain", run_id: str | None = None) -> str:
        """Write ``df`` to a new version under a staging name; return that name."""
        token = uuid.uuid4().hex[:12]
        staging = f"{spec.name}{_INCOMING}{token}"
        data = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])
        writer = self._layout(data, spec, layout)
        writer.format("parquet").mode("errorifexists").option(
            "path", self._version_path(spec.name, token)
        ).saveAsTable(self.qualified(staging))
        if run_id is not None:
            self.set_run_id(staging, run_id)
        return staging

    def new_version_path(self, name: str) -> str:
        """A fresh folder for a new version of table ``name``."""
        return self._version_path(name, uuid.uuid4().hex[:12])

    def adopt(self, folder: str, spec: TableSpec, run_id: str | None = None) -> DataFrame:
        """Publish Parquet files already written to ``folder`` as table ``spec.name``.

        The files may hold more columns than the table; only the spec's
        columns are exposed.  A missing folder gives an empty table.
        """
        token = uuid.uuid4().hex[:12]
        staging = f"{spec.name}{_INCOMING}{token}"
        cols = ", ".join(f"{quote(f.name)} {_sql_type(f.dataType)}" for f in spec.schema.fields)
        self.spark.sql(
            f"CREATE TABLE {self.qualified(staging)} ({cols}) USING parquet LOCATION '{folder}'"
        )
        if run_id is not None:
            self.set_run_id(staging, run_id)
        self.publish(staging, spec.name)
        return self.read(spec.name)

    def publish(self, staging: str, name: str) -> None:
        """Make a staged version the table ``name`` (catalog-only switch).

        An existing table with the same columns and buckets stays and only changes its
        folder, so readers find either the old or the new rows at any time.
        """
        if self.exists(name):
            shape, folder = self._description(staging)
            if self._description(name)[0] == shape:
                run_id = self.run_id_of(staging)
                self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{folder}'")
                self.set_run_id(name, run_id)
                self.spark.catalog.refreshTable(self.qualified(name))
                self.drop(staging)
                return
            self.drop(name)
        self.spark.sql(f"ALTER TABLE {self.qualified(staging)} RENAME TO {self.qualified(name)}")

    def discard_unpublished(self) -> None:
        """Forget staged versions that a stopped run left behind; no other run may be writing."""
        for table in self.spark.sql(f"SHOW TABLES IN {quote(self.database)} LIKE '*{_INCOMING}*'").collect():
            self.discard(table["tableName"])

    def discard(self, staging: str) -> None:
        """Forget a staged version that will not be published."""
        self.drop(staging)

    def replace(self, df: DataFrame, spec: TableSpec, layout: str = "plain", run_id: str | None = None) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored table."""
        self.publish(self.stage(df, spec, layout, run_id), spec.name)
        return self.read(spec.name)

    # ---------------------------------------------------------- load batches
    def batches(self, name: str) -> set[str]:
        """The batches that a table holds."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.qualified(name)}").collect()
        return {r["partition"].split("=", 1)[1] for r in rows}

    def add_batch(self, folder: str, spec: TableSpec, batch: str) -> DataFrame:
        """Add the Parquet files in ``folder`` to the table as one batch; return its rows.

        A batch of the same name is replaced.  The files may hold more columns than the
        table.  A missing folder is a batch without rows.
        """
        if not self.exists(spec.name):
            self.create_empty(spec, "batches")
        self._set_batch(spec.name, batch, folder)
        self.spark.catalog.refreshTable(self.qualified(spec.name))
        return self.read_batches(spec.name).where(F.col(BATCH_COLUMN) == batch).drop(BATCH_COLUMN)

    def _set_batch(self, name: str, batch: str, folder: str) -> None:
        table, partition = self.qualified(name), f"PARTITION ({BATCH_COLUMN} = '{batch}')"
        if batch in self.batches(name):
            self.spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION '{folder}'")
        else:
            self.spark.sql(f"ALTER TABLE {table} ADD {partition} LOCATION '{folder}'")

    def forget_batches(self, name: str, batches: set[str]) -> None:
        """Take batches out of a table; their files stay."""
        for batch in sorted(batches):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} DROP IF EXISTS PARTITION ({BATCH_COLUMN} = '{batch}')")

    def is_batched(self, name: str) -> bool:
        return BATCH_COLUMN in self.read_batches(name).columns

    def keep_in_batches(self, spec: TableSpec, layout: str) -> None:
        """Turn a table into one that takes load batches; what it holds becomes its first batch.

        Only the catalog changes.  Stopped at any point, the next call completes it.
        """
        renamed = f"{spec.name}__in_batches"
        if not self.exists(spec.name) and self.exists(renamed):
            self.spark.sql(f"ALTER TABLE {self.qualified(renamed)} RENAME TO {self.qualified(spec.name)}")
        if self.is_batched(spec.name):
            return
        folder = self._description(spec.name)[1]
        self.drop(renamed)
        self.create_empty(replace(spec, name=renamed), layout, batched=True)
        self.add_batch(folder, replace(spec, name=renamed), FULL_LOAD)
        self.drop(spec.name)
        self.spark.sql(f"ALTER TABLE {self.qualified(renamed)} RENAME TO {self.qualified(spec.name)}")

    def batch_folder(self, name: str, batch: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)} PARTITION ({BATCH_COLUMN} = '{batch}')").collect()
        return next(r["data_type"] for r in rows if r["col_name"] == "Location")

    def write_batch(self, df: DataFrame, spec: TableSpec, layout: str) -> str:
        """Write ``df`` in the layout of a table without adding it; return its folder."""
        staging = self.stage(df, spec, layout)
        folder = self._description(staging)[1]
        self.drop(staging)
        return folder

    def release(self, changes: list[tuple[TableSpec, str, str | None]]) -> None:
        """Change the batches of several tables as one step: ``(table, batch, folder)``, no folder to take it out.

        The list of changes is stored first.  A run stopped before that has changed nothing;
        stopped after it, ``finish_release`` carries out the rest.
        """
        rows = [(spec.name, batch, folder or "") for spec, batch, folder in changes]
        listed = self.spark.createDataFrame(rows, "table_name string, batch string, folder string")
        listed.coalesce(1).write.option("path", self.new_version_path(RELEASE)).saveAsTable(self.qualified(RELEASE))
        self.finish_release()

    def finish_release(self) -> None:
        """Carry out the changes of a release that was stopped, if there is one."""
        if not self.exists(RELEASE):
            return
        changes = self.spark.table(self.qualified(RELEASE)).orderBy("table_name", F.col("folder") == "").collect()
        for name, batch, folder in changes:
            if folder:
                self._set_batch(name, batch, folder)
            else:
                self.forget_batches(name, {batch})
        for name in sorted({c["table_name"] for c in changes}):
            self.spark.catalog.refreshTable(self.qualified(name))
        self.drop(RELEASE)

    def add_increment(self, df: DataFrame, spec: TableSpec, batch: str, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Store what one batch adds to a running result, such as its counts; readers combine all increments.

        Batches come in the order of their names, and only the last one may be run again:
        it then takes the place of its first attempt.  So only earlier ones are combined
        for good, every ``FOLD_EVERY`` batches.
        """
        self.finish_release()
        if not self.exists(spec.name):
            self.create_empty(spec, "batches")
        folder = self.write_batch(df, spec, "plain")
        earlier = sorted(b for b in self.batches(spec.name) if b < batch)
        if len(earlier) < FOLD_EVERY:
            self.add_batch(folder, spec, batch)
            return
        rows = self.read_batches(spec.name).where(F.col(BATCH_COLUMN) < batch).drop(BATCH_COLUMN)
        folded = (spec, earlier[-1], self.write_batch(combine(rows), spec, "plain"))
        self.release([folded, (spec, batch, folder)] + [(spec, old, None) for old in earlier[:-1]])

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Append ``df`` to an existing table, matching columns by name."""
        target = self.read(name)
        ordered = df.select(*[F.col(c).cast(target.schema[c].dataType).alias(c) for c in target.columns])
        ordered.write.insertInto(self.qualified(name), overwrite=False)
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.read(name)
