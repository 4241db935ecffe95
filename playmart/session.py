"""Session-level helpers: the shared checkpoint folder and scratch locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


# Scratch folders that this process made, oldest first.
_scratch_made: list[str] = []


class DataQualityError(RuntimeError):
    """Raised when a table would violate its declared constraints."""


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable folder used to cut lineage and hold job scratch data.

    The folder comes from the session: the SparkContext checkpoint directory,
    or ``spark.checkpoint.dir``.  Only a local-mode session without either
    gets a fresh temporary folder of its own; on a cluster the setting must
    name a shared filesystem, so an unset value is an error there.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ABFS, ...) that every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="playmart-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_location(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the checkpoint folder for one job's outputs."""
    folder = _join(checkpoint_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")
    _scratch_made.append(folder)
    return folder


def scratch_count() -> int:
    """How many scratch folders this process has made; pass it to ``delete_scratch`` later."""
    return len(_scratch_made)


def delete_scratch(spark: SparkSession, since: int, keep: str = "") -> None:
    """Delete the scratch folders made after the first ``since``, but not those at or around ``keep``.

    Frames that still read them can't be used any more.
    """
    for folder in _scratch_made[since:]:
        if not keep.startswith(folder):
            delete_unused(spark, folder, set())


def delete_unused(spark: SparkSession, folder: str, used: set[str]) -> int:
    """Delete a folder that this process made, but nothing at, in or around the folders ``used``; the files deleted."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return 0
    here = path.toUri().getPath()
    if any(here == u or here.startswith(u + "/") for u in used):
        return 0
    if any(u.startswith(here + "/") for u in used):
        inner = [f.getPath().toString() for f in files.listStatus(path) if f.isDirectory()]
        return sum(delete_unused(spark, f, used) for f in inner)
    deleted = sum(1 for f in _files_below(files, path) if not f.startswith(("_", ".")))
    files.delete(path, True)
    return deleted


def _files_below(files, path):
    found = files.listFiles(path, True)
    while found.hasNext():
        yield found.next().getPath().getName()


def path_join(base: str, *parts: str) -> str:
    """Join path segments without touching URI schemes such as ``s3a://``."""
    return _join(base, *parts)


def shuffle_partitions(spark: SparkSession) -> int:
    """The number of tasks that this session deals rows out to, if nothing else is said."""
    setting = str(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    return int(setting) if setting.isdigit() else spark.sparkContext.defaultParallelism


def more_tasks(spark: SparkSession, rows: int, rows_per_task: int) -> list[int]:
    """The number of tasks for ``rows`` where the session's usual one would make them too large, else nothing."""
    tasks = -(-rows // rows_per_task)
    return [tasks] if tasks > shuffle_partitions(spark) else []


def recommended_conf(shared_checkpoint_dir: str, cores: int, input_bytes: int = 0) -> dict[str, str]:
    """Session settings for running the pipeline on a cluster.

    Adaptive execution re-plans joins from real sizes, coalesces small
    shuffle partitions and splits skewed ones (a hot song or user).  The
    initial shuffle partition count gives each task about 256 MB of the
    input (``input_bytes``) and at least three tasks per core, so partitions
    fit in executor memory before adaptive coalescing.  The checkpoint folder
    must be shared by all executors.
    """
    partitions = max(8, cores * 3, input_bytes // (256 * 1024 * 1024))
    return {
        "spark.checkpoint.dir": shared_checkpoint_dir,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    }
