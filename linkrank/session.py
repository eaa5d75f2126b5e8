"""Session helpers: reliable lineage cuts and fresh output folders.

Iterative jobs cut their lineage with ``DataFrame.checkpoint``, which writes to the shared
folder the cluster names in ``spark.checkpoint.dir``, so a lost executor costs a re-read of the
last checkpoint rather than a replay of every round.  When no checkpoint folder is configured the
helpers fall back to a persisted copy (kept in memory and on disk), which Spark recomputes from
lineage if it is lost.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "linkrank.output.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder of the session, taken from ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


KEPT_TABLES = "linkrank-kept"
# Makes Spark remove the shuffle files of a query when it ends, not when its plan is garbage collected.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def kept_storage_level(spark: SparkSession) -> StorageLevel:
    """Memory and disk, with a second copy on another executor when there is one.

    The replica lets a persisted table outlive the loss of one executor without being
    recomputed; a local session has a single block manager, so it keeps one copy.
    """
    if spark.sparkContext.master.startswith("local"):
        return StorageLevel.MEMORY_AND_DISK
    return StorageLevel.MEMORY_AND_DISK_2


def materialize(df: DataFrame, reliable: bool = True, replicated: bool = False) -> DataFrame:
    """Compute ``df`` once and keep it.

    With ``reliable`` and a checkpoint folder, the rows are written once as a Parquet table in
    that (shared) folder and the returned frame reads it: the lineage is cut, so a lost executor
    never replays the work that made it, and the plan of later steps stays small.  The shuffle files
    behind the rows go at once, so a loop takes the disk of one step, not of all.  Otherwise the
    rows are persisted (memory and disk); a persisted copy keeps the plan's partitioning, and a
    lost block is recomputed from lineage (``replicated`` keeps a second copy on a cluster).
    """
    spark = df.sparkSession
    base = checkpoint_dir(spark) if reliable else None
    if base:
        path = f"{base.rstrip('/')}/{KEPT_TABLES}/{uuid.uuid4().hex}"
        before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
        spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.parquet(path)
        finally:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
        kept = spark.read.parquet(path)
        _written_tables[id(kept)] = (kept, path)
        return kept
    level = kept_storage_level(spark) if replicated else StorageLevel.MEMORY_AND_DISK
    kept = df.persist(level)
    kept.count()
    return kept


# Tables written by materialize in this process, so that release removes only those.
_written_tables: dict[int, tuple[DataFrame, str]] = {}


def release(*frames: DataFrame | None) -> None:
    """Drop what :func:`materialize` kept: the persisted copy, or the table it wrote."""
    for df in frames:
        if df is None:
            continue
        written = _written_tables.pop(id(df), None)
        if written is None:
            df.unpersist(blocking=False)
            continue
        spark = df.sparkSession
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(written[1])
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for a job's output.

    It lies under ``linkrank.output.dir`` when set, otherwise under the checkpoint folder, and
    otherwise under the session's warehouse folder; on a cluster each of these is shared
    storage.  The last path element is unique per call.
    """
    base = (
        spark.conf.get(OUTPUT_DIR_CONF, None)
        or checkpoint_dir(spark)
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/linkrank-output"
    )
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
