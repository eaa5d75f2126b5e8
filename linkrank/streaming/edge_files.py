"""Streaming ingest of edge-list files into a typed edge table.

The source is a folder that receives line files (Parquet, one file per edge-list file, with the
columns file, line_no, line and landed).  Spark's file source picks up each new file once and
records it in the query's checkpoint before the batch runs.  Each micro-batch is parsed like
:func:`linkrank.sources.edge_list.edges_from_lines`, and adds only lines that no earlier batch has,
in a folder of its own, which a batch that is run again after a restart replaces.  So the table ends
up with every edge line exactly once.  Malformed lines go to a quarantine table in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from linkrank.sources.edge_list import EDGE_COLUMNS, classify_edge_lines

EDGE_LINE_SCHEMA = StructType(
    [
        StructField("file", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("landed", TimestampType()),
    ]
)


def edge_line_stream(
    spark: SparkSession, folder: str, files_per_trigger: int | None = None, schema: StructType = EDGE_LINE_SCHEMA
) -> DataFrame:
    """A stream of edge lines from the Parquet files landing in ``folder``, oldest first.

    ``files_per_trigger`` bounds the files of one batch; by default a batch takes all that landed.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def write_new_lines(lines: DataFrame, path: str, batch_id: int) -> None:
    """Write the lines that no other batch has; a repeated batch replaces its own folder."""
    new = lines.dropDuplicates(["file", "line_no"])
    if batch_id > 0:
        earlier = lines.sparkSession.read.schema("file string, line_no bigint, batch int").parquet(path)
        earlier = earlier.where(F.col("batch") < batch_id).join(lines.select("file").distinct(), "file", "left_semi")
        new = new.join(earlier, ["file", "line_no"], "left_anti")
    new.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def write_edge_batch(batch: DataFrame, batch_id: int, table_path: str, quarantine_path: str) -> None:
    """Parse one batch of lines and add the edges and malformed lines that are new.

    Lines are told apart by file and number, so lines that are delivered again, in whole files or
    in part, change nothing, and one file may come over several batches.
    """
    classified = classify_edge_lines(batch.select("file", "line_no", "line")).persist()
    try:
        write_new_lines(classified.where(F.col("kind") == "edge").select(*EDGE_COLUMNS), table_path, batch_id)
        malformed = classified.where(F.col("kind") == "malformed")
        write_new_lines(malformed.select("file", "line_no", "line", "reason"), quarantine_path, batch_id)
    finally:
        classified.unpersist()


def ingest_edge_stream(
    lines: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the ingest of a line stream into the edge table; returns the running query.

    ``available_now`` drains what has landed and stops; otherwise the query runs every
    ``processing_time`` (or as fast as batches complete).
    """
    writer = (
        lines.writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda batch, batch_id: write_edge_batch(batch, batch_id, table_path, quarantine_path))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_edge_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested edges: (file, line_no, src, dst)."""
    return spark.read.parquet(table_path).select(*EDGE_COLUMNS)
