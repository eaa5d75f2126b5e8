"""Streaming ingest of the link feed: exactly-once edges and a live adjacency table.

Delivery is at least once and a copy can come arbitrarily late, so a watermark cannot bound the
deduplication.  Both streams use ``dropDuplicates("event_id")``, whose state (one key per event,
spread over the shuffle partitions) lives in the state store and in the query checkpoint; set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider for large feeds so the
keys stay off the heap.  Writes are idempotent per batch id, so a batch replayed after a restart
replaces what it wrote before:

* edges and rejected events go to partitions ``batch_id=<n>`` with dynamic partition overwrite;
* the adjacency lies in a table of links in buckets; batch n writes only its own links to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from linkrank.sources.link_table import LinkTable

FEED_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("src", LongType()),
        StructField("dst", LongType()),
        StructField("created", TimestampType()),
        StructField("ingested", TimestampType()),
    ]
)
FEED_COLUMNS = ["event_id", "src", "dst", "created", "ingested"]


def feed_stream(
    spark: SparkSession, folder: str, files_per_trigger: int | None = None, schema: StructType = FEED_SCHEMA
) -> DataFrame:
    """A stream of link events from the Parquet files landing in ``folder``, oldest first.

    ``files_per_trigger`` bounds the files of one batch; by default a batch takes all that landed.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def unique_events(feed: DataFrame) -> DataFrame:
    """Each event_id once, however late its copy arrives (state-store deduplication)."""
    return feed.select(*FEED_COLUMNS).dropDuplicates(["event_id"])


def _overwrite_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _start(
    df: DataFrame, handler, checkpoint_path: str, available_now: bool, processing_time: str | None
) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(handler)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_feed_stream(
    feed: DataFrame,
    edges_path: str,
    rejected_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append every new event once: to the edge table, or, with a null dst, to the rejects."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _overwrite_batch(batch.where(F.col("dst").isNotNull()), edges_path, batch_id)
            rejected = batch.where(F.col("dst").isNull())
            if not rejected.isEmpty():
                _overwrite_batch(rejected, rejected_path, batch_id)
        finally:
            batch.unpersist()

    return _start(unique_events(feed), handle, checkpoint_path, available_now, processing_time)


def read_feed_edges(spark: SparkSession, edges_path: str) -> DataFrame:
    """The ingested edges: (event_id, src, dst, created, ingested)."""
    return spark.read.parquet(edges_path).select(*FEED_COLUMNS)


def feed_link_table(spark: SparkSession, table_path: str) -> LinkTable:
    """The links of the feed with the time when each was last delivered."""
    return LinkTable(spark, table_path, newest={"ingested": "timestamp"})


def maintain_feed_adjacency(
    feed: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep a one-row-per-source adjacency table up to date from the feed."""

    table = feed_link_table(feed.sparkSession, table_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.append(batch_id, batch.where(F.col("dst").isNotNull()))

    return _start(unique_events(feed), handle, checkpoint_path, available_now, processing_time)


def read_feed_adjacency(spark: SparkSession, table_path: str) -> DataFrame:
    """The adjacency after the newest finished batch: (id, links, out_degree, last_ingested)."""
    table = feed_link_table(spark, table_path)
    if not table.batches():
        raise FileNotFoundError(f"no finished batch under {table_path}")
    out_degree = F.size("links").cast("bigint").alias("out_degree")
    return table.adjacency().select("id", "links", out_degree, F.col("ingested").alias("last_ingested"))
