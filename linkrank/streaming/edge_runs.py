"""Adjacency runs of edge files that are kept up to date while the files' lines still arrive.

A run is a maximal sequence of successive edges of a file with the same source.  Lines can come in any
order and more than once, so a late one can lengthen, split or join runs found before.

Files are cut into parts of consecutive line numbers, and the table holds the runs of each part with their
line numbers, in buckets of parts.  A batch reads and writes only the buckets whose parts it touches:
``<path>/v=<n>/bucket=<b>`` is bucket b after batch n, and the newest finished one counts.  A batch that is
run again after a restart replaces its own folder.  Runs that cross the border of parts are joined on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.operators.graph import join_runs, runs_in_segments
from linkrank.sources.edge_list import classify_edge_lines
from linkrank.sources.link_table import finished_buckets
from linkrank.streaming.edge_files import write_new_lines

PART_LINES = 100_000
BUCKETS = 64
# Tasks that can write one bucket, and so its files, at most.
BUCKET_SHARES = 8
PART_RUNS = "file string, part bigint, run_start bigint, id bigint, lines array<bigint>, links array<bigint>"


class RunTable:
    """The runs under ``path``; ``part_lines`` and ``buckets`` must stay the same for a table."""

    def __init__(self, spark: SparkSession, path: str, part_lines: int = PART_LINES, buckets: int = BUCKETS):
        self.spark, self.path, self.part_lines, self.buckets = spark, path.rstrip("/"), part_lines, buckets

    def _read(self, until: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The runs of every part, or of some buckets, after batch ``until`` or the last one."""
        newest = {b: n for n, held in finished_buckets(self.spark, self.path, "v", until).items() for b in held}
        folders = [f"{self.path}/v={n}/bucket={b}" for b, n in newest.items() if buckets is None or b in buckets]
        if not folders:
            return self.spark.createDataFrame([], PART_RUNS)
        return self.spark.read.schema(PART_RUNS).parquet(*folders)

    def add(self, batch: int, edges: DataFrame) -> None:
        """Bring the runs up to date with the edges (file, line_no, src, dst) of a batch.

        Lines are told apart by file and number; those that the table has already change nothing.
        """
        bucket = F.pmod(F.xxhash64("file", "part"), F.lit(self.buckets)).cast("int").alias("bucket")
        new = edges.withColumn("part", F.floor(F.col("line_no") / self.part_lines))
        touched = [r[0] for r in new.select(bucket).distinct().collect()]  # at most ``buckets`` numbers
        known = self._read(batch - 1, touched).select(
            "file", "part", F.col("id").alias("src"), F.explode(F.arrays_zip("lines", "links")).alias("edge")
        )
        known = known.select("file", F.col("edge.lines").alias("line_no"), "src", F.col("edge.links").alias("dst"), "part")
        # Edges are moved once, to where their bucket is written; a large bucket takes several tasks.
        share = F.pmod(F.hash("part", "file"), F.lit(BUCKET_SHARES)).alias("share")
        part = ["bucket", "share", "file", "part"]
        partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        dealt = known.unionByName(new).select("*", bucket, share).repartition(partitions, "bucket", "share")
        runs = runs_in_segments(dealt.dropDuplicates([*part, "line_no"]), part).select(
            "file", "part", "run_start", "id", F.col("entries.line_no").alias("lines"), F.col("entries.dst").alias("links"), "bucket"
        )
        runs.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/v={batch}")

    def runs(self, until: int | None = None) -> DataFrame:
        """(file, run_start, id, links) of every run after batch ``until`` or the last one."""
        return join_runs(self._read(until).drop("lines"), "file", "part")


def maintain_runs(lines: DataFrame, table: RunTable, quarantine_path: str, checkpoint_path: str) -> StreamingQuery:
    """Keep ``table`` up to date with a stream of edge lines; malformed ones go to a quarantine table.

    The query takes all lines that have landed and stops; the next one on the same checkpoint goes on.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        classified = classify_edge_lines(batch.select("file", "line_no", "line")).persist()
        try:
            write_new_lines(classified.where("kind = 'malformed'").select("file", "line_no", "line", "reason"), quarantine_path, batch_id)
            table.add(batch_id, classified.where("kind = 'edge'").select("file", "line_no", "src", "dst"))
        finally:
            classified.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(update)
    return writer.trigger(availableNow=True).start()
