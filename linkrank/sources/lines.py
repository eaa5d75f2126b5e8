"""Line tables: one row per line of a text file, with the file's path and the 1-based line number.

Every reader in this package works on such a table (``file``, ``line_no``, ``line``).  It can come
from a folder of text files (:func:`read_text_lines`) or from a table that already holds the lines
(:func:`read_lines_table`), for example one that an ingest system filled from a landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of lines (``file``, ``line_no``, ``line`` and any extra columns)."""
    return spark.read.parquet(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every text file under ``path`` as (file, line_no, line).

    Files are split into blocks and read in parallel.  A task reads the blocks it is given one
    after another, so the rows of one block carry consecutive ``monotonically_increasing_id``
    values.  A small aggregate per (file, block) gives each block's first id and its line count;
    a running total over the blocks of a file then turns the position inside a block into the
    line number inside the file.  Only the per-block table (a few rows per file) is shuffled.
    """
    raw = spark.read.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("file", "block_start").agg(
        F.min("row_id").alias("first_row_id"), F.count("*").alias("block_lines")
    )
    in_file = Window.partitionBy("file").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn(
        "lines_before", F.coalesce(F.sum("block_lines").over(in_file), F.lit(0))
    )
    return raw.join(blocks, ["file", "block_start"]).select(
        "file",
        (F.col("lines_before") + F.col("row_id") - F.col("first_row_id") + 1).alias("line_no"),
        "line",
    )


def list_text_files(spark: SparkSession, folder: str) -> list[str]:
    """URL-encoded paths of the text files under ``folder``.

    Only paths are returned, one per file; a folder that doesn't exist has none.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    return spark.read.text(folder, recursiveFileLookup=True).inputFiles()
