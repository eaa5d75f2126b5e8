"""Where the jobs find their input tables: one Parquet folder per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def edge_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines of the edge-list folder: file, line_no, line, landed."""
    return table(spark, base, "edge_lines")


def rank_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines of a saved rank-state folder: file, line_no, line."""
    return table(spark, base, "rank_lines")


def link_feed(spark: SparkSession, base: str) -> DataFrame:
    """Delivered link events: event_id, src, dst, created, ingested."""
    return table(spark, base, "link_feed")


def lineitem(spark: SparkSession, base: str) -> DataFrame:
    """Order lines: l_orderkey, l_linenumber, l_partkey, ..."""
    return table(spark, base, "lineitem")
