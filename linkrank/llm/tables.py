"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS = 200_000


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in the folder ``tables``."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def text_hash(text: str = "text") -> Column:
    """A hash of the text; with the document's id it tells rows of a table apart."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def keyed_rows(documents: DataFrame) -> DataFrame:
    """(doc_id, text_hash, row): each row of a table whole, so that its columns can have any names."""
    return documents.select("doc_id", text_hash().alias("text_hash"), F.struct("*").alias("row"))


def unused_name(documents: DataFrame, name: str) -> str:
    """``name``, lengthened until the table has no such column."""
    taken = {column.lower() for column in documents.columns}
    while name.lower() in taken:
        name += "_"
    return name


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), 0)


def hinted(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if a count finds at most ``max_rows`` rows, else as it is.

    Use it on kept tables and other cheap plans, since it counts the rows first.  Beyond the
    bound the join is an ordinary shuffled one, with the same result.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def join_documents(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on (doc_id, text_hash), of which one copy stays; null ids are equal to each other."""
    right = right.withColumnsRenamed({"doc_id": "other_id", "text_hash": "other_hash"})
    joined = left.join(right, F.expr("doc_id <=> other_id and text_hash = other_hash"), how)
    return joined.drop("other_id", "other_hash")
