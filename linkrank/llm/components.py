"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import materialize, release


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def _swapped(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("b").alias("a"), F.col("a").alias("b"))


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it (itself included)."""
    both = edges.unionByName(_swapped(edges))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _smaller_to_smallest(edges: DataFrame) -> DataFrame:
    """Link each node, and its smaller neighbours, to the smallest of them."""
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(low, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(low.select("a", F.col("low").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``edges`` (columns a and b of one ordered type).

    A component is named by its smallest node.  Each round links every node's larger neighbours,
    and then its smaller ones, to the smallest node around it, until each component is a star.
    No step gathers a node's neighbours in one row, and each round is written as a table, so a
    lost executor costs no more than one round.  Edges with a null end and loops are left out; an
    empty graph gives no rows.
    """
    current = materialize(
        edges.filter("a is not null and b is not null and a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    before, mark = None, _fingerprint(current)
    while mark != before:
        stars = materialize(_smaller_to_smallest(_larger_to_smallest(current)).distinct())
        release(current)
        current, before, mark = stars, mark, _fingerprint(stars)
    tops = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(tops)
