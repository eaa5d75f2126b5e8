"""The part graph of order lines: each line links its part to the part on the next line.

It answers "which parts are most central in the next-item-in-the-same-order graph?" with the same
nine damped rank rounds that rank the edge-list graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.operators.report import top_ranked
from linkrank.plans import tables
from linkrank.plans.pagerank import DEFAULT_ITERATIONS, pagerank_edges
from linkrank.session import materialize


DEFAULT_EXPAND_CHUNK = 1_000_000
DEFAULT_MAX_ORDER_LINES = 1_000_000


def basket_edges(
    lineitem: DataFrame,
    num_partitions: int | None = None,
    expand_chunk: int = DEFAULT_EXPAND_CHUNK,
    max_order_lines: int = DEFAULT_MAX_ORDER_LINES,
) -> DataFrame:
    """(l_orderkey, src, dst): each order line's part linked to the next line's part.

    Lines without a part or a line number are dropped.  Within an order, lines are ordered by
    line number and then part key; the last line gives no edge.  Repeated lines give separate
    edges.

    An order of at most ``max_order_lines`` lines is sorted in one window partition.  Larger
    orders (found by one partial aggregate; there are at most lines / ``max_order_lines`` of
    them, so their list is broadcast) are cut into pieces instead, see :func:`_piecewise_edges`;
    no task ever holds a whole large order.
    """
    lines = lineitem.where(
        F.col("l_partkey").isNotNull() & F.col("l_linenumber").isNotNull()
    ).select("l_orderkey", "l_linenumber", "l_partkey")
    sizes = lines.groupBy("l_orderkey").agg(F.count("*").alias("n"))
    hot = sizes.where(F.col("n") > F.lit(int(max_order_lines))).select("l_orderkey")
    if hot.isEmpty():
        return _window_edges(lines)
    hot = F.broadcast(hot)
    return _window_edges(lines.join(hot, "l_orderkey", "left_anti")).unionByName(
        _piecewise_edges(lines.join(hot, "l_orderkey", "left_semi"), num_partitions, expand_chunk)
    )


def _window_edges(lines: DataFrame) -> DataFrame:
    """Next-line edges with one window partition per order (for orders of bounded size)."""
    by_order = Window.partitionBy("l_orderkey").orderBy("l_linenumber", "l_partkey")
    return lines.select(
        "l_orderkey",
        F.col("l_partkey").alias("src"),
        F.lead("l_partkey").over(by_order).alias("dst"),
    ).where(F.col("dst").isNotNull())


def _piecewise_edges(
    lines: DataFrame, num_partitions: int | None, expand_chunk: int
) -> DataFrame:
    """Next-line edges for orders of any size, without holding an order in one task.

    1. Lines with the same (order, line number, part) are folded into one key with a count, by a
       partial aggregate.  Lines sharing a key are adjacent in the order, so all but the last
       link the part to itself, and the last links it to the next key's part.
    2. The distinct keys are range-partitioned on (order, line number, part), so a large order
       is cut into ordered pieces; the next key is found inside a piece, and the first part of
       the following piece of the same order comes from a table with one row per piece.
    3. The self-links of a key are generated in chunks of at most ``expand_chunk`` rows, spread
       over the tasks by a round-robin repartition of the chunk rows.
    """
    spark = lines.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = lines.groupBy("l_orderkey", "l_linenumber", "l_partkey").agg(
        F.count("*").alias("copies")
    )
    ranged = materialize(
        keys.repartitionByRange(num_partitions, "l_orderkey", "l_linenumber", "l_partkey")
        .select("*", F.spark_partition_id().alias("_piece")),
        reliable=False,
    )
    in_piece = Window.partitionBy("l_orderkey", "_piece").orderBy("l_linenumber", "l_partkey")
    keyed = ranged.withColumn("_next", F.lead("l_partkey").over(in_piece))
    pieces = ranged.groupBy("l_orderkey", "_piece").agg(
        F.min_by("l_partkey", F.struct("l_linenumber", "l_partkey")).alias("_first_part")
    )
    later = Window.partitionBy("l_orderkey").orderBy("_piece")
    pieces = pieces.select(
        "l_orderkey", "_piece", F.lead("_first_part").over(later).alias("_handed")
    )
    keyed = keyed.join(pieces, ["l_orderkey", "_piece"]).select(
        "l_orderkey",
        F.col("l_partkey").alias("src"),
        "copies",
        F.coalesce(F.col("_next"), F.col("_handed")).alias("next_part"),
    )
    to_next = keyed.where(F.col("next_part").isNotNull()).select(
        "l_orderkey", "src", F.col("next_part").alias("dst")
    )
    repeats = keyed.where(F.col("copies") > 1).select(
        "l_orderkey", "src", (F.col("copies") - 1).alias("n")
    )
    chunk = int(expand_chunk)
    chunks = repeats.select(
        "l_orderkey",
        "src",
        "n",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / F.lit(chunk)))).alias("_c"),
    )
    chunks = chunks.repartition(num_partitions)
    self_links = chunks.select(
        "l_orderkey",
        "src",
        F.explode(
            F.sequence(
                F.lit(1), F.least(F.lit(chunk), F.col("n") - F.col("_c") * F.lit(chunk))
            )
        ).alias("_k"),
    ).select("l_orderkey", "src", F.col("src").alias("dst"))
    return to_next.unionByName(self_links)


def basket_edges_job(spark: SparkSession, base: str) -> DataFrame:
    """The part graph of every order in ``lineitem``."""
    return basket_edges(tables.lineitem(spark, base))


def basket_rank_top20(spark: SparkSession, base: str) -> DataFrame:
    """The twenty most central parts after nine rounds: (rank_position, id, rank)."""
    edges = basket_edges(tables.lineitem(spark, base))
    ranks = pagerank_edges(edges, DEFAULT_ITERATIONS, with_links=False)
    return top_ranked(ranks, 20)


def sparse_basket_rank(spark: SparkSession, base: str) -> DataFrame:
    """Ranks of the part graph of every tenth order (l_orderkey divisible by 10).

    This graph has dangling and source-only parts, which the dense graph lacks.
    Returns (id, rank, links).
    """
    lines = tables.lineitem(spark, base).where(F.col("l_orderkey") % 10 == 0)
    return pagerank_edges(basket_edges(lines), DEFAULT_ITERATIONS)
