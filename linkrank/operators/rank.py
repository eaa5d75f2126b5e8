"""The damped rank update, as operators over state rows (id, rank, links).

The update is deliberately not textbook PageRank:

    r_k(v) = bonus + alpha * SUM over edges (u -> v) of r_(k-1)(u) / outdeg(u)

with ``alpha`` = 0.85 and ``bonus`` = 0.2 as independent constants.  Nothing is divided by the
node count, rank held by a node without out-links is not passed on, and a node with out-links but
no in-links keeps exactly ``bonus``.  Rows that share an id each send shares with their own rank
and link count, and merge afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import merge_links

DEFAULT_ALPHA = 0.85
DEFAULT_BONUS = 0.2


def rank_contributions(state: DataFrame) -> DataFrame:
    """(src, dst, contribution): each row's rank split evenly over its link entries.

    A row without links gives nothing; ``try_divide`` keeps a zero count from raising.
    """
    return state.select(
        F.col("id").alias("src"),
        F.explode("links").alias("dst"),
        F.try_divide(F.col("rank"), F.size("links")).alias("contribution"),
    )


def sum_contributions(contributions: DataFrame) -> DataFrame:
    """(id, inbound): the shares arriving at each target, summed with a partial aggregate."""
    return contributions.groupBy(F.col("dst").alias("id")).agg(
        F.sum("contribution").alias("inbound")
    )


def attach_links(inbound: DataFrame, adjacency: DataFrame) -> DataFrame:
    """(id, inbound, links) for every id on either side; missing sides become 0.0 and []."""
    return inbound.join(adjacency, "id", "full_outer").select(
        "id",
        F.coalesce(F.col("inbound"), F.lit(0.0)).alias("inbound"),
        F.coalesce(F.col("links"), F.array().cast("array<bigint>")).alias("links"),
    )


def apply_damping(
    inbound: DataFrame, alpha: float = DEFAULT_ALPHA, bonus: float = DEFAULT_BONUS
) -> DataFrame:
    """Replace ``inbound`` by ``rank = bonus + alpha * inbound`` (missing inbound counts as 0)."""
    rank = F.lit(float(bonus)) + F.lit(float(alpha)) * F.coalesce(F.col("inbound"), F.lit(0.0))
    cols = [c if c != "inbound" else rank.alias("rank") for c in inbound.columns]
    return inbound.select(*cols)


def pagerank_step(
    state: DataFrame, alpha: float = DEFAULT_ALPHA, bonus: float = DEFAULT_BONUS
) -> DataFrame:
    """One synchronous round over any state: (id, rank, links), one row per id afterwards.

    Ids that receive a share or have links in some row survive; an id whose rows have no links
    and that nobody links to vanishes.  The links of rows sharing an id are concatenated.
    """
    inbound = sum_contributions(rank_contributions(state))
    return apply_damping(attach_links(inbound, merge_links(state)), alpha, bonus).select(
        "id", "rank", "links"
    )
