"""The rank loop: a fixed number of damped rounds over a graph, at cluster scale.

Only the ranks change between rounds, so only the ranks move:

1. The edges are keyed once by (src, salt), hash-partitioned on that key, sorted and persisted
   (memory and disk, replicated to a second executor on a cluster).  The persisted copy keeps
   its partitioning, so a round joins against it without shuffling the edges again.  Its
   lineage is the fixed parse of the input, and the salt is a hash rather than a random draw,
   so a recomputed block holds the same edges.
2. A source with more than ``chunk`` edges is split over ``ceil(degree / chunk)`` salts, each
   edge hashed to one of them; its rank share is replicated to every salt.  So a hub that holds
   a third of all edges is spread over many tasks instead of one.  ``chunk`` grows with the
   edge count so that at most ``max_hubs`` sources are split; the hub table is therefore
   bounded by ``max_hubs`` rows, which is what makes broadcasting it safe.
3. A round turns the ranks into shares, one row per (source, salt).  A bound on that row count
   is known in advance: at most ``broadcast_share_rows`` rows are broadcast to the edge
   partitions; beyond that the shares are shuffled onto the (src, salt) partitioning of the
   kept edges and joined with a shuffled hash join built on the shares.  The shares arriving
   at each node are summed with a partial aggregate and damped.  Every source also adds one row
   with a zero share and its degree to that aggregate, so nodes without in-edges get exactly
   ``bonus`` and the next round has its divisor without a join.
4. Every ``checkpoint_every`` rounds (and every round that is kept) the ranks are written as a
   Parquet table in the checkpoint folder and read back, which cuts the lineage of the round
   chain: a lost executor costs at most that many rounds, and plans stay small.
5. Link arrays stay out of the loop and are attached once at the end.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import DEFAULT_INITIAL_RANK, adjacency_to_edges, build_adjacency
from linkrank.operators.rank import (
    DEFAULT_ALPHA,
    DEFAULT_BONUS,
    rank_contributions,
)
from linkrank.session import materialize, release

DEFAULT_ITERATIONS = 9
DEFAULT_CHUNK = 1_000_000
DEFAULT_MAX_HUBS = 100_000
DEFAULT_CHECKPOINT_EVERY = 3
# Kept edges in one partition at most, on average; about 100 MB.
EDGES_PER_PARTITION = 5_000_000
# Per-round shares are broadcast only when there are at most this many (source, salt) rows,
# about 32 MB as a hashed relation; beyond it the shares are shuffled to the kept edges.
DEFAULT_BROADCAST_SHARE_ROWS = 1_000_000
# Relative error that adding up many shares can leave in a rank.
ROUNDING = 1e-12


def empty_links() -> F.Column:
    """An empty BIGINT array, for nodes without out-links."""
    return F.array().cast("array<bigint>")


def hub_chunk(edge_count: int, chunk: int = DEFAULT_CHUNK, max_hubs: int = DEFAULT_MAX_HUBS) -> int:
    """Edges per salt: at least ``chunk``, and large enough that at most ``max_hubs`` sources
    (those with more edges than this) are split."""
    return max(int(chunk), math.ceil(edge_count / max_hubs) if max_hubs else 0, 1)


@dataclass
class RankGraph:
    """The loop-invariant part of a ranking: kept edges, degrees and zero shares."""

    edges: DataFrame  # src, salt, dst -- partitioned by (src, salt), sorted, kept
    degrees: DataFrame  # src, out_degree, salts -- one row per source
    counts: DataFrame  # src, out_degree -- kept; degrees is derived from it
    edge_count: int
    chunk: int
    share_rows: int  # (source, salt) pairs, and so a round's shares, at most
    broadcast_share_rows: int = DEFAULT_BROADCAST_SHARE_ROWS

    def release(self) -> None:
        release(self.edges, self.counts)

    def source_rows(self) -> DataFrame:
        """(id, share = 0.0, out_degree, salts): one row per source, for the round aggregate."""
        return self.degrees.select(
            F.col("src").alias("id"), F.lit(0.0).alias("share"), "out_degree", "salts"
        )


def prepare_rank_graph(
    edges: DataFrame,
    num_partitions: int | None = None,
    chunk: int = DEFAULT_CHUNK,
    max_hubs: int = DEFAULT_MAX_HUBS,
) -> RankGraph:
    """Key, salt, partition and keep an edge multiset (src, dst) for repeated rounds.

    Without ``num_partitions`` there are as many as the session shuffles to, or more if the edges need them.
    """
    # Columns beyond src and dst (say file and line_no) tell repeated edges apart; they are
    # hashed with the target so that even many copies of one pair spread over the salts.
    spread = [c for c in edges.columns if c != "src"]
    # The input (often a parse or a window over the raw table) is evaluated once and kept
    # until the partitioned copy exists; degrees and the partitioned copy both read it.
    pairs = materialize(edges.select("src", "dst", F.xxhash64(*spread).alias("_h")), reliable=False)
    counts = materialize(pairs.groupBy("src").agg(F.count("*").alias("out_degree")), reliable=False)
    edge_count, sources = counts.agg(F.coalesce(F.sum("out_degree"), F.lit(0)), F.count("*")).first()
    if num_partitions is None:
        usual = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_partitions = max(usual, math.ceil(edge_count / EDGES_PER_PARTITION))
    chunk = hub_chunk(edge_count, chunk, max_hubs)
    hubs = counts.where(F.col("out_degree") > chunk).select(
        "src", F.ceil(F.col("out_degree") / F.lit(chunk)).cast("int").alias("salts")
    )
    # At most edge_count / chunk <= max_hubs rows, so the broadcast is bounded.
    hubs = F.broadcast(hubs)
    salted = pairs.join(hubs, "src", "left").select(
        "src",
        F.when(F.col("salts").isNull(), F.lit(0))
        .otherwise(F.pmod(F.col("_h"), F.col("salts")).cast("int"))
        .alias("salt"),
        "dst",
    )
    kept_edges = materialize(
        salted.repartition(num_partitions, "src", "salt").sortWithinPartitions("src", "salt"),
        reliable=False,
        replicated=True,
    )
    # A projection of the persisted counts joined to the (broadcast, bounded) hub table.
    degrees = counts.join(hubs, "src", "left").select(
        "src", "out_degree", F.coalesce(F.col("salts"), F.lit(1)).alias("salts")
    )
    release(pairs)
    # Rounding up adds at most one salt to a source, and the full chunks are at most edges / chunk.
    return RankGraph(kept_edges, degrees, counts, edge_count, chunk, sources + edge_count // chunk)


def _next_ranks(graph: RankGraph, arriving: DataFrame, alpha: float, bonus: float) -> DataFrame:
    """Sum the shares per node and damp: (id, rank, out_degree, salts).

    Every source also contributes one row with a zero share and its degree, so one aggregate
    gives each node its inbound sum (sources no edge points to get exactly ``bonus``) and
    brings back the degree the next round divides by -- no join with the degree table.
    """
    rows = arriving.select(
        "id",
        "share",
        F.lit(None).cast("bigint").alias("out_degree"),
        F.lit(None).cast("int").alias("salts"),
    ).unionByName(graph.source_rows())
    summed = rows.groupBy("id").agg(
        F.sum("share").alias("inbound"),
        F.max("out_degree").alias("out_degree"),
        F.max("salts").alias("salts"),
    )
    return summed.select(
        "id",
        (F.lit(float(bonus)) + F.lit(float(alpha)) * F.col("inbound")).alias("rank"),
        "out_degree",
        "salts",
    )


def rank_round(
    graph: RankGraph, ranks: DataFrame, alpha: float = DEFAULT_ALPHA, bonus: float = DEFAULT_BONUS
) -> DataFrame:
    """One round from ranks (id, rank, out_degree, salts) to the next ones.

    A node without out-edges (null degree) sends nothing.  Each source's share is replicated to
    its salts and meets the kept edges: broadcast when the shares are known to be small,
    otherwise in a shuffled hash join built on the shares, shuffled onto the edge partitioning.
    """
    shares = ranks.where(F.col("out_degree").isNotNull()).select(
        F.col("id").alias("src"),
        F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"),
        (F.col("rank") / F.col("out_degree")).alias("share"),
    )
    if graph.share_rows <= graph.broadcast_share_rows:
        # Size checked above: the shares have at most share_rows rows.
        shares = F.broadcast(shares)
    else:
        shares = shares.hint("shuffle_hash")
    arriving = graph.edges.join(shares, ["src", "salt"]).select(
        F.col("dst").alias("id"), "share"
    )
    return _next_ranks(graph, arriving, alpha, bonus)


def first_round_from_state(
    graph: RankGraph, state: DataFrame, alpha: float = DEFAULT_ALPHA, bonus: float = DEFAULT_BONUS
) -> DataFrame:
    """Round 1 over state rows that may share an id: each row sends its own shares."""
    arriving = rank_contributions(state).select(
        F.col("dst").alias("id"), F.col("contribution").alias("share")
    )
    return _next_ranks(graph, arriving, alpha, bonus)


def iterate_ranks(
    graph: RankGraph,
    ranks: DataFrame,
    rounds: int,
    alpha: float = DEFAULT_ALPHA,
    bonus: float = DEFAULT_BONUS,
    checkpoint_every: int = DEFAULT_CHECKPOINT_EVERY,
    keep_each: bool = False,
) -> list[DataFrame]:
    """Run ``rounds`` rounds from ``ranks``; returns the ranks after each round.

    Without ``keep_each`` only every ``checkpoint_every``-th round and the last are kept, and
    each kept copy is released once the next one is written.
    """
    out: list[DataFrame] = []
    kept: DataFrame | None = None
    current = ranks
    for k in range(1, rounds + 1):
        current = rank_round(graph, current, alpha, bonus)
        if keep_each or k == rounds or (checkpoint_every and k % checkpoint_every == 0):
            current = materialize(current)
            if not keep_each:
                release(kept)
            kept = current
        out.append(current)
    return out


def source_ranks(graph: RankGraph, initial: float = DEFAULT_INITIAL_RANK) -> DataFrame:
    """Round-0 ranks of an edge list: every source starts with ``initial``."""
    return graph.degrees.select(
        F.col("src").alias("id"), F.lit(float(initial)).alias("rank"), "out_degree", "salts"
    )


def attach_adjacency(ranks: DataFrame, adjacency: DataFrame) -> DataFrame:
    """(id, rank, links) with every ranked node's links ascending, [] when it has none."""
    return ranks.join(adjacency, "id", "left").select(
        "id", "rank", F.coalesce(F.col("links"), F.array().cast(adjacency.schema["links"].dataType)).alias("links")
    )


def pagerank_edges(
    edges: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    alpha: float = DEFAULT_ALPHA,
    bonus: float = DEFAULT_BONUS,
    initial: float = DEFAULT_INITIAL_RANK,
    with_links: bool = True,
    num_partitions: int | None = None,
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Rank an edge list: round 0 gives ``initial`` to every source, then ``iterations`` rounds.

    Returns (id, rank, links) for every edge end, or (id, rank) without ``with_links``.
    With ``iterations=0`` the result is the round-0 state (sources only).
    """
    graph = prepare_rank_graph(edges, num_partitions, chunk)
    ranks = source_ranks(graph, initial)
    if iterations > 0:
        ranks = iterate_ranks(graph, ranks, iterations, alpha, bonus)[-1]
    if not with_links:
        if iterations > 0:  # the last round is kept and no longer needs the graph
            graph.release()
        return ranks.select("id", "rank")
    return attach_adjacency(ranks, build_adjacency(graph.edges))


def pagerank(
    state: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    alpha: float = DEFAULT_ALPHA,
    bonus: float = DEFAULT_BONUS,
    num_partitions: int | None = None,
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Run ``iterations`` rounds over any state (id, rank, links); returns (id, rank, links).

    Round 1 takes its shares from the state rows themselves, so rows that share an id each use
    their own rank and link count (as :func:`linkrank.operators.rank.pagerank_step` does).  From
    round 2 on every id has one row and the kept-edge loop takes over.  ``iterations=0``
    returns the input rows.
    """
    state = state.select("id", "rank", "links")
    if iterations <= 0:
        return state
    edges = adjacency_to_edges(state)
    graph = prepare_rank_graph(edges, num_partitions, chunk)
    ranks = materialize(first_round_from_state(graph, state, alpha, bonus))
    if iterations > 1:
        ranks = iterate_ranks(graph, ranks, iterations - 1, alpha, bonus)[-1]
    return attach_adjacency(ranks, build_adjacency(graph.edges))


def pagerank_rounds(
    state: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    alpha: float = DEFAULT_ALPHA,
    bonus: float = DEFAULT_BONUS,
    num_partitions: int | None = None,
    chunk: int = DEFAULT_CHUNK,
) -> tuple[list[DataFrame], DataFrame]:
    """Every round's ranks (id, rank) of a state run, each kept, and the merged adjacency."""
    state = state.select("id", "rank", "links")
    edges = adjacency_to_edges(state)
    graph = prepare_rank_graph(edges, num_partitions, chunk)
    first = materialize(first_round_from_state(graph, state, alpha, bonus))
    rounds = [first]
    if iterations > 1:
        rounds += iterate_ranks(graph, first, iterations - 1, alpha, bonus, keep_each=True)
    return rounds, build_adjacency(graph.edges)


def pagerank_history(
    edges: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    alpha: float = DEFAULT_ALPHA,
    bonus: float = DEFAULT_BONUS,
    initial: float = DEFAULT_INITIAL_RANK,
    path: str | None = None,
    num_partitions: int | None = None,
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Every round's state of an edge list, rounds 0..iterations: (iteration, id, rank, links).

    Each round is materialised once.  With ``path`` the history is written as one Parquet
    folder partitioned by ``iteration`` (each partition is a state a later run can start from)
    and the returned frame reads it back, so partition pruning applies to later filters.
    """
    graph = prepare_rank_graph(edges, num_partitions, chunk)
    ranks0 = source_ranks(graph, initial)
    rounds = [ranks0] + iterate_ranks(graph, ranks0, iterations, alpha, bonus, keep_each=True)
    stacked = None
    for k, ranks in enumerate(rounds):
        tagged = ranks.select(F.lit(k).alias("iteration"), "id", "rank")
        stacked = tagged if stacked is None else stacked.unionByName(tagged)
    history = stacked.join(build_adjacency(graph.edges), "id", "left").select(
        "iteration", "id", "rank", F.coalesce(F.col("links"), empty_links()).alias("links")
    )
    if path is None:
        return history
    history.write.mode("errorifexists").partitionBy("iteration").parquet(path)
    return edges.sparkSession.read.parquet(path).select("iteration", "id", "rank", "links")


def settle_ranks(
    graph: RankGraph, ranks: DataFrame, limit: float, alpha: float = DEFAULT_ALPHA, bonus: float = DEFAULT_BONUS
) -> tuple[DataFrame, int]:
    """Run rounds from ``ranks`` of all nodes until one more would change no rank by more than ``limit``.

    Returns the kept ranks with that change as ``residual``, and the number of rounds.  Plain rounds
    shrink it by about ``alpha`` each.  So every few rounds start from a mix of the last two kept results, in
    the parts that make the sum of squared changes smallest (Anderson acceleration).  Changes below a
    rank's own rounding error are ignored.
    """
    ranks, kept, rounds = ranks.select("id", "rank", "out_degree", "salts"), None, 0
    while True:
        for _ in range(DEFAULT_CHECKPOINT_EVERY - 1):
            ranks = rank_round(graph, ranks, alpha, bonus)
        following = rank_round(graph, ranks, alpha, bonus).select("id", F.col("rank").alias("next"))
        found = ranks.join(following, "id").withColumn("residual", F.col("next") - F.col("rank"))
        if kept is None:
            found = found.withColumns({"last": F.col("next"), "last_change": F.col("residual")})
        else:
            found = found.join(kept.select("id", F.col("next").alias("last"), F.col("residual").alias("last_change")), "id")
        before, kept = kept, materialize(found)
        release(before)
        rounds += DEFAULT_CHECKPOINT_EVERY
        turn = F.col("residual") - F.col("last_change")
        unsettled, along, square = kept.agg(
            F.count_if(F.abs("residual") > F.greatest(F.lit(limit), F.abs("rank") * ROUNDING)),
            F.sum(F.col("residual") * turn),
            F.sum(turn * turn),
        ).first()
        if not unsettled:
            return kept, rounds
        part = along / square if square else 0.0  # of the result before
        mixed = F.col("next") + F.lit(part) * (F.col("last") - F.col("next"))
        ranks = kept.select("id", mixed.alias("rank"), "out_degree", "salts")


def rank_fixed_point(
    edges: DataFrame,
    tolerance: float = 1e-7,
    alpha: float = DEFAULT_ALPHA,
    bonus: float = DEFAULT_BONUS,
    initial: float = DEFAULT_INITIAL_RANK,
) -> DataFrame:
    """Rank an edge list to the fixed point of the damped update: (id, rank, rounds).

    Every rank is within ``tolerance`` of the fixed point, relative to it: what is missing is the sum
    of all further rounds over the changes that are left, and the fixed point is the same sum
    over ``bonus``.  So the rounds end when no change is above ``tolerance * bonus``.
    """
    graph = prepare_rank_graph(edges)
    first = materialize(rank_round(graph, source_ranks(graph, initial), alpha, bonus))
    ranks, rounds = settle_ranks(graph, first, tolerance * bonus, alpha, bonus)
    release(first)
    graph.release()
    return ranks.select("id", "rank", F.lit(rounds + 1).cast("int").alias("rounds"))
