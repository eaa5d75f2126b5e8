"""Graph-shaped operators: edges <-> adjacency lists, degrees and node classes.

Edges are a multiset of (src, dst) rows: repeated edges and self-loops are real data and are
kept everywhere.  Adjacency rows are (id, links) with ``links`` sorted ascending.  All functions
are DataFrame in, DataFrame out, so they chain with ``df.transform``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import materialize

DEFAULT_INITIAL_RANK = 1.0


def build_adjacency(edges: DataFrame) -> DataFrame:
    """One row per source: (id, links), all its targets ascending, repeats kept.

    ``collect_list`` aggregates partially before the shuffle, so a source with many edges is
    combined map-side; its final list still has to fit in one row, as the output requires.
    """
    return edges.groupBy(F.col("src").alias("id")).agg(
        F.sort_array(F.collect_list("dst")).alias("links")
    )


def init_ranks(adjacency: DataFrame, initial: float = DEFAULT_INITIAL_RANK) -> DataFrame:
    """Give every adjacency row its starting rank: (id, rank, links)."""
    return adjacency.select("id", F.lit(float(initial)).alias("rank"), "links")


def prepare_graph(edges: DataFrame, initial: float = DEFAULT_INITIAL_RANK) -> DataFrame:
    """Round-0 state of an edge list: one row per source with the initial rank and its links."""
    return init_ranks(build_adjacency(edges), initial)


def out_degree(edges: DataFrame) -> DataFrame:
    """(id, out_degree, distinct_targets) for every source; repeats and self-loops counted.

    The distinct count is taken over (src, dst) pairs first, so both counts come from partial
    aggregates and no list of targets is ever built.
    """
    pairs = edges.groupBy("src", "dst").agg(F.count("*").alias("n"))
    return pairs.groupBy(F.col("src").alias("id")).agg(
        F.sum("n").alias("out_degree"), F.count("*").alias("distinct_targets")
    )


def state_out_degree(state: DataFrame) -> DataFrame:
    """(id, out_degree) of each state row: its number of link entries."""
    return state.select("id", F.size("links").cast("bigint").alias("out_degree"))


def in_degree(edges: DataFrame) -> DataFrame:
    """(id, in_degree, sources): edges into each target and distinct nodes linking to it."""
    pairs = edges.groupBy("src", "dst").agg(F.count("*").alias("n"))
    return pairs.groupBy(F.col("dst").alias("id")).agg(
        F.sum("n").alias("in_degree"), F.count("*").alias("sources")
    )


def adjacency_to_edges(state: DataFrame) -> DataFrame:
    """One (src, dst) row per link entry of every state row; rows without links give none."""
    return state.select(F.col("id").alias("src"), F.explode("links").alias("dst"))


def merge_links(state: DataFrame) -> DataFrame:
    """One (id, links) row per id with links in some row: all its rows' links, ascending.

    Rows without links add nothing.  The lists are unnested before grouping so that the
    partial aggregate combines entries, not whole arrays.
    """
    return build_adjacency(adjacency_to_edges(state))


def node_ids(edges: DataFrame) -> DataFrame:
    """Distinct ends of the edges: (id)."""
    return (
        edges.select(F.col("src").alias("id"))
        .unionByName(edges.select(F.col("dst").alias("id")))
        .distinct()
    )


def dangling_nodes(edges: DataFrame) -> DataFrame:
    """Targets that are the source of no edge: (id, in_degree, sources)."""
    sources = edges.select(F.col("src").alias("id")).distinct()
    return in_degree(edges).join(sources, "id", "left_anti")


def source_only_nodes(edges: DataFrame) -> DataFrame:
    """Sources that are the target of no edge (a self-loop counts as an in-edge)."""
    targets = edges.select(F.col("dst").alias("id")).distinct()
    degrees = edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("out_degree"))
    return degrees.join(targets, "id", "left_anti")


def repeated_edges(edges: DataFrame) -> DataFrame:
    """(src, dst, copies, files, self_loop) for pairs that occur on more than one edge line."""
    return (
        edges.groupBy("src", "dst")
        .agg(F.count("*").alias("copies"), F.count_distinct("file").alias("files"))
        .where(F.col("copies") > 1)
        .withColumn("self_loop", F.col("src") == F.col("dst"))
    )


DEFAULT_SEGMENT_LINES = 100_000


def runs_in_segments(edges: DataFrame, keys: list[str], order: str = "line_no") -> DataFrame:
    """The runs of each segment by itself: (*keys, run_start, id, entries).

    ``keys`` name the columns that tell the segments apart.  ``entries`` are a run's (``order``, dst),
    ascending.  Edges that are already dealt out by some of the keys are not moved again.
    """
    in_segment = Window.partitionBy(*keys).orderBy(order)
    starts = F.when(~F.col("src").eqNullSafe(F.lag("src").over(in_segment)), F.col(order))
    return (
        edges.withColumn("_starts", starts)
        .withColumn("run_start", F.max("_starts").over(in_segment.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "run_start")
        .agg(F.first("src").alias("id"), F.sort_array(F.collect_list(F.struct(order, "dst"))).alias("entries"))
    )


def join_runs(pieces: DataFrame, within: str, segment: str) -> DataFrame:
    """Join the runs that cross the border of segments: (within, run_start, id, links).

    ``pieces`` has the runs of each segment (within, segment, run_start, id, links).  A segment's first run
    goes on with the run that is open before it if both have the same source.  Where that run starts
    follows from one row for each segment, so only the few runs at a border are moved.
    """
    segments = pieces.groupBy(within, segment).agg(
        F.min("run_start").alias("first_start"),
        F.min_by("id", "run_start").alias("first_id"),
        F.max("run_start").alias("last_start"),
        F.max_by("id", "run_start").alias("last_id"),
    )
    in_order = Window.partitionBy(within).orderBy(segment)
    goes_on = F.coalesce(F.lag("last_id").over(in_order) == F.col("first_id"), F.lit(False))
    segments = segments.withColumn("goes_on", goes_on)
    opened = F.when(~F.col("goes_on") | (F.col("last_start") > F.col("first_start")), F.col("last_start"))
    segments = segments.withColumn("opened", opened).withColumn(
        "whole_start", F.max("opened").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    )
    later = segments.where("goes_on").select(within, F.col("first_start").alias("run_start"), "whole_start")
    first = later.select(within, F.col("whole_start").alias("run_start"), "whole_start").distinct()
    # At most two rows for each segment.
    marked = pieces.join(F.broadcast(later.unionByName(first)), [within, "run_start"], "left")
    in_order_of_start = F.sort_array(F.collect_list(F.struct("run_start", "links")))
    joined = (
        marked.where("whole_start is not null")
        .groupBy(within, "whole_start")
        .agg(F.first("id").alias("id"), F.flatten(in_order_of_start["links"]).alias("links"))
        .withColumnRenamed("whole_start", "run_start")
    )
    return marked.where("whole_start is null").select(within, "run_start", "id", "links").unionByName(joined)


def adjacency_runs(
    edges: DataFrame,
    order: str = "line_no",
    within: str = "file",
    segment_lines: int = DEFAULT_SEGMENT_LINES,
    segment: str | None = None,
) -> DataFrame:
    """Group consecutive edges with the same source, in line order, into runs.

    A run is a maximal sequence of successive edges (by ``order`` inside each ``within`` group)
    that share a source; a source that comes back later starts a new run, and runs never span
    groups.  ``order`` must be unique within a group (a line number).

    A file can be arbitrarily large, so no window spans a whole file.  Lines are cut into
    segments of ``segment_lines`` consecutive line numbers, or into those that the column ``segment``
    numbers.  The runs of each segment are found by themselves and kept (memory and disk), and then
    those that cross a border are joined.  Returns (file, run_start, id, links).
    """
    number = F.col(segment) if segment else F.floor(F.col(order) / F.lit(int(segment_lines)))
    rows = edges.select(within, order, "src", "dst", number.alias("_seg"))
    pieces = runs_in_segments(rows, [within, "_seg"], order).select(
        within, "_seg", "run_start", "id", F.col("entries.dst").alias("links")
    )
    return join_runs(materialize(pieces, reliable=False), within, "_seg")
