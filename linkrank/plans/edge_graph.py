"""Jobs over the edge-list folder: parse, audit, profile, prepare and rank its graph.

Each job takes the session and the base folder of the tables and returns a DataFrame; jobs that
write files put them in a new folder from :func:`linkrank.session.output_dir` unless one is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.operators import graph as g
from linkrank.operators.report import top_ranked
from linkrank.plans import tables
from linkrank.plans.pagerank import (
    DEFAULT_ITERATIONS,
    hub_chunk,
    iterate_ranks,
    pagerank_edges,
    pagerank_history,
    prepare_rank_graph,
    rank_fixed_point,
    rank_round,
    source_ranks,
)
from linkrank.session import materialize, output_dir, release
from linkrank.sources.edge_list import (
    by_line,
    classify_edge_lines,
    edges_from_lines,
    edges_in_segments,
    edges_of,
    malformed_of,
    parse_edge_lines,
    text_edges_from_lines,
    validate_edge_lines,
)
from linkrank.sources.lines import list_text_files
from linkrank.sources.rank_state import STATE_COLUMNS, read_rank_state
from linkrank.sources.sinks import append_adjacency, initial_line, plain_line, write_adjacency


def edge_list(spark: SparkSession, base: str) -> DataFrame:
    """Typed edges of the edge-list folder: (file, line_no, src, dst), one per edge line."""
    return edges_from_lines(tables.edge_lines(spark, base))


def malformed_edge_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines that are neither blank, a comment nor an edge: (file, line_no, line, reason)."""
    return validate_edge_lines(tables.edge_lines(spark, base))


def quarantine_edge_lines(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write the malformed lines to a quarantine table (Parquet) and return them from it."""
    path = path or output_dir(spark, "edge-quarantine")
    malformed_edge_lines(spark, base).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def edge_file_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per edge file: table rows, distinct lines by kind, duplicates, sources, last line, landing.

    The first aggregate folds copies of a line together (keyed by file and line number, so no
    key is hot; a line's kind is a number there, so that nothing is sorted); the second is a partial
    aggregate per file.
    """
    lines = classify_edge_lines(
        tables.edge_lines(spark, base).select("file", "line_no", "line", "landed")
    )
    kinds = ["blank", "comment", "edge", "malformed"]
    numbered = F.array_position(F.array(*map(F.lit, kinds)), F.col("kind")).alias("kind")
    # A fixed number of partitions, since Spark would merge these narrow rows into few large ones.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_line = by_line(lines.select("file", "line_no", numbered, "src", "landed"), partitions).agg(
        F.count("*").alias("copies"),
        F.first("kind").alias("kind"),
        F.first("src").alias("src"),
        F.max("landed").alias("landed"),
    )

    def kind_count(kind: str) -> F.Column:
        return F.count_if(F.col("kind") == kinds.index(kind) + 1).cast("bigint")

    return per_line.groupBy("file").agg(
        F.sum("copies").cast("bigint").alias("table_rows"),
        F.count("*").cast("bigint").alias("lines"),
        (F.sum("copies") - F.count("*")).cast("bigint").alias("duplicate_rows"),
        kind_count("blank").alias("blank_lines"),
        kind_count("comment").alias("comment_lines"),
        kind_count("edge").alias("edge_lines"),
        kind_count("malformed").alias("malformed_lines"),
        F.count_distinct(F.when(F.col("kind") == kinds.index("edge") + 1, F.col("src"))).cast("bigint").alias(
            "sources"
        ),
        F.max("line_no").cast("bigint").alias("max_line_no"),
        F.max("landed").alias("landed"),
    )


def graph_summary(spark: SparkSession, base: str) -> DataFrame:
    """One-row profile of the edge-list graph.

    Edges are first folded to (src, dst, n); each pair then adds to a per-node row for both of
    its ends, and a final global aggregate (partial per task) gives the single row.
    """
    edges = edge_list(spark, base)
    pairs = edges.groupBy("src", "dst").agg(F.count("*").alias("n"))
    ends = pairs.select(
        F.col("src").alias("id"),
        F.col("n").alias("out_n"),
        F.lit(0).cast("bigint").alias("in_n"),
        F.lit(1).cast("bigint").alias("out_pairs"),
        F.when(F.col("src") == F.col("dst"), F.col("n")).otherwise(0).alias("self_n"),
    ).unionByName(
        pairs.select(
            F.col("dst").alias("id"),
            F.lit(0).cast("bigint").alias("out_n"),
            F.col("n").alias("in_n"),
            F.lit(0).cast("bigint").alias("out_pairs"),
            F.lit(0).cast("bigint").alias("self_n"),
        )
    )
    nodes = ends.groupBy("id").agg(
        F.sum("out_n").alias("out_n"),
        F.sum("in_n").alias("in_n"),
        F.sum("out_pairs").alias("out_pairs"),
        F.sum("self_n").alias("self_n"),
    )
    return nodes.agg(
        F.coalesce(F.sum("out_n"), F.lit(0)).cast("bigint").alias("edges"),
        F.coalesce(F.sum("out_pairs"), F.lit(0)).cast("bigint").alias("distinct_edges"),
        F.coalesce(F.sum("self_n"), F.lit(0)).cast("bigint").alias("self_loops"),
        F.count("*").cast("bigint").alias("nodes"),
        F.count_if(F.col("out_n") == 0).cast("bigint").alias("dangling"),
        F.count_if(F.col("in_n") == 0).cast("bigint").alias("source_only"),
        F.coalesce(F.max("out_n"), F.lit(0)).cast("bigint").alias("max_out_degree"),
        F.coalesce(F.max("in_n"), F.lit(0)).cast("bigint").alias("max_in_degree"),
    )


def out_degree(spark: SparkSession, base: str) -> DataFrame:
    """(id, out_degree, distinct_targets) for every source of the edge-list graph."""
    return g.out_degree(edge_list(spark, base))


def dangling_nodes(spark: SparkSession, base: str) -> DataFrame:
    """Nodes that are linked to but link nowhere: (id, in_degree, sources)."""
    return g.dangling_nodes(edge_list(spark, base))


def source_only_nodes(spark: SparkSession, base: str) -> DataFrame:
    """Nodes that link out but are never linked to: (id, out_degree)."""
    return g.source_only_nodes(edge_list(spark, base))


def repeated_edges(spark: SparkSession, base: str) -> DataFrame:
    """Edges found on more than one line: (src, dst, copies, files, self_loop)."""
    return g.repeated_edges(edge_list(spark, base))


def hub_sources(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` sources with the most edges, and how the rank loop will split them.

    (rank_position, id, out_degree, edge_share, salts): ``edge_share`` is the source's part of
    all edges and ``salts`` the number of pieces its edges are hashed into by the rank loop
    (1 means not split).  Degrees come from a partial aggregate; the total is one scalar.
    """
    degrees = g.out_degree(edge_list(spark, base)).select("id", "out_degree")
    degrees = materialize(degrees, reliable=False)
    total = degrees.agg(F.sum("out_degree")).first()[0] or 0
    chunk = hub_chunk(total)
    top = degrees.orderBy(F.col("out_degree").desc(), F.col("id").asc()).limit(k)
    order = Window.orderBy(F.col("out_degree").desc(), F.col("id").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank_position"),
        "id",
        "out_degree",
        (F.col("out_degree") / F.lit(float(total))).alias("edge_share"),
        F.greatest(F.lit(1), F.ceil(F.col("out_degree") / F.lit(chunk))).cast("int").alias("salts"),
    )


def prepare_graph_job(
    spark: SparkSession, base: str, path: str | None = None, strict: bool = False
) -> DataFrame:
    """The preprocessing job: edge-list folder to round-0 state, written in the initial layout.

    Malformed lines go to ``<path>-quarantine`` (or, with ``strict``, fail the job).  The state
    is written to a new folder (an existing one is an error), each file ordered by id.  Returns
    the rows written, with the text of each line: (id, rank, links, line).
    """
    path = path or output_dir(spark, "round-0")
    parsed = parse_edge_lines(tables.edge_lines(spark, base))
    if not strict:
        parsed = materialize(parsed, reliable=False)
        malformed_of(parsed).write.mode("errorifexists").parquet(path + "-quarantine")
    state = g.prepare_graph(edges_of(parsed, strict=strict))
    rows = materialize(state.withColumn("line", initial_line()), reliable=False)
    write_adjacency(rows, path)
    release(parsed)
    return rows


def edge_script_job(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Group consecutive edges of a source, in file order, into plain-layout rows.

    Runs never span files and a source that comes back later in a file starts a new run.  The
    rows are appended to the dataset at ``path`` (a new folder by default) without merging,
    range-partitioned and sorted by (file, run_start) so each file's rows keep their order.
    Returns (file, run_start, id, rank, links, line).
    """
    path = path or output_dir(spark, "script-rows")
    edges = edges_in_segments(tables.edge_lines(spark, base), g.DEFAULT_SEGMENT_LINES)
    runs = g.adjacency_runs(edges, segment="segment").select(
        "file", "run_start", "id", F.lit(1.0).alias("rank"), "links", plain_line().alias("line")
    )
    (
        runs.repartitionByRange("file", "run_start")
        .sortWithinPartitions("file", "run_start")
        .select(F.col("line").alias("value"))
        .write.mode("append")
        .text(path)
    )
    return runs


def append_round0_rows(spark: SparkSession, base: str, folder: str) -> DataFrame:
    """Append the edge graph's round-0 rows, plain layout, to an existing state folder.

    Existing files are left as they are and nothing is merged.  Returns every state row of the
    folder afterwards with its ``origin``: 'existing' for rows of files that were there before,
    'appended' for the new ones.  Only file paths are listed on the driver.
    """
    before = list_text_files(spark, folder)
    rows = g.prepare_graph(edge_list(spark, base))
    append_adjacency(rows, folder)
    # Spark begins a local path with file:/ in one place and with file:/// in another
    path = F.regexp_replace("file", "^([^:/]+:)/+", "$1/").alias("path")
    existing = spark.createDataFrame([(name, True) for name in before], "file string, old boolean").select(path, "old")
    return read_rank_state(spark, folder).select(path, *STATE_COLUMNS).join(existing, "path", "left").select(
        "id",
        "rank",
        "links",
        F.when(F.col("old"), "existing").otherwise("appended").alias("origin"),
    )


def edges_to_ranks(spark: SparkSession, base: str) -> DataFrame:
    """Edge-list folder to round-0 state to nine rounds: (id, rank, links) of every node."""
    return pagerank_edges(edge_list(spark, base), DEFAULT_ITERATIONS)


def text_edges_to_ranks(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Nine rounds over an edge list whose node ids are text: (id, rank, links).

    Ids are compared exactly as written, so ``7`` and ``007`` are two nodes.  Lines with one token
    are written to a quarantine table.
    """
    lines = tables.edge_lines(spark, base)
    malformed = validate_edge_lines(lines).where("reason = 'one_token'")
    malformed.write.mode("errorifexists").parquet(path or output_dir(spark, "edge-quarantine"))
    return pagerank_edges(text_edges_from_lines(lines), DEFAULT_ITERATIONS)


def strongest_supporters(edges: DataFrame, rounds: int = DEFAULT_ITERATIONS) -> DataFrame:
    """For each node with an in-edge, the node that passes it the most rank in the last round.

    Columns: id, rank (after ``rounds`` rounds), supporters (distinct nodes that link to it),
    top_supporter and support.  Supports within 1e-12 relative of the largest are equal; the
    lowest id among them is named.
    """
    graph = prepare_rank_graph(edges)
    before = source_ranks(graph)
    if rounds > 1:
        before = iterate_ranks(graph, before, rounds - 1)[-1]
    share = before.where("out_degree is not null").select(
        F.col("id").alias("src"), (F.col("rank") / F.col("out_degree")).alias("share")
    )
    pairs = graph.edges.groupBy("src", "dst").agg(F.count("*").alias("edges"))
    passed = materialize(pairs.join(share, "src").select("src", "dst", (F.col("edges") * F.col("share")).alias("passed")))
    largest = passed.groupBy("dst").agg(F.count("*").alias("supporters"), F.max("passed").alias("support"))
    named = (
        passed.join(largest, "dst")
        .where(F.col("passed") >= F.col("support") * (1 - 1e-12))
        .groupBy(F.col("dst").alias("id"))
        .agg(F.first("supporters").alias("supporters"), F.min("src").alias("top_supporter"), F.first("support").alias("support"))
    )
    ranks = rank_round(graph, before).select("id", "rank")
    return ranks.join(named, "id").select("id", "rank", "supporters", "top_supporter", "support")


def rank_supporters(spark: SparkSession, base: str) -> DataFrame:
    """Who passes each node of the edge-list graph the most rank in round nine."""
    return strongest_supporters(edge_list(spark, base))


def top_ranked_nodes(spark: SparkSession, base: str) -> DataFrame:
    """The twenty highest-ranked nodes after nine rounds: (rank_position, id, rank)."""
    ranks = pagerank_edges(
        edge_list(spark, base), DEFAULT_ITERATIONS, with_links=False
    )
    return top_ranked(ranks, 20)


def pagerank_history_job(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Rounds 0..9 of the edge-list graph, written partitioned by iteration and read back."""
    path = path or output_dir(spark, "history")
    return pagerank_history(
        edge_list(spark, base), DEFAULT_ITERATIONS, path=path
    )


def _round_ranks(spark: SparkSession, base: str) -> list[DataFrame]:
    """The ranks of rounds 0..9 (round 0: sources with 1.0)."""
    graph = prepare_rank_graph(edge_list(spark, base))
    ranks0 = source_ranks(graph)
    rounds = [ranks0] + iterate_ranks(graph, ranks0, DEFAULT_ITERATIONS, keep_each=True)
    release(graph.edges)
    return rounds


def _stack(rounds: list[DataFrame], first: int = 0) -> DataFrame:
    stacked = None
    for k, ranks in enumerate(rounds):
        if k < first:
            continue
        tagged = ranks.select(F.lit(k).alias("iteration"), "id", "rank", "out_degree")
        stacked = tagged if stacked is None else stacked.unionByName(tagged)
    return stacked


def top_ranked_per_round(spark: SparkSession, base: str) -> DataFrame:
    """The ten highest-ranked nodes in each round 1..9: (iteration, rank_position, id, rank)."""
    rounds = _round_ranks(spark, base)
    return top_ranked(_stack(rounds, first=1), 10, partition_by="iteration")


def rank_mass_by_round(spark: SparkSession, base: str) -> DataFrame:
    """Per round 0..9: nodes, total rank, rank on dangling nodes, smallest and largest rank."""
    return _stack(_round_ranks(spark, base)).groupBy("iteration").agg(
        F.count("*").cast("bigint").alias("nodes"),
        F.sum("rank").alias("total_rank"),
        F.coalesce(
            F.sum(F.when(F.col("out_degree").isNull(), F.col("rank"))), F.lit(0.0)
        ).alias("dangling_rank"),
        F.min("rank").alias("min_rank"),
        F.max("rank").alias("max_rank"),
    )


def rank_changes_by_round(spark: SparkSession, base: str) -> DataFrame:
    """Per round 1..9: largest, mean and total |r_k - r_(k-1)| over the nodes of round k.

    Each round's ranks meet the previous round's in one aggregate keyed by (round, id): a round
    k row carries its rank as ``cur``, a round k-1 row is shifted to k and carries ``prev``.
    """
    rounds = _round_ranks(spark, base)
    stacked = _stack(rounds)
    cur = stacked.select("iteration", "id", F.col("rank").alias("cur"), F.lit(0.0).alias("prev"))
    prev = stacked.where(F.col("iteration") < DEFAULT_ITERATIONS).select(
        (F.col("iteration") + 1).alias("iteration"),
        "id",
        F.lit(None).cast("double").alias("cur"),
        F.col("rank").alias("prev"),
    )
    per_node = (
        cur.unionByName(prev)
        .groupBy("iteration", "id")
        .agg(F.max("cur").alias("cur"), F.sum("prev").alias("prev"))
        .where(F.col("cur").isNotNull() & (F.col("iteration") >= 1))
        .select("iteration", F.abs(F.col("cur") - F.col("prev")).alias("change"))
    )
    return per_node.groupBy("iteration").agg(
        F.max("change").alias("max_abs_change"),
        F.avg("change").alias("mean_abs_change"),
        F.sum("change").alias("total_change"),
    )


def pagerank_fixed_point(spark: SparkSession, base: str, tolerance: float = 1e-7) -> DataFrame:
    """The edge-list graph ranked to the fixed point of the damped update: (id, rank, rounds)."""
    return rank_fixed_point(edge_list(spark, base), tolerance)
