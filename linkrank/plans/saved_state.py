"""Jobs over a saved rank-state folder: parse, validate, inspect and continue a ranking.

A saved state may hold several rows per id (ranked files, seed files and appended files of the
same run); every operator here treats each row on its own until the round merges them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import graph as g
from linkrank.operators import rank as r
from linkrank.plans import tables
from linkrank.plans.pagerank import DEFAULT_ITERATIONS, attach_adjacency, pagerank_rounds
from linkrank.plans.rounds import run_rounds_to_folders
from linkrank.session import materialize, output_dir
from linkrank.sources.rank_state import (
    STATE_COLUMNS,
    classify_state_lines,
    repair_self_links,
    state_from_lines,
    validate_rank_lines,
)
from linkrank.sources.sinks import write_rank_state

RESUMED_FROM_ROUND = 5


def state_rows(spark: SparkSession, base: str) -> DataFrame:
    """(file, line_no, id, rank, links) for every readable line of the saved state."""
    return state_from_lines(tables.rank_lines(spark, base))


def state(spark: SparkSession, base: str) -> DataFrame:
    """(id, rank, links) rows of the saved state; ids may repeat."""
    return state_rows(spark, base).select(*STATE_COLUMNS)


def malformed_rank_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines that are not state rows: (file, line_no, line, reason)."""
    return validate_rank_lines(tables.rank_lines(spark, base))


def quarantine_rank_lines(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write the malformed state lines to a quarantine table and return them from it."""
    path = path or output_dir(spark, "state-quarantine")
    malformed_rank_lines(spark, base).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def repair_state_job(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Mend state lines with false ``1.0`` links: (file, line_no, id, rank, links, repaired).

    The readable rows are written as a state folder, ``<path>/state``, that the ranking job can
    start from, and all other lines to ``<path>/quarantine``.  The input stays as it is.
    """
    path = path or output_dir(spark, "repaired-state")
    mended = materialize(repair_self_links(tables.rank_lines(spark, base)).where("kind != 'blank'"))
    rejected = mended.where("kind = 'malformed'").select("file", "line_no", "line", "reason")
    rejected.write.mode("errorifexists").parquet(f"{path}/quarantine")
    rows = mended.where("kind = 'state'").select("file", "line_no", *STATE_COLUMNS, "repaired")
    write_rank_state(rows, f"{path}/state")
    return rows


def adjacency_to_edges(spark: SparkSession, base: str) -> DataFrame:
    """One (src, dst) per link entry of every state row."""
    return g.adjacency_to_edges(state(spark, base))


def rank_contributions(spark: SparkSession, base: str) -> DataFrame:
    """(src, dst, contribution): each state row's rank split over its link entries."""
    return r.rank_contributions(state(spark, base))


def sum_contributions(spark: SparkSession, base: str) -> DataFrame:
    """(id, inbound): the total share arriving at each node in one round."""
    return r.sum_contributions(r.rank_contributions(state(spark, base)))


def merge_links(spark: SparkSession, base: str) -> DataFrame:
    """(id, links): one ascending list per id with links in some row."""
    return g.merge_links(state(spark, base))


def attach_links(spark: SparkSession, base: str) -> DataFrame:
    """(id, inbound, links) for every id that receives a share or has links."""
    rows = state(spark, base)
    return r.attach_links(r.sum_contributions(r.rank_contributions(rows)), g.merge_links(rows))


def pagerank_step(spark: SparkSession, base: str) -> DataFrame:
    """One round over the saved state: (id, rank, links)."""
    return r.pagerank_step(state(spark, base))


def state_duplicate_ids(spark: SparkSession, base: str) -> DataFrame:
    """Ids on more than one state row: (id, state_rows, files, total_rank, total_links)."""
    return (
        state_rows(spark, base)
        .groupBy("id")
        .agg(
            F.count("*").alias("state_rows"),
            F.count_distinct("file").alias("files"),
            F.sum("rank").alias("total_rank"),
            F.sum(F.size("links")).cast("bigint").alias("total_links"),
        )
        .where(F.col("state_rows") > 1)
    )


def vanishing_state_rows(spark: SparkSession, base: str) -> DataFrame:
    """State rows whose id has no links in any row and that no row links to.

    Such rows are gone after one round.  Two anti joins against distinct id sets; neither side
    carries the link arrays.  Returns (file, line_no, id, rank).
    """
    rows = state_rows(spark, base)
    linking = rows.where(F.size("links") > 0).select("id").distinct()
    linked = rows.select(F.explode("links").alias("id")).distinct()
    return (
        rows.select("file", "line_no", "id", "rank")
        .join(linking, "id", "left_anti")
        .join(linked, "id", "left_anti")
        .select("file", "line_no", "id", "rank")
    )


def write_rank_state_job(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write one round over the saved state in the ranked layout; return (id, line) read back."""
    path = path or output_dir(spark, "ranked")
    write_rank_state(r.pagerank_step(state(spark, base)), path)
    written = spark.read.text(path).withColumnRenamed("value", "line")
    return classify_state_lines(written).where("kind = 'state'").select("id", "line")


def pagerank_job(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """The ranking job: nine rounds over the saved state, each round written to its folder.

    Malformed lines go to ``<path>/quarantine``.  Round k is written in the ranked layout to
    ``<path>/round-k`` (each file ordered by id); an error in any round stops the job,
    and running it again on the same ``path`` continues after the last committed round.
    Returns the round-9 state (id, rank, links).
    """
    path = path or output_dir(spark, "pagerank")
    malformed_rank_lines(spark, base).write.mode("overwrite").parquet(f"{path}/quarantine")
    return run_rounds_to_folders(spark, state(spark, base), 0, DEFAULT_ITERATIONS, path)


def resume_pagerank(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Finish a nine-round run whose committed round 5 is the saved state: rounds 6 to 9.

    Rounds already committed under ``path`` are kept; a round folder without its commit marker
    is written again.  Returns the round-9 state (id, rank, links).
    """
    path = path or output_dir(spark, "resume")
    return run_rounds_to_folders(
        spark, state(spark, base), RESUMED_FROM_ROUND, DEFAULT_ITERATIONS, path
    )


def text_state_ranks(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Nine rounds over a saved state whose node ids are text, as the converter writes them: (id, rank, links).

    False ``1.0`` links are dropped first, as in :func:`repair_state_job`.  Lines without a rank go to
    ``<path>/quarantine``, and every round to its folder, so that a stopped run on ``path`` continues.
    """
    path = path or output_dir(spark, "text-ranks")
    mended = repair_self_links(tables.rank_lines(spark, base), id_type="string")
    rejected = mended.where("kind = 'malformed'").select("file", "line_no", "line", "reason")
    rejected.write.mode("overwrite").parquet(f"{path}/quarantine")
    return run_rounds_to_folders(spark, mended.where("kind = 'state'").select(*STATE_COLUMNS), 0, DEFAULT_ITERATIONS, path)
