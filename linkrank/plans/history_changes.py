"""Store a saved rank history as changes from round to round, and rebuild any round from them.

Ranks settle and links hardly ever change, so most of a round repeats the one before.  The changes hold
each difference once: a table that any round can be read from, at a fraction of the size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.plans import tables
from linkrank.session import output_dir

# Runs and rounds up to this number are broadcast; more of them are joined by a shuffle.
BROADCAST_ROUNDS = 100_000


def stored_rounds(history: DataFrame) -> DataFrame:
    """(run, iteration, before, after): each stored round with the run's neighbouring stored ones."""
    of_run = Window.partitionBy("run").orderBy("iteration")
    return (
        history.select("run", "iteration")
        .distinct()
        .withColumns({"before": F.lag("iteration").over(of_run), "after": F.lead("iteration").over(of_run)})
    )


def round_changes(history: DataFrame) -> DataFrame:
    """What each stored round changes against the run's previous stored one.

    ``history`` has run, iteration, id, rank and links; repeated rows count once.  Columns: run,
    iteration, id, change ('added', 'changed' or 'removed'), rank (null if removed) and links (null
    unless they are new or differ).  Nodes without a difference have no row.  A run's first stored
    round is compared with an empty one.  NaN equals NaN, and a null link equals a null link.

    A node's rounds meet in one task: the rows are shuffled once, by run and node.
    """
    rounds = stored_rounds(history)
    if rounds.count() <= BROADCAST_ROUNDS:
        rounds = F.broadcast(rounds)
    of_node = Window.partitionBy("run", "id").orderBy("iteration")
    states = (
        history.select("run", "iteration", "id", "rank", "links")
        .join(rounds, ["run", "iteration"])
        .repartition("run", "id")
        .dropDuplicates(["run", "id", "iteration"])
        .withColumns(
            {
                "last_seen": F.lag("iteration").over(of_node),
                "next_seen": F.lead("iteration").over(of_node),
                "same_rank": F.col("rank").eqNullSafe(F.lag("rank").over(of_node)),
                "same_links": F.col("links").eqNullSafe(F.lag("links").over(of_node)),
            }
        )
    )
    added = F.col("last_seen").isNull() | (F.col("last_seen") != F.col("before"))
    differs = ~(F.col("same_rank") & F.col("same_links"))
    here = F.when(
        added | differs,
        F.struct(
            "iteration",
            F.when(added, "added").otherwise("changed").alias("change"),
            "rank",
            F.when(added | ~F.col("same_links"), F.col("links")).alias("links"),
        ),
    )
    gone = F.when(
        F.col("after").isNotNull() & ~F.col("after").eqNullSafe(F.col("next_seen")),
        F.struct(
            F.col("after").alias("iteration"),
            F.lit("removed").alias("change"),
            F.lit(None).cast("double").alias("rank"),
            F.lit(None).cast(history.schema["links"].dataType).alias("links"),
        ),
    )
    return states.select("run", "id", F.explode(F.array_compact(F.array(here, gone))).alias("c")).select(
        "run", "c.iteration", "id", "c.change", "c.rank", "c.links"
    )


def rebuild_round(changes: DataFrame, run: str, iteration: int) -> DataFrame:
    """One stored round of a run, (id, rank, links), from the changes up to it.

    With a table written by :func:`write_changes` only the folders of these rounds are read.
    """
    until = changes.where((F.col("run") == run) & (F.col("iteration") <= iteration))
    latest = until.groupBy("id").agg(
        F.max_by(F.struct("change", "rank"), "iteration").alias("last"),
        F.max_by("links", F.when(F.col("links").isNotNull(), F.col("iteration"))).alias("links"),
    )
    return latest.where("last.change != 'removed'").select("id", "last.rank", "links")


def write_changes(history: DataFrame, path: str) -> DataFrame:
    """Write the changes of ``history`` to the new folder ``path``, by run and round, and read them back."""
    spark = history.sparkSession
    changes = round_changes(history)
    rows = changes.hint("rebalance", F.col("run"), F.col("iteration")).sortWithinPartitions("run", "iteration", "id")
    rows.write.mode("errorifexists").partitionBy("run", "iteration").parquet(path)
    return spark.read.schema(changes.schema).parquet(path).select(changes.columns)


def compact_history_job(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Store the saved rank history as changes; the history itself stays as it is."""
    return write_changes(tables.table(spark, base, "rank_history"), path or output_dir(spark, "history-changes"))
