"""Compare the saved rounds of ranking runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.rank import DEFAULT_ALPHA, DEFAULT_BONUS
from linkrank.plans import tables
from linkrank.plans.pagerank import DEFAULT_ITERATIONS
from linkrank.session import output_dir


def compare_runs(history: DataFrame, first: str, second: str) -> DataFrame:
    """Each node's rank in both runs and their difference, for every round that both have.

    ``history`` has run, iteration, id and rank; repeated rows count once.  Columns: iteration, id, the
    two ranks as ``<run>_rank`` (null where a run lacks the node) and rank_change, the second run's
    rank less the first's.
    """
    own = history.where(F.col("run").isin(first, second)).select("run", "iteration", "id", "rank")
    shared = own.groupBy("iteration").agg(F.count_distinct("run").alias("runs")).where("runs = 2")
    rank_of = [F.max(F.when(F.col("run") == run, F.col("rank"))).alias(f"{run}_rank") for run in (first, second)]
    return (
        own.join(shared.select("iteration"), "iteration", "left_semi")
        .groupBy("iteration", "id")
        .agg(*rank_of)
        .withColumn("rank_change", F.col(f"{second}_rank") - F.col(f"{first}_rank"))
    )


def round_diff(spark: SparkSession, base: str) -> DataFrame:
    """How a resumed ranking run differs from an unbroken one, round by round."""
    return compare_runs(tables.table(spark, base, "rank_history"), "unbroken", "resumed")


def continue_rounds(
    history: DataFrame, path: str, last_round: int = DEFAULT_ITERATIONS, alpha: float = DEFAULT_ALPHA, bonus: float = DEFAULT_BONUS
) -> DataFrame:
    """Continue every saved round of ``history`` (run, iteration, id, rank, links) to ``last_round``.

    All starts advance together: round k applies one update to what round k - 1 made of the earlier
    starts and to the saved round k - 1 itself.  Each is written to ``<path>/iteration=<k>`` before
    the next begins, so any of them is a state to start from.  Repeated rows count once and null
    links are ignored.  Returns (run, start_iteration, id, rank, links) after ``last_round``.
    """
    spark = history.sparkSession
    key = ["run", "start_iteration", "id"]
    saved = history.dropDuplicates(["run", "iteration", "id"]).select(
        "run", F.col("iteration").alias("start_iteration"), "id", "rank", F.array_compact("links").alias("links")
    )
    current = saved.where("false")
    for k in range(1, last_round + 1):
        state = current.unionByName(saved.where(F.col("start_iteration") == k - 1))
        sent = state.select("run", "start_iteration", F.explode("links").alias("id"), (F.col("rank") / F.size("links")).alias("share"))
        inbound = sent.groupBy(*key).agg(F.sum("share").alias("inbound"))
        linking = state.where(F.size("links") > 0).select(*key, "links")
        following = inbound.join(linking, key, "full_outer").select(
            *key,
            (F.lit(bonus) + F.lit(alpha) * F.coalesce("inbound", F.lit(0.0))).alias("rank"),
            F.coalesce("links", F.array().cast("array<bigint>")).alias("links"),
        )
        following.write.mode("errorifexists").parquet(f"{path}/iteration={k}")
        current = spark.read.parquet(f"{path}/iteration={k}")
    return current


def compare_continued(history: DataFrame, path: str, last_round: int = DEFAULT_ITERATIONS) -> DataFrame:
    """Each node's rank in ``last_round`` as continued from every saved round and as saved.

    Columns: run, start_iteration, id, resumed_rank, stored_rank and rank_change (resumed less stored);
    a rank is null where that round lacks the node.  ``path`` receives the continued rounds.
    """
    resumed = continue_rounds(history, path, last_round).select(
        "run", "start_iteration", "id", F.col("rank").alias("resumed_rank")
    )
    starts = history.where(F.col("iteration") < last_round).select("run", F.col("iteration").alias("start_iteration")).distinct()
    stored = (
        history.where(F.col("iteration") == last_round)
        .groupBy("run", "id")
        .agg(F.first("rank").alias("stored_rank"))
        .join(F.broadcast(starts), "run")  # a row for each run and round
    )
    return resumed.join(stored, ["run", "start_iteration", "id"], "full_outer").select(
        "run", "start_iteration", "id", "resumed_rank", "stored_rank", (F.col("resumed_rank") - F.col("stored_rank")).alias("rank_change")
    )


def history_resume(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """From which saved rounds a ranking run can restart and still reach its stored last round."""
    return compare_continued(tables.table(spark, base, "rank_history"), path or output_dir(spark, "continued-rounds"))
