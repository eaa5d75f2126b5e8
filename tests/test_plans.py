"""Plan shape: no Python in the hot path, no edge shuffle inside a round, pruned scans."""

from __future__ import annotations

import re

import pytest

from linkrank.plans import basket, edge_graph, saved_state
from linkrank.plans.pagerank import prepare_rank_graph, rank_round, source_ranks

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        edge_graph.edge_list,
        edge_graph.graph_summary,
        edge_graph.edge_file_audit,
        saved_state.state_rows,
        saved_state.pagerank_step,
        basket.basket_edges_job,
    ],
)
def test_jobs_stay_in_the_jvm(spark, data_dir, job):
    plan = executed_plan(job(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES), plan


def _round_plan(spark, graph):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return executed_plan(rank_round(graph, source_ranks(graph)))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


SHARES_EXCHANGE = r"Exchange hashpartitioning\(src#\d+L, salt#\d+, \d+\), ENSURE_REQUIREMENTS"


def test_round_does_not_reshuffle_edges(spark, data_dir):
    edges = basket.basket_edges_job(spark, f"{data_dir}/sf0.001")
    graph = prepare_rank_graph(edges)
    graph.broadcast_share_rows = 0
    plan = _round_plan(spark, graph)
    # Only the shares are shuffled onto the edge partitioning; the kept edges are read in place.
    assert len(re.findall(SHARES_EXCHANGE, plan)) == 1, plan
    assert "ShuffledHashJoin" in plan


def test_small_shares_are_broadcast(spark, data_dir):
    edges = basket.basket_edges_job(spark, f"{data_dir}/sf0.001")
    graph = prepare_rank_graph(edges)
    assert graph.share_rows <= graph.broadcast_share_rows
    plan = _round_plan(spark, graph)
    assert "BroadcastHashJoin" in plan and not re.findall(SHARES_EXCHANGE, plan), plan


def test_edge_parse_reads_only_needed_columns(spark, data_dir):
    plan = executed_plan(edge_graph.edge_list(spark, f"{data_dir}/sf0.001"))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "landed" not in schema and "line" in schema


@pytest.mark.parametrize("job", [edge_graph.edge_list, edge_graph.edge_file_audit])
def test_lines_are_dealt_out_before_copies_are_folded(spark, data_dir, job):
    plan = executed_plan(job(spark, f"{data_dir}/sf0.001"))
    assert plan.rindex("Aggregate") < plan.rindex("Exchange hashpartitioning(file"), plan
    assert "SortAggregate" not in plan, plan


def test_top_k_is_a_take_ordered(spark, data_dir):
    plan = executed_plan(basket.basket_rank_top20(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in plan
