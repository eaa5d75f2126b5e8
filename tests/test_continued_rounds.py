"""Continued histories, monthly and text graphs, mended states and supporters against plain Python."""

from __future__ import annotations

import datetime
from collections import Counter, defaultdict

import pytest

from linkrank.plans import edge_graph, saved_state
from linkrank.plans.history import compare_continued
from linkrank.plans.pagerank import pagerank_edges, pagerank_history
from linkrank.sources.edge_list import text_edges_from_lines
from linkrank.sources.rank_state import read_rank_state


def plain_ranks(edges, rounds=9):
    """Every node's rank after some rounds, one edge at a time."""
    degree = Counter(u for u, _ in edges)
    rank = {u: 1.0 for u in degree}
    for _ in range(rounds):
        inbound = defaultdict(float, {n: 0.0 for edge in edges for n in edge})
        for u, v in edges:
            inbound[v] += rank[u] / degree[u]
        rank = {n: 0.2 + 0.85 * x for n, x in inbound.items()}
    return rank


EDGES = [(1, 2), (1, 2), (1, 3), (2, 1), (3, 3), (3, 4), (5, 1), (6, 1)]


def test_every_round_of_a_faultless_history_leads_to_its_last(spark, scratch):
    edges = spark.createDataFrame(EDGES, "src bigint, dst bigint")
    rounds = pagerank_history(edges).selectExpr("'own' run", "*")
    found = compare_continued(rounds.unionByName(rounds), f"{scratch}/rounds").collect()
    assert sorted((r["start_iteration"], r["id"]) for r in found) == [(s, i) for s in range(9) for i in range(1, 7)]
    assert all(abs(r["rank_change"]) < 1e-9 for r in found)
    again = spark.read.parquet(f"{scratch}/rounds/iteration=4").where("start_iteration = 0")
    assert {r["id"]: r["rank"] for r in again.collect()} == pytest.approx(plain_ranks(EDGES, 4))


def test_a_history_without_its_last_round_or_without_a_node(spark, scratch):
    rows = [("a", 7, 1, 1.0, [2, None]), ("b", 8, 1, 1.0, [1]), ("b", 9, 2, 5.0, [])]
    history = spark.createDataFrame(rows, "run string, iteration int, id bigint, rank double, links array<bigint>")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in compare_continued(history, f"{scratch}/rounds").collect()}
    assert found == {
        ("a", 7, 1): (0.2, None, None),
        ("a", 7, 2): (pytest.approx(0.37), None, None),
        ("b", 8, 1): (pytest.approx(1.05), None, None),
        ("b", 8, 2): (None, 5.0, None),
    }


def test_text_ids_are_compared_as_written(spark):
    texts = ["7 007", "007\t+7 extra", "É é", "é É", "# a b", "alone", "", "b\u00a0c d", "7 007"]
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "file string, line_no bigint, line string")
    rows = {r["id"]: (r["rank"], r["links"]) for r in pagerank_edges(text_edges_from_lines(lines.union(lines))).collect()}
    edges = [("7", "007"), ("7", "007"), ("007", "+7"), ("É", "é"), ("é", "É"), ("b\u00a0c", "d")]
    assert {n: r for n, (r, _) in rows.items()} == pytest.approx(plain_ranks(edges))
    assert rows["7"][1] == ["007", "007"] and rows["d"][1] == []


def test_false_links_are_dropped_and_the_rest_set_aside(spark, scratch):
    texts = ["5 0.2 5 1.0 6", "5 0.2 6", "5 1.0 1.0", "5 0.2 6 1.0", "5 1 5 1.0 5 1.0", "5", " ", "5 1 05 1.0"]
    table = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "file string, line_no bigint, line string")
    table.union(table).write.parquet(f"{scratch}/rank_lines.parquet")
    rows = saved_state.repair_state_job(spark, scratch, f"{scratch}/out").collect()
    assert sorted((r["line_no"], r["links"], r["repaired"]) for r in rows) == [(0, [5, 6], True), (1, [6], False), (4, [5, 5], True)]
    assert read_rank_state(spark, f"{scratch}/out/state", strict=True).count() == 3
    aside = spark.read.parquet(f"{scratch}/out/quarantine").collect()
    assert sorted((r["line_no"], r["reason"]) for r in aside) == [(2, "bad_link"), (3, "bad_link"), (5, "one_token"), (7, "bad_link")]


def test_the_strongest_supporter_of_each_node(spark):
    found = edge_graph.strongest_supporters(spark.createDataFrame(EDGES, "src bigint, dst bigint")).collect()
    before, after, degree = plain_ranks(EDGES, 8), plain_ranks(EDGES, 9), Counter(u for u, _ in EDGES)
    want = {}
    for node in {v for _, v in EDGES}:
        passed = {u: EDGES.count((u, node)) * before[u] / degree[u] for u, v in EDGES if v == node}
        top = min(u for u, x in passed.items() if x >= max(passed.values()) * (1 - 1e-12))
        want[node] = (pytest.approx(after[node]), len(passed), top, pytest.approx(max(passed.values())))
    assert {r["id"]: tuple(r)[1:] for r in found} == want
