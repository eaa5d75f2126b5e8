"""Random multigraphs against a brute-force evaluation of the update, plus its laws."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linkrank import pagerank_edges

ALPHA, BONUS = 0.85, 0.2


def brute_force(edges, rounds):
    out = defaultdict(list)
    for s, d in edges:
        out[s].append(d)
    nodes = {s for s, _ in edges} | {d for _, d in edges}
    ranks = {s: 1.0 for s in out}
    for _ in range(rounds):
        inbound = defaultdict(float)
        for s, targets in out.items():
            if s in ranks:
                for d in targets:
                    inbound[d] += ranks[s] / len(targets)
        ranks = {v: BONUS + ALPHA * inbound[v] for v in nodes}
    return ranks


edge_lists = st.lists(
    st.tuples(st.integers(0, 7), st.integers(0, 7)), min_size=1, max_size=25
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edges=edge_lists, rounds=st.integers(1, 9))
def test_matches_brute_force(spark, edges, rounds):
    df = spark.createDataFrame(edges, "src bigint, dst bigint").repartition(3)
    got = {r["id"]: r["rank"] for r in pagerank_edges(df, rounds, with_links=False).collect()}
    want = brute_force(edges, rounds)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-12)
    targets = {d for _, d in edges}
    for k, v in got.items():
        assert v >= BONUS - 1e-15
        if k not in targets:
            assert v == BONUS


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edges=edge_lists)
def test_total_rank_law(spark, edges):
    """total(k) = bonus * N + alpha * (total(k-1) - rank on dangling nodes in round k-1)."""
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    sources = {s for s, _ in edges}
    nodes = sources | {d for _, d in edges}
    prev = {r["id"]: r["rank"] for r in pagerank_edges(df, 3, with_links=False).collect()}
    cur = {r["id"]: r["rank"] for r in pagerank_edges(df, 4, with_links=False).collect()}
    dangling = sum(v for k, v in prev.items() if k not in sources)
    assert sum(cur.values()) == pytest.approx(
        BONUS * len(nodes) + ALPHA * (sum(prev.values()) - dangling), rel=1e-12
    )


def exact_fixed_point(edges):
    """Solve r = bonus + alpha * M^T r exactly (dense linear system; small graphs only)."""
    import numpy as np

    nodes = sorted({s for s, _ in edges} | {d for _, d in edges})
    index = {v: i for i, v in enumerate(nodes)}
    degree = defaultdict(int)
    for s, _ in edges:
        degree[s] += 1
    m = np.zeros((len(nodes), len(nodes)))
    for s, d in edges:
        m[index[d], index[s]] += 1.0 / degree[s]
    ranks = np.linalg.solve(np.eye(len(nodes)) - ALPHA * m, np.full(len(nodes), BONUS))
    return {v: ranks[index[v]] for v in nodes}


@settings(max_examples=1, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edges=st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5)), min_size=1, max_size=12))
def test_fixed_point_within_tolerance(spark, edges):
    from linkrank.plans.pagerank import rank_fixed_point

    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r["id"]: r["rank"] for r in rank_fixed_point(df, tolerance=1e-8).collect()}
    want = exact_fixed_point(edges)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-6)


def test_fixed_point_takes_few_rounds(spark):
    """Plain rounds need about a hundred here, because all rank stays in the graph."""
    from linkrank.plans.pagerank import rank_fixed_point

    draw = random.Random(5)
    edges = [(k, draw.randrange(60)) for k in range(60) for _ in range(4)]
    rows = rank_fixed_point(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()
    want = exact_fixed_point(edges)
    assert len(rows) == len(want)
    assert all(abs(row["rank"] - want[row["id"]]) <= 1e-7 * want[row["id"]] for row in rows)
    assert rows[0]["rounds"] <= 50
