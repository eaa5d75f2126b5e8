"""Small graphs with ranks worked out by hand from the update rule.

Defaults: initial rank 1.0, alpha 0.85, bonus 0.2.  Values are exact fractions shown to nine
decimals, so they are compared within 1e-9.
"""

from __future__ import annotations

import pytest

from linkrank import pagerank, pagerank_edges, pagerank_history, pagerank_step, prepare_graph
from linkrank.plans.pagerank import iterate_ranks, prepare_rank_graph, source_ranks

BASIC = [(1, 2), (1, 3), (2, 3), (3, 1), (4, 3), (4, 5)]
MULTI = [(1, 1), (1, 2), (1, 2), (2, 1)]
CYCLE = [(1, 2), (2, 3), (3, 1)]
CHAIN = [(1, 2), (2, 3)]

# round -> {id: rank}
EXPECTED = {
    "basic": {
        1: {1: 1.05, 2: 0.625, 3: 1.9, 4: 0.2, 5: 0.625},
        2: {1: 1.815, 2: 0.64625, 3: 1.2625, 4: 0.2, 5: 0.285},
        9: {1: 1.655407170, 2: 0.895586215, 3: 1.745453512, 4: 0.2, 5: 0.285},
    },
    "multi": {
        1: {1: 1.333333333, 2: 0.766666667},
        2: {1: 1.229444444, 2: 0.955555556},
        9: {1: 1.482872457, 2: 1.029382912},
    },
    "cycle": {
        1: {1: 1.05, 2: 1.05, 3: 1.05},
        2: {1: 1.0925, 2: 1.0925, 3: 1.0925},
        9: {1: 1.256127685, 2: 1.256127685, 3: 1.256127685},
    },
    "chain": {
        1: {1: 0.2, 2: 1.05, 3: 1.05},
        2: {1: 0.2, 2: 0.37, 3: 1.0925},
        9: {1: 0.2, 2: 0.37, 3: 0.5145},
    },
}
GRAPHS = {"basic": BASIC, "multi": MULTI, "cycle": CYCLE, "chain": CHAIN}


def edges_df(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


def as_dict(rows):
    return {r["id"]: r["rank"] for r in rows}


def assert_ranks(got, expected):
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-9), (k, got[k], v)


@pytest.mark.parametrize("name", sorted(GRAPHS))
@pytest.mark.parametrize("rounds", [1, 2, 9])
def test_edge_list_ranks(spark, name, rounds):
    got = pagerank_edges(edges_df(spark, GRAPHS[name]), rounds, with_links=False).collect()
    assert_ranks(as_dict(got), EXPECTED[name][rounds])


def test_links_and_round_zero(spark):
    rows = pagerank_edges(edges_df(spark, BASIC), 0).collect()
    assert {r["id"]: (r["rank"], list(r["links"])) for r in rows} == {
        1: (1.0, [2, 3]),
        2: (1.0, [3]),
        3: (1.0, [1]),
        4: (1.0, [3, 5]),
    }
    final = {r["id"]: list(r["links"]) for r in pagerank_edges(edges_df(spark, BASIC)).collect()}
    assert final[5] == [] and final[4] == [3, 5]
    multi = {r["id"]: list(r["links"]) for r in pagerank_edges(edges_df(spark, MULTI)).collect()}
    assert multi[1] == [1, 2, 2]


def test_nine_steps_equal_the_loop(spark):
    state = prepare_graph(edges_df(spark, BASIC))
    for _ in range(9):
        state = spark.createDataFrame(pagerank_step(state).collect(), state.schema)
    assert_ranks(as_dict(state.collect()), EXPECTED["basic"][9])
    assert_ranks(as_dict(pagerank(prepare_graph(edges_df(spark, BASIC))).collect()),
                 EXPECTED["basic"][9])


def test_odd_state_rows_act_separately(spark):
    state = spark.createDataFrame(
        [(1, 2.0, [2, 3]), (1, 4.0, [3]), (3, 5.0, []), (9, 7.0, [])],
        "id bigint, rank double, links array<bigint>",
    )
    one = {r["id"]: (r["rank"], list(r["links"])) for r in pagerank_step(state).collect()}
    assert set(one) == {1, 2, 3}
    assert one[1][0] == pytest.approx(0.2) and one[1][1] == [2, 3, 3]
    assert one[2][0] == pytest.approx(1.05) and one[2][1] == []
    assert one[3][0] == pytest.approx(4.45)
    for rounds in (2, 5):
        got = as_dict(pagerank(state, rounds).collect())
        assert_ranks(got, {1: 0.2, 2: 0.256666667, 3: 0.313333333})


def test_history_and_resume(spark, scratch):
    edges = edges_df(spark, BASIC)
    history = pagerank_history(edges, 9, path=f"{scratch}/history")
    rows = history.collect()
    assert {r["iteration"] for r in rows} == set(range(10))
    assert len([r for r in rows if r["iteration"] == 0]) == 4
    round9 = {r["id"]: r["rank"] for r in rows if r["iteration"] == 9}
    assert_ranks(round9, EXPECTED["basic"][9])
    # A saved round is a start state: round 5 plus four rounds is round 9.
    round5 = history.where("iteration = 5").select("id", "rank", "links")
    assert_ranks(as_dict(pagerank(round5, 4).collect()), EXPECTED["basic"][9])


def test_hub_salting_changes_nothing(spark):
    """Forcing every source onto several salts gives the same ranks as no salting."""
    pairs = [(1, d) for d in range(2, 40)] + [(d, 1) for d in range(2, 40, 3)] + [(5, 7), (7, 5)]
    edges = edges_df(spark, pairs)
    plain = as_dict(iterate_ranks(g := prepare_rank_graph(edges), source_ranks(g), 9)[-1].collect())
    salted_graph = prepare_rank_graph(edges, chunk=3, max_hubs=0)
    salted_graph.broadcast_share_rows = 0  # also take the shuffled-join path
    assert salted_graph.degrees.where("salts > 1").count() > 0
    salted = as_dict(iterate_ranks(salted_graph, source_ranks(salted_graph), 9)[-1].collect())
    assert set(plain) == set(salted)
    for k in plain:
        assert salted[k] == pytest.approx(plain[k], rel=1e-12)


def test_empty_edge_list(spark):
    empty = edges_df(spark, [])
    assert pagerank_edges(empty).collect() == []
    assert pagerank_edges(empty).columns == ["id", "rank", "links"]


def test_basket_edges_with_repeats_and_small_pieces(spark):
    from linkrank.plans.basket import basket_edges

    rows = [
        (1, 1, 10), (1, 2, 11), (1, 2, 11), (1, 2, 11), (1, 3, 12), (1, 3, 10), (1, 4, 10),
        (2, 1, 20), (2, 1, 20), (3, 1, 30), (4, None, 40), (4, 1, None), (5, 2, 50), (5, 1, 51),
    ]
    lineitem = spark.createDataFrame(rows, "l_orderkey bigint, l_linenumber int, l_partkey bigint")
    expected = sorted([
        (1, 10, 11), (1, 11, 11), (1, 11, 11), (1, 11, 10), (1, 10, 12), (1, 12, 10),
        (2, 20, 20), (5, 51, 50),
    ])
    # max_order_lines decides which orders are cut into pieces: none, those over 2 lines, all.
    for pieces, chunk, max_lines in [(8, 1000, 1000), (1, 1000, 0), (3, 1, 2), (7, 2, 0)]:
        got = sorted(tuple(r) for r in basket_edges(lineitem, pieces, chunk, max_lines).collect())
        assert got == expected, (pieces, chunk, max_lines)
