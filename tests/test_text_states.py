"""States and edge lists whose node ids are text."""

from __future__ import annotations

import pytest

from linkrank import read_edge_list, read_rank_state
from linkrank.plans.saved_state import pagerank_job, text_state_ranks
from linkrank.sources.rank_state import repair_self_links

# Made-up state lines for the test: false 1.0 links, an id that is itself written 1.0, and odd ids.
LINES = [
    "a 1.0 b a 1.0 a 1.0 c",
    "1.0 1.0 1.0 1.0 x 1.0 1.0 1.0 1.0 1.0",
    "007 2e0 7 é",
    "b 1.0",
    "one",
    "c word a",
    "  ",
]


def mended_in_order(line):
    """Walk over the tokens from left to right, dropping each false link."""
    toks, kept, i = line.split(), [], 0
    while i < len(toks):
        kept.append(toks[i])
        false_one = i >= 2 and toks[i] == toks[0] and toks[i + 1 : i + 2] == ["1.0"]
        i += 2 if false_one else 1
    return kept


def test_false_links_are_dropped_from_left_to_right(spark):
    rows = spark.createDataFrame([("f", k, line) for k, line in enumerate(LINES)], "file string, line_no bigint, line string")
    found = {r["line"]: r for r in repair_self_links(rows, id_type="string").collect()}
    for line in LINES[:4]:
        want = mended_in_order(line)
        assert (found[line]["kind"], found[line]["id"], found[line]["links"]) == ("state", want[0], want[2:])
        assert found[line]["repaired"] == (want != line.split())
    assert [found[line]["kind"] for line in LINES[4:]] == ["malformed", "malformed", "blank"]


def test_text_ids_rank_like_integers_and_continue_from_a_saved_round(spark, scratch):
    # Made-up integer state, so both jobs can read it.
    lines = [("f", 1, "1 1.0 2 3"), ("f", 2, "2 1.0 3"), ("f", 3, "3 2.5 1 1 2"), ("g", 1, "2 0.5 4")]
    spark.createDataFrame(lines, "file string, line_no bigint, line string").write.parquet(f"{scratch}/rank_lines.parquet")
    want = {str(r["id"]): (r["rank"], [str(x) for x in r["links"]]) for r in pagerank_job(spark, scratch).collect()}

    def ranks(df):
        return {r["id"]: (pytest.approx(r["rank"]), r["links"]) for r in df.collect()}

    assert ranks(text_state_ranks(spark, scratch, f"{scratch}/run")) == want
    assert ranks(text_state_ranks(spark, scratch, f"{scratch}/run")) == want
    assert ranks(read_rank_state(spark, f"{scratch}/run/round-9", id_type="string")) == want


def test_edge_folders_can_hold_text_ids(spark, scratch):
    spark.createDataFrame([("7 007",), ("# no edge",), ("alone",), ("é b c",)], "value string").coalesce(1).write.text(f"{scratch}/edges")
    edges = read_edge_list(spark, f"{scratch}/edges", id_type="string")
    assert sorted((r["src"], r["dst"]) for r in edges.collect()) == [("7", "007"), ("é", "b")]
