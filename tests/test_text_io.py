"""Text sources and sinks: tokenising, layouts, line numbers, ordering and refusal to overwrite."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from linkrank import (
    append_adjacency,
    read_edge_list,
    read_rank_state,
    read_text_lines,
    validate_edge_lines,
    validate_rank_lines,
    write_adjacency,
    write_rank_state,
)
from linkrank.operators.graph import adjacency_runs, runs_in_segments
from linkrank.sources.edge_list import edges_from_lines, edges_in_segments

STATE_SCHEMA = "id bigint, rank double, links array<bigint>"


def write_text(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def lines_df(spark, lines, file="f.txt"):
    return spark.createDataFrame(
        [(file, i + 1, line) for i, line in enumerate(lines)], "file string, line_no bigint, line string"
    )


def edge_pairs(df):
    return sorted((r["src"], r["dst"]) for r in df.collect())


def test_messy_edge_file(spark, scratch):
    # Made-up edge file for the test: blank lines, tabs, CR, leading zeros, signs, extra tokens.
    write_text(scratch, "e.txt", "1\t2\n\n \t\n\t007  +3 extra\r\n-4 1")
    edges = read_edge_list(spark, scratch)
    assert edge_pairs(edges) == [(-4, 1), (1, 2), (7, 3)]
    assert sorted(r["line_no"] for r in edges.collect()) == [1, 4, 5]


# Made-up, deliberately malformed edge lines for the test.
@pytest.mark.parametrize(
    "line, reason",
    [
        ("1", "one_token"),
        ("a b", "not_integer"),
        ("1 2.0", "not_integer"),
        ("1,2", "one_token"),
        ("from to", "not_integer"),
        ("1 2", "one_token"),
        ("﻿# note", "not_integer"),
        ("4797 100000000000000001990", "out_of_range"),
    ],
)
def test_malformed_lines_are_set_aside(spark, line, reason):
    df = lines_df(spark, ["1 2", line])
    assert edge_pairs(edges_from_lines(df)) == [(1, 2)]
    bad = validate_edge_lines(df).collect()
    assert [(r["line_no"], r["reason"]) for r in bad] == [(2, reason)]


def test_strict_run_fails_even_under_count(spark):
    df = lines_df(spark, ["1 2", "a b"])
    with pytest.raises(Exception, match="malformed edge line"):
        edges_from_lines(df, strict=True).count()


def test_comments_wide_ids_and_empty_input(spark, scratch):
    df = lines_df(spark, ["# from to", "1 2", "2147483648 1", "9223372036854775807 -9223372036854775808"])
    assert edge_pairs(edges_from_lines(df)) == [
        (1, 2), (2147483648, 1), (9223372036854775807, -9223372036854775808)]
    assert edges_from_lines(lines_df(spark, [])).count() == 0
    assert validate_edge_lines(df).count() == 0


def test_repeated_rows_are_one_line(spark):
    df = lines_df(spark, ["1 2", "1 2"]).unionByName(lines_df(spark, ["1 2"]))
    # Rows (f.txt, 1) twice and (f.txt, 2) once: two lines, two edges.
    assert edge_pairs(edges_from_lines(df)) == [(1, 2), (1, 2)]


def test_line_numbers_across_many_splits(spark, scratch):
    n = 20000
    write_text(scratch, "big.txt", "".join(f"{i} {i + 1}\n" for i in range(n)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        lines = read_text_lines(spark, scratch)
        assert lines.rdd.getNumPartitions() > 4
        rows = lines.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r["line_no"], r["line"]) for r in rows) == [
        (i + 1, f"{i} {i + 1}") for i in range(n)
    ]


def test_state_layouts(spark, scratch):
    write_text(scratch, "s.txt", "1\t1.0 2 3 \n2\t0.625  \n3 1.0 1 \n\n4 1.8669046E7\n")
    rows = {r["id"]: (r["rank"], list(r["links"])) for r in read_rank_state(spark, scratch).collect()}
    assert rows == {1: (1.0, [2, 3]), 2: (0.625, []), 3: (1.0, [1]), 4: (18669046.0, [])}


# Made-up, deliberately malformed state lines for the test.
@pytest.mark.parametrize(
    "line, reason",
    [("1", "one_token"), ("x 1.0 2", "bad_id"), ("1 x 2", "bad_rank"), ("1 1.0 1 1.0 ", "bad_link")],
)
def test_bad_state_lines(spark, line, reason):
    df = lines_df(spark, ["5 0.2 6", line])
    assert [r["reason"] for r in validate_rank_lines(df).collect()] == [reason]


def folder_text(folder):
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    return "".join(open(os.path.join(folder, p)).read() for p in parts)


def test_initial_layout_ordered_by_numeric_id(spark, scratch):
    state = spark.createDataFrame([(10, 1.0, [2]), (2, 1.0, [2, 3])], STATE_SCHEMA).coalesce(1)
    write_adjacency(state, f"{scratch}/out")
    assert folder_text(f"{scratch}/out") == "2\t1.0 2 3 \n10\t1.0 2 \n"
    with pytest.raises(AnalysisException):
        write_adjacency(state, f"{scratch}/out")


def test_ranked_layout_round_trip(spark, scratch):
    state = spark.createDataFrame([(10, 0.625, []), (2, 1.05, [2, 3])], STATE_SCHEMA).coalesce(1)
    write_rank_state(state, f"{scratch}/out")
    assert folder_text(f"{scratch}/out") == "2\t1.05  2  3  \n10\t0.625  \n"
    back = {r["id"]: (r["rank"], list(r["links"])) for r in read_rank_state(spark, f"{scratch}/out").collect()}
    assert back == {2: (1.05, [2, 3]), 10: (0.625, [])}


def test_append_twice_keeps_both(spark, scratch):
    state = spark.createDataFrame([(1, 1.0, [1, 2])], STATE_SCHEMA).coalesce(1)
    append_adjacency(state, f"{scratch}/out")
    append_adjacency(state, f"{scratch}/out")
    assert folder_text(f"{scratch}/out") == "1 1.0 1 2 \n1 1.0 1 2 \n"
    assert read_rank_state(spark, f"{scratch}/out").count() == 2


def test_runs_keep_line_order(spark):
    df = lines_df(spark, ["1 3", "1 2", "# note", "2 1", "1 4"])
    runs = sorted((r["run_start"], r["id"], list(r["links"]))
                  for r in adjacency_runs(edges_from_lines(df)).collect())
    assert runs == [(1, 1, [3, 2]), (4, 2, [1]), (5, 1, [4])]


def test_strict_state_run_fails_even_under_count(spark):
    from linkrank.sources.rank_state import state_from_lines

    df = lines_df(spark, ["1 0.5 2", "1 x 2"])
    assert state_from_lines(df).count() == 1
    with pytest.raises(Exception, match="malformed state line"):
        state_from_lines(df, strict=True).count()


def test_runs_across_segments(spark):
    """Tiny segments: runs that cross segment edges and gaps of non-edge lines stay whole."""
    lines = ["1 3", "1 2", "# note", "1 5", "", "2 1", "2 2", "1 4", "x", "1 6", "3 3", "3 4"]
    df = lines_df(spark, lines)
    expected = [(1, 1, [3, 2, 5]), (6, 2, [1, 2]), (8, 1, [4, 6]), (11, 3, [3, 4])]
    for segment in (1, 2, 3, 1000):
        runs = sorted(
            (r["run_start"], r["id"], list(r["links"]))
            for r in adjacency_runs(edges_from_lines(df), segment_lines=segment).collect()
        )
        assert runs == expected, segment


def test_runs_of_segments_move_edges_once(spark):
    """Edges dealt out by segment stay there while copies of lines are folded and runs are found."""
    lines = ["1 3", "1 2", "1 5", "2 1", "1 4"]
    df = lines_df(spark, lines)
    edges = edges_in_segments(df.unionByName(df), 2)
    pieces = runs_in_segments(edges, ["file", "segment"])
    assert pieces._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    runs = sorted((r["run_start"], r["id"], list(r["links"])) for r in adjacency_runs(edges, segment="segment").collect())
    assert runs == [(1, 1, [3, 2, 5]), (4, 2, [1]), (5, 1, [4])]


def test_edges_stay_spread_over_all_partitions(spark):
    """Spark must not merge the short rows of edges into few tasks, which would need much memory."""
    edges = edges_from_lines(lines_df(spark, [f"{n} {n + 1}" for n in range(50)]))
    assert edges.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
