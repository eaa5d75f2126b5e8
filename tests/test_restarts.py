"""Restarts: committed rounds are reused, partial ones redone; streams neither lose nor repeat."""

from __future__ import annotations

import os

import pytest

from linkrank import prepare_graph
from linkrank.streaming.edge_files import edge_line_stream, ingest_edge_stream, read_edge_table

BASIC = [(1, 2), (1, 3), (2, 3), (3, 1), (4, 3), (4, 5)]


def ranks(df):
    return {r["id"]: r["rank"] for r in df.collect()}


def write_lines(spark, folder, name, rows):
    df = spark.createDataFrame(
        rows, "file string, line_no bigint, line string, landed timestamp"
    ).coalesce(1)
    df.write.parquet(os.path.join(folder, name))


def test_stream_ingest_is_exactly_once_across_runs(spark, scratch):
    landing, table = f"{scratch}/landing", f"{scratch}/edges"
    quarantine, checkpoint = f"{scratch}/quarantine", f"{scratch}/checkpoint"
    # Made-up landed edge files for the test; b.txt has a malformed line.
    write_lines(spark, landing, "1", [("a.txt", 1, "1 2", None), ("a.txt", 2, "2 3", None)])
    write_lines(spark, landing, "2", [("b.txt", 1, "3 1", None), ("b.txt", 2, "oops", None)])

    def run():
        stream = edge_line_stream(spark, f"{landing}/*")
        ingest_edge_stream(stream, table, quarantine, checkpoint).awaitTermination()
        return sorted(tuple(r) for r in read_edge_table(spark, table).collect())

    assert run() == [("a.txt", 1, 1, 2), ("a.txt", 2, 2, 3), ("b.txt", 1, 3, 1)]
    # A rerun over the same checkpoint picks up nothing new.
    assert run() == [("a.txt", 1, 1, 2), ("a.txt", 2, 2, 3), ("b.txt", 1, 3, 1)]
    # One line of a.txt delivered again with one that is new, plus a new file.
    write_lines(spark, landing, "3", [("a.txt", 1, "1 2", None), ("a.txt", 3, "7 8", None)])
    write_lines(spark, landing, "4", [("c.txt", 1, "5 6", None)])
    assert run() == [
        ("a.txt", 1, 1, 2), ("a.txt", 2, 2, 3), ("a.txt", 3, 7, 8), ("b.txt", 1, 3, 1), ("c.txt", 1, 5, 6)
    ]
    bad = spark.read.parquet(quarantine).collect()
    assert [(r["file"], r["line_no"], r["reason"]) for r in bad] == [("b.txt", 2, "one_token")]
