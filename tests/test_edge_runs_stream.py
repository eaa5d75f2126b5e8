"""Runs of edge files do not depend on how their lines are divided into batches."""

from __future__ import annotations

import itertools
import random

from linkrank.streaming.edge_files import edge_line_stream
from linkrank.streaming.edge_runs import RunTable, maintain_runs

SCHEMA = "file string, line_no bigint, line string, landed timestamp"


def plain_runs(lines):
    runs = set()
    edges = [(f, n, *map(int, line.split())) for f, n, line, _ in sorted(set(lines)) if line[:1].isdigit()]
    for _, of_file in itertools.groupby(edges, lambda e: e[0]):
        for source, run in itertools.groupby(of_file, lambda e: e[2]):
            run = list(run)
            runs.add((run[0][0], run[0][1], source, tuple(e[3] for e in run)))
    return runs


def found_runs(table):
    rows = table.runs().collect()
    runs = {(r["file"], r["run_start"], r["id"], tuple(r["links"])) for r in rows}
    assert len(runs) == len(rows)
    return runs


def test_late_and_repeated_lines_mend_the_runs(spark, scratch):
    draw = random.Random(2)
    # Made-up edge lines for the test: long runs over several parts, comments and malformed lines.
    lines = []
    for file in "ab":
        source = 1
        for n in range(1, 90):
            source = draw.choice([1, 2]) if draw.random() < 0.15 else source
            text = draw.choice(["# note", "oops", ""]) if draw.random() < 0.2 else f"{source} {draw.randrange(9)}"
            lines.append((file, n, text, None))
    draw.shuffle(lines)
    batches = [lines[:50], lines[50:90], lines[90:] + lines[:20]]
    table = RunTable(spark, f"{scratch}/runs", part_lines=10, buckets=4)
    for k, batch in enumerate(batches):
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.parquet(f"{scratch}/landing/{k}")
        # every query is a restart on the same checkpoint
        stream = edge_line_stream(spark, f"{scratch}/landing/*")
        maintain_runs(stream, table, f"{scratch}/quarantine", f"{scratch}/checkpoint").awaitTermination()
        assert found_runs(table) == plain_runs([line for b in batches[: k + 1] for line in b])
    bad = sorted((r["file"], r["line_no"]) for r in spark.read.parquet(f"{scratch}/quarantine").collect())
    assert bad == sorted((f, n) for f, n, text, _ in lines if text == "oops")


def test_a_batch_writes_only_the_parts_it_touches_and_can_be_repeated(spark, scratch):
    table = RunTable(spark, f"{scratch}/runs", part_lines=10, buckets=64)
    schema = "file string, line_no bigint, src bigint, dst bigint"
    table.add(0, spark.createDataFrame([("a", n, 1, n) for n in range(40) if n != 15], schema))
    late = spark.createDataFrame([("a", 15, 2, 0)], schema)
    table.add(1, late)
    table.add(1, late)
    assert spark.read.parquet(f"{scratch}/runs/v=1").select("part").distinct().count() == 1
    assert found_runs(table) == {("a", 0, 1, tuple(range(15))), ("a", 15, 2, (0,)), ("a", 16, 1, tuple(range(16, 40)))}
    assert found_runs(table) != {(r["file"], r["run_start"], r["id"], tuple(r["links"])) for r in table.runs(until=0).collect()}


def test_reading_moves_only_runs_at_borders(spark, scratch):
    """Runs that lie within one part are read where they are, however large the table is."""
    table = RunTable(spark, f"{scratch}/runs", part_lines=10, buckets=4)
    schema = "file string, line_no bigint, src bigint, dst bigint"
    table.add(0, spark.createDataFrame([("a", n, n // 15, n) for n in range(60)], schema))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = table.runs()._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan
        assert found_runs(table) == {("a", 15 * k, k, tuple(range(15 * k, 15 * k + 15))) for k in range(4)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
