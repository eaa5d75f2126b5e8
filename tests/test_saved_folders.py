"""Jobs that write state folders and read them back, on small graphs made up for the tests."""

from pyspark.sql import SparkSession

from linkrank.plans import edge_graph, saved_state


def _lines(spark: SparkSession, folder, table: str, lines: list[str]) -> None:
    rows = [("part-0", k + 1, line, None) for k, line in enumerate(lines)]
    schema = "file string, line_no bigint, line string, landed timestamp"
    spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{table}.parquet"))


def test_files_with_odd_names_keep_their_origin(spark, tmp_path):
    _lines(spark, tmp_path, "edge_lines", ["1 2", "1 3"])
    state = tmp_path / "state folder"
    state.mkdir()
    for name in ("old state.txt", "a+b%20c.txt"):
        (state / name).write_text("7\t1.5 8\n")
    rows = edge_graph.append_round0_rows(spark, str(tmp_path), str(state)).collect()
    assert sorted((r.id, r.links, r.origin) for r in rows) == [
        (1, [2, 3], "appended"),
        (7, [8], "existing"),
        (7, [8], "existing"),
    ]


def test_one_round_is_written_in_the_ranked_layout(spark, tmp_path):
    _lines(spark, tmp_path, "rank_lines", ["1\t1.0 2 3 ", "2\t1.0 3 ", "one"])
    rows = saved_state.write_rank_state_job(spark, str(tmp_path), str(tmp_path / "out")).collect()
    found = {r.id: r.line.split() for r in rows}
    assert {k: (round(float(v[1]), 12), v[2:]) for k, v in found.items()} == {
        1: (0.2, ["2", "3"]),
        2: (0.625, ["3"]),
        3: (1.475, []),
    }


def test_rank_on_nodes_without_links(spark, tmp_path):
    _lines(spark, tmp_path, "edge_lines", ["1 2", "1 3", "2 3"])
    rows = {r.iteration: r for r in edge_graph.rank_mass_by_round(spark, str(tmp_path)).collect()}
    assert (rows[0].nodes, rows[0].total_rank, rows[0].dangling_rank) == (2, 2.0, 0.0)
    assert (rows[1].nodes, round(rows[1].total_rank, 12), round(rows[1].dangling_rank, 12)) == (3, 2.3, 1.475)
