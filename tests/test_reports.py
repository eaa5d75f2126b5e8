"""Top lists and run comparisons on small hand-worked tables."""

from __future__ import annotations

import pytest

from linkrank.functions.tokens import is_integer_text
from linkrank.plans.history import compare_runs


def test_runs_are_compared_in_rounds_that_both_have(spark):
    rows = [("a", 1, 1, 1.0), ("a", 1, 1, 1.0), ("b", 1, 1, 1.5), ("a", 1, 2, 2.0), ("a", 2, 1, 1.0)]
    history = spark.createDataFrame(rows, "run string, iteration int, id bigint, rank double")
    got = sorted(tuple(r) for r in compare_runs(history, "a", "b").collect())
    assert got == [(1, 1, 1.0, 1.5, 0.5), (1, 2, 2.0, None, None)]


def test_line_separators_of_other_alphabets_are_part_of_a_token(spark):
    tokens = spark.createDataFrame([("12",), ("12\x85",), ("12\u2028",), ("+7",)], "t string")
    assert [r[0] for r in tokens.select(is_integer_text("t")).collect()] == [True, False, False, True]
