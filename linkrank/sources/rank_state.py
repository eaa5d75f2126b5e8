"""Rank-state parsing: lines of ``id rank link link ...`` into typed state rows.

Three layouts are written by the jobs of this package and all read alike, since tokens are split
on any run of spaces, tabs, CR, LF or form feeds:

* initial: ``id<TAB>1.0 l1 l2 ``   (round 0, :func:`linkrank.sources.sinks.write_adjacency`)
* ranked:  ``id<TAB>rank  l1  l2  `` (every round, :func:`linkrank.sources.sinks.write_rank_state`)
* plain:   ``id 1.0 l1 l2 ``        (appended rows, :func:`linkrank.sources.sinks.append_adjacency`)

A non-blank line is a state row when it has at least two tokens, the first is an integer that
fits 64 bits, the second is a number and every later token is an integer.  Any other non-blank
line is malformed, with the reason ``one_token``, ``bad_id``, ``bad_rank`` or ``bad_link``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.tokens import to_double, to_long, tokens
from linkrank.sources.lines import read_text_lines

STATE_COLUMNS = ["id", "rank", "links"]


def _exact_text(token: Column) -> Column:
    return token


# How a token is read as a node id, by the type of the ids.
NODE_READERS = {"bigint": to_long, "string": _exact_text}


def classify_tokens(rows: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Add ``kind`` (blank, state, malformed), ``reason``, ``id``, ``rank`` and ``links`` to
    rows that carry the line's tokens in ``_toks``; drops ``_toks``.

    With the ``id_type`` 'string' a node id is a token's exact text: ``7`` and ``007`` are two nodes.
    """
    toks, node = F.col("_toks"), NODE_READERS[id_type]
    parsed = rows.withColumns(
        {
            "_n": F.size(toks),
            "id": node(F.get(toks, 0)),
            "rank": to_double(F.get(toks, 1)),
            "links": F.transform(F.filter(toks, lambda t, i: i >= 2), node),
        }
    )
    n, links = F.col("_n"), F.col("links")
    reason = (
        F.when(n == 0, F.lit(None).cast("string"))
        .when(n == 1, "one_token")
        .when(F.col("id").isNull(), "bad_id")
        .when(F.col("rank").isNull(), "bad_rank")
        .when(F.exists(links, lambda x: x.isNull()), "bad_link")
    )
    kind = F.when(n == 0, "blank").when(F.col("reason").isNull(), "state").otherwise("malformed")
    return (
        parsed.withColumn("reason", reason)
        .withColumn("kind", kind)
        .drop("_toks", "_n")
    )


def classify_state_lines(lines: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Add ``kind`` (blank, state, malformed), ``reason``, ``id``, ``rank`` and ``links``."""
    return classify_tokens(lines.withColumn("_toks", tokens("line")), id_type)


def _fail_on_malformed(classified: DataFrame) -> DataFrame:
    """Replace ``kind`` by an expression that raises on a malformed line (strict runs).

    The check sits inside the value the keep-filter compares, so the optimizer cannot skip it
    by evaluating another predicate first, and it fires even under ``count()``.
    """
    message = F.concat(
        F.lit("malformed state line "),
        F.col("file"),
        F.lit(":"),
        F.col("line_no").cast("string"),
        F.lit(" ("),
        F.col("reason"),
        F.lit(")"),
    )
    checked = F.when(F.col("kind") == "malformed", F.raise_error(message)).otherwise(F.col("kind"))
    return classified.withColumn("kind", checked)


def state_from_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """State rows (file, line_no, id, rank, links) from a line table, one per distinct line.

    Blank lines are skipped and malformed lines left out (or, with ``strict=True``, fatal).
    Rows that repeat a (file, line_no) are one line; equal text on different lines stays twice.
    The line is split into tokens once, below the aggregate that folds copies of a line, and
    classified after it, so the split is not repeated inside the filter that keeps state rows.
    """
    distinct = lines.groupBy("file", "line_no").agg(F.first(tokens("line")).alias("_toks"))
    return _state_rows(classify_tokens(distinct), strict)


def _state_rows(classified: DataFrame, strict: bool) -> DataFrame:
    if strict:
        classified = _fail_on_malformed(classified)
    return classified.where(F.col("kind") == "state").select("file", "line_no", *STATE_COLUMNS)


def validate_rank_lines(lines: DataFrame) -> DataFrame:
    """Malformed state lines with their reason: (file, line_no, line, reason)."""
    return (
        classify_state_lines(lines.select("file", "line_no", "line"))
        .where(F.col("kind") == "malformed")
        .select("file", "line_no", "line", "reason")
        .dropDuplicates(["file", "line_no"])
    )


def _without_false_links(toks: Column) -> Column:
    """The tokens of a line without each ``1.0`` that follows a link to the line's own id."""

    def is_link(token: Column, i: Column) -> Column:
        return ~((i >= 3) & (token == "1.0") & (F.get(toks, i - 1) == F.get(toks, 0)))

    # Where the id itself is written 1.0, links and false ones look alike and take turns.
    links = F.array_join(F.slice(toks, 3, F.greatest(F.size(toks), F.lit(0))), " ")
    in_turn = F.split(F.regexp_replace(links, r"(?<![^ ])1\.0 1\.0(?![^ ])", "1.0"), " ")
    alike = F.concat(F.slice(toks, 1, 2), F.array_remove(in_turn, ""))
    return F.when(F.get(toks, 0) == "1.0", alike).otherwise(F.filter(toks, is_link))


def repair_self_links(lines: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Classify state lines after dropping each ``1.0`` that follows a link to the line's own id.

    A faulty converter wrote ``1.0`` after every token equal to the id.  Returns one row for each
    distinct line: file, line_no, line, repaired (true if a token was dropped) and the columns of
    :func:`classify_tokens`.
    """
    toks = F.col("_all")
    split = lines.groupBy("file", "line_no").agg(F.first("line").alias("line")).withColumn("_all", tokens("line"))
    mended = split.withColumn("_toks", _without_false_links(toks))
    return classify_tokens(mended.withColumn("repaired", F.size("_toks") < F.size(toks)).drop("_all"), id_type)


def read_rank_state(spark: SparkSession, path: str, strict: bool = False, id_type: str = "bigint") -> DataFrame:
    """Read a saved state folder (any layout, any mix of files) into state rows.

    Node ids are integers, or the exact text of their tokens with the ``id_type`` 'string'.

    A text file holds each of its lines once, so no copies have to be folded.
    """
    return _state_rows(classify_state_lines(read_text_lines(spark, path), id_type), strict)
