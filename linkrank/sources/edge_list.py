"""Edge-list parsing: lines of ``source target [ignored tokens...]`` into typed edges.

Each distinct line (one per ``file``/``line_no``) is one of four kinds:

* ``blank``     -- no tokens;
* ``comment``   -- the first token starts with ``#``;
* ``edge``      -- the first two tokens are integers that fit a signed 64-bit value;
* ``malformed`` -- anything else, with a reason: ``one_token``, ``not_integer`` or
  ``out_of_range``.

Only the first two tokens are looked at, with a regular expression anchored at the line start,
so kilobyte-long annotations after an edge cost one scan and are never split into arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.tokens import first_token, is_integer_text, second_token, to_long
from linkrank.sources.lines import read_text_lines

EDGE_COLUMNS = ["file", "line_no", "src", "dst"]


def _kind(t1: Column, src: Column, dst: Column, comment: str | None) -> Column:
    kind = F.when(t1 == "", "blank")
    if comment is not None:
        kind = kind.when(t1.startswith(comment), "comment")
    return kind.when(src.isNotNull() & dst.isNotNull(), "edge").otherwise("malformed")


def _reason(kind: Column, t1: Column, t2: Column) -> Column:
    return (
        F.when(kind != "malformed", F.lit(None).cast("string"))
        .when(t2 == "", "one_token")
        .when(~is_integer_text(t1) | ~is_integer_text(t2), "not_integer")
        .otherwise("out_of_range")
    )


def classify_heads(heads: DataFrame, comment: str | None = "#") -> DataFrame:
    """Add ``src``, ``dst``, ``kind`` and ``reason`` to rows that carry the tokens t1 and t2
    (and ``bad_line``, the text of a malformed line, when the rows carry ``line``)."""
    t1, t2 = F.col("t1"), F.col("t2")
    typed = heads.withColumns({"src": to_long(t1), "dst": to_long(t2)})
    typed = typed.withColumn("kind", _kind(t1, F.col("src"), F.col("dst"), comment))
    typed = typed.withColumn("reason", _reason(F.col("kind"), t1, t2))
    if "line" in heads.columns:
        typed = typed.withColumn("bad_line", F.when(F.col("kind") == "malformed", F.col("line")))
    return typed


def line_heads(lines: DataFrame) -> DataFrame:
    """(file, line_no, line, t1, t2): the first two tokens of every line."""
    return lines.select(
        "file",
        "line_no",
        "line",
        first_token("line").alias("t1"),
        second_token("line").alias("t2"),
    )


def classify_edge_lines(lines: DataFrame, comment: str | None = "#") -> DataFrame:
    """Add ``kind``, ``reason``, ``src`` and ``dst`` to every row of a line table.

    ``comment`` is the prefix that marks a comment line; ``None`` makes such lines malformed.
    Rows are not deduplicated here.
    """
    heads = lines.withColumns({"t1": first_token("line"), "t2": second_token("line")})
    return classify_heads(heads, comment).drop("t1", "t2")


def _fail_on_malformed(classified: DataFrame) -> DataFrame:
    """Replace ``kind`` by an expression that raises on a malformed line (strict runs).

    The check sits inside the value the keep-filter compares, so the optimizer cannot skip it
    by evaluating another predicate first, and it fires even under ``count()``.
    """
    message = F.concat(
        F.lit("malformed edge line "),
        F.col("file"),
        F.lit(":"),
        F.col("line_no").cast("string"),
        F.lit(" ("),
        F.col("reason"),
        F.lit(")"),
    )
    checked = F.when(F.col("kind") == "malformed", F.raise_error(message)).otherwise(F.col("kind"))
    return classified.withColumn("kind", checked)


def by_line(rows: DataFrame, *partitions: int) -> GroupedData:
    """Rows grouped by the line they come from, to fold copies of a line.

    Few lines have copies, so folding within the tasks that read them would only fill their memory with
    all lines of a split.  The rows are dealt out first, to a number of ``partitions`` if one is given.
    """
    return rows.repartition(*partitions, "file", "line_no").groupBy("file", "line_no")


def parse_edge_lines(lines: DataFrame, comment: str | None = "#") -> DataFrame:
    """Every distinct line classified: (file, line_no, kind, reason, src, dst, bad_line).

    The two head tokens are cut out of each line once, in the scan's projection, and the line
    is classified there; the raw text is carried on (as ``bad_line``) only for malformed lines.
    Copies of a line (same file and line_no) are then folded by one aggregate that shuffles
    short tokens and numbers, never the line with its annotations.  Edges and the quarantine
    are both filters over this one result, so a job that needs both parses the lines once.
    """
    heads = classify_heads(line_heads(lines.select("file", "line_no", "line")), comment)
    return heads.groupBy("file", "line_no").agg(
        F.first("kind").alias("kind"),
        F.first("reason").alias("reason"),
        F.first("src").alias("src"),
        F.first("dst").alias("dst"),
        F.first("bad_line").alias("bad_line"),
    )


def edges_in_segments(lines: DataFrame, segment_lines: int, comment: str | None = "#") -> DataFrame:
    """Typed edges (file, segment, line_no, src, dst), one row per distinct line, for work in line order.

    A segment has ``segment_lines`` successive line numbers of a file.  Its edges are in one partition, so
    windows over segments need not move them again.
    """
    heads = classify_heads(line_heads(lines.select("file", "line_no", "line")), comment).where("kind = 'edge'")
    segment = F.floor(F.col("line_no") / F.lit(int(segment_lines))).alias("segment")
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = heads.select("file", segment, "line_no", "src", "dst").repartition(partitions, "file", "segment")
    return dealt.groupBy("file", "segment", "line_no").agg(F.first("src").alias("src"), F.first("dst").alias("dst"))


def edges_from_lines(lines: DataFrame, strict: bool = False, comment: str | None = "#") -> DataFrame:
    """Typed edges (file, line_no, src, dst) from a line table, one row per distinct line.

    Blank and comment lines are skipped.  Malformed lines are left out (see
    :func:`validate_edge_lines` for the quarantine), or, with ``strict=True``, fail the job.
    """
    if strict:
        return edges_of(parse_edge_lines(lines, comment), strict)
    heads = classify_heads(line_heads(lines.select("file", "line_no", "line")), comment)
    ends = [F.when(F.col("kind") == "edge", F.col(c)).alias(c) for c in ("src", "dst")]
    # Only numbers are folded here, so Spark can use a hash aggregate instead of sorting.  A fixed number of
    # partitions, since Spark would merge these narrow rows into few large ones.
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    folded = by_line(heads.select("file", "line_no", *ends), partitions).agg(F.first("src").alias("src"), F.first("dst").alias("dst"))
    return folded.where("src is not null and dst is not null").select(*EDGE_COLUMNS)


def text_edges_from_lines(lines: DataFrame, comment: str | None = "#") -> DataFrame:
    """Edges (file, line_no, src, dst) whose node ids are the exact text of a line's first two tokens.

    Every line that is neither blank nor a comment and has two tokens is an edge, whatever they hold.
    """
    t1, t2 = F.col("t1"), F.col("t2")
    wanted = t2 != "" if comment is None else (t2 != "") & ~t1.startswith(comment)
    heads = line_heads(lines.select("file", "line_no", "line")).where(wanted)
    return heads.groupBy("file", "line_no").agg(F.first("t1").alias("src"), F.first("t2").alias("dst"))


def edges_of(parsed: DataFrame, strict: bool = False) -> DataFrame:
    """The edge rows (file, line_no, src, dst) of :func:`parse_edge_lines` output."""
    if strict:
        parsed = _fail_on_malformed(parsed)
    return parsed.where(F.col("kind") == "edge").select(*EDGE_COLUMNS)


def malformed_of(parsed: DataFrame) -> DataFrame:
    """The malformed rows (file, line_no, line, reason) of :func:`parse_edge_lines` output."""
    return parsed.where(F.col("kind") == "malformed").select(
        "file", "line_no", F.col("bad_line").alias("line"), "reason"
    )


def validate_edge_lines(lines: DataFrame, comment: str | None = "#") -> DataFrame:
    """Malformed lines with their reason: (file, line_no, line, reason), one row per line."""
    return malformed_of(parse_edge_lines(lines, comment))


def read_edge_list(
    spark: SparkSession, path: str, strict: bool = False, comment: str | None = "#", id_type: str = "bigint"
) -> DataFrame:
    """Read a folder (or file) of edge-list text into (file, line_no, src, dst).

    Node ids are integers, or the exact text of their tokens with the ``id_type`` 'string'; then a
    line with one token is the only malformed one, and it is left out (``strict`` has no effect).
    """
    lines = read_text_lines(spark, path)
    if id_type == "string":
        return text_edges_from_lines(lines, comment)
    return edges_from_lines(lines, strict=strict, comment=comment)
