"""Text sinks for state rows (id, rank, links), in the three layouts that the readers accept.

Every writer orders each output file by numeric node id (2 before 10).  The rows are sorted
within their partitions, so no extra shuffle is added: a state that comes out of a
``groupBy``/join on ``id`` is already partitioned by id, and a range repartition is only done
when asked for with ``range_partitions``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.tokens import joined_links, long_text, rank_text


def initial_line(id_col: str = "id", links: str = "links", rank_literal: str = "1.0") -> Column:
    """``id<TAB>1.0 l1 l2 `` -- the round-0 layout of the preprocessing job."""
    return F.concat(
        long_text(id_col), F.lit("\t" + rank_literal + " "), joined_links(links, " ")
    )


def ranked_line(id_col: str = "id", rank: str = "rank", links: str = "links") -> Column:
    """``id<TAB>rank  l1  l2  `` -- the layout written after every rank round."""
    return F.concat(
        long_text(id_col), F.lit("\t"), rank_text(rank), F.lit("  "), joined_links(links, "  ")
    )


def plain_line(id_col: str = "id", links: str = "links", rank_literal: str = "1.0") -> Column:
    """``id 1.0 l1 l2 `` -- the layout of appended adjacency rows."""
    return F.concat(long_text(id_col), F.lit(" " + rank_literal + " "), joined_links(links, " "))


def sort_by_node(state: DataFrame, range_partitions: int | None = None) -> DataFrame:
    """Order every partition (hence every written file) by numeric id.

    With ``range_partitions`` the rows are first range-partitioned by id, so that the files are
    also ordered among themselves.
    """
    if range_partitions:
        state = state.repartitionByRange(range_partitions, "id")
    return state.sortWithinPartitions("id")


def _write_lines(state: DataFrame, line: Column, path: str, mode: str,
                 range_partitions: int | None) -> None:
    sort_by_node(state, range_partitions).select(line.alias("value")).write.mode(mode).text(path)


def write_adjacency(state: DataFrame, path: str, range_partitions: int | None = None) -> None:
    """Write round-0 state in the initial layout to a new folder; fails if it exists."""
    _write_lines(state, initial_line(), path, "errorifexists", range_partitions)


def write_rank_state(state: DataFrame, path: str, range_partitions: int | None = None,
                     mode: str = "errorifexists") -> None:
    """Write a round's state in the ranked layout; fails if the folder exists by default."""
    _write_lines(state, ranked_line(), path, mode, range_partitions)


def append_adjacency(state: DataFrame, path: str) -> None:
    """Add plain-layout rows to a state folder without touching or merging its files."""
    _write_lines(state, plain_line(), path, "append", None)
