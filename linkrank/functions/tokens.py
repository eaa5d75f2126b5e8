"""Column expressions that split and type the whitespace-separated text of edge and state lines.

All of them are built-in Spark expressions, so they run inside whole-stage code generation
(or, for the array forms, as JVM higher-order functions) and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate tokens: space, tab, CR, LF and form feed.  Everything else,
# including a no-break space or a byte-order mark, is part of a token.
SEPARATOR_CLASS = r"[ \t\r\n\f]"
TOKEN_PATTERN = r"[^ \t\r\n\f]+"

# The first two tokens of a line, each possibly empty.  Every part is optional, so the pattern
# matches any string and never backtracks over a long tail of annotations.
HEAD_PATTERN = r"^[ \t\r\n\f]*([^ \t\r\n\f]*)[ \t\r\n\f]*([^ \t\r\n\f]*)"

# An integer token: optional sign, ASCII digits (leading zeros allowed).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A rank token: optional sign, digits with an optional decimal point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_token(line: Column | str) -> Column:
    """The first token of a line, or '' when the line is blank."""
    return F.regexp_extract(_col(line), HEAD_PATTERN, 1)


def second_token(line: Column | str) -> Column:
    """The second token of a line, or '' when it has fewer than two tokens."""
    return F.regexp_extract(_col(line), HEAD_PATTERN, 2)


def tokens(line: Column | str) -> Column:
    """All tokens of a line, in order, as an array of strings."""
    return F.regexp_extract_all(_col(line), F.lit(TOKEN_PATTERN), 0)


def is_integer_text(tok: Column | str) -> Column:
    """True when a token is written as an integer (sign and ASCII digits)."""
    return _col(tok).rlike(INTEGER_PATTERN)


def is_number_text(tok: Column | str) -> Column:
    """True when a token is written as a decimal or E-notation number."""
    return _col(tok).rlike(NUMBER_PATTERN)


def to_long(tok: Column | str) -> Column:
    """The token's value as BIGINT, null when it is not an integer or is outside 64 bits."""
    t = _col(tok)
    return F.when(is_integer_text(t), t.try_cast("bigint"))


def to_double(tok: Column | str) -> Column:
    """The token's value as DOUBLE, null when it is not a number."""
    t = _col(tok)
    return F.when(is_number_text(t), t.try_cast("double"))


def long_text(value: Column | str) -> Column:
    """A BIGINT in plain decimal."""
    return _col(value).cast("string")


def rank_text(value: Column | str) -> Column:
    """A DOUBLE as text that reads back to the same value (decimal or E notation)."""
    return _col(value).cast("string")


def joined_links(links: Column | str, separator: str) -> Column:
    """Each link in plain decimal followed by the separator, concatenated ('' for no links)."""
    return F.array_join(
        F.transform(_col(links), lambda x: F.concat(x.cast("string"), F.lit(separator))), ""
    )
