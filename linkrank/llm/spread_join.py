"""Join many rows to a table with one row for each key, when some keys have a large share of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# No piece of a frequent key holds much more than one in this many of all rows.
PIECES = 1000


def spread_join(many: DataFrame, one: DataFrame, keys: list[str], matches: str, spread_by: str) -> DataFrame:
    """``many`` with the columns of ``one``, whose rows have the same ``keys``; frequent keys are spread.

    ``one`` has one row for each key, and its column ``matches`` tells how many rows of ``many`` have
    that key; it should be a kept table, since it is read three times.  A key with more than a
    thousandth of all rows is cut into pieces by a hash of the column ``spread_by`` of ``many``, and
    its row in ``one`` is repeated for each piece.  There are fewer than a thousand such keys, so
    their list can be broadcast.  Rows of ``many`` without a match are dropped.
    """
    total = one.agg(F.sum(matches)).first()[0] or 0
    most = total // PIECES + 1
    pieces = F.ceil(F.col(matches) / F.lit(most)).cast("int")
    frequent = one.filter(F.col(matches) > most).select(*keys, pieces.alias("_pieces"))
    piece = F.pmod(F.xxhash64(spread_by), F.coalesce("_pieces", F.lit(1))).cast("int")
    dealt = many.join(F.broadcast(frequent), keys, "left").withColumn("_piece", piece).drop("_pieces")
    repeated = one.withColumn("_piece", F.explode(F.sequence(F.lit(0), F.greatest(pieces, F.lit(1)) - 1)))
    return dealt.join(repeated, [*keys, "_piece"]).drop("_piece")
