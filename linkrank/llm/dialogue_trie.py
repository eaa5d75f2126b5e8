"""Prefix trie of dialogues: what their common beginnings are, and how many bytes they repeat.

A node is a sequence of first turns that at least one dialogue has.  Totals over a node's subtree are
rolled up in bands of a fixed number of levels: a node adds its values only to its ancestors within
its band.  The totals of band roots then form a trie of their own, a band's height times lower, which
is rolled up the same way, and they are handed down to the band above.  So there are as few rounds as
the logarithm of the greatest depth, and no node is repeated more often than a band is high.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.spread_join import spread_join
from linkrank.llm.tables import read_table
from linkrank.session import materialize

# Levels of a band.
HEIGHT = 16
# Turns of one dialogue that a task handles together.
SEGMENT = 4096
# Ids of dialogues that end in one node are joined to texts by ranges of this many ids.
ID_RANGE = 16_384

_NONE_DIGEST = hashlib.sha256(b"").hexdigest()


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """The turns of each dialogue with their place from 1 on: (conv_id, place, role, text).

    Turns are ordered by turn (null first), role and text; a null role or text is empty.  All rows
    are sorted over the whole cluster and numbered within the pieces of a dialogue that lie in one
    partition, so a dialogue of any length is never in one task.
    """
    texts = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    order = ["conv_id", "turn", "role", "text", "_row"]  # equal rows can be split, too
    rows = conversations.select("conv_id", "turn", *texts, F.monotonically_increasing_id().alias("_row"))
    pieces = materialize(rows.repartitionByRange(*order).withColumn("piece", F.spark_partition_id()))
    before = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pieces.groupBy("conv_id", "piece").agg(F.count("*").alias("size"))
    earlier = sizes.withColumn("earlier", F.coalesce(F.sum("size").over(before), F.lit(0))).filter("earlier > 0")
    within = F.row_number().over(Window.partitionBy("conv_id", "piece").orderBy("turn", "role", "text", "_row"))
    return (
        pieces.withColumn("within", within)
        .join(earlier.select("conv_id", "piece", "earlier"), ["conv_id", "piece"], "left")
        .select("conv_id", (F.col("within") + F.coalesce("earlier", F.lit(0))).alias("place"), "role", "text")
    )


def with_shared_beginnings(turns: DataFrame, group: int = 5, longest: int = 9) -> DataFrame:
    """Dialogues that begin like the first of their group: (conv_id, place, role, text, length).

    The first h turns of dialogue c are replaced by those of dialogue c - c % ``group``, or fewer if it
    has fewer; h is the CRC-32 of the decimal c modulo ``longest``.  Each dialogue also has a row with
    place 0 and an empty text, so one without turns stays.  ``length`` is its number of turns.
    """
    ids = turns.groupBy("conv_id").agg(F.max("place").alias("own")).withColumn("h", F.crc32(F.col("conv_id").cast("string")) % longest)
    ids = ids.withColumn("base", F.col("conv_id") - F.col("conv_id") % group)
    lengths = ids.select(F.col("conv_id").alias("base"), F.col("own").alias("base_length"))
    # at most ``group`` dialogues have the same base
    taken = F.least("h", F.coalesce("base_length", F.lit(0)))
    ids = materialize(
        ids.join(lengths, "base", "left").withColumn("taken", taken)
        .withColumn("length", F.col("taken") + F.greatest(F.lit(0), F.col("own") - F.col("h")))
    )
    begins = turns.filter(F.col("place") < longest).withColumnRenamed("conv_id", "base")
    begins = ids.filter("taken > 0").select("conv_id", "base", "taken", "length").join(begins, "base").filter("place <= taken")
    # own turns stay with their dialogue; the few that a long one gives up are dropped here
    segment = F.floor((F.col("place") - 1) / SEGMENT)
    segments = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("own") - 1) / SEGMENT)))
    by_segment = ids.select("conv_id", "h", "taken", "length", segments.alias("segment"))
    own = turns.withColumn("segment", segment).join(by_segment, ["conv_id", "segment"]).filter("place > h")
    columns = ["conv_id", "place", "role", "text", "length"]
    starts = ids.select("conv_id", F.lit(0).cast("long").alias("place"), F.lit("").alias("role"), F.lit("").alias("text"), "length")
    return (
        own.withColumn("place", F.col("place") - F.col("h") + F.col("taken")).select(columns)
        .unionByName(begins.select(columns)).unionByName(starts)
    )


def prefixes(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, depth, p1, p2, n_bytes, ends): two hashes of the first ``depth`` turns.

    A turn's hashes cover its place, role and text; those of a sequence are the exclusive or of its
    turns' hashes.  So long dialogues are hashed in segments.  n_bytes is the size of the last text.
    """
    hashes = [F.xxhash64(F.lit(seed), "place", F.sha2("text", 256), "role").alias(name) for seed, name in ((1, "p1"), (2, "p2"))]
    rows = turns.select(
        "conv_id", F.col("place").alias("depth"), *hashes, F.octet_length("text").cast("long").alias("n_bytes"),
        (F.col("place") == F.col("length")).alias("ends"), F.floor(F.col("place") / SEGMENT).alias("segment"),
    )
    rows = materialize(rows)
    totals = rows.groupBy("conv_id", "segment").agg(F.bit_xor("p1").alias("p1"), F.bit_xor("p2").alias("p2"))
    before = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select("conv_id", "segment", F.bit_xor("p1").over(before).alias("e1"), F.bit_xor("p2").over(before).alias("e2"))
    within = Window.partitionBy("conv_id", "segment").orderBy("depth")

    def running(name: str, carried: str) -> Column:
        return F.col(name).bitwiseXOR(F.coalesce(carried, F.lit(0))).alias(name)

    return (
        rows.withColumns({name: F.bit_xor(name).over(within) for name in ("p1", "p2")})
        .join(earlier.filter("segment > 0"), ["conv_id", "segment"], "left")
        .select("conv_id", "depth", running("p1", "e1"), running("p2", "e2"), "n_bytes", "ends")
    )


def _bands(steps: DataFrame, height: int) -> DataFrame:
    """One row for each node: (node, depth, parent, up), from rows (conv_id, depth, node).

    A node is known by its depth and its smallest dialogue.  ``up`` lists the nodes from the top of its
    band down to itself.  The last level of a band is repeated above the next one to give its parents.
    """
    band = F.floor(F.col("depth") / height)
    own = steps.withColumn("band", band)
    above = own.filter(F.col("depth") % height == height - 1).withColumn("band", band + 1)
    path = Window.partitionBy("conv_id", "band").orderBy("depth")
    inside = F.when(F.floor(F.col("depth") / height) == F.col("band"), F.col("node"))
    return (
        own.unionByName(above)
        .withColumns({"parent": F.lag("node").over(path), "up": F.collect_list(inside).over(path)})
        .filter((F.col("conv_id") == F.col("node")) & (band == F.col("band")))
        .select("node", "depth", "parent", "up")
    )


def subtree_sums(steps: DataFrame, values: DataFrame, names: list[str], height: int = HEIGHT) -> DataFrame:
    """For each node the sums of ``names`` over its subtree, itself included: (node, depth, names).

    ``steps`` are the nodes that each dialogue passes, (conv_id, depth, node), from depth 0 on without a gap;
    ``values`` has a row (node, depth, names) for each node.
    """
    nodes = materialize(_bands(steps, height).join(values, ["node", "depth"]))
    sums = [F.sum(name).alias(name) for name in names]
    if nodes.filter(F.col("depth") >= height).isEmpty():
        added = nodes.select("depth", "up", *names)
    else:
        # the roots of all bands form a lower trie, whose values are the sums within a band
        top = F.floor(F.col("depth") / height)
        roots = nodes.groupBy(F.col("up")[0].alias("node"), top.alias("depth")).agg(*sums)
        higher = steps.filter(F.col("depth") % height == 0).withColumn("depth", top)
        complete = subtree_sums(higher, roots, names, height).withColumn("depth", F.col("depth") * height)
        # a node takes over the complete sums of the band roots right below it
        handed = nodes.filter((F.col("depth") % height == 0) & (F.col("depth") > 0)).drop(*names).join(complete, ["node", "depth"])
        handed = handed.select(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth"), *names)
        own = nodes.select("node", "depth", *names).unionByName(handed).groupBy("node", "depth").agg(*sums)
        added = nodes.select("node", "depth", "up").join(own, ["node", "depth"])
    first = F.floor(F.col("depth") / height) * height
    ancestors = added.select(first.alias("first"), F.posexplode("up").alias("k", "node"), *names)
    return ancestors.groupBy("node", (F.col("first") + F.col("k")).alias("depth")).agg(*sums)


def _end_digests(ends: DataFrame) -> DataFrame:
    """(node, depth, ends_sha256) from rows (node, depth, conv_id) of the dialogues that end there.

    Ids are joined in ranges of bounded size.  The texts of a node's ranges then pass its digest in
    order, so even a node in which most dialogues end needs little memory.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for node, depth, ids in zip(*[batch.column(name).to_pylist() for name in ("node", "depth", "ids")]):
                if (node, depth) == current:
                    digest.update(b",")
                else:
                    if current:
                        done.append((*current, digest.hexdigest()))
                    current, digest = (node, depth), hashlib.sha256()
                digest.update(ids.encode())
            yield _rows(done)
        if current:
            yield _rows([(*current, digest.hexdigest())])

    def _rows(found: list[tuple]) -> pa.RecordBatch:
        schema = pa.schema([("node", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in found], schema=schema)

    ranges = ends.groupBy("node", "depth", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.concat_ws(",", F.array_sort(F.collect_list("conv_id")).cast("array<string>")).alias("ids")
    )
    ordered = ranges.repartition("node", "depth").sortWithinPartitions("node", "depth", "range")
    return ordered.select("node", "depth", "ids").mapInArrow(compute, "node long, depth long, ends_sha256 string")


def prefix_trie(turns: DataFrame, height: int = HEIGHT) -> DataFrame:
    """One row for each node of the trie of dialogues given by :func:`with_shared_beginnings`' columns.

    Columns: conv_id (the smallest dialogue that begins with it), depth, parent_conv_id (null for the
    root), n_convs, n_children, n_leaves (nodes without children in its subtree), saved_tokens (bytes
    that a cache of common beginnings saves: over its subtree, the last text's bytes for every dialogue
    but one) and ends_sha256, the digest of the ids of dialogues that end there.  No dialogues give no rows.
    """
    rows = materialize(prefixes(turns))
    key = ["depth", "p1", "p2"]
    found = rows.groupBy(*key).agg(F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), F.first("n_bytes").alias("n_bytes"))
    found = materialize(found)
    steps = spread_join(rows.drop("n_bytes"), found.drop("n_bytes"), key, "n_convs", "conv_id")
    steps = materialize(steps.select("conv_id", "depth", "node", "ends"))
    path = steps.select("conv_id", "depth", "node")
    parents = materialize(_bands(path, height).select("node", "depth", "parent"))
    children = parents.filter("depth > 0").groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = materialize(
        found.select("node", "depth", "n_convs", ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens"))
        .join(parents, ["node", "depth"]).join(children, ["node", "depth"], "left").na.fill(0, ["n_children"])
    )
    values = nodes.select("node", "depth", "saved_tokens", (F.col("n_children") == 0).cast("long").alias("n_leaves"))
    sums = subtree_sums(path, values, ["saved_tokens", "n_leaves"], height)
    ends = _end_digests(steps.filter("ends").select("node", "depth", "conv_id"))
    return (
        nodes.drop("saved_tokens").join(sums, ["node", "depth"]).join(ends, ["node", "depth"], "left")
        .select(
            F.col("node").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
            "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(_NONE_DIGEST)).alias("ends_sha256"),
        )
    )


def conversation_trie(spark: SparkSession, tables: str) -> DataFrame:
    """The trie of all dialogues, after giving those of a group a common beginning."""
    return prefix_trie(with_shared_beginnings(numbered_turns(read_table(spark, tables, "conversations"))))
