"""Near-duplicate documents by a MinHash forest.

Each document's set of word shingles gets a MinHash signature, which is cut into several keys.
The documents are sorted by each key in turn; those that share the longest prefixes then stand
next to each other, so a sparse region is searched at a shallow depth of the key and a crowded one
at a great depth, without a fixed bucket size.  Neighbours whose signatures agree well enough are
candidates, and every link is confirmed on the full shingle sets.  Documents with equal sets are
one node throughout, so copies are never compared with each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.components import connected_components
from linkrank.llm.tables import hinted, join_documents, keyed_rows, read_table, text_hash
from linkrank.llm.word_hash import odd_constants, shingle_sets
from linkrank.session import materialize

TREES = 16
DEPTH = 6
# How many documents after it, in each sort order, a document is compared with.
NEIGHBOURS = 4
# A candidate may fall short of the wanted similarity by this many standard errors of the estimate.
ERRORS = 4.5
# How many typical members of a group speak for it when a document only touches the group.
TYPICAL = 48

_HASHES = TREES * DEPTH
_SLICE = 1024


def _signature(shingles: np.ndarray, factors: np.ndarray) -> bytes:
    low = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingles), _SLICE):
        np.minimum(low, (shingles[k : k + _SLICE, None] * factors).min(axis=0), out=low)
    return (low >> np.uint64(32)).astype(">u4").tobytes()


def signatures(documents: DataFrame, words: int) -> DataFrame:
    """Rows (doc_id, text_hash, n_shingles, node, signature, sketch); equal sets have equal nodes.

    ``node`` is a 128-bit digest of the shingle set, null for a document without words, and ``sketch``
    the lowest byte of each of the signature's hashes.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = odd_constants(_HASHES, 3)
        for batch in batches:
            sizes, nodes, signed = [], [], []
            for shingles in shingle_sets(batch.column("text"), words):
                sizes.append(len(shingles))
                some = len(shingles) > 0
                nodes.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if some else None)
                signed.append(_signature(shingles, factors) if some else None)
            sketches = [x and x[3::4] for x in signed]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64())]
                + [pa.array(x, pa.binary()) for x in (nodes, signed, sketches)],
                ["doc_id", "text_hash", "n_shingles", "node", "signature", "sketch"],
            )

    return documents.select("doc_id", text_hash().alias("text_hash"), "text").mapInArrow(
        compute, "doc_id long, text_hash long, n_shingles long, node binary, signature binary, sketch binary"
    )


def _agreeing_neighbours(similarity: float):
    """Compare each row with those after it in the sort order; yield pairs that agree enough."""
    least = int(_HASHES * (similarity - ERRORS * (similarity * (1 - similarity) / _HASHES) ** 0.5))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = 0
            if kept is not None:
                held, table = kept.num_rows, pa.concat_tables([kept, table])
            kept = table.slice(max(0, table.num_rows - NEIGHBOURS))
            table = table.combine_chunks()
            n = table.num_rows
            trees = table.column("tree").to_numpy()
            nodes = table.column("node")
            marks = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(n, _HASHES)
            heads = np.frombuffer(b"".join(k[:4] for k in table.column("key").to_pylist()), np.uint32)
            left, right, shared = [], [], []
            for k in range(1, min(NEIGHBOURS, n - 1) + 1):
                # rows up to ``held`` were compared with each other when they came
                at = np.arange(max(0, held - k), n - k)
                at = at[(trees[at] == trees[at + k]) & (heads[at] == heads[at + k])]
                agree = (marks[at] == marks[at + k]).sum(axis=1)
                near = agree >= least
                left.append(at[near])
                right.append(at[near] + k)
                shared.append(agree[near])
            if left and sum(map(len, left)):
                yield pa.RecordBatch.from_arrays(
                    [nodes.take(np.concatenate(left)).combine_chunks(), nodes.take(np.concatenate(right)).combine_chunks(), pa.array(np.concatenate(shared), pa.int32())],
                    ["a", "b", "shared"],
                )

    return compute


def candidate_pairs(nodes: DataFrame, similarity: float) -> DataFrame:
    """Distinct pairs (a, b, shared) of neighbours in any sort order of ``nodes`` (node, signature, sketch).

    The rows are range-partitioned by key and node, so even a crowd of equal keys is spread over
    tasks.  Two neighbours on both sides of a partition's edge are met in the other orders.
    """
    width = 4 * DEPTH
    ordered = (
        nodes.select("node", "signature", "sketch", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
        .select("tree", F.substring("signature", F.col("tree") * width + 1, F.lit(width)).alias("key"), "node", "sketch")
        .repartitionByRange("tree", "key", "node")
        .sortWithinPartitions("tree", "key", "node")
    )
    pairs = ordered.mapInArrow(_agreeing_neighbours(similarity), "a binary, b binary, shared int")
    return (
        pairs.filter("a != b")
        .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .agg(F.max("shared").alias("shared"))
    )


def _sets_of(documents: DataFrame, chosen: DataFrame, words: int) -> DataFrame:
    """Rows (node, shingles) of the chosen documents (doc_id, text_hash, node)."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.binary())], ["node", "shingles"])

    texts = documents.select("doc_id", text_hash().alias("text_hash"), "text")
    return (
        join_documents(texts, chosen)
        .select("node", "text")
        .mapInArrow(compute, "node binary, shingles binary")
        .dropDuplicates(["node"])
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose shingle sets have at least the wanted Jaccard similarity."""
    percent = round(100 * similarity)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
        .select("a", "b", "x", "y")
        .mapInArrow(compute, "a binary, b binary")
    )


def _between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose ends lie in different groups, with a_group and b_group.

    A node that ``groups`` (node, component) doesn't have is a group of its own.
    """
    for end in ("a", "b"):
        own = groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group"))
        pairs = pairs.join(own, end, "left").withColumn(f"{end}_group", F.coalesce(f"{end}_group", end))
    return pairs.filter("a_group != b_group")


def _to_typical_members(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of a node and the typical members of each other group that it has a candidate in.

    Typical members agree best with their own candidates on average.
    """
    order = Window.partitionBy("b_group").orderBy(F.desc("typical"), "b")
    members = (
        pairs.select("shared", F.explode(F.array("a", "b")).alias("b"))
        .groupBy("b")
        .agg(F.avg("shared").alias("typical"))
        .join(groups.select(F.col("node").alias("b"), F.col("component").alias("b_group")), "b")
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= TYPICAL)
        .select("b", "b_group")
    )
    apart = _between_groups(pairs, groups)
    apart = apart.select("a", "b_group").union(apart.select("b", "a_group")).distinct()
    return apart.join(members, "b_group").select("a", "b")


def near_duplicate_groups(documents: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row for each document: its group of near duplicates and whether it is the one to keep.

    Documents are linked when the Jaccard similarity of their sets of ``words``-word shingles is at
    least ``similarity``; a group is whatever such links connect.  Columns: doc_id, text_hash,
    n_shingles, component_id (the smallest doc_id of the group), kept (its doc_id is that one) and first
    (it also has the text that stands for the group).  A document without words is linked with
    nothing.  Documents without an id take part, but name no group; a group without
    any id has a null component_id and all of it is kept.  Repeated rows each keep their row.  Other
    columns are ignored.
    """
    signed = materialize(signatures(documents, words))
    nodes = materialize(
        signed.filter("node is not null")
        .groupBy("node")
        .agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash", "signature", "sketch")).alias("first"))
        .select("node", "first.*")
    )
    pairs = materialize(candidate_pairs(nodes, similarity))
    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    chosen = materialize(nodes.join(ends, "node", "left_semi").select("doc_id", "text_hash", "node"))
    sets = materialize(_sets_of(documents, hinted(chosen), words))

    # First each document's most similar candidate, then only what still joins two groups, and at
    # last what touches a group without a link against the most typical members of that group.
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "shared"))
    best = both.groupBy("a").agg(F.max(F.struct("shared", "b")).alias("best")).select("a", "best.b")
    best = best.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = materialize(_confirmed(best, sets, similarity))
    apart = _between_groups(pairs.join(best, ["a", "b"], "left_anti"), connected_components(links))
    links = materialize(links.unionByName(_confirmed(apart.select("a", "b"), sets, similarity)))
    found = materialize(connected_components(links))
    links = links.unionByName(_confirmed(_to_typical_members(pairs, found), sets, similarity))
    found = connected_components(links)

    groups = nodes.drop("signature", "sketch").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    firsts = groups.groupBy("component").agg(F.min(F.struct("unnamed", "doc_id", "text_hash")).alias("first"))
    named = groups.join(firsts, "component").select(
        "node", F.col("first.doc_id").alias("component_id"), F.col("first.text_hash").alias("component_hash")
    )
    alone = F.col("node").isNull()
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return (
        signed.select("doc_id", "text_hash", "n_shingles", "node")
        .join(named, "node", "left")
        .withColumn("component_id", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")))
        .withColumn("kept", kept)
        .withColumn("first", alone | (kept & (F.col("text_hash") == F.col("component_hash"))))
        .select("doc_id", "text_hash", "n_shingles", "component_id", "kept", "first")
    )


def drop_near_duplicates(documents: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``documents`` with one row of each group of near duplicates; all rows without words stay."""
    groups = near_duplicate_groups(documents, words, similarity)
    keys = (
        groups.filter("first").groupBy("doc_id", "text_hash").agg(F.count("*").alias("rows"), F.max("n_shingles").alias("n_shingles"))
    )
    keys = materialize(keys.select("doc_id", "text_hash", (F.col("rows") > 1).alias("repeated"), "n_shingles"))
    kept = join_documents(keyed_rows(documents), hinted(keys))
    single = kept.filter("not repeated or n_shingles = 0").select("row.*")
    repeated = kept.filter("repeated and n_shingles > 0").dropDuplicates(["doc_id", "text_hash"]).select("row.*")
    return single.unionByName(repeated)


def near_duplicates_by_word_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are at least 80 % alike."""
    groups = near_duplicate_groups(read_table(spark, tables, "documents"), words=2, similarity=0.8)
    return groups.drop("text_hash", "first")
