"""Near-duplicate embeddings by products of int8 tiles with error bounds.

Vectors of one label are dealt to blocks, and each pair of blocks is a tile that one task
multiplies in int8.  Each vector carries a bound of its own rounding error, so a tile knows which
pairs may reach the wanted cosine; only those are computed again in double precision.  A tile
returns counts and a spanning forest of its links, never the pairs themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.components import connected_components
from linkrank.llm.tables import read_table
from linkrank.session import materialize

# Vectors in a block; a tile holds two blocks.
BLOCK = 2048


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as (codes from -127 to 127, scale, norm of what the codes leave out)."""
    scales = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / scales[:, None])
    return codes.astype(np.int8), scales, np.linalg.norm(vectors - codes * scales[:, None], axis=1)


def possible_links(left: np.ndarray, right: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all pairs of unit vectors whose product may reach ``cosine``.

    With u = s q + e and v = t r + f, u.v differs from s t q.r by s q.f + e.v, which is at most
    (1 + |e|) |f| + |e|.  The integer products are exact in float32 up to 2^24, and in float64 beyond.
    """
    (q, s, e), (r, t, f) = quantise(left), quantise(right)
    exact = np.float32 if left.shape[1] * 127**2 < 2**24 else np.float64
    product = (q.astype(exact) @ r.astype(exact).T) * s[:, None] * t
    return np.nonzero(product + (1 + e[:, None]) * f + e[:, None] >= cosine - 1e-9)


def _forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For a matrix of links between rows and columns, the tree that each of them lies in."""
    rows, columns = np.full(linked.shape[0], -1), np.full(linked.shape[1], -1)
    for start in np.flatnonzero(linked.any(axis=1)):
        new = np.array([start]) if rows[start] < 0 else np.array([], int)
        while len(new):
            rows[new] = start
            across = np.flatnonzero(linked[new].any(axis=0) & (columns < 0))
            columns[across] = start
            new = np.flatnonzero(linked[:, across].any(axis=1) & (rows < 0))
    return rows, columns


def _tile(cosine: float):
    def compute(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        vectors = np.array(table.column("embedding").to_pylist(), np.float64)
        vectors /= np.abs(vectors).max(axis=1)[:, None]
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
        block, copies = table.column("block").to_numpy(), table.column("copies").to_numpy()
        one, other = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        same_block = table.column("low")[0] == table.column("high")[0]
        if not same_block and len(one) == len(block):  # the other block has no vector
            other = other[:0]
        i, j = possible_links(vectors[one], vectors[other], cosine) if len(other) else (np.array([], int),) * 2
        near = np.concatenate(
            [np.einsum("ij,ij->i", vectors[one[i[k : k + 65536]]], vectors[other[j[k : k + 65536]]]) for k in range(0, len(i), 65536)]
            or [np.zeros(0)]
        ) >= cosine
        if same_block:
            near &= i != j
        linked = np.zeros((len(one), len(other)), bool)
        linked[i[near], j[near]] = True
        # within a block, a vector's row and column are the same node
        rows, columns = _forest(linked | np.diag(linked.any(axis=1)) if same_block else linked)
        links, root = np.zeros(len(block), np.int64), np.full(len(block), -1)
        links[one] = linked @ copies[other]
        root[one] = np.where(rows >= 0, one[rows], -1)
        if not same_block:
            links[other] = copies[one] @ linked
            root[other] = np.where(columns >= 0, one[columns], -1)
        some = np.flatnonzero(root >= 0)
        nodes = table.column("node")
        return pa.table({"node": nodes.take(some), "root": nodes.take(root[some]), "links": links[some]})

    return compute


def embedding_duplicates(embeddings: DataFrame, cosine: float = 0.93, block: int = BLOCK) -> DataFrame:
    """One row for each vector: how many others it is linked with, and its group.

    Vectors with equal labels are linked when their cosine is at least ``cosine``.  Columns: vec_id,
    n_links, component_id (the smallest vec_id that links reach, itself included) and kept.  Rows
    with a null label, and vectors that are null, empty, zero or hold null or non-finite numbers,
    are linked with nothing, as are vectors of different length.  Equal vectors are handled as one
    and count as many; repeated rows count as copies.  Rows without a vec_id take part but name no
    group.  Other columns are ignored.
    """
    usable = (
        F.col("label").isNotNull()
        & F.exists("embedding", lambda x: x != 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    node = F.when(F.coalesce(usable, F.lit(False)), F.sha2(F.concat_ws(",", "label", F.array_join("embedding", " ")), 256))
    rows = materialize(embeddings.select("vec_id", "label", "embedding", node.alias("node")))
    nodes = materialize(
        rows.filter("node is not null")
        .groupBy("node")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("vec_id"), F.first("label").alias("label"), F.first("embedding").alias("embedding"))
        .withColumn("size", F.size("embedding"))
    )
    blocks = nodes.groupBy("label", "size").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    tiles = (
        nodes.join(blocks, ["label", "size"])
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "with"))
        .withColumn("high", F.greatest("block", "with"))
    )
    found = materialize(
        tiles.select("label", "size", "low", "high", "block", "node", "copies", "embedding")
        .groupBy("label", "size", "low", "high")
        .applyInArrow(_tile(cosine), "node string, root string, links long")
    )
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = nodes.select("node", "copies", "vec_id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = named.join(names, "component").join(links, "node", "left").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return (
        rows.select("vec_id", "node")
        .join(named, "node", "left")
        .withColumn("component_id", F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id")))
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return embedding_duplicates(read_table(spark, tables, "embeddings"), cosine=0.93)
