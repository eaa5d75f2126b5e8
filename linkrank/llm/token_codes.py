"""Token ids in directly addressable codes: any token can be read without decoding a block.

An id is cut into bytes, lowest first.  The first level holds every id's lowest byte; a level's
bitmap marks the ids that continue, and the next level holds only those ids' next bytes.  A rank
directory counts the marks before every word of the bitmap, so the place of a continuation is found
with one lookup and one population count per level.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.tables import read_table
from linkrank.session import output_dir

MAGIC = b"DAC1"
# Segments are closed at the first document end after this many tokens.
SEGMENT_TOKENS = 1 << 18
# Pieces of text whose ids a task remembers; about 200 bytes each.
REMEMBERED = 900_000
END_ID = 2

_WORD = 64


def pack(ids: np.ndarray) -> bytes:
    """Encode unsigned 32-bit ids.

    Layout: magic, number of levels, then for each level its length, its bytes and, unless it is the
    last, its bitmap of 64-bit words and the rank directory of 32-bit counts, all little-endian.
    """
    ids, levels = np.ascontiguousarray(ids, np.uint32), []
    while len(ids) or not levels:
        more = ids > 0xFF
        level = struct.pack("<I", len(ids)) + (ids & 0xFF).astype(np.uint8).tobytes()
        words = -(-len(ids) // _WORD)
        bits = np.packbits(np.pad(more, (0, words * _WORD - len(ids))), bitorder="little")
        ranks = np.cumsum(np.pad(more, (0, words * _WORD - len(ids))).reshape(words, _WORD).sum(axis=1), dtype=np.uint32)
        levels.append(level + bits.tobytes() + np.concatenate([np.zeros(1, np.uint32), ranks]).astype("<u4").tobytes())
        ids = ids[more] >> 8
    return MAGIC + struct.pack("<I", len(levels)) + b"".join(levels)


class TokenCodes:
    """Read access to packed ids."""

    def __init__(self, packed: bytes):
        if packed[:4] != MAGIC:
            raise ValueError("not a packed sequence of token ids")
        (n,), at = struct.unpack_from("<I", packed, 4), 8
        self.levels = []
        for _ in range(n):
            (size,) = struct.unpack_from("<I", packed, at)
            words = -(-size // _WORD)
            chunks = np.frombuffer(packed, np.uint8, size, at + 4)
            bits = np.frombuffer(packed, np.uint8, words * 8, at + 4 + size)
            ranks = np.frombuffer(packed, "<u4", words + 1, at + 4 + size + words * 8)
            self.levels.append((chunks, bits, ranks))
            at += 4 + size + words * 8 + 4 * (words + 1)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        """The id at place ``i``, from one byte, one bit and one rank in each level."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for k, (chunks, bits, ranks) in enumerate(self.levels):
            value |= int(chunks[i]) << 8 * k
            word, bit = divmod(i, _WORD)
            marks = int.from_bytes(bits[8 * word : 8 * word + 8].tobytes(), "little")
            if not marks >> bit & 1:
                break
            i = int(ranks[word]) + (marks & ((1 << bit) - 1)).bit_count()
        return value

    def to_array(self) -> np.ndarray:
        """All ids as unsigned 32-bit integers."""
        ids = np.zeros(0, np.uint32)
        for chunks, bits, _ in reversed(self.levels):
            more = np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)
            own = chunks.astype(np.uint32)
            own[more] |= ids << 8
            ids = own
        return ids


class TextEncoder:
    """Byte-level BPE ids of whole texts, by a tokenizers file that splits text at white space.

    The library encodes each distinct piece of text once and the result is remembered.  Texts are
    cut only before a single white-space character between two others, where this kind of
    tokenizer always begins a new word, so the ids equal those of the whole text.
    """

    _DOUBLE_SPACE = re.compile(r"\s\s")
    # Characters that not every library counts as white space, or the other way round.
    _DISPUTED = "\0\x1c\x1d\x1e\x1f\x85\u180e"
    # New pieces that are encoded together.
    _TOGETHER = 256

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_space[[i for piece, i in vocabulary.items() if piece.startswith("\u0120")]] = True
        self.known: dict[str, bytes] = {}

    def _library(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> None:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        spaced = [p for p in pieces if p[:1] == " "]
        rest = [p for p in pieces if p[:1] != " "]
        self.known |= {p: ids.tobytes() for p, ids in zip(rest, self._library(rest))}
        # Only the first token of a spaced piece begins with a space, which tells joined ones apart.
        groups = [spaced[k : k + self._TOGETHER] for k in range(0, len(spaced), self._TOGETHER)]
        for group, ids in zip(groups, self._library(["".join(g) for g in groups])):
            begins = (4 * np.flatnonzero(self.after_space[ids])).tolist()
            data = ids.tobytes()
            self.known |= {p: data[b:e] for p, b, e in zip(group, begins, [*begins[1:], len(data)], strict=True)}

    def encode(self, text: str) -> np.ndarray:
        odd = self._DOUBLE_SPACE.search(text) or text[:1].isspace() or text[-1:].isspace()
        if odd or any(c in text for c in self._DISPUTED):
            return self._library([text])[0]
        pieces = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
        known = self.known
        try:
            return np.frombuffer(b"".join([known[p] for p in pieces]), np.uint32)
        except KeyError:
            self._learn(list({p for p in pieces if p not in known}))
            if not all(p in known for p in pieces):  # the memory was cleared
                self._learn(list(set(pieces)))
            return np.frombuffer(b"".join([known[p] for p in pieces]), np.uint32)


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a file, which a Python worker keeps from task to task."""
    return TextEncoder(path)


def write_token_codes(documents: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Encode all texts, in ascending doc_id order, to a new folder of packed segments.

    ``tokenizer`` is a file of the tokenizers library.  Each text is followed by ``end_id``; a null
    text is empty.  Documents without an id come first, and equal ids are ordered by text.  A row of
    the Parquet folder is a segment: part and segment (its place in the order), first (tokens before
    it in its part), doc_ids, sizes (tokens of each document) and codes (the packed ids).  Spark's
    writer commits each part once, however often a task is repeated.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(tokenizer), TaskContext.get().partitionId()
        segment, first, ids, sizes, tokens = count(), 0, [], [], []

        def close() -> pa.RecordBatch:
            codes = pack(np.concatenate(tokens))
            row = {"part": part, "segment": next(segment), "first": first, "doc_ids": list(ids), "sizes": list(sizes), "codes": codes}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                found = encoder.encode(text.as_py() or "")
                tokens += [found, np.array([end_id], np.uint32)]
                ids.append(doc_id)
                sizes.append(len(found) + 1)
                if sum(sizes) >= SEGMENT_TOKENS:
                    yield close()
                    first += sum(sizes)
                    ids, sizes, tokens = [], [], []
        if ids:
            yield close()

    fields = {"part": pa.int32(), "segment": pa.int32(), "first": pa.int64(), "doc_ids": pa.list_(pa.int64()), "sizes": pa.list_(pa.int64()), "codes": pa.binary()}
    schema = pa.schema(fields)
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(
        compute, "part int, segment int, first long, doc_ids array<long>, sizes array<long>, codes binary"
    ).write.parquet(path)


def read_token_codes(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document of a packed folder, read from its codes.

    Columns: doc_id, start (tokens of all documents before it), n_tokens and ids_crc32, the CRC-32
    of its ids as little-endian unsigned 32-bit integers.
    """
    segments = spark.read.parquet(path)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = memoryview(TokenCodes(row["codes"]).to_array().astype("<u4").tobytes())
                sizes = np.array(row["sizes"], np.int64)
                ends = np.cumsum(sizes)
                checks = [zlib.crc32(data[4 * (e - n) : 4 * e]) for n, e in zip(sizes, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["base"] + row["first"] + ends - sizes), pa.array(sizes), pa.array(checks, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    # one row for each part, which is a task of the writing job
    parts = segments.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)).alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    return (
        segments.join(F.broadcast(bases), "part")
        .select("base", "first", "doc_ids", "sizes", "codes")
        .mapInArrow(compute, "doc_id long, start long, n_tokens long, ids_crc32 long")
    )


def token_archive(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document to a packed folder and list what the folder holds.

    ``tokenizer`` defaults to the byte-level BPE in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = output_dir(spark, "token-codes")
    write_token_codes(read_table(spark, tables, "documents"), tokenizer, path)
    return read_token_codes(spark, path)
