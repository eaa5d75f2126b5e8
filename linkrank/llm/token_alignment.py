"""Align the tokens of two vocabularies over a corpus and measure how well they agree.

Every distinct text is encoded by both tokenizers once, however many documents have it.  Where
tokens of both end at the same byte, the text is cut into groups, and all tokens of a group are
linked with each other.  A pair of linked ids counts the documents that hold it, so a text counts as
often as it occurs.  The counts are then brought back to each text, and from there to its documents.

Texts are worked on in blocks.  A block sends each pair of ids on once, not once for each text, and
keeps its texts as sequences of distinct words, whose tokens and links are stored once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.byte_level import to_bytes
from linkrank.llm.spread_join import spread_join
from linkrank.llm.tables import read_table
from linkrank.session import materialize

# A block is closed when its texts have this many characters; a longer text is a block of its own.
BLOCK_CHARACTERS = 4_000_000
# Texts of a block whose links are compared at once, in words.
WORDS_AT_ONCE = 50_000
# Words that are encoded together.
TOGETHER = 4096
# What follows an id in the text of groups: another id, the ids of B, another group, another word.
MARKS = ",|;\n"

MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
# Of each text (keys to groups_sha256 and words_of), of each distinct word (n_slots), of each of its
# links (slots) and of each linked pair of ids (pairs, weights).  The few links that occur more often in
# a word than once are listed with the times beyond the first (more_at, more).
_BLOCK = """block long, keys array<binary>, copies array<long>, n_a array<long>, n_b array<long>, n_groups array<long>,
    n_links array<long>, groups_sha256 array<string>, words_of array<int>, words array<int>, n_slots array<int>,
    slots array<int>, more_at array<int>, more array<long>, pairs array<long>, weights array<long>"""


class PairEncoder:
    """Ids of words by a byte-level BPE file (A) and by a merge-type SentencePiece model (B)."""

    # Characters that not every library counts as white space, or the other way round; and the
    # mark that the model puts for a space.
    _DISPUTED = re.compile("[\0\x1c-\x1f\x85᠎▁]")
    _DOUBLE_SPACE = re.compile(r"\s\s")
    _CUT = re.compile(r"(?<=\S) (?=\S)")

    def __init__(self, file_a: str, file_b: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(file_a)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True  # their names in a text are ordinary text
        self.b = sentencepiece.SentencePieceProcessor(model_file=file_b)
        entries = self.a.get_vocab()
        self.bytes_a = [b""] * (max(entries.values()) + 1)
        for entry, i in entries.items():
            self.bytes_a[i] = to_bytes(entry) or b""
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [
            bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.sizes_a = np.array([len(x) for x in self.bytes_a], np.int64)
        self.sizes_b = np.array([len(x) for x in self.bytes_b], np.int64)
        self.marked = [f"{i}{mark}" for i in range(max(len(self.bytes_a), len(self.bytes_b))) for mark in MARKS]
        # Words can be encoded alone if no token of either vocabulary reaches over a space.
        probe = " a  ﬁ① b\t"
        self.by_word = (
            not any("▁" in piece.lstrip("▁") for piece in pieces)
            and self.b.normalize(probe) == "▁" + probe.replace(" ", "▁")
            and [x for x, _ in self.a.pre_tokenizer.pre_tokenize_str(" a b")] == ["Ġa", "Ġb"]
        )

    def words(self, text: str) -> list[str]:
        """A text cut at single spaces; each word stands for itself with a space before it."""
        if not self.by_word or self._DISPUTED.search(text):
            return [text]
        if self._DOUBLE_SPACE.search(text) or text[0].isspace() or text[-1].isspace():
            return self._CUT.split(text)
        return text.split(" ")

    def encode(self, words: set[str]) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
        """Groups of words with the ids of both vocabularies; words that others could change come alone.

        Ids are empty where their bytes aren't those of the words.
        """
        disputed = self._DISPUTED.search("".join(words))
        plain, alone = [], []
        for word in words:
            odd = word[0].isspace() or word[-1].isspace() or (disputed and self._DISPUTED.search(word))
            (alone if odd or not self.by_word else plain).append(word)
        for k in range(0, len(plain), TOGETHER):
            yield from self._encode(plain[k : k + TOGETHER])
        for word in alone:
            yield from self._encode([word])

    def _encode(self, words: list[str]) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
        text = " ".join(words)
        a = self.a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids
        b = self.b.encode(text)
        whole = (" " + text).encode()
        if b"".join([self.bytes_a[i] for i in a]) == whole == b"".join([self.bytes_b[i] for i in b]):
            yield words, np.array(a, np.int64), np.array(b, np.int64)
        elif len(words) == 1:
            yield words, np.zeros(0, np.int64), np.zeros(0, np.int64)
        else:
            for word in words:
                yield from self._encode([word])


@lru_cache(maxsize=1)
def pair_encoder(file_a: str, file_b: str) -> PairEncoder:
    """The encoder of two files, which a Python worker keeps from task to task."""
    return PairEncoder(file_a, file_b)


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of every span, one span after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive spans of the given sizes, of which some may be 0."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    return values[first], np.diff(first, append=len(values))


class _Words:
    """What is known of the distinct words of a block, in the order in which they were added."""

    def __init__(self, encoder: PairEncoder):
        self.encoder = encoder
        self.numbers: dict[str, int] = {}
        self.groups: list[str] = []  # the ids of each word's groups, as text
        self.lost: set[int] = set()  # words without ids
        self.parts: list[tuple[np.ndarray, ...]] = []

    def add(self, words: set[str]) -> None:
        for together, a, b in self.encoder.encode(words):
            for word in together:
                self.numbers[word] = len(self.numbers)
            self._align(together, a, b)

    def _align(self, words: list[str], a: np.ndarray, b: np.ndarray) -> None:
        if not len(a):
            self.lost.add(len(self.groups))
            self.groups.append("")
            self.parts.append((*[np.zeros(1, np.int64)] * 4, np.zeros(0, np.int64), np.zeros(0, np.int64)))
            return
        ends_a, ends_b = np.cumsum(self.encoder.sizes_a[a]), np.cumsum(self.encoder.sizes_b[b])
        common = ends_a[ends_b[np.searchsorted(ends_b, ends_a)] == ends_a]
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        ends = np.cumsum([len(word.encode()) + 1 for word in words])
        word_of = np.searchsorted(ends, common)
        self.groups += self._as_text(a, b, group_a, group_b, word_of)
        # each distinct id of A in a group meets each distinct one of B, as often as both occur
        (ka, na), (kb, nb) = _distinct(group_a << 32 | a), _distinct(group_b << 32 | b)
        (ga, ia), (gb, ib) = (ka >> 32, ka & 0xFFFFFFFF), (kb >> 32, kb & 0xFFFFFFFF)
        sizes_b = np.bincount(gb, minlength=len(common))
        starts_b = np.cumsum(sizes_b) - sizes_b
        left, right = np.repeat(np.arange(len(ga)), sizes_b[ga]), _spans(starts_b[ga], sizes_b[ga])
        count = len(words)
        self.parts.append((
            np.bincount(word_of[group_a], minlength=count), np.bincount(word_of[group_b], minlength=count),
            np.bincount(word_of, minlength=count), np.bincount(word_of[ga[left]], minlength=count),
            ia[left] << 32 | ib[right], na[left] * nb[right],
        ))

    def _as_text(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, word_of: np.ndarray) -> list[str]:
        """For each word its groups as ``a1,a2|b1;a3|b2``."""
        n = len(word_of)
        sizes_a, sizes_b = np.bincount(group_a, minlength=n), np.bincount(group_b, minlength=n)
        places = np.empty(len(a) + len(b), np.int64)  # in the list of ids with the mark that follows
        places[np.arange(len(a)) + (np.cumsum(sizes_b) - sizes_b)[group_a]] = a * len(MARKS)
        places[np.arange(len(b)) + np.cumsum(sizes_a)[group_b]] = b * len(MARKS)
        ends = np.cumsum(sizes_a + sizes_b)
        places[ends - sizes_b - 1] += MARKS.index("|")
        places[ends - 1] += np.where(np.append(word_of[1:] != word_of[:-1], True), MARKS.index("\n"), MARKS.index(";"))
        return "".join(map(self.encoder.marked.__getitem__, places.tolist())).split("\n")[:-1]

    def table(self) -> tuple[np.ndarray, ...]:
        """Tokens of A and B, groups and link slots of each word; pair and links of each slot."""
        if not self.parts:
            return tuple([np.zeros(0, np.int64)] * 6)
        return tuple(np.concatenate(columns) for columns in zip(*self.parts))


def _block(number: int, texts: list[tuple[str, int]], encoder: PairEncoder) -> dict:
    """A row for texts with their numbers of documents."""
    known, sequences, keys, digests = _Words(encoder), [], [], []
    known.add(set(chain.from_iterable(encoder.words(text) for text, _ in texts)))
    for text, _ in texts:
        numbers = list(map(known.numbers.__getitem__, encoder.words(text)))
        if known.lost and not known.lost.isdisjoint(numbers):  # some bytes differ, so the text has no tokens
            numbers = []
        groups = ";".join(map(known.groups.__getitem__, numbers))
        sequences.append(np.array(numbers, np.int32))
        keys.append(hashlib.sha256(text.encode()).digest())
        digests.append(hashlib.sha256(groups.encode()).hexdigest() if groups else "")
    *of_words, n_slots, codes, links = known.table()
    pairs, _ = _distinct(codes)
    slots = np.searchsorted(pairs, codes)
    sizes = np.array([len(x) for x in sequences], np.int64)
    copies = np.array([n for _, n in texts], np.int64)
    words, more_at = np.concatenate(sequences), np.flatnonzero(links > 1)
    of_texts = [_sums(x[words], sizes) for x in (*of_words, _sums(links, n_slots))]
    row = {
        "block": number, "keys": keys, "copies": copies, **dict(zip(MEASURES, of_texts)), "groups_sha256": digests,
        "words_of": sizes, "words": words, "n_slots": n_slots, "slots": slots, "more_at": more_at,
        "more": links[more_at] - 1, "pairs": pairs,
    }
    return row | {"weights": _documents_with(row)}


def _documents_with(row: dict) -> np.ndarray:
    """For each pair of a block, the documents in which it is linked."""
    n_slots, weights = row["n_slots"], np.zeros(len(row["pairs"]), np.int64)
    first_slots, ends = np.cumsum(n_slots) - n_slots, np.cumsum(row["words_of"])
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + WORDS_AT_ONCE, "right")))
        words = row["words"][before : ends[last - 1]]
        text_of = np.repeat(np.arange(last - first), row["words_of"][first:last])
        # a word that occurs twice in a text adds nothing
        distinct, _ = _distinct(text_of << 32 | words)
        text_of, words = distinct >> 32, distinct & 0xFFFFFFFF
        held, _ = _distinct(np.repeat(text_of, n_slots[words]) << 32 | row["slots"][_spans(first_slots[words], n_slots[words])])
        np.add.at(weights, held & 0xFFFFFFFF, row["copies"][first + (held >> 32)])
        first = last
    return weights


def _measures(block: dict, counts: np.ndarray, best: np.ndarray) -> pa.Table:
    """The measures of a block's texts, given the count of each of its pairs."""
    links, slots = np.ones(len(block["slots"]), np.int64), block["slots"]
    links[block["more_at"]] += block["more"]
    added = [_sums(_sums(links * x[slots], block["n_slots"])[block["words"]], block["words_of"]) for x in (best, counts)]
    names = ["copies", *MEASURES[:4]]
    return pa.table([block["keys"], *[block[x] for x in names], *added, block["groups_sha256"]], ["key", "copies", *MEASURES, "groups_sha256"])


def align_texts(texts: DataFrame, file_a: str, file_b: str) -> DataFrame:
    """Blocks of aligned texts, from rows (text, copies) of distinct texts that aren't empty."""
    longs, ints = pa.list_(pa.int64()), pa.list_(pa.int32())
    schema = pa.schema([
        ("block", pa.int64()), ("keys", pa.list_(pa.binary())), *[(name, longs) for name in ("copies", *MEASURES[:4])],
        ("groups_sha256", pa.list_(pa.string())), *[(name, ints) for name in ("words_of", "words", "n_slots", "slots", "more_at")],
        *[(name, longs) for name in ("more", "pairs", "weights")],
    ])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = pair_encoder(file_a, file_b), TaskContext.get().partitionId() << 32
        held, size = [], 0

        def close() -> pa.RecordBatch:
            row = _block(number, held, encoder)
            return pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) for f in schema], schema=schema)

        for batch in batches:
            for text, copies in zip(batch.column("text"), batch.column("copies").to_pylist()):
                held.append((text.as_py(), copies))
                size += len(held[-1][0])
                if size >= BLOCK_CHARACTERS:
                    yield close()
                    held, size, number = [], 0, number + 1
        if held:
            yield close()

    return texts.select("text", "copies").mapInArrow(compute, _BLOCK)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """(pair, documents, best): how many documents hold a pair, and whether no pair of its A id has more.

    A pair is its A id times 2^32 plus its B id.
    """
    held = blocks.select(F.explode(F.arrays_zip("pairs", "weights")).alias("x")).select("x.pairs", "x.weights")
    counts = held.groupBy(F.col("pairs").alias("pair")).agg(F.sum("weights").alias("documents"))
    counts = materialize(counts.withColumn("a", F.shiftright("pair", 32)))
    # an A id has at most as many pairs as vocabulary B has entries
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))
    return counts.join(highest, "a").select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))


def token_alignment(documents: DataFrame, file_a: str, file_b: str) -> DataFrame:
    """One row for each document: doc_id, its measures and groups_sha256.

    ``file_a`` is a byte-level BPE file of the tokenizers library, which encodes a space and the text;
    ``file_b`` a merge-type SentencePiece model, which puts the space itself.  n_a and n_b are tokens,
    n_groups the groups between common ends and n_links the linked pairs of tokens.  count_sum adds up,
    over the links, in how many documents of the corpus the two ids are linked, and n_best counts the
    links for which no other id of B is linked with the A id in more documents.  groups_sha256 is the
    digest of the ids of all groups, ``a1,a2|b1;a3|b2``.  A text that is null, empty, or not given back
    by the bytes of both vocabularies has zeros and an empty groups_sha256.  Repeated rows count as
    documents of their own; other columns are ignored.
    """
    texts = documents.filter("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    blocks = materialize(align_texts(texts, file_a, file_b))
    wanted = blocks.select(F.col("block").alias("in_block"), F.posexplode("pairs").alias("place", "pair"))
    found = wanted.join(pair_counts(blocks), "pair").select("in_block", "place", "documents", "best")

    def compute(block: pa.Table, found: pa.Table) -> pa.Table:
        row = {name: block.column(name).combine_chunks().flatten() for name in block.column_names if name != "block"}
        row = {name: x if name in ("keys", "groups_sha256") else x.to_numpy() for name, x in row.items()}
        counts, best = np.zeros(found.num_rows, np.int64), np.zeros(found.num_rows, np.int64)
        place = found.column("place").to_numpy()
        counts[place], best[place] = found.column("documents").to_numpy(), found.column("best").to_numpy()
        return _measures(row, counts, best)

    measures = ", ".join(f"{name} long" for name in MEASURES)
    by_text = materialize(
        blocks.drop("pairs", "weights").groupBy("block").cogroup(found.groupBy("in_block"))
        .applyInArrow(compute, f"key binary, copies long, {measures}, groups_sha256 string")
    )
    ids = documents.select("doc_id", F.unhex(F.sha2("text", 256)).alias("key"), (F.coalesce("text", F.lit("")) == "").alias("none"))
    with_text = spread_join(ids.filter("not none"), by_text, ["key"], "copies", "doc_id")
    zeros = [F.lit(0).cast("long").alias(name) for name in MEASURES]
    return with_text.select("doc_id", *MEASURES, "groups_sha256").unionByName(
        ids.filter("none").select("doc_id", *zeros, F.lit("").alias("groups_sha256"))
    )


def document_token_alignment(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """How the byte-level and the piece vocabulary in ``folder`` agree on every document.

    ``folder`` defaults to the one that TOKENIZER_DIR names.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return token_alignment(read_table(spark, tables, "documents"), *files)
