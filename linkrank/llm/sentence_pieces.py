"""Encode and decode texts with a merge-type SentencePiece vocabulary.

A word starts as single characters.  An agenda holds the adjacent pairs that the vocabulary can
join, best score first and leftmost first among equals; pairs are taken from it and joined until none is left.
Characters that remain unknown become their UTF-8 bytes.  Each distinct word is encoded once and
compared with the library, a batch of words at a time.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from linkrank.llm.tables import read_table

SPACE = "▁"
# Words, and parts of words, whose ids a task remembers; about 200 bytes each.
REMEMBERED = 300_000

# Marks that often follow a word, and the letters after which a piece may never hold them.
MARKS = "\n.,;:!?$%&*#|\"')("
LETTER = "[A-Za-z\u00c0-\u024f]"


class PieceEncoder:
    """Ids of texts by the model file of a merge-type (BPE) vocabulary."""

    def __init__(self, path: str):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.library.get_piece_size()
        self.begin, self.end = self.library.bos_id(), self.library.eos_id()
        self.ids: dict[str, int] = {}
        self.order: dict[str, float] = {}  # the best score comes first
        self.bytes: dict[int, int] = {}
        for i in range(size):
            piece = self.library.id_to_piece(i)
            if self.library.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
            elif not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_unused(i)):
                self.ids[piece], self.order[piece] = i, -self.library.get_score(i)
        # Words can be encoded alone if no piece reaches from one word into the next, and if the
        # model only marks spaces and puts one before the text.
        crosses = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        probe = " a  ﬁ① b\t"
        self.by_word = not crosses and self.library.normalize(probe) == SPACE + probe.replace(" ", SPACE)
        cut = [c for c in MARKS if not any(re.search(LETTER + re.escape(c), piece) for piece in self.ids)]
        self._cut = re.compile(f"(?<={LETTER})(?=[{re.escape(''.join(cut))}])") if cut else re.compile(r"(?!)")
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self._letter = self.library.encode("a")
        self.corrected = 0

    def merge(self, word: str) -> list[int]:
        """Ids of a run of characters, from an agenda of the pairs that can be joined."""
        score = self.order.get
        symbols = list(word)
        after, before = [*range(1, len(word)), -1], [*range(-1, len(word) - 1)]
        agenda = []
        for i in range(len(word) - 1):
            pair = word[i : i + 2]
            if (order := score(pair)) is not None:
                agenda.append((order, i, i + 1, pair))
        heapq.heapify(agenda)
        while agenda:
            _, left, right, pair = heapq.heappop(agenda)
            if not symbols[left] or not symbols[right] or symbols[left] + symbols[right] != pair:
                continue  # one of the two has been joined with another since
            symbols[left], symbols[right] = pair, ""
            following, previous = after[right], before[left]
            after[left] = following
            if following >= 0:
                before[following] = left
                joined = pair + symbols[following]
                if (order := score(joined)) is not None:
                    heapq.heappush(agenda, (order, left, following, joined))
            if previous >= 0:
                joined = symbols[previous] + pair
                if (order := score(joined)) is not None:
                    heapq.heappush(agenda, (order, previous, left, joined))
        ids = []
        for symbol in filter(None, symbols):
            if symbol in self.ids:
                ids.append(self.ids[symbol])
            elif self.bytes:
                ids += [self.bytes[b] for b in symbol.encode()]
            else:
                ids.append(self.library.unk_id())
        return ids

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words in which spaces are marked.

        Words are made of parts, cut where no piece of the vocabulary can reach from one into the
        next.  New parts are merged here and compared with the library, all of them at once.
        """
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if len(self.parts) > REMEMBERED:
            self.parts.clear()
        cut = [self._cut.split(word) for word in words]
        new = list({part for parts in cut for part in parts if part not in self.parts})
        found = [self.merge(part) for part in new]
        # A part from within a word follows a letter, so it is shown to the library after one.  Marks
        # of spaces alone aren't shown: the library adds one only before a text that isn't empty.
        inner = [part[0] != SPACE for part in new]
        shown = ["a" + part if i else part[1:].replace(SPACE, " ") for part, i in zip(new, inner)]
        checked = [k for k, part in enumerate(new) if part.strip(SPACE)]
        ours = chain.from_iterable(self._letter + found[k] if inner[k] else found[k] for k in checked)
        if checked and self.library.encode(" ".join([shown[k] for k in checked])) != list(ours):
            for k, theirs in zip(checked, self.library.encode([shown[k] for k in checked], num_threads=1)):
                theirs = theirs[len(self._letter) :] if inner[k] else theirs
                self.corrected += found[k] != theirs
                found[k] = theirs
        for part, ids in zip(new, found):
            self.parts[part] = array("I", ids).tobytes()
        for word, parts in zip(words, cut):
            self.known[word] = b"".join([self.parts[part] for part in parts])

    _WORD = re.compile(f"{SPACE}+[^{SPACE}]*")

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids of a text, without begin and end."""
        if not text:
            return b""
        if not self.by_word or SPACE in text or "\0" in text:
            return np.array(self.library.encode(text), "<u4").tobytes()
        if "  " in text or text[0] == " ":
            words = self._WORD.findall(SPACE + text.replace(" ", SPACE))
        else:
            words = (SPACE + text.replace(" ", f" {SPACE}")).split(" ")
        known = self.known
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            self._learn(list({w for w in words if w not in known}))
            if not all(w in known for w in words):  # the memory was cleared
                self._learn(list(set(words)))
            return b"".join([known[w] for w in words])


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a model file, which a Python worker keeps from task to task."""
    return PieceEncoder(path)


def encode_pieces(documents: DataFrame, model: str) -> DataFrame:
    """``documents`` with the columns piece_ids (with begin and end) and decoded.

    ``model`` is the file of a merge-type vocabulary.  A null text is encoded like an empty one.
    Existing columns of these names are replaced.
    """
    documents = documents.drop("piece_ids", "decoded")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                found = [_framed(encoder, text.as_py()) for text in part.column("text")]
                ids = pa.array([np.frombuffer(x, np.int32) for x in found], pa.list_(pa.int32()))
                decoded = pa.array([encoder.library.decode(np.frombuffer(x, np.int32).tolist()) for x in found], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, ids, decoded], [*part.schema.names, "piece_ids", "decoded"])

    added = [StructField("piece_ids", ArrayType(IntegerType())), StructField("decoded", StringType())]
    return documents.mapInArrow(compute, StructType([*documents.schema.fields, *added]))


def _framed(encoder: PieceEncoder, text: str | None) -> bytes:
    begin, end = np.array([encoder.begin, encoder.end], "<u4")
    return begin.tobytes() + encoder.encode(text or "") + end.tobytes()


def piece_digests(documents: DataFrame, model: str) -> DataFrame:
    """One row for each document: doc_id, n_tokens, ids_sha256 and decoded_sha256.

    The digests are of the ids as little-endian unsigned 32-bit integers, with begin and end, and of
    the decoded text in UTF-8.  They are computed beside the encoder, so that ids never leave it.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in batches:
            sizes, ids, texts = [], [], []
            for text in batch.column("text"):
                found = _framed(encoder, text.as_py())
                decoded = encoder.library.decode(np.frombuffer(found, np.int32).tolist())
                sizes.append(len(found) // 4)
                ids.append(hashlib.sha256(found).hexdigest())
                texts.append(hashlib.sha256(decoded.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids), pa.array(texts)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        compute, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def default_model() -> str:
    """The merge-type vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, tables: str, model: str | None = None) -> DataFrame:
    """Encode and decode every document and list the digests of both."""
    return piece_digests(read_table(spark, tables, "documents"), model or default_model())
