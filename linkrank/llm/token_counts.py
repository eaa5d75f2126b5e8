"""Count the tokens of texts without encoding most of them.

A byte-level BPE file first splits a text into words, marks and white space, and then merges each of
these pre-tokens alone.  So a vocabulary entry that the library encodes as one token counts one
wherever it is a whole pre-token.  That is settled for every entry before a document is read; only
the remaining pre-tokens are merged, and the sizes of recent ones are remembered.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.byte_level import to_bytes, to_letters
from linkrank.llm.tables import read_table

TOKEN_LIMIT = 512
# Sizes of merged pre-tokens that a task remembers; about 200 bytes each.
REMEMBERED = 400_000
# Longer texts are split into pre-tokens by parts of about this many characters.
PART = 1 << 20

# How byte-level BPE files split a text: words, numbers, contractions, marks and white space.
PRE_TOKENS = r" ?\p{L}+| ?\p{N}+|'s|'t|'re|'ve|'m|'ll|'d| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class TokenCounter:
    """Numbers of tokens by a byte-level BPE file of the tokenizers library."""

    _SPLIT = regex.compile(PRE_TOKENS)
    _CUT = regex.compile(r"(?<=[\p{L}\p{N}]) (?=[\p{L}\p{N}])")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._added = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.whole = self._whole_tokens(set(added))
        self.sizes = dict.fromkeys(self.whole, 1)
        self._alike: set[str] = set()
        self._unlike: set[str] = set()
        self.by_parts = self.tokenizer.normalizer is None and self._same_split("It's 12 o'clock,  isn't it?\n\n x")

    def _whole_tokens(self, added: set[str]) -> list[str]:
        """Strings of the vocabulary that the library encodes as one token."""
        entries = {}
        for entry, token in self.tokenizer.get_vocab(with_added_tokens=False).items():
            data = to_bytes(entry)
            try:
                text = data.decode() if data else ""
            except UnicodeDecodeError:  # part of a character
                continue
            if text and text not in added:
                entries[text] = token
        found = self.tokenizer.encode_batch_fast(list(entries), add_special_tokens=False)
        return [text for (text, token), encoded in zip(entries.items(), found) if encoded.ids == [token]]

    def _same_split(self, text: str) -> bool:
        """Whether the library splits a text as the expression does."""
        theirs = [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return theirs == [to_letters(piece) for piece in self._SPLIT.findall(text)]

    def _known_characters(self, text: str) -> bool:
        """Whether the expression and the library class all characters alike.

        They can follow different versions of Unicode, so each character is tried once: beside a
        letter, a digit and a mark.
        """
        characters = set(text)
        if new := characters - self._alike - self._unlike:
            if self._same_split("".join(f"a{c}1{c}!{c}\n" for c in new)):
                self._alike |= new
            else:
                for c in new:
                    (self._alike if self._same_split(f"a{c}1{c}!{c}\n") else self._unlike).add(c)
        return characters.isdisjoint(self._unlike)

    def _parts(self, text: str) -> Iterator[str]:
        """A long text cut before single spaces between letters or digits, where a pre-token begins."""
        first = 0
        while len(text) - first > PART and (cut := self._CUT.search(text, first + PART)):
            yield text[first : cut.start()]
            first = cut.start()
        yield text[first:] if first else text

    def count(self, text: str) -> int:
        """The number of tokens of a text, as the library gives it."""
        if not self.by_parts or (self._added and self._added.search(text)) or not self._known_characters(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        total = 0
        for part in self._parts(text):
            pieces = self._SPLIT.findall(part)
            self._merge(set(pieces).difference(self.sizes))
            total += sum(map(self.sizes.__getitem__, pieces))
            if len(self.sizes) > len(self.whole) + REMEMBERED:
                self.sizes = dict.fromkeys(self.whole, 1)
        return total

    def _merge(self, pieces: set[str]) -> None:
        merge = self.tokenizer.model.tokenize
        for piece in pieces:
            self.sizes[piece] = len(merge(to_letters(piece)))


@lru_cache(maxsize=1)
def token_counter(path: str) -> TokenCounter:
    """The counter of a file, which a Python worker keeps from task to task."""
    return TokenCounter(path)


def count_tokens(documents: DataFrame, tokenizer: str) -> DataFrame:
    """One row for each document: doc_id, n_bytes (of its text in UTF-8) and n_tokens.

    ``tokenizer`` is a byte-level BPE file of the tokenizers library.  Nothing is added to a text;
    names of special tokens inside it count as these tokens.  A null text counts like an empty one,
    repeated rows and null ids stay, and other columns are ignored.  Nothing is shuffled.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer)
        for batch in batches:
            sizes = [counter.count(text.as_py()) for text in batch.column("text")]
            columns = [batch.column("doc_id"), batch.column("n_bytes"), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    measured = texts.select("doc_id", "text", F.octet_length("text").cast("long").alias("n_bytes"))
    return measured.mapInArrow(compute, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512 tokens.

    ``tokenizer`` defaults to the byte-level BPE in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(read_table(spark, tables, "documents"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
