"""Hashes of words and word shingles, computed for whole Arrow columns of text at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are hashed in pieces of about this many bytes, so that memory stays bounded.
PIECE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def scramble(x: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers (a fixed bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def odd_constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd multipliers."""
    return scramble(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


def pieces_of_text(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of the texts and their offsets, in pieces of whole texts; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1)
        own = offsets[first : last + 1]
        yield data[own[0] : own[-1]], own - own[0]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of texts, and where each text's words begin and end among them.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    """
    is_word = ~_SPACE[data]
    first = is_word.copy()
    first[1:] &= ~is_word[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[begins] = is_word[begins]
    bounds = np.searchsorted(np.flatnonzero(first), offsets)
    letters = _LOWER[data[is_word]].astype(np.uint64)
    starts = np.flatnonzero(first[is_word])
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    lengths = np.diff(starts, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(starts, lengths)
    factors = odd_constants(int(lengths.max()), 1)
    return scramble(np.add.reduceat((letters + np.uint64(1)) * factors[place], starts)), bounds


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles of ``words`` consecutive words.

    A text of fewer words, but not none, has one shingle: the whole sequence.
    """
    factors = odd_constants(words, 2)
    for data, offsets in pieces_of_text(texts):
        hashes, bounds = word_hashes(data, offsets)
        n = max(0, len(hashes) - words + 1)
        joined = np.zeros(n, np.uint64)
        for k in range(words):
            joined += hashes[k : k + n] * factors[k]
        joined = scramble(joined)
        for begin, end in zip(bounds[:-1], bounds[1:]):
            if end - begin >= words:
                yield np.unique(joined[begin : end - words + 1])
            elif end > begin:
                short = (hashes[begin:end] * factors[: end - begin]).sum(dtype=np.uint64)
                yield scramble(np.array([short + np.uint64(end - begin)]))
            else:
                yield np.zeros(0, np.uint64)
