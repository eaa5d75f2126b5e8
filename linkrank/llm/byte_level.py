"""The alphabet in which byte-level vocabularies of the tokenizers library write bytes."""

from __future__ import annotations

# Bytes that stand for themselves; the rest follow in order from code point 256 on.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = [b for b in range(256) if b not in _PRINTED]

# From a byte, or the Latin-1 character of that number, to its letter.
LETTERS = {b: chr(b) for b in _PRINTED} | {b: chr(256 + k) for k, b in enumerate(_OTHERS)}
_BYTES = {letter: b for b, letter in LETTERS.items()}


def to_letters(text: str) -> str:
    """The UTF-8 bytes of a text, each as its letter."""
    return text.encode().decode("latin-1").translate(LETTERS)


def to_bytes(entry: str) -> bytes | None:
    """The bytes of a vocabulary entry; None if it isn't written in this alphabet."""
    try:
        return bytes([_BYTES[letter] for letter in entry])
    except KeyError:
        return None
