"""Token counts and token alignment against the libraries' own output on whole texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from linkrank.llm import token_alignment, token_counts
from linkrank.llm.byte_level import to_bytes
from linkrank.llm.token_alignment import document_token_alignment
from linkrank.llm.token_counts import TokenCounter, document_token_counts

LONG = " ".join(f"w{i % 997}," for i in range(20_000))
# Made-up texts: null, empty, odd white space, special strings, marks that don't come back, several scripts.
TEXTS = [
    None, "", " ", "a", "It's 12 o'clock, isn't it? Étion naïve", "  two  spaces ", "tab\t\tand\n\n lines\n", "x<|endoftext|>y <s>",
    "a▁b", "日本語 テキスト 😀😀 ՘", "\x85 b\x1c c\0", "é ﬁ", "=" * 300, "unusualwordsherejoined " * 3, LONG, LONG + " end",
] + ["the same text again"] * 40
FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder of tables whose documents have null and repeated ids and columns named like results."""
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(None if i == 3 else i // 2, text, 7, "own") for i, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, copies int, key string").write.parquet(f"{path}/documents.parquet")
    return path


def _ids(texts):
    return [None if i == 3 else i // 2 for i in range(len(texts))]


def test_counts_equal_the_library(spark, folder, monkeypatch):
    library = Tokenizer.from_file(FILES[0])
    wanted = []
    for doc_id, text in zip(_ids(TEXTS), TEXTS):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        wanted.append((doc_id, len((text or "").encode()), n, n > 512))
    rows = [tuple(row) for row in document_token_counts(spark, folder).collect()]
    assert sorted(rows, key=str) == sorted(wanted, key=str)
    counter = TokenCounter(FILES[0])
    monkeypatch.setattr(token_counts, "PART", 40)  # long texts are cut, and little is remembered
    monkeypatch.setattr(token_counts, "REMEMBERED", 5)
    assert [counter.count(text or "") for text in TEXTS] == [row[2] for row in wanted]


def _aligned(text, a, b, bytes_a):
    """Groups of (ids of A, ids of B), by walking over both token lists; none if bytes differ."""
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    parts_a = [bytes_a[i] for i in ids_a]
    parts_b = [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    whole = (" " + text).encode()
    if not text or b"".join(parts_a) != whole or b"".join(parts_b) != whole:
        return []
    groups, i, j = [], 0, 0
    while i < len(ids_a):
        group, size_a, size_b = ([ids_a[i]], [ids_b[j]]), len(parts_a[i]), len(parts_b[j])
        i, j = i + 1, j + 1
        while size_a != size_b:
            if size_a < size_b:
                group[0].append(ids_a[i])
                size_a, i = size_a + len(parts_a[i]), i + 1
            else:
                group[1].append(ids_b[j])
                size_b, j = size_b + len(parts_b[j]), j + 1
        groups.append(group)
    return groups


def _wanted_alignment(texts):
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    bytes_a = {i: to_bytes(entry) or b"" for entry, i in a.get_vocab().items()}
    groups = {text: _aligned(text or "", a, b, bytes_a) for text in set(texts)}
    links = {text: Counter((x, y) for xs, ys in found for x in xs for y in ys) for text, found in groups.items()}
    held = Counter(pair for text in texts for pair in links[text])
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    rows = []
    for text in texts:
        found, own = groups[text], links[text]
        shown = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in found)
        rows.append((
            sum(len(x) for x, _ in found), sum(len(y) for _, y in found), len(found), sum(own.values()),
            sum(n for pair, n in own.items() if held[pair] == best[pair[0]]), sum(n * held[pair] for pair, n in own.items()),
            hashlib.sha256(shown.encode()).hexdigest() if found else "",
        ))
    return rows


@pytest.mark.parametrize("block", [12_000_000, 300])
def test_alignment_equals_a_walk_over_both_token_lists(spark, folder, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK_CHARACTERS", block)
    rows = [tuple(row) for row in document_token_alignment(spark, folder).collect()]
    wanted = [(doc_id, *row) for doc_id, row in zip(_ids(TEXTS), _wanted_alignment(TEXTS))]
    assert sorted(rows, key=str) == sorted(wanted, key=str)


def test_empty_tables_give_no_rows(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(nothing, FILES[0]).count() == 0
    assert token_alignment.token_alignment(nothing, *FILES).count() == 0
