"""The trie of dialogues against a plain walk over all prefixes."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from linkrank.llm import dialogue_trie
from linkrank.llm.dialogue_trie import conversation_trie, numbered_turns, prefix_trie, with_shared_beginnings


def _made_up_turns():
    """Dialogues with few different turns, so that many begin alike; nulls, ties, repeated rows, a long one."""
    draw = random.Random(5)
    rows = [
        (c, draw.choice([None, 1, 2, 3, 4, 5, 6]), draw.choice(["user", "assistant", None, ""]), draw.choice(["yes", "nö", None]))
        for c in [*range(40), 70, 71, 73, 2**40] for _ in range(draw.randint(1, 7))
    ]
    return rows + rows[:9] + [(31, t, "user", "again") for t in range(60)] + [(32, t, "user", "again") for t in range(59)]


def _wanted(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {conv: [turn[2:] for turn in sorted(turns)] for conv, turns in own.items()}
    rebuilt = {}
    for conv, turns in own.items():
        h = zlib.crc32(str(conv).encode()) % 9
        rebuilt[conv] = tuple(own.get(conv - conv % 5, [])[:h] + turns[h:])
    members = defaultdict(list)
    for conv, turns in rebuilt.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted(
        (
            min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), children[node], leaves[node], saved[node],
            hashlib.sha256(",".join(map(str, sorted(c for c in convs if rebuilt[c] == node))).encode()).hexdigest(),
        )
        for node, convs in members.items()
    )


@pytest.mark.parametrize("height, segment, ids", [(16, 4096, 16_384), (2, 7, 3), (3, 1, 1)])
def test_trie_equals_a_walk_over_all_prefixes(spark, monkeypatch, height, segment, ids):
    monkeypatch.setattr(dialogue_trie, "SEGMENT", segment)
    monkeypatch.setattr(dialogue_trie, "ID_RANGE", ids)
    rows = _made_up_turns()
    table = spark.createDataFrame([(*row, 0, "x") for row in rows], "conv_id long, turn long, role string, text string, depth int, node string")
    found = prefix_trie(with_shared_beginnings(numbered_turns(table)), height).collect()
    assert sorted((row[0], row[1], -1 if row[2] is None else row[2], *row[3:]) for row in found) == _wanted(rows)


def test_no_dialogues_give_no_nodes(spark, tmp_path):
    spark.createDataFrame([], "conv_id long, turn long, role string, text string").write.parquet(f"{tmp_path}/conversations.parquet")
    assert conversation_trie(spark, str(tmp_path)).count() == 0
