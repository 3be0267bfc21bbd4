"""The conversation trie against prefixes counted one by one. All turns are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from fieldlens.llm.conversation_trie import conversations, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, length string, mark string"


def expected(rows: list[tuple]) -> list[tuple]:
    talks, nodes, below = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            talks[conv].append((turn is not None, turn or 0, role or "", text or ""))
    for conv, turns in talks.items():
        said = tuple(t[2:] for t in sorted(turns))
        for depth in range(len(said) + 1):
            nodes[said[:depth]].append((conv, depth == len(said)))
    for node in nodes:
        if node:
            below[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(nodes, key=len, reverse=True):
        members = sorted(nodes[node])
        leaves[node] = sum(leaves[n] for n in below[node]) or 1
        saved[node] = sum(saved[n] for n in below[node]) + ((len(members) - 1) * len(node[-1][1]) if node else 0)
        ends = sha256(",".join(str(c) for c, end in members if end).encode()).hexdigest()
        parent = min(nodes[node[:-1]])[0] if node else None
        out.append((members[0][0], len(node), parent, len(members), len(below[node]), leaves[node], saved[node], ends))
    return sorted(out, key=str)


def made(seed: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for conv in range(-20, 300):
        kind = rng.random()
        length = 3 if kind < 0.3 else rng.randrange(1, 7)
        for turn in range(length):
            text = f"common {turn}" if kind < 0.3 else f"té {rng.randrange(3)}"
            rows.append((conv, turn or None, "user" if turn % 2 else None, text if rng.random() > 0.02 else None, "clash", "clash"))
    rows += [(1000, t, "user", "long", None, None) for t in range(400)] + [(1001, t, "user", "long", None, None) for t in range(390)]
    return rows + [(None, 0, "user", "no conversation", None, None)]


@pytest.mark.parametrize("shards", ["1", "8", "60"])
def test_equals_counting_prefixes(spark, shards):
    rows, before = made(3), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        got = prefix_trie(conversations(spark.createDataFrame(rows, SCHEMA))).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, got), key=str) == expected(rows)


def test_conversations_without_turns_end_at_the_root(spark):
    empty = spark.createDataFrame([(4, []), (2, [])], "conv_id long, turns array<struct<mark:string,length:long>>")
    assert [tuple(r) for r in prefix_trie(empty).collect()] == [(2, 0, None, 2, 0, 1, 0, sha256(b"2,4").hexdigest())]


def test_no_conversations(spark):
    assert prefix_trie(conversations(spark.createDataFrame([], SCHEMA))).count() == 0
