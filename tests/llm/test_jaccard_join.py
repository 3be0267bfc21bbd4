"""The similarity join against comparing all with all. All texts are made up for the tests."""

from __future__ import annotations

import random
import time
import tracemalloc
import zlib

import numpy as np
import pytest

from fieldlens.llm import jaccard_join

SCHEMA = "doc_id long, text string, parts string, label string"


def expected(rows: list[tuple], words: int = 4, percent: int = 85) -> list[tuple]:
    sets, group = [], {}
    for key, text, *_ in rows:
        w = (text or "").lower().split()
        sets.append((key, {tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()))
        group[key] = key
    links = [(a, b) for i, (a, x) in enumerate(sets) for b, y in sets[:i]
             if None not in (a, b) and x & y and 100 * len(x & y) >= percent * len(x | y)]
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return sorted(((k, len(s), group[k]) for k, s in sets), key=str)


def found(spark, rows, **settings) -> list[tuple]:
    docs = spark.createDataFrame(rows, SCHEMA)
    return sorted(map(tuple, jaccard_join.similar_groups(docs, settings=jaccard_join.Settings(**settings)).collect()), key=str)


def edited(seed: int, copies: int, edits: int, length: int = 150) -> list[str]:
    """Copies of one passage, each with words changed at places of a few."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(3000)}" for _ in range(length)]
    out = []
    for _ in range(copies):
        words = list(base)
        for _ in range(edits):
            words[rng.randrange(0, length, 10)] = f"e{rng.randrange(3)}"
        out.append(" ".join(words[: length - rng.randrange(20)]))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = edited(1, 60, 3) + edited(2, 40, 5) + edited(3, 3, 1) * 3
    texts += [None, "", " \t", "one", "ONE", "a b c d e f g h i", "a b c d e f g h i j", "a b c d e f g h", "same " * 90]
    texts += [" ".join(f"w{rng.randrange(3000)}" for _ in range(n)) for n in (5, 50, 9000)]
    rng.shuffle(texts)
    # An id that repeats with another text, and a text without an id.
    return [(i, t, "x", None) for i, t in enumerate(texts)] + [(3, texts[9], "x", None), (3, texts[20], "x", None), (None, texts[0], "x", None)]


@pytest.mark.parametrize("block", [1_000_000, 2_000])
def test_equals_comparing_all_with_all(spark, rows, block):
    want = expected(rows)
    assert 10 < len({r[2] for r in want}) < 100
    assert found(spark, rows, block=block) == want


def test_other_settings(spark, rows):
    assert found(spark, rows, words=2, percent=60) == expected(rows, 2, 60)


def test_a_large_cluster_of_edited_copies_takes_little_work():
    items = [jaccard_join.word_ngrams(t, 5) for t in edited(5, 1500, 9, 400)]
    every = np.ones(len(items), bool)
    began = time.process_time()
    links = list(jaccard_join.linked(items, np.arange(len(items)), every, every, 75))
    assert time.process_time() - began < 10
    group = np.arange(len(items))
    for a, b in links:
        assert 100 * len(np.intersect1d(items[a], items[b])) >= 75 * len(np.union1d(items[a], items[b]))
        group[group == group[a]] = group[b]
    assert len(set(group)) == len(items) - len(links)


def test_groups_are_whole_whoever_asks():
    for seed in range(30):
        items = [jaccard_join.word_ngrams(t, 4) for t in edited(seed, 40, 2 + seed % 6, 100)]
        sizes = np.array([[len(np.intersect1d(a, b)) / len(np.union1d(a, b)) for a in items] for b in items])
        every = np.ones(len(items), bool)
        want, got = np.arange(len(items)), np.arange(len(items))
        for a, b in zip(*np.nonzero(sizes >= 0.75)):
            want[want == want[a]] = want[b]
        for a, b in jaccard_join.linked(items, np.arange(len(items)), every, every, 75):
            got[got == got[a]] = got[b]
        assert len(set(zip(want, got))) == len(set(want)) == len(set(got))


def test_no_documents(spark):
    assert found(spark, []) == []


def test_linked_sets_share_a_part():
    rng, classes = np.random.default_rng(4), jaccard_join.size_classes(85)
    for n in [*range(5, 40), 300, 5000]:
        for _ in range(20):
            a = np.unique(rng.integers(0, 2**63, n, dtype=np.uint64))
            gone, new = rng.multinomial(max(0, round(n * 0.075) - 1), [0.5, 0.5])
            b = np.unique(np.concatenate([a[gone:], rng.integers(0, 2**63, new, dtype=np.uint64)]))
            if 100 * len(np.intersect1d(a, b)) >= 85 * len(np.union1d(a, b)) and len(a) > 5 and gone + new:
                for common in ([0], a, np.sort(a[::3]), a[n // 9:]):
                    common = np.asarray(common, np.uint64)
                    assert np.intersect1d(*(jaccard_join.part_fingerprints(s, classes, 85, common) for s in (a, b))).size


def test_inverted_lists_take_little_memory():
    items = [np.unique(np.random.RandomState(i).randint(0, 1 << 62, 500)).astype(np.uint64) for i in range(1000)]
    items[1] = items[0]
    tracemalloc.start()
    values, starts, owner = jaccard_join.inverted_lists(items, np.arange(len(items)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40 * sum(map(len, items))
    lists = dict(zip(values.tolist(), np.split(owner, starts[1:])))
    assert all(lists[v].tolist() == [0, 1] for v in items[0].tolist()) and all(lists[v].tolist() == [7] for v in items[7].tolist())


def test_a_set_names_few_parts():
    rng, classes = np.random.default_rng(6), jaccard_join.size_classes(85)
    for n in (100, 450, 2000):
        items = np.unique(rng.integers(0, 2**63, n, dtype=np.uint64))
        assert len(jaccard_join.part_fingerprints(items, classes, 85, np.zeros(1, np.uint64))) <= 0.36 * n


def test_documents_with_a_common_part_meet(spark, monkeypatch):
    parts = {i: [i, -i - 1, 1 << 62 if i % 3 else -(1 << 62)] for i in range(5, 300)} | {400: [7], 401: [401], 402: []}
    docs = spark.createDataFrame([(i, np.array(p, np.int64).tobytes()) for i, p in parts.items()], "id long, parts binary")
    for size in (500_000, 20):
        monkeypatch.setattr(jaccard_join, "PARTS_PER_TASK", size)
        group = {i: i for i in parts}
        pairs = [tuple(r) for r in jaccard_join._meetings(docs.repartition(5)).collect()]
        assert all(b < a and set(parts[a]) & set(parts[b]) for a, b in pairs) and len(pairs) < 2 * len(parts)
        for _ in range(5):
            for a, b in pairs:
                group[a] = group[b] = min(group[a], group[b])
        assert group == {i: i if i > 400 else 5 if i % 3 else 6 for i in parts}


def test_similar_documents_do_not_meet_in_every_slice(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PARTS_PER_TASK", 500)
    rng, made = np.random.default_rng(3), []
    shared = rng.integers(-(1 << 63), 1 << 63, (2, 100))
    for i in range(300):
        own = rng.integers(-(1 << 63), 1 << 63, 100)
        made.append((i, np.where(rng.random(100) < 0.7, shared[i % 2], own).tobytes()))
    known = spark.createDataFrame(made, "id long, parts binary").repartition(20).cache()
    kind, meetings = type(known), []
    distinct = kind.distinct
    with monkeypatch.context() as patch:  # counts pairs as the slices give them
        patch.setattr(kind, "distinct", lambda df: meetings.append(df.count()) or distinct(df) if df.columns == ["a", "b"] else distinct(df))
        clusters = jaccard_join._clusters(known).collect()
    assert sorted(map(tuple, clusters)) == [(i, i % 2) for i in range(300)]
    assert sum(meetings[:2]) < 10 * len(made)


def test_parts_travel_in_little_room():
    parts = np.sort(np.random.default_rng(1).integers(-(1 << 63), 1 << 63, 9000))
    ids = np.arange(9000) % 700
    for numbers in (parts, ids, ids[:0]):
        assert jaccard_join.unpacked(jaccard_join.packed(numbers)).tolist() == numbers.tolist()
    assert len(zlib.compress(jaccard_join.packed(parts) + jaccard_join.packed(ids), 1)) < 10 * len(parts)
