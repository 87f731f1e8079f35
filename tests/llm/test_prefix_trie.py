"""The prefix trie of conversations against a plain model; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from citystream.llm import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth string"


def openings(convs: dict) -> list[tuple]:
    """Every distinct opening with its figures, by listing all openings of all conversations."""
    nodes = defaultdict(list)
    for conv, said in convs.items():
        for d in range(len(said) + 1):
            nodes[tuple(said[:d])].append(conv)
    children = Counter(n[:-1] for n in nodes if n)
    leaves, saved = Counter(), Counter()
    for node, convs_here in nodes.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs_here) - 1) * len(node[-1][1]) if node else 0
    rows = []
    for node, members in nodes.items():
        ends = ",".join(str(c) for c in sorted(members) if len(convs[c]) == len(node))
        rows.append((min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members), children[node],
                     leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("held", [prefix_trie.HELD_TURNS, 6])
def test_openings_equal_plain_model(spark, monkeypatch, held):
    monkeypatch.setattr(prefix_trie, "HELD_TURNS", held)  # with 6, tasks pass on many small tries
    monkeypatch.setattr(prefix_trie, "BLOCK", 8)
    rnd = random.Random(4)
    convs: dict = {}
    for conv in range(120):
        begin = rnd.choice(list(convs.values()))[:rnd.randrange(14)] if convs and rnd.random() < 0.8 else []
        convs[conv] = begin + [(rnd.choice(["user", ""]), rnd.choice(["", "a", "é", "long text"]))
                               for _ in range(rnd.choice([0, 0, 1, 5]))]
    convs |= {conv: convs[7] for conv in range(200, 260)}
    rows = [(c, None if i == 0 and c % 2 else i, r or None, t or None, "x") for c, said in convs.items()
            for i, (r, t) in enumerate(said)]
    rnd.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS).repartition(3), ids).collect()
    assert sorted(map(tuple, got), key=str) == openings(convs)


def test_missing_ids_and_empty_tables(spark):
    turns = spark.createDataFrame([(None, 0, "user", "a", ""), (None, 1, "user", "b", ""), (3, 0, "user", "a", "")], TURNS)
    rows = {r.depth: r for r in prefix_trie.prefix_trie(turns).collect()}
    assert [(rows[d].conv_id, rows[d].n_convs, rows[d].parent_conv_id) for d in range(3)] == [(3, 2, None), (3, 2, 3), (None, 1, 3)]
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def test_two_fattest_depths():
    for low in range(40):
        for high in range(low + 1, 41):
            assert prefix_trie.two_fattest(low, high) == max(range(low + 1, high + 1), key=lambda d: d & -d)
