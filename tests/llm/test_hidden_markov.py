"""The hidden Markov model against sums over all state paths, and held-out likelihood; all texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from citystream.llm import hidden_markov as hmm


def test_recursions_equal_sums_over_all_paths(monkeypatch):
    monkeypatch.setattr(hmm, "STATES", 2)
    rnd = np.random.default_rng(1)
    ids, sizes = rnd.integers(0, 4, 9), np.array([4, 0, 5])[[0, 2]]
    begins = np.array([0, 4])
    said, start, moves = rnd.random((4, 2)) + 0.1, np.array([0.3, 0.7]), np.array([[0.9, 0.1], [0.2, 0.8]])
    by_word, moved, opened = np.zeros((4, 2)), np.zeros((2, 2)), np.zeros(2)
    total = []
    for b, n in zip(begins, sizes):
        words = ids[b:b + n]
        weight = {p: start[p[0]] * math.prod(said[w, k] for w, k in zip(words, p)) * math.prod(moves[j, k] for j, k in zip(p, p[1:]))
                  for p in product(range(2), repeat=int(n))}
        total.append(sum(weight.values()))
        for path, w in weight.items():
            share = w / total[-1]
            opened[path[0]] += share
            for word, k in zip(words, path):
                by_word[word, k] += share
            for move in zip(path, path[1:]):
                moved[move] += share
    model = said.astype(np.float32), start, start, moves.astype(np.float32)
    got = hmm.expected_counts(ids, begins, sizes, np.array([True, True]), *model)
    assert all(np.allclose(a, b[:len(a)], atol=1e-4) for a, b in zip(got, (by_word, moved, opened)))
    rows = hmm.Sequences(begins, sizes)
    scale, _ = hmm.forward(said[ids[rows.at]].astype(np.float32), rows.active, np.tile(start, (2, 1)), moves)
    assert np.allclose(np.exp(np.bincount(rows.rank, np.log(scale))), np.array(total)[rows.order], rtol=1e-4)


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(6)
    tongues = [[f"{c}{i}" for i in range(40)] for c in "äbC"]
    made = [" ".join(rnd.choices(tongues[i % 3], k=rnd.choice([3, 60, 300]))) for i in range(150)]
    return [None, "", " \n", "unheard", *made, made[5], " ".join(rnd.choices(tongues[0], k=9000))]


def test_likelihoods(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    rows = {r.doc_id: r for r in hmm.likelihoods(docs.repartition(3), F.col("doc_id") % 5 != 1).collect()}
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["\n"] for t in texts]
    n = Counter(w for i, t in enumerate(tokens) if i % 5 != 1 for w in t)
    total = sum(n.values())
    for i, t in enumerate(tokens):
        base = sum(math.log10((n[w] + 0.5) / (total + 0.5 * (len(n) + 1))) for w in t)
        assert (rows[i].held_out, rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == \
            (i % 5 == 1, len(t), sum(w in n for w in t), total)
        assert math.isclose(rows[i].base_score, base, rel_tol=1e-9)
    # Three vocabularies that never mix: knowing which one is spoken makes its words more likely by their share.
    part = {c: total / sum(k for w, k in n.items() if w[0] == c) for c in "äbc"}
    for i, t in enumerate(tokens):
        if i % 5 == 1 and len(t) > 50:
            assert rows[i].score - rows[i].base_score > 0.8 * len(t) * math.log10(part[t[0][0]])


def test_probabilities_of_all_texts_sum_to_one(spark):
    seen = [(i, t, True) for i, t in enumerate(["a b", "a", "b b a", "c"] + [""] * 40)]
    asked = [" ".join(t) for n in range(4) for t in product(["a", "b", "c", "unheard"], repeat=n)]
    rows = seen + [(100 + i, t, False) for i, t in enumerate(asked)]
    out = hmm.likelihoods(spark.createDataFrame(rows, "doc_id long, text string, seen boolean"), F.col("seen"))
    p = [10 ** r.score for r in out.filter("held_out").collect()]
    # Most texts end at once, so those of over three words have next to no share.
    assert len(p) == 85 and math.isclose(sum(p), 1, abs_tol=0.01)


def test_untrained_and_empty(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    rows = hmm.likelihoods(docs, F.lit(False)).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens) for r in rows) == [(1, 0, 0), (3, 0, 0)]
    assert all(math.isclose(r.score, r.base_score, abs_tol=1e-6) for r in rows)
    assert hmm.likelihoods(docs.limit(0), F.lit(True)).count() == 0


def test_states_are_learned_from_every_training_document(spark, monkeypatch):
    given = []
    monkeypatch.setattr(hmm, "first_meaning", lambda pairs, n, real=hmm.first_meaning: given.append(n.sum()) or real(pairs, n))
    # Made-up texts with 1.2 million words, of which those of every fourth document are not learned from.
    docs = spark.range(400).selectExpr("id as doc_id", "repeat(concat('w', id % 7, ' v '), 1500) as text")
    assert hmm.likelihoods(docs, F.col("doc_id") % 4 != 0).count() == 400
    assert given == [300 * 3000]
