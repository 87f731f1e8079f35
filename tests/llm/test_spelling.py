"""Spelling variants against a comparison of all words; all words are made up for the tests."""

from __future__ import annotations

import random

import pytest

from citystream.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(n: dict[str, int]) -> list[tuple]:
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    top = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in top.items() if n[v] >= 5 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return sorted((w, form.get(w), root(w), n[w], len(near[w]), n[form[w]] if w in form else None) for w in n)


@pytest.mark.parametrize("held", [spelling.LIST_WORDS, 4])
def test_variants_equal_comparison_of_all_words(spark, monkeypatch, held):
    monkeypatch.setattr(spelling, "LIST_WORDS", held)  # with 4, nearly every list is cut into blocks
    monkeypatch.setattr(spelling, "HELD_WORDS", 50)
    rnd = random.Random(5)
    counts: dict[str, int] = {}
    for _ in range(60):
        word = "".join(rnd.choice("abéÿ") for _ in range(rnd.randint(6, 11)))
        for n in (700, 60, 11, 5, 5):
            at = rnd.randrange(len(word))
            counts.setdefault(word, n)
            word = word[:at] + rnd.choice(["", "a", "b", "ab"]) + word[at + 1:]
    counts = {w: n for w, n in counts.items() if len(w) >= 6}
    texts = [None, "", "short shorty", "Ünused ünused"] + [f"{w.upper() if w.isascii() else w}, " * n for w, n in counts.items()]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(3)
    assert sorted(map(tuple, spelling.spelling_variants(docs).collect())) == variants(counts)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
