"""Language identification by prediction by partial matching.

Every language has a tree of byte contexts of up to ORDER bytes.  A byte's
probability comes from the longest context in which it was seen; a context
that has not seen it pays an escape and hands over to the next shorter one,
which leaves out the bytes already ruled out.  The language that codes a
text in the fewest bits wins.

The trees are counted over all labelled texts.  Where they hold more than
SIZE entries, the rarest are left out, so that every task can hold the model;
what remains still gives each context probabilities that add up to 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citystream.llm.rolling import slices, text_bytes

ORDER = 4            # preceding bytes that a context holds at most
SIZE = 1 << 21       # entries of the trees of all languages together, 8 to 24 bytes each
UNKNOWN = "und"
BLANK = 32           # stands before every text


def contexts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Every byte with the ORDER bytes before it as one number: the nearest first, the byte itself last."""
    code, before = data.astype(np.int64), data
    starts = bounds[:-1][np.diff(bounds) > 0]
    for k in range(ORDER, 0, -1):
        before = np.concatenate(([BLANK], before[:-1])).astype(np.uint8)
        before[starts] = BLANK
        code |= before.astype(np.int64) << (8 * k)
    return code


def shorten(code: np.ndarray, order: int) -> np.ndarray:
    """The entries of ``contexts`` cut to the ``order`` nearest bytes and marked with that order."""
    kept = ((1 << 8 * order) - 1) << 8 * (ORDER + 1 - order) | 255
    return code & kept | order << 8 * (ORDER + 1)


class ContextTree:
    """Frozen code lengths of one language.

    ``entries`` are sorted numbers of ``shorten`` with the bits of their byte;
    ``nodes`` are those numbers without the byte, with the bits of an escape.
    """

    def __init__(self, entries: np.ndarray, counts: np.ndarray):
        order = np.argsort(entries)
        self.entries, seen = entries[order], counts[order].astype(float)
        self.nodes, first, kinds = np.unique(self.entries >> 8, return_index=True, return_counts=True)
        total = np.add.reduceat(seen, first) if len(first) else np.zeros(0)
        share, escape = np.zeros(len(seen)), np.zeros(len(first))
        level = self.nodes >> 8 * ORDER
        for k in range(ORDER + 1):
            a, b = np.searchsorted(level, [k, k + 1])
            if a == b:
                break
            low, high = first[a], first[b] if b < len(first) else len(seen)
            # What the next shorter context gives to the bytes seen here; it has seen them all.
            shorter = np.full(high - low, 1 / 256) if k == 0 else \
                share[np.searchsorted(self.entries, shorten(self.entries[low:high], k - 1))]
            rest = 1 - np.add.reduceat(shorter, first[a:b] - low)
            escapes = np.where(kinds[a:b] < 256, kinds[a:b], 0)
            share[low:high] = seen[low:high] / np.repeat(total[a:b] + escapes, kinds[a:b])
            escape[a:b] = np.where(escapes > 0, escapes / (total[a:b] + escapes) / np.maximum(rest, 1e-15), 1)
        self.bits, self.escape = (-np.log2(x).astype(np.float32) for x in (share, escape))

    def code_lengths(self, codes: np.ndarray) -> np.ndarray:
        """Bits of every number of ``contexts``."""
        out, open_ = np.zeros(len(codes)), np.arange(len(codes))
        for k in range(ORDER, -1, -1):
            wanted = shorten(codes[open_], k)
            at = np.minimum(np.searchsorted(self.entries, wanted), len(self.entries) - 1)
            found = self.entries[at] == wanted
            out[open_[found]] += self.bits[at[found]]
            open_, wanted = open_[~found], wanted[~found] >> 8
            at = np.minimum(np.searchsorted(self.nodes, wanted), len(self.nodes) - 1)
            out[open_] += np.where(self.nodes[at] == wanted, self.escape[at], 0)
        out[open_] += 8
        return out


def count_contexts(texts: DataFrame) -> DataFrame:
    """How often each byte follows each context per language: ``lang, entry, n``; counted over all rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b, "text", 1 << 21)):
            langs = np.array(batch.column("lang").to_pylist(), object)
            data, bounds = text_bytes(batch.column("text"))
            codes, sizes = contexts(data, bounds), np.diff(bounds)
            for lang in sorted(set(langs)):
                full, n = np.unique(codes[np.repeat(langs == lang, sizes)], return_counts=True)
                for k in range(ORDER + 1):
                    entry, where = np.unique(shorten(full, k), return_inverse=True)
                    sums = np.bincount(where, n, len(entry)).astype(np.int64)
                    yield pa.record_batch([pa.array([lang] * len(entry), pa.string()), pa.array(entry), pa.array(sums)],
                                          ["lang", "entry", "n"])

    return (texts.select("text", "lang").mapInArrow(count, "lang string, entry long, n long")
            .groupBy("lang", "entry").agg(F.sum("n").alias("n")))


def most_frequent(counts: DataFrame, size: int) -> pd.DataFrame:
    """The entries of ``counts`` from a least frequency on, which is chosen so that at most ``size`` remain.

    Every language gets an equal part of ``size``.  A context is never rarer
    than a longer one, so no entry loses its shorter ones.
    """
    counts = counts.withColumn("digits", F.length(F.bin("n"))).persist()
    try:
        levels = counts.groupBy("lang", "digits").agg(F.count("*").alias("entries")).toPandas()
        levels = levels.sort_values("digits", ascending=False)
        fits = levels.groupby("lang")["entries"].cumsum() <= size // max(levels["lang"].nunique(), 1)
        least = levels[fits].groupby("lang")["digits"].min()
        if least.empty:
            return counts.limit(0).toPandas()
        rows = counts.sparkSession.createDataFrame(
            [(lang, int(d)) for lang, d in least.items()], "lang string, least int")
        kept = counts.join(F.broadcast(rows), "lang").filter("digits >= least")
        return kept.select("lang", "entry", "n").toArrow().to_pandas()
    finally:
        counts.unpersist()


class LanguageModel:
    """A frozen context tree for every learned language."""

    def __init__(self, trees: dict[str, ContextTree]):
        self.languages, self.trees = list(trees), list(trees.values())

    @classmethod
    def fit(cls, texts: DataFrame, size: int = SIZE) -> LanguageModel:
        """Learn from all rows of ``texts`` whose ``lang`` and ``text`` are known; empty texts teach nothing."""
        rows = most_frequent(count_contexts(texts.filter("lang IS NOT NULL AND text IS NOT NULL")), size)
        return cls({lang: ContextTree(mine["entry"].to_numpy(np.int64), mine["n"].to_numpy(np.int64))
                    for lang, mine in rows.groupby("lang", sort=True)})


def text_bits(trees: list[ContextTree], data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Bits that each text takes in each language; a context that occurs often is looked up once."""
    out = np.zeros((len(bounds) - 1, len(trees)))
    full = np.diff(bounds) > 0
    if full.any():
        codes, where = np.unique(contexts(data, bounds), return_inverse=True)
        for i, tree in enumerate(trees):
            out[full, i] = np.add.reduceat(tree.code_lengths(codes)[where], bounds[:-1][full])
    return out


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the winner's share of the probability.

    A text that is null or holds no letter gets ``und`` and 0, and so does
    every text if no language was learned.  Ties go to the first language by
    name.  Columns of ``docs`` that are called like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.trees))
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, trees = shared.value
        for batch in (part for b in batches for part in slices(b, "text", 1 << 20)):
            texts = batch.column("text")
            names, scores = [UNKNOWN] * len(batch), np.zeros(len(batch))
            if languages:
                bits = text_bits(trees, *text_bytes(texts))
                best = bits.argmin(1)
                with np.errstate(under="ignore"):
                    scores = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
                names = [languages[i] for i in best]
            yield pa.RecordBatch.from_arrays([batch.column("row"), texts, pa.array(names, pa.string()),
                                              pa.array(scores, pa.float64())], ["row", "text", "lang_pred", "score"])

    others = F.struct(F.lit(0).alias("_"), *[docs[f"`{c}`"] for c in kept if c != "text"]).alias("row")
    packed = docs.select(others, "text")
    schema = packed.schema.simpleString()[7:-1]
    out = packed.mapInArrow(label, f"{schema}, lang_pred string, score double")
    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return out.select(*[(F.col("text") if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in kept],
                      F.when(known, F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                      F.when(known & (F.col("lang_pred") != UNKNOWN), F.col("score")).otherwise(0.0).alias("score"))


def fold_of(doc_id: Column) -> Column:
    """A fixed third of the documents each, by id: 0, 1 or 2."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3


def language_report(docs: DataFrame) -> DataFrame:
    """Language of every document, learned from the labels of two of three folds; the third is held out."""
    rows = docs.select("doc_id", "text", "lang")
    model = LanguageModel.fit(rows.filter(fold_of(F.col("doc_id")) != 1))
    return predict(rows.select("doc_id", "text"), model).select(
        "doc_id", (fold_of(F.col("doc_id")) == 1).alias("held_out"), "lang_pred", "score")


def keep_recognised(docs: DataFrame) -> DataFrame:
    """The documents whose language is recognised, learned from the corpus's own labels.

    Where no document has a label, all texts with a letter stay.
    """
    model = LanguageModel.fit(docs.select("text", "lang"))
    if not model.languages:
        return docs.filter(docs["text"].rlike(r"\p{L}"))
    others = F.struct(F.lit(0).alias("_"), *[docs[f"`{c}`"] for c in docs.columns if c != "text"]).alias("row")
    found = predict(docs.select(others, "text"), model)
    return found.filter(F.col("lang_pred") != UNKNOWN).select(
        *[(F.col("text") if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
