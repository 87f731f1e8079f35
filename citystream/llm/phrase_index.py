"""Benchmark decontamination with a positional inverted index.

The corpus is indexed in segments: each lists, for every term that the test
items use, the places where it stands.  A test phrase is found by starting
from its rarest term in the segment and keeping the places where every other
term stands at its own distance.  Segments are independent, so the index is
built and searched where the documents are, and no text is moved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citystream.llm.rolling import ranges, slices, text_bytes, words

WINDOW = 10          # words of a test phrase
BLOCK = 200_000      # test phrases that one search holds in memory

_BYTES = np.arange(256)
# Digits, ASCII letters and every byte of a non-ASCII character.
INSIDE = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES | 32) >= 0x61) & ((_BYTES | 32) <= 0x7A) | (_BYTES >= 0x80)
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES)

_HIT = np.dtype([("item", "<i8"), ("start", "<i8"), ("length", "<i8")])


def test_phrases(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every run of ``window`` words of every item, as ``item_id, terms``; a shorter item is one phrase.

    Items without words have none.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b, "text", 1 << 21)):
            _, _, digest, at = words(*text_bytes(batch.column("text")), INSIDE, LOWER)
            names, terms = [], []
            for name, a, b in zip(batch.column("item_id").to_pylist(), at, at[1:]):
                for i in range(a, max(a + (b > a), b - window + 1)):
                    names.append(name)
                    terms.append(digest[i:min(i + window, b)].astype(np.int64))
            yield pa.record_batch([pa.array(names, pa.string()), pa.array(terms, pa.list_(pa.int64()))],
                                  ["item_id", "terms"])

    rows = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    return rows.mapInArrow(cut, "item_id string, terms array<long>").distinct()


Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def index_step(shared: Broadcast) -> Step:
    """Makes index segments of documents (``doc_id`` long, ``text``) over the sorted term digests ``shared``.

    A segment covers about 2 MB of text.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for batch in (part for b in batches for part in slices(b, "text", 1 << 21)):
            _, _, digest, at = words(*text_bytes(batch.column("text")), INSIDE, LOWER)
            sizes = np.diff(at)
            # One place between two documents stays free, so that no phrase runs across.
            place = np.arange(len(digest)) + np.repeat(np.arange(len(sizes)), sizes)
            term = np.searchsorted(vocabulary, digest)
            known = vocabulary[np.minimum(term, len(vocabulary) - 1)] == digest if len(vocabulary) \
                else np.zeros(len(digest), bool)
            term, place = term[known], place[known]
            order = np.argsort(term, kind="stable")
            terms, counts = np.unique(term, return_counts=True)
            ids = np.array([-1 if x is None else x for x in batch.column("doc_id").to_pylist()], np.int64)
            nulls = np.array([x is None for x in batch.column("doc_id").to_pylist()])
            parts = [np.concatenate((ids, nulls)), sizes, terms, counts, place[order].astype(np.int32)]
            yield pa.RecordBatch.from_arrays(
                [*[pa.array([p.tobytes()], pa.binary()) for p in parts], pa.array([b""], pa.binary()),
                 pa.array([[]], pa.list_(pa.string()))],
                ["doc_ids", "n_words", "terms", "counts", "places", "hits", "items"])

    return index


def find(postings: np.ndarray, first: np.ndarray, phrases: np.ndarray, lengths: np.ndarray,
         slop: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Phrase numbers and start places of all matches in one segment.

    ``postings`` holds ``term << 32 | place`` in order, ``first[t]`` the index
    of term t's list.  ``phrases`` has one row of terms each.  With ``slop``,
    a match is a place of the rarest term with all other terms at most that
    many words away, in any order.
    """
    used = np.arange(phrases.shape[1]) < lengths[:, None]
    count = np.where(used, np.diff(first)[phrases], np.iinfo(np.int64).max)
    some = np.flatnonzero(count.min(1, initial=1) > 0)
    order = np.argsort(count[some], axis=1, kind="stable")
    rare = order[:, 0]
    term = phrases[some, rare]
    n = np.diff(first)[term]
    which = np.repeat(np.arange(len(some)), n)
    place = (postings[ranges(first[term], n)] & 0xFFFFFFFF) - (0 if slop is not None else np.repeat(rare, n))
    for k in range(1, phrases.shape[1]):
        step = order[which, k]
        wanted = phrases[some[which], step].astype(np.int64) << 32
        low, high = (place + step,) * 2 if slop is None else (place - slop, place + slop)
        at = np.searchsorted(postings, wanted | np.maximum(low, 0))
        there = postings[np.minimum(at, len(postings) - 1)] <= (wanted | np.maximum(high, 0))
        keep = (k >= lengths[some[which]]) | there & (at < len(postings)) & (high >= 0)
        which, place = which[keep], place[keep]
    return some[which], place


def search_step(spark: SparkSession, phrases: list[tuple[str, list[int]]], vocabulary: np.ndarray,
                slop: int | None = None) -> Step:
    """Adds the matches of ``phrases`` (item, term digests) to each segment of an index."""
    names = sorted({name for name, _ in phrases})
    number = {name: i for i, name in enumerate(names)}
    lengths = np.array([len(t) for _, t in phrases], np.int64)
    terms = np.zeros((len(phrases), int(lengths.max(initial=1))), np.int64)
    for i, (_, t) in enumerate(phrases):
        terms[i, :len(t)] = np.searchsorted(vocabulary, np.array(t, np.int64).astype(np.uint64))
    items = np.array([number[name] for name, _ in phrases], np.int64)
    shared = spark.sparkContext.broadcast((names, items, terms, lengths, len(vocabulary)))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, items, phrases, lengths, size = shared.value
        for segment in (s for b in batches for s in b.to_pylist()):
            counts = np.zeros(size, np.int64)
            own = np.frombuffer(segment["terms"], np.int64)
            counts[own] = np.frombuffer(segment["counts"], np.int64)
            postings = np.repeat(own << 32, counts[own]) | np.frombuffer(segment["places"], np.int32)
            first = np.concatenate(([0], np.cumsum(counts)))
            hits = np.zeros(0, _HIT)
            if len(postings):
                which, place = find(postings, first, phrases, lengths, slop)
                hits = np.zeros(len(which), _HIT)
                hits["item"] = items[which] + len(segment["items"])
                hits["start"] = place if slop is None else np.maximum(place - slop, 0)
                hits["length"] = lengths[which] if slop is None else 2 * slop + 1
            segment["hits"] += hits.tobytes()
            segment["items"] = segment["items"] + names
            yield pa.RecordBatch.from_pylist([segment], pa.schema(
                [(c, pa.binary()) for c in ("doc_ids", "n_words", "terms", "counts", "places", "hits")]
                + [("items", pa.list_(pa.string()))]))

    return look


_MATCHES = "doc_id long, n_words long, n_hit long, items array<string>"


def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document of searched segments: ``doc_id, n_words, n_hit`` and the sorted ``items`` found in it."""
    for segment in (s for b in batches for s in b.to_pylist()):
        sizes = np.frombuffer(segment["n_words"], np.int64)
        ids = np.frombuffer(segment["doc_ids"], np.int64)
        ids, nulls = ids[:len(sizes)], ids[len(sizes):].astype(bool)
        begin = np.concatenate(([0], np.cumsum(sizes + 1)))
        hits = np.frombuffer(segment["hits"], _HIT)
        cover = np.zeros(begin[-1] + 1, np.int64)
        np.add.at(cover, hits["start"], 1)
        np.add.at(cover, np.minimum(hits["start"] + hits["length"], begin[-1]), -1)
        hit = np.concatenate(([0], np.cumsum(np.cumsum(cover) > 0)))
        found: dict[int, set[str]] = {}
        doc = np.searchsorted(begin, hits["start"], side="right") - 1
        for d, item in np.unique(np.stack((doc, hits["item"]), 1), axis=0).tolist():
            found.setdefault(d, set()).add(segment["items"][item])
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64(), mask=nulls), pa.array(sizes), pa.array(hit[begin[1:] - 1] - hit[begin[:-1]]),
             pa.array([sorted(found.get(d, ())) for d in range(len(sizes))], pa.list_(pa.string()))],
            ["doc_id", "n_words", "n_hit", "items"])


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """For every document, its words, the words that lie in a phrase of a test item, and those items.

    The items are the bounded side: their distinct words go to every task at
    8 bytes each, and their phrases in blocks of BLOCK, one search after
    another over the same segments.  Null texts have no words; repeated rows
    all get a row; either table may be empty.
    """
    phrases = test_phrases(items, window).persist()
    try:
        rows = phrases.select(F.explode("terms").alias("t")).distinct().toPandas()["t"]
        vocabulary = np.sort(rows.to_numpy(np.int64).astype(np.uint64))
        spark = docs.sparkSession
        steps = [index_step(spark.sparkContext.broadcast(vocabulary))]
        blocks = -(-phrases.count() // BLOCK)
        for k in range(blocks):
            block = phrases.filter(F.pmod(F.xxhash64("item_id", "terms"), F.lit(blocks)) == k)
            steps.append(search_step(spark, [(r["item_id"], r["terms"]) for r in block.collect()], vocabulary))
    finally:
        phrases.unpersist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # All steps follow each other in one process, which holds one segment at a time.
        for step in steps:
            batches = step(batches)
        return matches(batches)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, _MATCHES)


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``find_items`` with the items as a count and a digest of their sorted ids."""
    return find_items(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no phrase of any test item."""
    found = find_items(docs, items).filter("n_hit > 0").select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, docs["doc_id"].cast("long").eqNullSafe(found["_found"]), "left_anti")
