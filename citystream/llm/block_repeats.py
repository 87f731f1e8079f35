"""Word-level deduplication with fixed reference blocks.

Repeated passages are indexed by blocks of BLOCK words at fixed, not
overlapping places of their documents.  Every rolling window of BLOCK words
probes the index.  A window of WINDOW words always holds a whole block of
any passage equal to it, so hits lead to all repeats: each is extended to
WINDOW words, and stretches of repeated windows join into maximal repeats.
The earliest occurrence of a passage stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citystream.llm.repeats import Unit, covered, keyed, repeated_spans, with_null_ids, with_spans
from citystream.llm.rolling import ranges, running_total, slices, stretch_digest, text_bytes, words

WINDOW = 20  # words that must repeat
BLOCK = 10   # words of a reference block; 2 * BLOCK - 1 <= WINDOW
GRAM = 5     # words by which passages are anchored

_BYTES = np.arange(256)
INSIDE = (_BYTES != 0x20) & ~((_BYTES >= 0x09) & (_BYTES <= 0x0D))


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    _, _, digest, at = words(*text_bytes(texts), INSIDE)
    return digest, at, digest


def _match(table: pa.Table) -> np.ndarray:
    """Later occurrences of WINDOW words among contents of the same anchor."""
    contents = table["content"].to_pylist()
    units = np.frombuffer(b"".join(contents), np.uint64)
    size = np.array([len(c) // 8 for c in contents], np.int64)
    begin = np.concatenate(([0], np.cumsum(size)))[:-1]
    first = table["first"].to_numpy().astype(np.int64)
    total = running_total(units)

    n = size - BLOCK + 1
    own, at = np.repeat(np.arange(len(size)), n), ranges(begin, n)
    rolling = stretch_digest(total, at, at + BLOCK)
    fixed = (first[own] + at - begin[own]) % BLOCK == 0
    index = np.sort(rolling[fixed])
    blocks = np.searchsorted(index, rolling, side="right") - np.searchsorted(index, rolling)
    hit = np.zeros(len(units) + 1, np.int64)
    hit[at + 1] = blocks > fixed  # another block than the window's own
    hits = np.cumsum(hit)

    n = size - WINDOW + 1
    own, at = np.repeat(np.arange(len(size)), n), ranges(begin, n)
    some = hits[at + WINDOW - BLOCK + 1] > hits[at]
    own, at = own[some], at[some]
    whole = stretch_digest(total, at, at + WINDOW)
    doc = table["doc_id"].to_numpy()
    order = np.lexsort((first[own] + at - begin[own], doc[own], whole))
    later = np.concatenate(([False], whole[order[1:]] == whole[order[:-1]])) if len(order) else np.zeros(0, bool)
    at, own = at[order[later]], own[order[later]]
    by_place = np.argsort(at)
    at, own = at[by_place], own[by_place]
    opens = np.flatnonzero(np.concatenate(([True], (np.diff(at) != 1) | (np.diff(own) != 0)))[:len(at)])
    length = np.diff(np.append(opens, len(at))) + WINDOW - 1
    return np.stack((own[opens], (at - begin[own])[opens], length), 1)


WORDS = Unit(WINDOW, GRAM, _words, _match, keep_first=True)


def remove_repeated_words(docs: DataFrame) -> DataFrame:
    """Every document without the words of passages that occur earlier.

    Returns ``doc_id, n_words, n_removed, kept``, the kept words joined by a
    space.  Earlier means a smaller id, or the same document and an earlier
    word; a null id comes first.  Rows that repeat an id and text keep theirs
    alike.  Null texts have no words, and an empty table gives an empty result.
    """
    docs = keyed(docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b, "text", 1 << 20)):
            data, bounds = text_bytes(batch.column("text"))
            start, end, _, at = words(data, bounds, INSIDE)
            gone = covered(batch.column("spans"), at)
            left = np.concatenate(([0], np.cumsum(~gone)))[at]
            start, end = start[~gone], end[~gone]
            # A kept word takes the byte behind it along as its space, but not the last one of a text.
            out, keep = np.append(data, np.uint8(0)), np.zeros(len(data) + 1, np.int8)
            np.add.at(keep, start, 1)
            np.add.at(keep, end, -1)
            keep = np.cumsum(keep) > 0
            inner = np.ones(len(end), bool)
            inner[left[1:][np.diff(left) > 0] - 1] = False
            out[end[inner]] = 0x20
            keep[end[inner]] = True
            upto = np.concatenate(([0], np.cumsum(keep[:-1])))[bounds]
            kept = pa.Array.from_buffers(pa.large_string(), len(batch), [
                None, pa.py_buffer(upto.astype(np.int64)), pa.py_buffer(out[:-1][keep[:-1]])]).cast(pa.string())
            n = np.diff(at)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), pa.array(n - np.diff(left)), kept],
                ["doc_id", "n_words", "n_removed", "kept"])

    return with_null_ids(with_spans(docs, repeated_spans(docs, WORDS)).select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string"))


def repeated_words_report(docs: DataFrame) -> DataFrame:
    """``remove_repeated_words`` with a digest in place of what is kept."""
    return remove_repeated_words(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
