"""Byte-level deduplication with a suffix array and its common-prefix intervals.

The suffixes that start at the anchors of repeated passages are sorted, and
a stack scan over the common prefixes of neighbours gives the intervals of
suffixes that share a prefix.  Inside an interval the bytes before the
anchors are compared too: members that agree on them for some length, but
not further, form a maximal repeat, which can be extended neither way.  All
its occurrences are reported, not only neighbours in the array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citystream.llm.repeats import Unit, covered, keyed, repeated_spans, with_null_ids, with_spans
from citystream.llm.rolling import ranges, slices, spread_bytes, text_bytes

WINDOW = 200  # bytes that must repeat
GRAM = 48     # bytes by which passages are anchored

_PAD = b"\xff"  # never part of UTF-8 text, so an end differs from every byte


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, bounds = text_bytes(texts)
    return spread_bytes(data), bounds, data


def common_prefix(rows: np.ndarray, a: np.ndarray, b: np.ndarray, step: int = 1 << 14) -> np.ndarray:
    """Length of the common start of rows ``a[i]`` and ``b[i]``."""
    out = np.empty(len(a), np.int64)
    for i in range(0, len(a), step):
        differ = rows[a[i:i + step]] != rows[b[i:i + step]]
        out[i:i + step] = np.where(differ.any(1), differ.argmax(1), rows.shape[1])
    return out


def prefix_intervals(lcp: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """Intervals ``(prefix, first, last)`` of a suffix array by a stack scan.

    ``lcp[i]`` is the common prefix of suffixes i and i + 1.  Each interval is
    as wide as its prefix allows; prefixes under ``least`` are left out.
    """
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*lcp, 0]):
        first = i
        while stack and stack[-1][0] > length:
            prefix, first = stack.pop()
            yield prefix, first, i
        if length >= least and (not stack or stack[-1][0] < length):
            stack.append((length, first))


def maximal_repeats(anchor: np.ndarray, lead: np.ndarray, content: list[bytes], window: int,
                    gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Members of maximal repeats of at least ``window`` bytes around the anchors.

    Suffix i starts ``lead[i]`` bytes into ``content[i]``.  Returns the
    suffix, the shared bytes before it and the shared bytes from it on, for
    every interval that the suffix is in and shares enough with.
    """
    after = b"".join(c[k:].ljust(window, _PAD) for c, k in zip(content, lead))
    reach = window - gram
    before = b"".join(c[:k][::-1].ljust(reach, _PAD) for c, k in zip(content, lead))
    right = np.frombuffer(after, np.uint8).reshape(-1, window)
    left = np.frombuffer(before, np.uint8).reshape(-1, reach)
    order = np.lexsort((np.frombuffer(after, f"S{window}"), anchor))
    lcp = common_prefix(right, order[:-1], order[1:])
    lcp[anchor[order[:-1]] != anchor[order[1:]]] = 0
    found = np.array(list(prefix_intervals(lcp.tolist(), gram)), np.int64).reshape(-1, 3)
    size = found[:, 2] - found[:, 1] + 1
    interval, member = np.repeat(np.arange(len(found)), size), order[ranges(found[:, 1], size)]
    # Left extensions: in the order of the bytes before the anchor, neighbours share the most.
    rank = np.unique(np.frombuffer(before, f"S{reach}"), return_inverse=True)[1]
    by_left = np.lexsort((rank[member], interval))
    interval, member = interval[by_left], member[by_left]
    shared = common_prefix(left, member[:-1], member[1:])
    shared[interval[:-1] != interval[1:]] = -1
    most = np.maximum(np.append(shared, -1), np.insert(shared, 0, -1))
    sizes = np.array([len(c) for c in content], np.int64)
    ahead = np.minimum(found[interval, 0], (sizes - lead)[member])
    back = np.minimum(most, lead[member])
    enough = (most >= 0) & (back + ahead >= window)
    return member[enough], back[enough], ahead[enough]


def _match(table: pa.Table) -> np.ndarray:
    lead = table["lead"].to_numpy().astype(np.int64)
    member, back, ahead = maximal_repeats(table["anchor"].to_numpy(), lead, table["content"].to_pylist(), WINDOW, GRAM)
    return np.unique(np.stack((member, lead[member] - back, back + ahead), 1), axis=0)


BYTES = Unit(WINDOW, GRAM, _bytes, _match, keep_first=False)


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Every document without the bytes of any WINDOW-byte string that occurs elsewhere too.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``; ``kept`` is binary,
    as a cut may fall inside a character.  All copies of a passage go, in one
    document or in several; strings are judged on the input.  Texts that are
    null or shorter than WINDOW stay as they are, repeated rows count as
    copies of each other, and an empty table gives an empty result.
    """
    docs = keyed(docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b, "text", 1 << 20)):
            data, bounds = text_bytes(batch.column("text"))
            gone = covered(batch.column("spans"), bounds)
            edge = np.zeros(len(data) + 1, bool)
            edge[bounds] = True
            opens = gone & (edge[:-1] | np.concatenate(([True], ~gone[:-1])))
            until = lambda flags: np.concatenate(([0], np.cumsum(flags)))[bounds]
            removed, left = until(gone), until(~gone)
            kept = pa.Array.from_buffers(pa.large_binary(), len(batch), [
                None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[~gone])]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(np.diff(x).astype(np.int64)) for x in (bounds, removed, until(opens))),
                 kept], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return with_null_ids(with_spans(docs, repeated_spans(docs, BYTES)).select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def repeated_bytes_report(docs: DataFrame) -> DataFrame:
    """``remove_repeated_bytes`` with a digest in place of what is kept."""
    return remove_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                              F.sha2("kept", 256).alias("kept_sha256"))
