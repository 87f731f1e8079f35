"""Rolling digests over concatenated texts, as numpy array passes.

Every function works on one Arrow batch of texts laid end to end in one
byte array, so a batch of short texts costs the same few array passes as
one long text.  Digests are 64-bit and wrap; they depend on content only,
never on where a text lies in its batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_U = np.uint64


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = h ^ (h >> _U(32))
    h = h * _U(0xD6E8FEB86659FD93)
    h = h ^ (h >> _U(32))
    h = h * _U(0xD6E8FEB86659FD93)
    return h ^ (h >> _U(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and ``len + 1`` text bounds; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, text: str, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``most`` bytes of text, so that array passes stay small; one row at least."""
    data = batch.column(text)
    sizes = np.asarray(pc.fill_null(pc.binary_length(data), 0).to_numpy(zero_copy_only=False), np.int64)
    part = np.cumsum(sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


_SPREAD = np.random.default_rng(20).integers(0, 1 << 63, 256, dtype=np.int64).astype(_U) * _U(2) + _U(1)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, _U), np.ones(1, _U)


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of _BASE and of its inverse modulo 2 ** 64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        _powers = tuple(np.concatenate((np.ones(1, _U), np.cumprod(np.full(size, x, _U))[:-1])) for x in
                        (_BASE, pow(_BASE, -1, 1 << 64)))
    return _powers


def spread_bytes(data: np.ndarray, fold: np.ndarray | None = None) -> np.ndarray:
    """A fixed random 64-bit unit for every byte."""
    return (_SPREAD if fold is None else _SPREAD[fold])[data]


def words(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray,
          fold: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of texts laid end to end: start and end byte, 64-bit digest, and ``len + 1`` word bounds of the texts.

    ``inside[byte]`` says whether a byte belongs to words; ``fold`` maps bytes
    before digesting (for example to lower case).
    """
    if not len(data):
        z = np.zeros(0, np.int64)
        return z, z, np.zeros(0, _U), np.zeros(len(bounds), np.int64)
    member = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(member & (edge[:-1] | np.concatenate(([True], ~member[:-1]))))
    ends = np.flatnonzero(member & (edge[1:] | np.concatenate((~member[1:], [True])))) + 1
    digest = stretch_digest(running_total(spread_bytes(data, fold)), starts, ends)
    return starts, ends, digest, np.searchsorted(starts, bounds)


def running_total(units: np.ndarray) -> np.ndarray:
    """Weighted prefix sums of 64-bit units, from which the digest of any stretch is one subtraction."""
    up, _ = _power_table(len(units) + 1)
    return np.concatenate((np.zeros(1, _U), np.cumsum(units * up[:len(units)])))


def stretch_digest(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Digest of units ``starts[i]`` to ``ends[i]``, the same wherever the stretch lies."""
    return mix((total[ends] - total[starts]) * _power_table(len(total))[1][starts])


def sliding_min(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of ``keys[i:i + width]`` for every full window."""
    if len(keys) < width:
        return keys[:0]
    low, have = keys, 1
    while have * 2 <= width:
        low = np.minimum(low[:-have], low[have:])
        have *= 2
    rest = width - have
    return np.minimum(low[:-rest], low[rest:]) if rest else low


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[0], starts[0] + 1, ...`` for ``counts[0]`` values, then the next start, as one array."""
    total = int(counts.sum())
    if not total:
        return np.zeros(0, np.int64)
    shift = starts - np.concatenate(([0], np.cumsum(counts)[:-1]))
    return np.repeat(shift, counts) + np.arange(total)


def anchored_runs(total: np.ndarray, bounds: np.ndarray, gram: int,
                  window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group the windows of each text by the smallest gram they hold.

    ``total`` are the running totals of the units.  A window holds ``window``
    units of one text, a gram ``gram``.  Equal windows pick the same gram at
    the same place, because the choice (smallest digest, leftmost of equals)
    looks at the window's content alone.  Consecutive windows with one choice
    form a run.  Returns text number, first window start, number of windows
    and gram position of every run.
    """
    counts = np.maximum(np.diff(bounds) - window + 1, 0)
    if not counts.any():
        z = np.zeros(0, np.int64)
        return z, z, z, z
    n = len(total) - gram
    digest = (total[gram:] - total[:-gram]) * _power_table(len(total))[1][:n]
    digest = (digest ^ (digest >> _U(31))) * _U(0xD6E8FEB86659FD93)
    keys = (digest & _U(0xFFFFFFFF00000000)) | np.arange(n, dtype=_U)
    at = (sliding_min(keys, window - gram + 1) & _U(0xFFFFFFFF)).astype(np.int64)
    # Window starts that lie in one text; every text with windows begins a run.
    some = counts > 0
    start = ranges(bounds[:-1][some], counts[some])
    at = at[start]
    new = np.concatenate(([True], (at[1:] != at[:-1]) | (start[1:] != start[:-1] + 1)))
    new[np.cumsum(counts[some])[:-1]] = True
    first = np.flatnonzero(new)
    text = np.searchsorted(bounds, start[first], side="right") - 1
    return text, start[first], np.diff(np.append(first, len(start))), at[first]
