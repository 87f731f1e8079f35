"""Repeated passages: the search that byte-level and word-level deduplication share.

A passage repeats when one of its windows of fixed length occurs twice.
Windows are never all written out.  Neighbouring windows that hold the same
smallest gram form a run, equal windows always fall into runs with the same
gram (their anchor), and so:

1. runs whose anchor occurs once are unique and drop out;
2. runs with equal content are counted together, however many there are;
3. what is left are the edges of passages, where runs share an anchor but
   differ in content.  Their content is brought together by anchor and a
   matcher compares it.

Positions are in units: bytes for one caller, words for the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citystream.operators.components import stored
from citystream.llm.rolling import anchored_runs, ranges, running_total, slices, stretch_digest

CROWD = 20_000   # different contents of one anchor that a task compares in memory
CHUNK = 1 << 16  # contents compared at a time

# One row is one document: its id and, should an id repeat, a digest of the text.
KEY = ["doc_id", "version"]
NO_ID = int(np.iinfo(np.int64).min)  # stands for a null id, so that joins find its row; it sorts first

_RUN = "anchor long, extent long, doc_id long, version short, first int, n int, lead int"
_EDGE = "anchor long, doc_id long, version short, first int, n int, lead int, content binary"
_SPAN = "doc_id long, version short, start int, length int"


@dataclass(frozen=True)
class Unit:
    """What a text is made of, and how windows over it are cut.

    ``cut`` gives the 64-bit units of texts laid end to end, their bounds,
    and the array whose items are compared as the units' content.  ``match``
    takes contents ordered by anchor and gives one row (content, first unit,
    length) for each repeated stretch.
    """

    window: int
    gram: int
    cut: Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]
    match: Callable[[pa.Table], np.ndarray]
    keep_first: bool


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id, version, text`` of every row; a null id is NO_ID until ``with_null_ids``."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.pmod(F.xxhash64("text"), F.lit(30_000)).cast("short").alias("version"),
                       F.coalesce("text", F.lit("")).alias("text"))


def with_null_ids(result: DataFrame) -> DataFrame:
    return result.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def _runs(docs: DataFrame, unit: Unit) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b, "text", 1 << 19)):
            units, bounds, _ = unit.cut(batch.column("text"))
            total = running_total(units)
            text, first, n, at = anchored_runs(total, bounds, unit.gram, unit.window)
            columns = [stretch_digest(total, at, at + unit.gram).view(np.int64),
                       stretch_digest(total, first, first + n + unit.window - 1).view(np.int64)]
            own = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, columns), batch.column("doc_id").take(own), batch.column("version").take(own),
                 *(pa.array(x.astype(np.int32)) for x in (first - bounds[text], n, at - first))],
                ["anchor", "extent", "doc_id", "version", "first", "n", "lead"])

    return docs.mapInArrow(cut, _RUN)


def _edges(docs: DataFrame, heads: DataFrame, unit: Unit, each_window: bool) -> DataFrame:
    """The content of ``heads`` cut from their texts; or, per window, only its digest as the anchor."""
    wanted = heads.groupBy(*KEY).agg(F.collect_list(F.struct("anchor", "first", "n", "lead")).alias("heads"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b, "text", 1 << 19)):
            units, bounds, items = unit.cut(batch.column("text"))
            heads = batch.column("heads")
            own = np.repeat(np.arange(len(batch)), heads.value_lengths().to_numpy(zero_copy_only=False))
            anchor, first, n, lead = (x.to_numpy(zero_copy_only=False) for x in heads.flatten().flatten())
            start = first + bounds[own]
            if each_window:
                start, own = ranges(start, n), np.repeat(own, n)
                total = running_total(units)
                anchor = stretch_digest(total, start, start + unit.window).view(np.int64)
                first, n, lead = start - bounds[own], np.ones(len(start), int), np.zeros(len(start), int)
                content = [None] * len(start)
            else:
                content = [items[a:b].tobytes() for a, b in zip(start, start + n + unit.window - 1)]
            doc = pa.array(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), batch.column("doc_id").take(doc), batch.column("version").take(doc),
                 *(pa.array(x.astype(np.int32)) for x in (first, n, lead)), pa.array(content, pa.binary())],
                ["anchor", "doc_id", "version", "first", "n", "lead", "content"])

    return docs.join(wanted, KEY).select(*KEY, "text", "heads").mapInArrow(cut, _EDGE)


def _compare(edges: DataFrame, unit: Unit) -> DataFrame:
    """Spans of the edges that the matcher finds in another edge of the same anchor."""
    match = unit.match

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def spans(table: pa.Table) -> pa.RecordBatch:
            found = match(table)
            own = pa.array(found[:, 0])
            first = table["first"].to_numpy()[found[:, 0]]
            return pa.RecordBatch.from_arrays(
                [table["doc_id"].take(own).combine_chunks(), table["version"].take(own).combine_chunks(),
                 pa.array((first + found[:, 1]).astype(np.int32)), pa.array(found[:, 2].astype(np.int32))],
                ["doc_id", "version", "start", "length"])

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= CHUNK:
                table = pa.Table.from_batches(held)
                anchor = table["anchor"].to_numpy()
                whole = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on
                if whole:
                    yield spans(table.slice(0, whole))
                    held = table.slice(whole).to_batches()
        if held:
            yield spans(pa.Table.from_batches(held))

    return edges.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, _SPAN)


def repeated_spans(docs: DataFrame, unit: Unit, crowd: int = CROWD) -> DataFrame:
    """``doc_id, version, start, length`` of stretches covered by repeated windows; they may overlap.

    ``docs`` comes from ``keyed``.  With ``unit.keep_first`` the earliest
    occurrence (smallest id, then smallest start) is not reported.  An anchor
    with more than ``crowd`` different contents is not compared in one task:
    its windows are counted one by one by digest, which spreads them.
    """
    runs = _runs(docs, unit)
    anchors = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("copies"),
                                         (F.min("extent") != F.max("extent")).alias("mixed")).filter("copies > 1")
    runs = stored(_runs(docs, unit).join(anchors.select("anchor", "mixed"), "anchor"), "repeated_runs")
    place = F.struct("doc_id", "first", "version", "n", "lead")
    extents = runs.groupBy("anchor", "extent").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("head"),
                                                   F.max("mixed").alias("mixed"))
    again = runs.join(extents.filter("copies > 1").select("anchor", "extent", "head"), ["anchor", "extent"])
    if unit.keep_first:
        again = again.filter(~((F.col("doc_id") == F.col("head.doc_id"))
                               & (F.col("first") == F.col("head.first"))))
    span = lambda df: df.select(*KEY, F.col("first").alias("start"), (F.col("n") + unit.window - 1).alias("length"))
    heads = stored(extents.filter("mixed").select("anchor", "head.*"), "passage_edges")
    crowded = heads.groupBy("anchor").count().filter(F.col("count") > crowd).select("anchor")
    spans = span(again)
    if crowded.isEmpty():
        return spans.unionByName(_compare(_edges(docs, heads, unit, False), unit))
    few, many = heads.join(crowded, "anchor", "left_anti"), heads.join(crowded, "anchor", "left_semi")
    windows = _edges(docs, many, unit, True)
    seen = windows.groupBy("anchor").agg(F.count(F.lit(1)).alias("copies"),
                                         F.min(F.struct("doc_id", "first")).alias("head")).filter("copies > 1")
    windows = windows.join(seen, "anchor")
    if unit.keep_first:
        windows = windows.filter(F.struct("doc_id", "first") != F.col("head"))
    return spans.unionByName(_compare(_edges(docs, few, unit, False), unit)).unionByName(span(windows))


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Every row of ``docs`` (``keyed``) with its spans as ``spans``, null where it has none."""
    mine = spans.groupBy(*KEY).agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    return docs.join(mine, KEY, "left")


def covered(spans: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """For texts laid end to end, which of their units lie in a span."""
    depth = np.zeros(int(bounds[-1]) + 1, np.int64)
    own = np.repeat(np.arange(len(spans)), np.nan_to_num(
        spans.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
    start, length = (x.to_numpy(zero_copy_only=False) for x in spans.flatten().flatten())
    begin = np.minimum(start + bounds[own], bounds[own + 1])
    np.add.at(depth, begin, 1)
    np.add.at(depth, np.minimum(begin + length, bounds[own + 1]), -1)
    return np.cumsum(depth[:-1]) > 0
