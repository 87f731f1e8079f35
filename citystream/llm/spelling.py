"""Spelling variants: words one edit apart, and the common form that a rare one stands for.

Two words one edit apart share their first or their last half.  So the words
with one half in common form a sorted list, and each word scans the lists of
its halves.  The scan keeps the rows of the edit matrix that neighbours in
the list share, and jumps over all words that begin with a prefix which is
already more than one edit away.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citystream.operators.components import stored

LETTERS = rb"[A-Za-z\xC0-\xFF]"  # as Latin-1 bytes, one for each code point
LEAST_LENGTH = 6
LEAST_COUNT = 5
TIMES = 5  # a form occurs at least this many times as often as its variant
HELD_WORDS = 1 << 18  # counts that a task holds before it passes them on
LIST_WORDS = 1 << 15  # words of one list that a task scans together
END = "\U0010ffff"


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run = re.compile(LETTERS + b"{%d,}" % LEAST_LENGTH)

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array([w.decode("latin-1") for w in counts], pa.string()),
                                           "n": pa.array(list(counts.values()), pa.int64())})
    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column("text"):
            # Any other character becomes a question mark, which ends a word too.
            counts.update(run.findall((text.as_py() or "").encode("latin-1", "replace").lower()))
            if len(counts) > HELD_WORDS:
                yield rows(counts)
                counts = Counter()
    yield rows(counts)


def frequent_words(docs: DataFrame) -> DataFrame:
    """``word, n``: runs of Latin letters, A to Z in lower case, that are long and frequent enough to compare."""
    return (docs.select("text").mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= LEAST_COUNT))


def one_edit_away(word: str, words: list[str], same: int) -> Iterator[int]:
    """Places in the sorted list ``words`` of those exactly one edit from ``word``.

    All share their first ``same`` letters.  A row of the edit matrix holds
    the costs of turning a prefix into the equally long prefix of ``word``
    and into those one letter shorter and longer.
    """
    padded, length = word + "\0\0\0", len(word)
    rows = [(1, 0, 1)] * (same + 1)
    at, known, before = 0, same, ""
    while at < len(words):
        other = words[at]
        limit = min(known, len(other))
        depth = same
        while depth < limit and other[depth] == before[depth]:
            depth += 1
        before, dead = other, False
        shorter, equal, longer = rows[depth]
        while depth < len(other):
            letter = other[depth]
            s = min(equal + 1, shorter + (letter != padded[depth - 1]))
            e = min(longer + 1, s + 1, equal + (letter != padded[depth]))
            longer = min(e + 1, longer + (letter != padded[depth + 1]))
            shorter, equal = s, e
            depth += 1
            if s > 1 and e > 1 and longer > 1 or depth > length + 1:
                dead = True
                break
            if depth < len(rows):
                rows[depth] = s, e, longer
            else:
                rows.append((s, e, longer))
        if dead:
            known = depth - 1
            at = bisect_left(words, other[:depth] + END, at + 1)
            continue
        known = depth
        if -2 < length - depth < 2 and (shorter, equal, longer)[length - depth + 1] == 1:
            yield at
        at += 1


def _scan_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads, list by list, first the words of a list and then those that scan it."""
    current, words, counts = None, [], []
    for batch in batches:
        found = []
        for half, end, block, scans, word, n in zip(*(batch.column(c).to_pylist() for c in (
                "half", "end", "block", "scans", "word", "n"))):
            if (half, end, block) != current:
                current, words, counts = (half, end, block), [], []
            if not scans:
                words.append(word)
                counts.append(n)
                continue
            same, near, best = len(half), 0, None
            for i in one_edit_away(word, words, same):
                other = words[i]
                # Every pair counts in one list only: that of the longer half, and of the first half if both are shared.
                if (min(len(word), len(other)) + (len(word) != len(other))) // 2 != same or \
                        end and word[-same:] == other[-same:]:
                    continue
                near += 1
                rank = -counts[i], other[::-1] if end else other
                best = rank if best is None or rank < best else best
            if near:
                found.append((word[::-1] if end else word, near, -best[0], best[1]))
        yield pa.RecordBatch.from_pydict({name: pa.array([f[i] for f in found], kind) for i, (name, kind) in enumerate((
            ("word", pa.string()), ("near", pa.int64()), ("best_n", pa.int64()), ("best", pa.string())))})


def near_words(words: DataFrame) -> DataFrame:
    """``word, n`` with the number of words one edit away and the most frequent of them (``form, form_n``)."""
    length = F.length("word")
    halves = F.array_distinct(F.array(*[F.floor((length + more) / 2).cast("int") for more in (0, 1)]))
    lists = (words.select("n", F.explode(F.array(F.struct(F.lit(False).alias("end"), F.col("word")),
                                                 F.struct(F.lit(True).alias("end"), F.reverse("word").alias("word"))))
                          .alias("w"), halves.alias("halves"))
             .select("n", "w.*", F.explode("halves").alias("size"))
             .select("n", "end", "word", F.left("word", F.col("size")).alias("half")))
    long = lists.groupBy("half", "end").count().filter(F.col("count") > LIST_WORDS)
    blocks = F.coalesce(F.ceil(F.col("count") / LIST_WORDS), F.lit(1)).cast("int")
    lists = lists.join(long, ["half", "end"], "left").withColumn("blocks", blocks).drop("count")
    listed = lists.select("half", "end", F.pmod(F.hash("word"), "blocks").alias("block"), F.lit(False).alias("scans"), "word", "n")
    scanning = lists.select("half", "end", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                            F.lit(True).alias("scans"), "word", "n")
    found = (listed.unionByName(scanning).repartition("half", "end", "block")
             .sortWithinPartitions("half", "end", "block", "scans", "word")
             .mapInArrow(_scan_lists, "word string, near long, best_n long, best string"))
    none = F.lit(None)
    best = F.when(F.col("best").isNotNull(), F.struct(-F.col("best_n"), "best"))
    return (words.select("word", "n", F.lit(0).alias("near"), none.cast("long").alias("best_n"), none.cast("string").alias("best"))
            .unionByName(found.withColumn("n", none.cast("long")))
            .groupBy("word").agg(F.max("n").alias("n"), F.sum("near").alias("n_near"),
                                 F.min_by(F.struct("best", "best_n"), best).alias("top"))
            .select("word", "n", "n_near", F.col("top.best").alias("form"), F.col("top.best_n").alias("form_n")))


def last_forms(links: DataFrame) -> DataFrame:
    """``word, root``: the last word that the links ``word, form`` lead to; every pass doubles the steps taken."""
    roots = stored(links.select("word", F.col("form").alias("root")), "word_forms")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        moved = stored(roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"),
                                                                 F.col("onward").isNotNull().alias("moved")), "word_roots")
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Each frequent word of the texts with its usual form.

    ``docs`` has a ``text``, which may be null or empty; other columns are
    ignored, repeated rows count again, and without words there are no rows.

    ``form`` is the most frequent word one edit away, the first of equals, if
    it occurs at least TIMES as often; ``root`` follows the forms to the end.
    Every step is that much more frequent, so there are no circles.
    """
    words = stored(frequent_words(docs), "frequent_words")
    likely = F.col("form_n") >= TIMES * F.col("n")
    near = stored(near_words(words).select("word", F.when(likely, F.col("form")).alias("form"), "n", "n_near",
                                           F.when(likely, F.col("form_n")).alias("form_n")), "near_words")
    return near.join(last_forms(near.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
