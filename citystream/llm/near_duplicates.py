"""N-gram Jaccard join by grouped prefixes.

A document is its set of word shingles.  All sets are put in one global
order, rare shingles first; two sets that are similar enough share a shingle
among the first few of each.  Documents with equal sets are one group, so
only groups are paired; pairs of different size are filtered, and the rest
is verified exactly on the texts.

Very common prefixes belong to large families of near copies.  There, all
pairs would be quadratic and most say nothing new: members are first linked
through a few pivots, and only those still apart are compared with the rest.
Rare shingles come first, so a shared shingle far back in the order shows how
much two sets must differ; this rules most of those pairs out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citystream.operators.components import components, stored
from citystream.llm.rows import packed
from citystream.llm.rolling import mix, ranges, running_total, slices, stretch_digest, text_bytes, words

SHINGLE = 5    # words
PERCENT = 80   # intersection of at least this share of the union
FEW = 48       # groups under one prefix shingle that are all paired
PIVOTS = 4     # members that the others of a larger family are compared with
ID_BUCKETS = 1 << 22  # at most so many rows of 8 bytes are broadcast to pick texts
SLOTS = 1 << 20  # counters of the frequency sketch: 8 MB at any corpus size

_BYTES = np.arange(256)
_INSIDE = (_BYTES != 0x20) & ~((_BYTES >= 0x09) & (_BYTES <= 0x0D))
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES)
_NULL = np.iinfo(np.int64).min


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and digest of every distinct shingle, by text and digest.

    A text with fewer than SHINGLE words is one shingle; without words it has none.
    """
    _, _, digest, at = words(*text_bytes(texts), _INSIDE, _LOWER)
    n = np.diff(at)
    count = np.where(n > 0, np.maximum(n - SHINGLE + 1, 1), 0)
    own, start = np.repeat(np.arange(len(n)), count), ranges(at[:-1], count)
    found = stretch_digest(running_total(digest), start, np.minimum(start + SHINGLE, at[1:][own]))
    order = np.lexsort((found, own))
    own, found = own[order], found[order]
    new = np.ones(len(own), bool)
    new[1:] = (own[1:] != own[:-1]) | (found[1:] != found[:-1])
    return own[new], found[new]


def frequency_sketch(docs: DataFrame) -> np.ndarray:
    """How many documents have a shingle of each of SLOTS hash slots, counted over the whole corpus."""
    part = 1 << 14

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in (x for b in batches for x in slices(b, "text", 1 << 20)):
            total += np.bincount((shingles(batch.column("text"))[1] % np.uint64(SLOTS)).astype(np.int64),
                                 minlength=SLOTS)
        rows = total.astype(np.int64).reshape(-1, part)
        yield pa.record_batch([pa.array(np.arange(len(rows), dtype=np.int32)), pa.array([r.tobytes() for r in rows])],
                              ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(*map(pa.Array.to_pylist, batch.columns)):
                total[k] = total.get(k, 0) + np.frombuffer(counts, np.int64)
        yield pa.record_batch([pa.array(list(total), pa.int32()), pa.array([c.tobytes() for c in total.values()],
                                                                         pa.binary())], ["part", "counts"])

    schema = "part int, counts binary"
    out = np.zeros((SLOTS // part, part), np.int64)
    for row in docs.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect():
        out[row["part"]] = np.frombuffer(row["counts"], np.int64)
    return out.reshape(-1)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles`` and the digest ``members`` of every document's shingle set."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x for b in batches for x in slices(b, "text", 1 << 20)):
            own, found = shingles(batch.column("text"))
            at = np.searchsorted(own, np.arange(len(batch) + 1))
            total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(found))))
            other = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(found ^ np.uint64(0x5851F42D4C957F2D)))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(at)),
                 *(pa.array((x[at[1:]] - x[at[:-1]]).view(np.int64)) for x in (total, other))],
                ["doc_id", "n_shingles", "low", "high"])

    return docs.mapInArrow(digest, "doc_id long, n_shingles long, low long, high long")


def _prefixes(docs: DataFrame, sketch: np.ndarray) -> DataFrame:
    """``shingle, doc_id, n, spread, at`` for the first shingles of every set in the global order; ``at`` is the place.

    Shingles of crowded slots get a ``spread`` over 0, which parts them among tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(sketch)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = shared.value
        crowded = 1000 + 8 * int(sketch.mean())
        for batch in (x for b in batches for x in slices(b, "text", 1 << 20)):
            own, found = shingles(batch.column("text"))
            common = sketch[(found % np.uint64(SLOTS)).astype(np.int64)]
            order = np.lexsort((found, common, own))
            at = np.searchsorted(own, np.arange(len(batch) + 1))
            n = np.diff(at)
            length = np.where(n > 0, n - (PERCENT * n + 99) // 100 + 1, 0)
            pick = order[ranges(at[:-1], length)]
            spread = np.where(common[pick] > crowded, 1 + found[pick].astype(np.int64) % 7 + own[pick] % 64, 0)
            doc = pa.array(own[pick])
            yield pa.RecordBatch.from_arrays(
                [pa.array((found[pick] >> np.uint64(12)).astype(np.int64)), batch.column("doc_id").take(doc),
                 pa.array(n[own[pick]].astype(np.int32)), pa.array(spread.astype(np.int16)),
                 pa.array(ranges(np.zeros(len(n), np.int64), length).astype(np.int32))],
                ["shingle", "doc_id", "n", "spread", "at"])

    return docs.mapInArrow(first, "shingle long, doc_id long, n int, spread short, at int")


def _pairs(prefixes: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of documents that share a prefix shingle; of larger families, rows with ``shingle`` instead of b."""
    schema = "a long, b long, shingle long, n int, at int"

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(a: np.ndarray, b: np.ndarray | None, *family: np.ndarray) -> pa.RecordBatch:
            columns = [a, b, *(family or [None] * 3)]
            kinds = [pa.int64()] * 3 + [pa.int32()] * 2
            return pa.RecordBatch.from_arrays(
                [pa.nulls(len(a), k) if x is None else pa.array(x.astype(k.to_pandas_dtype()))
                 for x, k in zip(columns, kinds)], ["a", "b", "shingle", "n", "at"])

        def every(held: list[np.ndarray], open_family: int | None) -> Iterator[pa.RecordBatch]:
            shingle, doc, n, spread, at = held
            end = np.searchsorted(shingle, shingle, side="right")
            large = (end - np.searchsorted(shingle, shingle) > FEW) | (spread > 0) | (shingle == open_family)
            yield rows(doc[large], None, shingle[large], n[large], at[large])
            rest = np.where(large, 0, end - np.arange(len(doc)) - 1)
            a, b = np.repeat(np.arange(len(doc)), rest), ranges(np.arange(len(doc)) + 1, rest)
            near = (100 + PERCENT) * np.minimum(n[a] - at[a], n[b] - at[b]) >= PERCENT * (n[a] + n[b])
            a, b = doc[a[near]], doc[b[near]]
            both = np.unique(np.stack((np.minimum(a, b), np.maximum(a, b)), 1), axis=0)
            yield rows(both[:, 0], both[:, 1])

        held = [np.zeros(0, np.int64)] * 5
        open_family = None  # a family so large that part of it is already out
        for batch in batches:
            held = [np.concatenate((x, y.to_numpy(zero_copy_only=False).astype(np.int64)))
                    for x, y in zip(held, batch.columns)]
            if len(held[0]) < 1 << 15:
                continue
            last = held[0][-1]
            cut = int(np.searchsorted(held[0], last))
            yield from every([x[:cut] for x in held], open_family)
            held = [x[cut:] for x in held]
            if len(held[0]) > FEW:
                shingle, doc, n, _, at = held
                yield rows(doc, None, shingle, n, at)
                held, open_family = [x[:0] for x in held], last
        yield from every(held, open_family)

    by_shingle = prefixes.repartition("shingle", "spread").sortWithinPartitions("shingle")
    return by_shingle.mapInArrow(pair, schema)


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` that are similar enough, verified on their whole texts."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x for b in batches for x in slices(b, "text_a", 1 << 20)):
            sides = [shingles(batch.column(c)) for c in ("text_a", "text_b")]
            own, found = (np.concatenate(x) for x in zip(*sides))
            order = np.lexsort((found, own))
            own, found = own[order], found[order]
            same = own[1:][(own[1:] == own[:-1]) & (found[1:] == found[:-1])]
            both = np.bincount(same, minlength=len(batch))
            union = np.bincount(own, minlength=len(batch)) - both
            yield batch.select(["a", "b"]).filter(pa.array((100 * both >= PERCENT * union) & (union > 0)))

    side = lambda x: texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}"))
    return pairs.join(side("b"), "b").join(side("a"), "a").mapInArrow(verify, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id``: documents joined by links of at least PERCENT similarity.

    ``component_id`` is the smallest id that links lead to, the document's own
    if there are none.  Texts without words link with nothing.  Rows that
    repeat an id count as one document, and a null id is a document too.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL)).alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    sets = stored(shingle_sets(docs), "shingle_sets")
    groups = (sets.filter("n_shingles > 0").groupBy("n_shingles", "low", "high")
              .agg(F.min("doc_id").alias("head")))
    head = stored(sets.join(groups, ["n_shingles", "low", "high"]).select("doc_id", "head").distinct(), "groups")
    copies = head.filter("doc_id != head").select(F.col("doc_id").alias("a"), F.col("head").alias("b"))
    of = lambda x: head.select(F.col("doc_id").alias(x), F.col("head").alias(f"head_{x}"))

    found = stored(_pairs(_prefixes(docs, frequency_sketch(docs))), "prefix_pairs")
    pairs = (found.filter("b IS NOT NULL").distinct().join(of("a"), "a").join(of("b"), "b")
             .select(F.least("head_a", "head_b").alias("a"), F.greatest("head_a", "head_b").alias("b")))
    family = stored(found.filter("shingle IS NOT NULL").join(of("a"), "a")
                    .select("shingle", F.col("head_a").alias("doc"), "n", "at").distinct(), "families")
    # The fewer rare shingles a member has, the closer it is to what the family has in common.
    pivots = family.groupBy("shingle").agg(F.array_distinct(F.array(*[
        F.min_by("doc", F.struct("at", F.xxhash64("doc", F.lit(i)))) for i in range(PIVOTS)])).alias("pivots"))
    to_pivot = (family.join(pivots, "shingle").select("doc", F.explode("pivots").alias("pivot"))
                .select(F.least("doc", "pivot").alias("a"), F.greatest("doc", "pivot").alias("b")))
    pairs = stored(pairs.unionByName(to_pivot).filter("a != b").distinct(), "candidates")
    wanted = (pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b"))
              .union(family.select("doc")).distinct())
    # Most texts are no candidates. A bounded set of id buckets keeps them from being shuffled.
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BUCKETS))
    likely = docs.withColumn("bucket", bucket).join(
        F.broadcast(wanted.select(bucket.alias("bucket")).distinct()), "bucket", "left_semi").drop("bucket")
    texts = stored(likely.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "candidate_texts")
    links = stored(_linked(pairs, texts), "verified")

    if not family.isEmpty():
        links = links.unionByName(stored(_linked(_still_apart(family, links, pairs), texts), "verified"))
    joined = components(copies.unionByName(links))
    return (sets.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
            .join(joined, F.col("doc_id") == F.col("node"), "left")
            .select(F.nullif("doc_id", F.lit(_NULL)).alias("doc_id"), "n_shingles",
                    F.nullif(F.coalesce("component", "doc_id"), F.lit(_NULL)).alias("component_id")))


def _still_apart(family: DataFrame, links: DataFrame, done: DataFrame) -> DataFrame:
    """Pairs of one family that the links so far leave in different components, and that may be similar enough.

    The largest component of a family is not compared with itself: every
    pair has a member outside of it.
    """
    rows = (family.join(components(links), F.col("doc") == F.col("node"), "left")
            .select("shingle", "doc", "n", "at", F.coalesce("component", "doc").alias("part")))
    largest = (rows.groupBy("shingle", "part").agg(F.count(F.lit(1)).alias("count"))
               .groupBy("shingle").agg(F.max_by("part", F.struct("count", "part")).alias("main")))
    rows = stored(rows.join(largest, "shingle"), "family_parts")
    outside = rows.filter("part != main").select("shingle", *[F.col(c).alias(f"x_{c}")
                                                              for c in ("doc", "n", "at", "part")])
    apart = (F.col("part") != F.col("x_part")) & ((F.col("part") == F.col("main")) | (F.col("doc") < F.col("x_doc")))
    near = ((100 + PERCENT) * F.least(F.col("n") - F.col("at"), F.col("x_n") - F.col("x_at"))
            >= PERCENT * (F.col("n") + F.col("x_n")))
    return (rows.join(outside, "shingle").filter(apart & near)
            .select(F.least("doc", "x_doc").alias("a"), F.greatest("doc", "x_doc").alias("b")).distinct()
            .join(done, ["a", "b"], "left_anti"))


def keep_one(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id; repeated rows go as well."""
    heads = near_duplicates(docs).filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.coalesce("doc_id", F.lit(_NULL)).alias("id"))
    # Joined and cleared of repeats by the same key, so that whole texts are shuffled once.
    rows = docs.select(F.coalesce(docs["doc_id"].cast("long"), F.lit(_NULL)).alias("id"),
                       F.sha2(docs["text"], 256).alias("digest"), packed(docs))
    return rows.join(heads, "id", "left_semi").dropDuplicates(["id", "digest"]).select("row.*")
