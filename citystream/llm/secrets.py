"""Secret scan: credential candidates in texts, judged by who else has them.

A key that a tutorial prints is copied by many owners; a key that leaked is
found with one owner.  The scan finds candidate values by pattern, counts
over the whole corpus in how many repositories and with how many owners each
value occurs, and marks the values that stay with few of both as live, unless
they only repeat a few characters.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citystream.llm.rows import packed, with_text


@dataclass(frozen=True)
class Kind:
    """One pattern: the match, the group that holds the value, and the value's least length."""

    name: str
    pattern: str
    group: int
    least: int


KINDS = (
    Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 6),
    Kind("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Kind("hex", r"[0-9a-f]{24,}", 0, 24),
)
OWNED = "owned"

_SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def _spans_of(text: Column, kind: Kind, rank: int) -> Column:
    """Spans of one kind in code points, leftmost and non-overlapping, short values dropped.

    Built-in functions return matches without their places; the places
    follow from the lengths of the pieces between them.
    """
    pattern = F.lit(kind.pattern)
    hits = F.arrays_zip(F.split(text, kind.pattern, -1).alias("before"),
                        F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
                        F.regexp_extract_all(text, pattern, F.lit(kind.group)).alias("value"))

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.length(x["before"])
        end = start + F.length(F.coalesce(x["hit"], F.lit("")))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind.name).alias("kind"), x["value"].alias("value"))
        keep = x["hit"].isNotNull() & (F.length(x["value"]) >= kind.least)
        return F.struct(end.alias("at"),
                        F.when(keep, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    folded = F.aggregate(hits, start, step, lambda acc: acc["spans"])
    return F.when(text.rlike(kind.pattern), folded).otherwise(F.array().cast(_SPANS))


def candidate_spans(text: Column) -> Column:
    """All candidate spans of a text ordered by start, then kind; a null text has none."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*[_spans_of(text, kind, i) for i, kind in enumerate(KINDS)]))


def _digest(value: Column) -> Column:
    return F.sha2(value, 256)


def ownership(found: DataFrame, repository: str, owner: str) -> DataFrame:
    """Corpus-wide counts per candidate value: ``digest``, ``repositories`` and ``owners``.

    ``found`` has an array ``spans``.  A value in a third of all documents is
    one row per task after the partial aggregation, so it makes no hot key.
    A null repository or owner counts as one of its own.
    """
    seen = found.select(F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
                        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                        F.explode(F.array_distinct(F.transform("spans", lambda s: _digest(s["value"]))))
                        .alias("digest"))
    by_owner = seen.distinct().groupBy("digest", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    return by_owner.groupBy("digest").agg(F.sum("repositories").alias("repositories"),
                                          F.count(F.lit(1)).alias("owners"))


def is_filler(value: Column) -> Column:
    """Whether a value is a unit of up to 8 characters three times or more, like ``xxxxxx``; the last may be cut."""
    repeats = [(F.length(value) >= 3 * n) & F.startswith(value, F.substring(value, n + 1, 1 << 30))
               for n in range(1, 9)]
    return reduce(Column.__or__, repeats)


# Words and names as programs write them: lower, upper or camel case, joined by dots, dashes, slashes or underscores.
_WORD = "(?:[a-z]+|[A-Z]+|[A-Z][a-z]+)(?:[A-Z][a-z]+)*"
PLAIN = f"^[._/=-]*{_WORD}(?:[._/=-]+{_WORD})*[._/=-]*$"
LONGEST_NAME = 64


def is_name(value: Column) -> Column:
    """Whether a value reads like a word or the name of something in a program; longer ones never do."""
    return F.when(F.length(value) <= LONGEST_NAME, value.rlike(PLAIN)).otherwise(False)


def scan(docs: DataFrame, repository: str = "doc_id", owner: str = "source", max_owners: int = 2,
         max_repositories: int = 10) -> DataFrame:
    """Every row of ``docs`` packed as ``row``, with ``spans`` and the digests ``live`` of its live values.

    A value is live when at most ``max_owners`` owners have it in at most
    ``max_repositories`` repositories of the whole corpus and it is no filler.
    An example that one owner copies everywhere is not live.
    Null and empty texts have no spans; repeated rows are all kept and get
    the same answer; an empty table gives an empty result.  Columns of
    ``docs`` may have any names.
    """
    found = docs.select(packed(docs), docs[repository].alias("repository"), docs[owner].alias("owner"),
                        candidate_spans(docs["text"]).alias("spans"))
    # What is live in a document depends only on its set of values, so equal sets are judged once.
    values = F.array_sort(F.array_distinct(F.transform("spans", lambda s: s["value"])))
    found = found.withColumn("values", values)
    some = found.filter(F.size("spans") > 0)
    counts = ownership(some, "repository", "owner").filter(
        (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories))
    set_key = _digest(F.array_join("values", "\n"))
    judged = (some.select(set_key.alias("key"), "values").distinct()
              .select("key", F.explode("values").alias("value"))
              .filter(~is_filler(F.col("value")) & ~is_name(F.col("value")))
              .withColumn("digest", _digest(F.col("value")))
              .join(counts.select("digest"), "digest", "left_semi")
              .groupBy("key").agg(F.array_sort(F.collect_list("value")).alias("live")))
    # Rows without spans get keys of their own: they match nothing and stay spread out.
    key = F.when(F.size("spans") > 0, set_key).otherwise(F.concat(F.lit("-"), F.xxhash64("repository").cast("string")))
    return (found.withColumn("key", key).join(judged, "key", "left")
            .select("row", "spans", F.coalesce("live", F.array().cast("array<string>")).alias("live")))


def owned_spans(spans: Column, live: Column) -> Column:
    """Spans of the live values, under a kind of their own."""
    return F.transform(
        F.filter(spans, lambda s: F.array_contains(live, s["value"])),
        lambda s: F.struct(s["start"].alias("start"), F.lit(len(KINDS)).alias("rank"), s["end"].alias("end"),
                           F.lit(OWNED).alias("kind"), s["value"].alias("value")))


def mask_live(docs: DataFrame, mask: str = "[secret]", **limits: int) -> DataFrame:
    """The documents with ``mask`` in every place where a live value was found; copied examples stay readable."""
    text = F.col("row.text")

    def step(done: Column, span: Column) -> Column:
        # From the end of the text to its start, so that places stay right; spans that overlap share one mask.
        begin = span["end"] - F.length(span["value"])
        apart = F.concat(F.lit(mask), F.substring(text, span["end"] + 1, done["at"] - span["end"]), done["tail"])
        return F.struct(F.least(begin, done["at"]).alias("at"),
                        F.when(span["end"] > done["at"], done["tail"]).otherwise(apart).alias("tail"))
    found = F.filter("spans", lambda s: F.array_contains("live", s["value"]))
    last_first = F.reverse(F.array_sort(F.transform(found, lambda s: F.struct(s["end"].alias("end"), s["value"].alias("value")))))
    start = F.struct(F.length(text).alias("at"), F.lit("").alias("tail"))
    masked = F.aggregate(last_first, start, step, lambda done: F.concat(F.left(text, done["at"]), done["tail"]))
    return with_text(scan(docs, **limits), F.when(F.size("live") > 0, masked).otherwise(text), docs.columns)


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """One row per document: counts by kind, a digest of the candidate spans, and all spans as text."""
    out = scan(docs)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    every = F.array_sort(F.concat("spans", owned_spans(F.col("spans"), F.col("live"))))
    return out.select(F.col("row.doc_id").alias("doc_id"),
                      *[count(k.name).alias(f"n_{k.name}") for k in KINDS],
                      F.sha2(span_text(F.col("spans")), 256).alias("base_sha256"),
                      span_text(every).alias("spans"),
                      F.size("live").cast("long").alias("n_live_values"))
