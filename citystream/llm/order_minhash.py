"""Order MinHash: document fingerprints that follow edit distance.

Plain MinHash sees a bag of shingles.  Here every sketch value covers the
smallest few k-mers of a text *in text order*, and a k-mer that repeats
counts as first, second, ... occurrence.  Moving a passage or repeating it
changes the fingerprint, as it changes the edit distance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

KMER = 2          # words in a k-mer
SKETCHES = 32     # values in a fingerprint
TUPLE = 2         # k-mers behind a value

NOTHING = "-" * 8  # value of a stripe that no k-mer of the text falls into

_PLACE_BITS = 26  # of a packed k-mer, for its place in the text
_PLACES = (1 << _PLACE_BITS) - 1
_STRIPE_BITS = 5  # 2 ** 5 == SKETCHES


def _once(x: Column, f: Callable[[Column], Column]) -> Column:
    """``f(x)`` for an ``f`` that uses its argument many times; the argument is worked out once."""
    return F.transform(F.array(x), f)[0]


def _pack(digest: Column, place: Column) -> Column:
    """A digest's upper bits above a place, as one non-negative long: longs sort much faster than structs."""
    return F.shiftleft(F.shiftrightunsigned(digest, _PLACE_BITS + 1), _PLACE_BITS).bitwiseOR(place)


def _kmers(text: Column) -> Column:
    """Digest (upper bits) and place (lower bits) of every k-mer, packed in one long each.

    A k-mer is KMER words; words over 12 characters are cut, so a text
    without spaces has k-mers as well.  A shorter text is one k-mer.
    """
    # The last KMER - 1 words start k-mers of their own, closed by an empty word.
    words = F.regexp_extract_all(text, F.lit(r"\S{1,12}"), F.lit(0))

    def kmers(w: Column) -> Column:
        return F.transform(w, lambda x, i: _pack(F.xxhash64(x, *[F.get(w, i + j) for j in range(1, KMER)]),
                                                 i.cast("long")))

    return _once(words, kmers)


def _numbered(order: Column) -> Column:
    """Sorted k-mers under digests of k-mer and number of occurrence, so that all differ; in no order.

    Equal k-mers are neighbours in text order, so each run of them is
    numbered in one pass.
    """
    digest = lambda x: F.shiftright(x, _PLACE_BITS)
    number = lambda x, n: _pack(F.xxhash64(digest(x), n), x.bitwiseAND(_PLACES))
    repeated = lambda a, x, i: digest(x).eqNullSafe(digest(F.get(a, i - 1)))

    def runs(later: Column) -> Column:
        starts = F.array_compact(F.transform(later, lambda x, i: F.when(~repeated(later, x, i), i)))
        return _once(starts, lambda s: F.flatten(F.transform(s, lambda first, k: F.transform(
            F.sequence(first, F.coalesce(F.get(s, k + 1), F.size(later)) - 1),
            lambda i: number(F.get(later, i), i - first + 1)))))

    firsts = F.filter(order, lambda x, i: ~repeated(order, x, i))
    return F.concat(F.transform(firsts, lambda x: number(x, F.lit(0))),
                    _once(F.filter(order, lambda x, i: repeated(order, x, i)), runs))


def fingerprint(text: Column) -> Column:
    """A fingerprint of SKETCHES values, 8 hex digits each; null and empty texts share one.

    All occurrences of a k-mer are numbered, and the numbered k-mers fall
    into SKETCHES stripes by digest.  Each stripe gives one value: its TUPLE
    smallest are put in text order, and the tuple is hashed.  A stripe is one
    run of the sorted digests, so no stripe scans the whole text again.
    """
    width = 63 - _STRIPE_BITS
    stripe = lambda x: F.shiftright(x, width)
    marks = F.transform(F.sequence(F.lit(0), F.lit(SKETCHES - 1)), lambda i: F.shiftleft(i.cast("long"), width))

    def smallest(order: Column) -> Column:
        # One more than TUPLE: the mark itself comes first in its stripe.
        return F.filter(order, lambda x, i: (i <= TUPLE) | (stripe(F.get(order, i - TUPLE - 1)) != stripe(x)))

    def value(few: Column, mark: Column) -> Column:
        chosen = F.filter(F.slice(few, F.array_position(few, mark).cast("int") + 1, TUPLE),
                          lambda x: stripe(x) == stripe(mark))
        by_place = F.sort_array(F.transform(chosen, lambda x: F.shiftleft(
            x.bitwiseAND(_PLACES), 63 - _PLACE_BITS).bitwiseOR(F.shiftright(x, _PLACE_BITS))))
        digests = F.transform(by_place, lambda x: x.bitwiseAND((1 << 63 - _PLACE_BITS) - 1))
        return _once(digests, lambda d: F.when(F.size(d) > 0, F.substring(
            F.hex(F.xxhash64(d).bitwiseOR(1 << 62)), -8, 8)).otherwise(F.lit(NOTHING)))

    # A k-mer equal to a stripe's own mark would hide it; place bits make that a matter of one digest in 2 ** 37.
    kmers = _once(F.sort_array(_kmers(F.coalesce(text, F.lit("")))), _numbered)
    order = F.sort_array(F.concat(kmers, marks))
    return _once(_once(order, smallest), lambda few: F.array_join(F.transform(marks, lambda m: value(few, m)), ""))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal values of two fingerprints, 0 to 1.

    Stripes that are empty in both say nothing and don't count; two texts
    without any k-mer are alike.
    """
    part = lambda x, i: F.substring(x, i * 8 + 1, 8)

    def step(acc: Column, i: Column) -> Column:
        same = part(a, i) == part(b, i)
        used = ~(same & (part(a, i) == NOTHING))
        return F.struct((acc["used"] + used.cast("int")).alias("used"),
                        (acc["same"] + (used & same).cast("int")).alias("same"))

    zero = F.struct(F.lit(0).alias("used"), F.lit(0).alias("same"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(SKETCHES - 1)), zero, step,
                       lambda acc: F.when(acc["used"] == 0, 1.0).otherwise(acc["same"] / acc["used"]))
