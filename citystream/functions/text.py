"""Text expressions for alert messages and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def double_text(x: Column | str) -> Column:
    """Shortest decimal text of a double with at least one fractional digit (``212.4``, ``200.0``).

    Spark spells doubles of 1e7 and above in scientific notation; those are
    written out in plain decimals instead (``10000000.0``).
    """
    x = _col(x)
    plain = F.regexp_replace(F.regexp_replace(x.try_cast("decimal(38,10)").cast("string"), "0+$", ""), "\\.$", ".0")
    return F.when(F.abs(x) >= F.lit(1e7), F.coalesce(plain, x.cast("string"))).otherwise(x.cast("string"))


def compact_number(x: Column | str) -> Column:
    """A whole double prints as an integer (``340``), any other in shortest form (``312.5``)."""
    x = _col(x)
    return F.regexp_replace(double_text(x), r"\.0$", "")


def null_text(x: Column | str) -> Column:
    """Text of ``x``, or ``null`` spelled out when it is null."""
    return F.coalesce(_col(x).cast("string"), F.lit("null"))


def fixed2(x: Column | str) -> Column:
    """Two decimals, rounded half up on the shortest decimal form of the double."""
    return F.format_string("%.2f", F.round(_col(x), 2))


def join_present(*cols: Column | str) -> Column:
    """Values as text joined by single spaces; a null value is skipped with its separator."""
    return F.concat_ws(" ", *[_col(c).cast("string") for c in cols])
