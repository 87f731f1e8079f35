"""Small column helpers the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(df: DataFrame, name: str = "row") -> Column:
    """All columns of ``df`` as one struct, so that an operator's own column names cannot clash."""
    return F.struct(*[df[f"`{c}`"] for c in df.columns]).alias(name)


def with_text(df: DataFrame, text: Column, columns: list[str], row: str = "row") -> DataFrame:
    """Unpack ``row`` again with its text replaced and ``n_chars``, if there is one, counted anew."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return df.select(*[(new[c] if c in new else F.col(f"{row}.`{c}`")).alias(c) for c in columns])
