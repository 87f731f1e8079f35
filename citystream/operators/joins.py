"""Dimension lookups with a checked broadcast.

Fact tables (positions, readings) grow with the data; dimensions (zone
profiles, route schedules) are stored, fixed tables.  A dimension is
broadcast only after a bounded count proves it small: the count reads at
most ``max_rows + 1`` rows of the stored table, so it is cheap whatever the
table size.  Beyond the bound the join is left to the planner (sort-merge
or shuffle hash, with AQE skew handling).  Sides derived from the facts
(aggregates of positions, say) are not counted up front, which would scan
the facts twice; adaptive execution sizes them at runtime instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSION_MAX_ROWS = 100_000


def is_small(df: DataFrame, max_rows: int = DIMENSION_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most one more)."""
    if df.isStreaming:
        return False
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_join(facts: DataFrame, dimension: DataFrame, on, how: str = "inner",
                max_rows: int = DIMENSION_MAX_ROWS) -> DataFrame:
    """Join facts to a dimension, broadcasting the dimension when its size is proven small."""
    side = F.broadcast(dimension) if is_small(dimension, max_rows) else dimension
    return facts.join(side, on, how)
