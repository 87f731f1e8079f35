"""AQI bands and the health advice attached to each band."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds (exclusive) of the first four bands, in order; everything
# else, a null AQI included, falls into the last band.
AQI_BANDS = [
    (51, "Good"),
    (101, "Moderate"),
    (201, "Unhealthy"),
    (301, "Very Unhealthy"),
]
TOP_BAND = "Hazardous"

# Fixed advice text per band.
HEALTH_ADVICE = {
    "Good": "Enjoy outdoor activities",
    "Moderate": "Sensitive groups should be careful",
    "Unhealthy": "Wear masks outdoors",
    "Very Unhealthy": "Avoid outdoor activities",
    "Hazardous": "Stay indoors. Health emergency",
}

EMERGENCY_AQI = 300.0
AQI_MIN, AQI_MAX = 0.0, 500.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def aqi_category(aqi: Column | str, null_category: str | None = TOP_BAND) -> Column:
    """Band of ``aqi``: the first bound it is below wins, else the top band.

    A null AQI compares as unknown and so falls through to the top band, as
    the advisory job always did; ``null_category`` changes that label.
    """
    aqi = _col(aqi)
    expr = None
    for bound, label in AQI_BANDS:
        cond = aqi < F.lit(float(bound))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if null_category != TOP_BAND:
        expr = expr.when(aqi.isNull(), F.lit(null_category))
    return expr.otherwise(F.lit(TOP_BAND))


def health_advice(category: Column | str) -> Column:
    """Advice text of a band; null for a label outside the five bands."""
    category = _col(category)
    expr = None
    for label, advice in HEALTH_ADVICE.items():
        cond = category == F.lit(label)
        expr = F.when(cond, F.lit(advice)) if expr is None else expr.when(cond, F.lit(advice))
    return expr


def is_number(x: Column | str) -> Column:
    """Non-null and not NaN."""
    x = _col(x)
    return x.isNotNull() & ~F.isnan(x)


def above(x: Column | str, threshold: float) -> Column:
    """Strictly above ``threshold``; false for null and NaN (Spark orders NaN above all numbers)."""
    x = _col(x)
    return F.coalesce(is_number(x) & (x > F.lit(float(threshold))), F.lit(False))
