"""Geographic expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0

# The city's GPS validation box, bounds included.
LAT_MIN, LAT_MAX = 12.80, 13.15
LON_MIN, LON_MAX = 77.45, 77.80


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in metres, haversine formula in ``atan2`` form."""
    lat1, lon1, lat2, lon2 = (_col(c) for c in (lat1, lon1, lat2, lon2))
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2))
    return F.lit(EARTH_RADIUS_M) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def in_box(lat, lon, lat_min=LAT_MIN, lat_max=LAT_MAX, lon_min=LON_MIN, lon_max=LON_MAX) -> Column:
    """True inside the box, bounds included; false for NaN; null when either side is null."""
    lat, lon = _col(lat), _col(lon)
    return (lat.between(lat_min, lat_max) & lon.between(lon_min, lon_max)
            & ~F.isnan(lat) & ~F.isnan(lon))
