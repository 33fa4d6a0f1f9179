"""Great-circle distance and unit-sphere coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km on a sphere of the mean Earth radius."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def unit_vector(lat, lon) -> dict[str, Column]:
    """x, y, z of the point on the unit sphere; chord length grows with great-circle distance."""
    phi, lmb = F.radians(_col(lat)), F.radians(_col(lon))
    return {"ux": F.cos(phi) * F.cos(lmb), "uy": F.cos(phi) * F.sin(lmb), "uz": F.sin(phi)}


def chord_for_km(km: float) -> float:
    """Chord length on the unit sphere for a great-circle distance in km."""
    import math

    return 2.0 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2.0)


def valid_location(lat, lon) -> Column:
    """Non-NULL coordinates with a latitude in range and not the (0, 0) placeholder."""
    la, lo = _col(lat), _col(lon)
    return (
        la.isNotNull()
        & lo.isNotNull()
        & la.between(-90.0, 90.0)
        & ~((la == 0.0) & (lo == 0.0))
    )
