"""Geospatial distance expressions."""

from __future__ import annotations

EARTH_RADIUS_KM = 6371


def great_circle_km(origin: str, destination: str) -> str:
    """Return SQL for the haversine distance between two ``struct<lat, lon>`` points.

    Coordinates are in degrees. The result is exactly 0 for identical points and null if either
    point is null.
    """
    haversine = f"""
        pow(sin(radians({destination}.lat - {origin}.lat) / 2), 2)
        + cos(radians({origin}.lat)) * cos(radians({destination}.lat))
          * pow(sin(radians({destination}.lon - {origin}.lon) / 2), 2)"""
    # Clamp the haversine: floating-point error can push it just above 1 for antipodal points.
    distance = f"{2 * EARTH_RADIUS_KM} * asin(sqrt(least({haversine}, 1)))"
    return f"IF({origin} IS NULL OR {destination} IS NULL, NULL, {distance})"
