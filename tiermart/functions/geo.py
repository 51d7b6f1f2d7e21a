"""Geospatial SQL expressions for coordinates in degrees."""

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: str, lng: str) -> str:
    """Return a SQL predicate that is true when latitude and longitude are both in range."""
    return f"({lat} BETWEEN -90 AND 90 AND {lng} BETWEEN -180 AND 180)"


def great_circle_km(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    """Return SQL for haversine distance: exactly 0 for equal points, null if any input is null."""
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lng2} - {lng1}) / 2), 2)"
    )
    # Floating-point error can push the haversine of antipodal points just above 1, so clamp it.
    distance = f"{2 * EARTH_RADIUS_KM}D * asin(sqrt(least({haversine}, 1D)))"
    return f"if({lat1} + {lng1} + {lat2} + {lng2} IS NULL, NULL, {distance})"


def cartesian_km(lat: str, lng: str) -> tuple[str, str, str]:
    """Return SQL for the Earth-centered Cartesian coordinates (x, y, z) in km."""
    axis_distance = f"{EARTH_RADIUS_KM}D * cos(radians({lat}))"
    return (
        f"{axis_distance} * cos(radians({lng}))",
        f"{axis_distance} * sin(radians({lng}))",
        f"{EARTH_RADIUS_KM}D * sin(radians({lat}))",
    )
