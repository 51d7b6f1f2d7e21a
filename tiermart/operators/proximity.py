"""Spatial joins based on great-circle distance."""

from pyspark.sql import DataFrame

from tiermart.functions.geo import cartesian_km, great_circle_km
from tiermart.operators.frames import aggregate_by
from tiermart.operators.joins import lookup_join, tiled_join

# A grid cell with more centres than this is split across several tasks.
CENTRES_PER_TILE = 256

_CELL_COLUMNS = ["_x", "_y", "_z"]


def distance_join(centres: DataFrame, points: DataFrame, radius_km: float) -> DataFrame:
    """Join each centre to every point within `radius_km`, adding `distance_km`.

    Both inputs must have `lat` and `lng` and share no other columns. The output keeps the centre's
    coordinates. Rows are bucketed into a 3D grid with cells as wide as the radius, so a centre is
    only compared with points in its own cell and the 26 adjacent cells. A 3D grid needs no special
    handling at the poles or the antimeridian.
    """
    # Pad cells by one metre so floating-point error cannot put neighbours two cells apart.
    cell_exprs = [
        f"floor({axis} / {radius_km + 0.001}D)" for axis in cartesian_km("lat", "lng")
    ]
    centre_cells = centres.selectExpr(
        "*", *(f"{expr} AS {name}" for expr, name in zip(cell_exprs, _CELL_COLUMNS))
    )
    point_cells = points
    for cell_expr, name in zip(cell_exprs, _CELL_COLUMNS):
        point_cells = point_cells.selectExpr(
            "*", f"explode(sequence({cell_expr} - 1, {cell_expr} + 1)) AS {name}"
        )
    point_cells = point_cells.withColumnsRenamed({"lat": "_lat", "lng": "_lng"})

    tile_counts = aggregate_by(
        centre_cells, _CELL_COLUMNS, _tiles=f"ceil(count(*) / {CENTRES_PER_TILE})"
    )
    candidate_pairs = tiled_join(
        lookup_join(centre_cells, tile_counts, _CELL_COLUMNS),
        lookup_join(point_cells, tile_counts, _CELL_COLUMNS),
        _CELL_COLUMNS,
        "_tiles",
        "lat, lng",
    )
    return (
        candidate_pairs.selectExpr(
            "*", f"{great_circle_km('lat', 'lng', '_lat', '_lng')} AS distance_km"
        )
        .filter(f"distance_km <= {radius_km}D")
        .drop(*_CELL_COLUMNS, "_tiles", "_lat", "_lng")
    )
