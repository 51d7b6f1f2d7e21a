"""Plausibility checks for values that pass validation but are likely to be wrong."""

from itertools import pairwise

from pyspark.sql import DataFrame

from tiermart.functions.geo import great_circle_km, is_valid_coordinate
from tiermart.model import SOURCE_TABLES, Tables
from tiermart.operators.frames import create_local_df, aggregate_by, union_all
from tiermart.operators.joins import lookup_join
from tiermart.operators.picks import first_per_key
from tiermart.operators.validity import cast_rows
from tiermart.sources.raw import RawTables
from tiermart.transforms.silver import deduplicate_geolocation

# Conventional population stability index (PSI) threshold for a significant distribution shift.
PSI_THRESHOLD = 0.25

# Lower bound on a bin's share, so the logarithm stays finite when a bin is empty in one version.
MIN_BIN_SHARE = 1e-4

# Accented lowercase letters and their ASCII equivalents.
_ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
_PLAIN = "aaaaaeeeeiiiiooooouuuucn"


def numeric_columns(name: str) -> list[str]:
    """Return a source table's non-key numeric columns: amounts, counts and coordinates."""
    table = SOURCE_TABLES[name]
    return [
        f.name
        for f in table.cast_fields
        if f.kind != "time" and f.name not in table.key
    ]


def _magnitude_bin_sql(column: str) -> str:
    """Build SQL for the signed bit length of a value after rounding it away from zero."""
    return (
        f"int(sign({column})) * length(bin(ceil(least(abs(double({column})), 1e18))))"
    )


def value_drift(raw: RawTables) -> DataFrame:
    """Compute the PSI of each numeric column between consecutive versions.

    Detects unit changes, such as a source switching to cents or grams. Values are binned by powers
    of two, with a separate bin for nulls, so bin edges need no extra pass and histograms stay small.
    """

    def bin_values(name: str) -> DataFrame:
        columns = numeric_columns(name)
        stack_args = ", ".join(
            f"'{column}', {_magnitude_bin_sql(column)}" for column in columns
        )
        typed_df = cast_rows(raw.all_rows(name), SOURCE_TABLES[name], ["_snapshot_id"])
        return typed_df.selectExpr(
            f"'{name}' AS table_name",
            "_snapshot_id",
            f"stack({len(columns)}, {stack_args}) AS (column_name, bin)",
        )

    version_pairs_df = create_local_df(
        raw.spark,
        [
            (
                name,
                version.snapshot_id,
                later.snapshot_id,
                version == later,
                version.row_count,
            )
            for name, versions in raw.versions.items()
            for earlier, later in pairwise(versions)
            for version in (earlier, later)
        ],
        "table_name string, _snapshot_id string, snapshot_id string, is_later boolean, size bigint",
    )
    binned_df = union_all(map(bin_values, raw.names))
    histograms_df = aggregate_by(binned_df, binned_df.columns, rows="count(*)")
    group_keys = ["table_name", "snapshot_id", "column_name"]
    shares_df = aggregate_by(
        histograms_df.join(version_pairs_df, ["table_name", "_snapshot_id"]),
        [*group_keys, "bin"],
        before=f"greatest(sum(if(is_later, 0, rows / size)), {MIN_BIN_SHARE}D)",
        after=f"greatest(sum(if(is_later, rows / size, 0)), {MIN_BIN_SHARE}D)",
    )
    drift_df = aggregate_by(
        shares_df,
        group_keys,
        stability_index="sum((after - before) * ln(after / before))",
    )
    return drift_df.selectExpr(
        "*", f"stability_index > {PSI_THRESHOLD}D AS has_shifted"
    )


def misplaced_prefixes(
    raw_points_df: DataFrame, tolerance_km: float = 200.0
) -> DataFrame:
    """Find zip prefixes whose deduplicated point is invalid or far from most of their points.

    Silver keeps one point per prefix without validating it, so a missing sign can misplace a town.
    The suggested position is the centroid of the points in the prefix's densest one-degree cell.
    """
    points_df = cast_rows(raw_points_df, SOURCE_TABLES["geolocation"]).toDF(
        "zip_code_prefix", "lat", "lng", "city", "state"
    )
    grid_cells_df = aggregate_by(
        points_df.filter(is_valid_coordinate("lat", "lng")),
        ["zip_code_prefix", "floor(lat) AS south", "floor(lng) AS west"],
        agreeing_points="count(*)",
        suggested_lat="avg(lat)",
        suggested_lng="avg(lng)",
    )
    densest_cells_df = first_per_key(
        grid_cells_df,
        ["zip_code_prefix"],
        ["-agreeing_points", "south", "west"],
        points="sum(agreeing_points)",
    )
    deduplicated_df = deduplicate_geolocation(raw_points_df).selectExpr(
        "geolocation_zip_code_prefix AS zip_code_prefix",
        "geolocation_lat AS kept_lat",
        "geolocation_lng AS kept_lng",
    )
    distance_sql = great_circle_km(
        "kept_lat", "kept_lng", "suggested_lat", "suggested_lng"
    )
    return (
        deduplicated_df.join(densest_cells_df.drop("south", "west"), "zip_code_prefix")
        .selectExpr(
            "*",
            f"if({is_valid_coordinate('kept_lat', 'kept_lng')}, {distance_sql}, NULL) AS offset_km",
        )
        .filter(f"offset_km IS NULL OR offset_km > {tolerance_km}D")
    )


def city_spellings(silver: Tables) -> DataFrame:
    """Map city name variants in customer and seller addresses to the most frequent spelling.

    Names within a state match if they differ only in case, accents and whitespace.
    """
    addresses_df = union_all(
        silver[f"{role}s"].selectExpr(
            f"{role}_state AS state", f"{role}_city AS spelling"
        )
        for role in ("customer", "seller")
    )
    normalized_sql = r"trim(regexp_replace(regexp_replace(spelling, r'\p{M}', ''), r'[ \t\n]+', ' '))"
    spellings_df = aggregate_by(
        addresses_df, addresses_df.columns, addresses="count(*)"
    ).selectExpr(
        "*", f"translate(lower({normalized_sql}), '{_ACCENTED}', '{_PLAIN}') AS city"
    )
    canonical_df = first_per_key(
        spellings_df, ["state", "city"], ["-addresses", "spelling"]
    ).selectExpr(
        "state", "city", "spelling AS usual_spelling", "addresses AS usual_addresses"
    )
    joined_df = lookup_join(spellings_df, canonical_df, ["state", "city"])
    return joined_df.filter("spelling != usual_spelling").drop("city")
