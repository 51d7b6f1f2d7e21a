"""Lookups that enrich sold items with product categories and coordinates for reporting."""

from pyspark.sql import DataFrame

from tiermart.functions.geo import great_circle_km, is_valid_coordinate
from tiermart.model import Tables
from tiermart.operators.joins import lookup_join
from tiermart.transforms.orders import sold_items

# Seller-to-customer distance. Requires both sets of coordinates; null if either is unknown.
SHIPPING_KM = great_circle_km(
    "seller_lat", "seller_lng", "customer_lat", "customer_lng"
)


def with_product(items_df: DataFrame, silver: Tables) -> DataFrame:
    """Left join the product columns, which are null for unknown products."""
    return lookup_join(items_df, silver["products"], ["product_id"], "left")


def with_coordinates(silver: Tables, role: str) -> DataFrame:
    """Return the table for `role` ("customer" or "seller") with `<role>_lat` and `<role>_lng`.

    Both are null unless the zip code prefix has valid coordinates.
    """
    join_key = f"{role}_zip_code_prefix"
    valid_df = silver["geolocation"].filter(
        is_valid_coordinate("geolocation_lat", "geolocation_lng")
    )
    locations_df = valid_df.selectExpr(
        f"geolocation_zip_code_prefix AS {join_key}",
        f"geolocation_lat AS {role}_lat",
        f"geolocation_lng AS {role}_lng",
    )
    return lookup_join(silver[f"{role}s"], locations_df, [join_key], "left")


def shipped_items(silver: Tables) -> DataFrame:
    """Return sold items with `distance_km`, the great-circle distance from seller to customer."""
    items_df = sold_items({**silver, "customers": with_coordinates(silver, "customer")})
    enriched_df = lookup_join(
        items_df, with_coordinates(silver, "seller"), ["seller_id"], "left"
    )
    return enriched_df.selectExpr("*", f"{SHIPPING_KM} AS distance_km")
