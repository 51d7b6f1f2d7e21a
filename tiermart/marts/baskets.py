"""Market basket analysis. A basket is the set of distinct products in one order."""

from pyspark.sql import DataFrame

from tiermart.model import Tables
from tiermart.operators.components import connected_components
from tiermart.operators.frames import aggregate_by
from tiermart.operators.itemsets import Baskets
from tiermart.operators.joins import lookup_join
from tiermart.storage.scratch import materialize


def _order_baskets(silver: Tables) -> Baskets:
    return Baskets(
        silver["order_items"].selectExpr("order_id AS basket", "product_id AS item")
    )


def _frequent_pairs(baskets: Baskets, min_baskets: int) -> DataFrame:
    return baskets.frequent_sets(min_baskets, 2, 2).selectExpr(
        "items[0] AS product_a", "items[1] AS product_b", "baskets AS together"
    )


def basket_pairs(silver: Tables, min_baskets: int = 2) -> DataFrame:
    """Return product pairs in at least `min_baskets` baskets, with lift and confidence in each direction."""
    baskets = _order_baskets(silver)
    pairs = _frequent_pairs(baskets, min_baskets)
    for side in ("a", "b"):
        counts = baskets.item_counts().toDF(f"product_{side}", f"with_{side}")
        pairs = lookup_join(pairs, counts, [f"product_{side}"])
    return pairs.selectExpr(
        "product_a",
        "product_b",
        "together",
        "together / with_a AS confidence_a_to_b",
        "together / with_b AS confidence_b_to_a",
        f"double(together) * {baskets.count} / (double(with_a) * with_b) AS lift",
    )


def frequent_product_sets(
    silver: Tables, min_baskets: int = 5, min_size: int = 3, max_size: int = 4
) -> DataFrame:
    """Return the frequent itemsets that appear in at least `min_baskets` baskets, with their support."""
    baskets = _order_baskets(silver)
    return baskets.frequent_sets(min_baskets, min_size, max_size).selectExpr(
        "array_join(items, ',') AS bundle",
        "size(items) AS bundle_size",
        "baskets",
        f"try_divide(baskets, {baskets.count}) AS support",
    )


def copurchase_groups(silver: Tables, min_baskets: int = 3) -> DataFrame:
    """Group products into connected components, linking pairs that share at least `min_baskets` baskets."""
    edges = materialize(_frequent_pairs(_order_baskets(silver), min_baskets), "links")
    members = connected_components(edges, "product_a", "product_b").toDF(
        "product_id", "group_id"
    )
    endpoints = edges.selectExpr("explode(array(product_a, product_b)) AS product_id")
    return (
        lookup_join(
            members,
            aggregate_by(members, ["group_id"], group_size="count(*)"),
            ["group_id"],
        )
        .join(aggregate_by(endpoints, ["product_id"], links="count(*)"), "product_id")
        .select("product_id", "group_id", "group_size", "links")
    )
