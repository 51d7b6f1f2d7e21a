"""Item-to-item product recommendations based on co-purchase association rules.

Any two products bought by the same customer form a pair. A customer belongs to the `audience` of
each product they bought, and to the global audience, whose key is null.

Enumerating pairs for a reseller who bought half the catalog would be quadratic, so such *bulk
buyers* are counted separately. For pairs that other customers bought, they are counted by set
intersection. For the remaining pairs, products with the same bulk buyers form an equivalence class
(a `lot`), and only lots are paired. Scores match exhaustive pair counting regardless of the bulk
buyer threshold.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermart.functions.generators import inline_rows
from tiermart.operators.frames import aggregate_by
from tiermart.operators.itemsets import SMALL_BASKET_SIZE, Baskets
from tiermart.operators.joins import lookup_join
from tiermart.operators.picks import top_n_per_key
from tiermart.operators.sequences import with_range_blocks, with_preceding_totals
from tiermart.storage.scratch import materialize

# Minimum support for a rule; a single co-purchase is treated as noise.
MIN_BUYERS = 2

# Smoothing term added to the audience size, to downweight rules from small audiences.
PRIOR_CUSTOMERS = 5

# Every customer joins to the first pages of best sellers, so salt those hot keys to avoid skew.
SALTS, SALTED_PAGES = 256, 6

_CUSTOMER_KEY = ["customer_unique_id"]
_AUDIENCE_KEY = ["audience", "is_lot"]
_PAIR_DIRECTIONS = ["one, other", "other, one"]


def _rank_to_page(rank_expr: str) -> str:
    """Return SQL mapping a rank to a page of growing size: 1 to 8, 9 to 16, 17 to 32 and so on."""
    return f"greatest(length(bin({rank_expr} - 1)), 3)"


def _build_product_stats(purchases_df: DataFrame) -> DataFrame:
    """Return each product's customer count (`people`), `bulk_buyers` and `lot`.

    `lot` is null if the product's bulk buyers alone do not reach the minimum support.
    """
    bulk_buyers_expr = (
        f"sort_array(collect_list(if(is_bulk, {_CUSTOMER_KEY[0]}, NULL)))"
    )
    products_df = aggregate_by(
        purchases_df, ["product_id"], people="count(*)", bulk_buyers=bulk_buyers_expr
    )
    lot_expr = (
        f"if(size(bulk_buyers) >= {MIN_BUYERS}, sha2(to_json(bulk_buyers), 256), NULL)"
    )
    return products_df.selectExpr("*", f"{lot_expr} AS lot")


def _build_audience_memberships(
    purchases_df: DataFrame, product_stats_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Return one row per customer and `audience`.

    `people` is the audience size and `products` is the customer's product count. For a lot, the
    size comes from the customer's product with the fewest buyers, which gives the highest scores.
    """
    customer_cols = [*_CUSTOMER_KEY, "products"]
    enriched_df = lookup_join(
        purchases_df, product_stats_df.drop("bulk_buyers"), ["product_id"]
    )
    lots_df = aggregate_by(
        enriched_df.filter("lot IS NOT NULL"),
        [*customer_cols, "lot"],
        people="min(people)",
    )
    return (
        enriched_df.selectExpr(
            *customer_cols, "product_id AS audience", "false AS is_lot", "people"
        )
        .union(lots_df.selectExpr(*customer_cols, "lot", "true", "people"))
        .union(
            customers_df.selectExpr(
                *customer_cols, "NULL", "false", f"{customers_df.count()}L"
            )
        )
    )


def _mine_product_rules(
    purchases_df: DataFrame, product_stats_df: DataFrame
) -> DataFrame:
    """Mine rules for pairs with at least one non-bulk buyer, counting all their `buyers`."""
    left_df, right_df = (
        purchases_df.filter("NOT is_bulk").selectExpr(
            *_CUSTOMER_KEY, f"product_id AS {side}"
        )
        for side in ("one", "other")
    )
    pairs_df = left_df.join(right_df, _CUSTOMER_KEY).filter("one < other")
    pairs_df = aggregate_by(pairs_df, ["one", "other"], buyers="count(*)")
    for side in ("one", "other"):
        bulk_buyers_df = product_stats_df.selectExpr(
            f"product_id AS {side}", f"bulk_buyers AS of_{side}"
        )
        pairs_df = lookup_join(pairs_df, bulk_buyers_df, [side])
    pairs_df = pairs_df.withColumn(
        "buyers", F.expr("buyers + size(array_intersect(of_one, of_other))")
    )
    return pairs_df.filter(f"buyers >= {MIN_BUYERS}").selectExpr(
        inline_rows("audience, product_id", _PAIR_DIRECTIONS),
        "false AS is_lot",
        "buyers",
    )


def _mine_lot_rules(
    bulk_memberships_df: DataFrame, product_stats_df: DataFrame, top_n: int
) -> DataFrame:
    """Count the bulk `buyers` that each lot shares with the first `top_n` products of each lot."""
    baskets = Baskets(
        bulk_memberships_df.selectExpr(
            f"{_CUSTOMER_KEY[0]} AS basket", "audience AS item"
        )
    )
    pairs_df = (
        baskets.frequent_sets(MIN_BUYERS, 2, 2)
        .selectExpr("items[0] AS one", "items[1] AS other", "baskets")
        .selectExpr(inline_rows("audience, lot", _PAIR_DIRECTIONS), "baskets")
        .union(
            baskets.item_counts().selectExpr(
                "item AS audience", "item AS lot", "baskets"
            )
        )
    )
    lot_products_df = product_stats_df.filter("lot IS NOT NULL").select(
        "lot", "product_id"
    )
    rules_df = lookup_join(
        pairs_df,
        top_n_per_key(lot_products_df, ["lot"], ["product_id"], top_n),
        ["lot"],
    )
    return rules_df.selectExpr(
        "audience", "product_id", "true AS is_lot", "baskets AS buyers"
    )


def _rank_rules(rules_df: DataFrame) -> DataFrame:
    """Add each rule's `rank` by `buyers` within its audience, and the corresponding `page`."""
    sort_cols = [*map(F.asc, _AUDIENCE_KEY), F.desc("buyers"), F.asc("product_id")]
    blocks_df = with_range_blocks(rules_df, *sort_cols)
    order_by = ["buyers DESC", "product_id"]
    ranked_df = with_preceding_totals(
        blocks_df, _AUDIENCE_KEY, order_by, "range_block", better="1"
    )
    return ranked_df.selectExpr(
        *rules_df.columns,
        "better + 1 AS rank",
        f"{_rank_to_page('better + 1')} AS page",
    )


def recommend_products(
    purchases_df: DataFrame, top_n: int = 5, small_basket: int = SMALL_BASKET_SIZE
) -> DataFrame:
    """The best products that each `customer_unique_id` has not bought, by `place` and `score`.

    A score is the share of an audience that bought the product, and a product gets its best in any
    of the person's audiences. Someone with n products can own at most n entries of a ranking, so
    the first n + `places` of each give the exact answer. Whoever owns more than `small_basket`
    products is a bulk buyer, which changes the work but not the result.
    """
    deduped_df = materialize(
        purchases_df.select(*_CUSTOMER_KEY, "product_id").distinct(), "owned"
    )
    customers_df = aggregate_by(deduped_df, _CUSTOMER_KEY, products="count(*)")
    flagged_df = lookup_join(deduped_df, customers_df, _CUSTOMER_KEY).withColumn(
        "is_bulk", F.col("products") > small_basket
    )
    product_stats_df = materialize(_build_product_stats(flagged_df), "catalog")
    memberships_df = materialize(
        _build_audience_memberships(flagged_df, product_stats_df, customers_df),
        "audiences",
    )

    # Products in a lot tie. A bulk buyer has bought all or none of them, and other customers at
    # most `small_basket`, so those past the limit can only rank through a product-level rule.
    bulk_memberships_df = memberships_df.filter(f"is_lot AND products > {small_basket}")
    lot_rules_df = _mine_lot_rules(
        bulk_memberships_df, product_stats_df, small_basket + top_n
    )
    best_sellers_df = product_stats_df.selectExpr(
        "product_id", "false AS is_lot", "people AS buyers"
    )
    rules_df = _mine_product_rules(flagged_df, product_stats_df).unionByName(
        lot_rules_df
    )
    rules_df = _rank_rules(
        rules_df.unionByName(best_sellers_df, allowMissingColumns=True)
    )

    max_rank_expr = f"products + {top_n}"
    pages_expr = f"sequence({_rank_to_page('1')}, {_rank_to_page(max_rank_expr)})"
    num_salts_expr = f"if(audience IS NULL AND page <= {SALTED_PAGES}, {SALTS}, 1)"
    membership_pages_df = memberships_df.selectExpr(
        "*", f"explode({pages_expr}) AS page"
    )
    matched_rules_df = lookup_join(
        membership_pages_df.selectExpr(
            "*", f"pmod(hash({_CUSTOMER_KEY[0]}), {num_salts_expr}) AS salt"
        ),
        rules_df.selectExpr("*", f"explode(sequence(0, {num_salts_expr} - 1)) AS salt"),
        [*_AUDIENCE_KEY, "page", "salt"],
        nulls_match=True,
    ).filter(f"rank <= {max_rank_expr}")
    matched_rules_df = matched_rules_df.withColumn(
        "score", F.expr(f"buyers / (people + {PRIOR_CUSTOMERS})")
    )

    already_purchased_df = deduped_df.selectExpr(
        *_CUSTOMER_KEY, "product_id", "double(NULL) AS score"
    )
    candidates_df = aggregate_by(
        matched_rules_df.select(*already_purchased_df.columns).unionByName(
            already_purchased_df
        ),
        [*_CUSTOMER_KEY, "product_id"],
        is_new="every(score IS NOT NULL)",
        score="max(score)",
    ).filter("is_new")
    recommendations_df = top_n_per_key(
        candidates_df, _CUSTOMER_KEY, ["score DESC", "product_id"], top_n
    )
    return recommendations_df.select(*_CUSTOMER_KEY, "place", "product_id", "score")
