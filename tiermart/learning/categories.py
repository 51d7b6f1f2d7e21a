"""Product category prediction from physical dimensions and numeric listing attributes.

Uses Gaussian naive Bayes on log-transformed features. It is implemented with aggregations because
uncategorized products often have missing features too, which the MLlib model cannot skip.
"""

from pyspark.sql import DataFrame

from tiermart.model import SOURCE_TABLES
from tiermart.operators.frames import aggregate_by
from tiermart.operators.joins import tiled_join
from tiermart.storage.scratch import materialize

NUMERIC_COLUMNS = [field.name for field in SOURCE_TABLES["products"].cast_fields]

# Variance floor, so a constant feature does not give every other value zero likelihood.
MIN_VARIANCE = 1e-3

# Products are scored against pages of roughly this many categories.
CATEGORIES_PER_PAGE = 256
# Stats for this many categories take about 15 MB. Above that, a tiled join replaces the broadcast.
MAX_BROADCAST_CATEGORIES = 50_000
TILES_PER_PAGE = 16


def _log_transform_features(products: DataFrame) -> DataFrame:
    return products.selectExpr(
        "product_id",
        "product_category_name AS category",
        *(f"ln({name}) AS {name}" for name in NUMERIC_COLUMNS),
    )


def _compute_category_stats(train_df: DataFrame) -> DataFrame:
    """Compute per-category product counts and each feature's count, sum and sum of squares."""
    moments = {}
    for name in NUMERIC_COLUMNS:
        moments[f"n_{name}"] = f"count({name})"
        moments[f"sum_{name}"] = f"coalesce(sum({name}), 0)"
        moments[f"squares_{name}"] = f"coalesce(sum({name} * {name}), 0)"
    return aggregate_by(
        _log_transform_features(train_df), ["category"], products="count(*)", **moments
    )


def predict_categories(train_df: DataFrame, products: DataFrame) -> DataFrame:
    """Return `product_id`, the existing `category` and `predicted_category` for each product.

    Category statistics are smoothed with one pseudo-observation of the global statistics to avoid
    undefined or overconfident estimates for rare categories. Predictions are null if `train_df`
    is empty.
    """
    category_stats = materialize(_compute_category_stats(train_df), "category-profiles")
    sum_exprs = (
        f"sum({name}) AS {name}"
        for name in category_stats.columns
        if name != "category"
    )
    global_stats = category_stats.selectExpr(
        "count(*) AS categories", *sum_exprs
    ).first()
    if not global_stats.categories:
        null_prediction = "string(NULL) AS predicted_category"
        return _log_transform_features(products).selectExpr(
            "product_id", "category", null_prediction
        )

    fields = ["category", "ln(products) AS log_prior"]
    loss_terms = []
    for name in NUMERIC_COLUMNS:
        sample_count = max(global_stats[f"n_{name}"], 1)
        mean, mean_square = (
            f"({moment}_{name} + {global_stats[f'{moment}_{name}'] / sample_count}D) / (n_{name} + 1)"
            for moment in ("sum", "squares")
        )
        variance = f"greatest({mean_square} - pow({mean}, 2), {MIN_VARIANCE}D)"
        fields.append(
            f"struct({mean} AS mean, {variance} AS var, ln({variance}) AS log) AS {name}"
        )
        deviation = f"({name} - c.{name}.mean)"
        loss_terms.append(
            f"coalesce({deviation} * {deviation} / c.{name}.var + c.{name}.log, 0)"
        )

    page_count = global_stats.categories // CATEGORIES_PER_PAGE + 1
    pages = aggregate_by(
        category_stats,
        [f"pmod(hash(category), {page_count}) AS page"],
        candidates=f"collect_list(struct({', '.join(fields)}))",
    )
    score_expr = (
        f"struct(c.log_prior - ({' + '.join(loss_terms)}) / 2 AS fit, c.category)"
    )
    exploded = _log_transform_features(products).selectExpr(
        "*", f"explode(sequence(0, {page_count - 1})) AS page"
    )
    if global_stats.categories <= MAX_BROADCAST_CATEGORIES:
        joined = exploded.join(pages.hint("broadcast"), "page")
    else:
        joined = tiled_join(
            exploded, pages, ["page"], f"{TILES_PER_PAGE}L", spread_by="product_id"
        )
    return aggregate_by(
        joined.selectExpr(
            "product_id",
            "category",
            f"array_max(transform(candidates, c -> {score_expr})) AS best",
        ),
        ["product_id", "category"],
        predicted_category="max(best).category",
    )
