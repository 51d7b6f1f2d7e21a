"""Data quality rules for each layer: 37 checks in bronze, 71 in silver and 31 in gold.

Per-table checks in silver and gold can block publication. Bronze and cross-table checks only report.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from tiermart.model import (
    GOLD_TABLES,
    SILVER_TABLES,
    SOURCE_TABLES,
    AUDIT_COLUMNS,
    Table,
    Tables,
)
from tiermart.operators.frames import count_table_rows, union_all
from tiermart.operators.joins import lookup_join
from tiermart.quality import checks
from tiermart.quality.checks import (
    CONSTRAINT,
    ERROR,
    WARNING,
    Check,
    ForeignKey,
    evaluate,
)

# For reviews and payments, bronze validates only part of the composite key.
BRONZE_KEYS = {name: table.key for name, table in SOURCE_TABLES.items()} | {
    "order_reviews": ("review_id",),
    "order_payments": ("order_id",),
}

# Geolocation is deduplicated by zip prefix; every other silver table must retain all its rows.
MIN_GEOLOCATION_RATIO = 0.5

SILVER_FOREIGN_KEYS = (
    ForeignKey("order_items", "order_id", "orders", "order_id", ERROR),
    ForeignKey("order_items", "product_id", "products", "product_id", ERROR),
    ForeignKey("order_items", "seller_id", "sellers", "seller_id", ERROR),
    ForeignKey("order_reviews", "order_id", "orders", "order_id", WARNING),
    ForeignKey("order_payments", "order_id", "orders", "order_id", WARNING),
    ForeignKey("orders", "customer_id", "customers", "customer_id", WARNING),
)

MILESTONE_ORDER_CHECK = checks.in_time_order(
    [
        "order_purchase_ts",
        "order_approved_at",
        "delivered_carrier_at",
        "delivered_customer_at",
    ]
)

_PRICE_CHECK = checks.in_range("price", ">= 0", ERROR)
_FREIGHT_CHECK = checks.in_range("freight_value", ">= 0", ERROR)
_INSTALLMENTS_CHECK = checks.in_range("payment_installments", ">= 0", WARNING)
_REVIEW_SCORE_CHECK = checks.in_range("review_score", "BETWEEN 1 AND 5", ERROR)
_PRODUCT_SIZE_COLUMNS = ["product_length_cm", "product_height_cm", "product_width_cm"]
_VOLUME_CHECK = checks.derived_not_null(
    "dim_products", "product_volume_cm3", _PRODUCT_SIZE_COLUMNS, "products"
)

SILVER_RANGE_CHECKS = {
    "order_items": [_PRICE_CHECK, _FREIGHT_CHECK],
    "order_payments": [
        checks.in_range("payment_value", ">= 0", ERROR),
        _INSTALLMENTS_CHECK,
    ],
    "order_reviews": [_REVIEW_SCORE_CHECK],
}

FACT_TABLE_NAME = "fact_order_items"

GOLD_FOREIGN_KEYS = (
    ForeignKey(
        FACT_TABLE_NAME,
        "customer_unique_id",
        "dim_customers",
        "customer_unique_id",
        ERROR,
    ),
    ForeignKey(FACT_TABLE_NAME, "product_id", "dim_products", "product_id", ERROR),
    ForeignKey(FACT_TABLE_NAME, "seller_id", "dim_sellers", "seller_id", ERROR),
    ForeignKey(FACT_TABLE_NAME, "order_purchase_date", "dim_dates", "date_key", ERROR),
)

FACT_RANGE_CHECKS = [
    checks.in_range("total_value", ">= 0", ERROR),
    _PRICE_CHECK,
    _FREIGHT_CHECK,
    _REVIEW_SCORE_CHECK,
    checks.in_range("days_to_deliver", ">= 0", WARNING),
    _INSTALLMENTS_CHECK,
]

# Maps each gold table to its silver source and the minimum gold-to-silver row count ratio.
# Silver has one customer record per order, so far fewer unique customers than records are expected.
GOLD_ROW_RATIOS = {
    "dim_customers": ("customers", 0.40),
    "dim_products": ("products", 1.0),
    "dim_sellers": ("sellers", 1.0),
    FACT_TABLE_NAME: ("order_items", 0.95),
}


def schema_check(name: str, columns: Sequence[str]) -> Check:
    """Build a check that a bronze table has its key and audit columns."""
    return checks.has_columns(
        [*BRONZE_KEYS[name], *AUDIT_COLUMNS, "_source_file"], columns
    )


def bronze_checks(name: str, columns: Sequence[str]) -> list[Check]:
    """Build the non-empty, schema and non-null key checks for a bronze table with these columns."""
    not_null_checks = (
        checks.key_filled(column, with_rate=True) for column in BRONZE_KEYS[name]
    )
    return [checks.not_empty(), schema_check(name, columns), *not_null_checks]


def key_checks(table: Table) -> list[Check]:
    """Build checks that the table is non-empty and its key is non-null and unique."""
    return [
        checks.not_empty(),
        *map(checks.key_filled, table.key),
        checks.key_unique(table.key),
    ]


def cast_checks(name: str) -> list[Check]:
    """Build checks that no populated raw value of a silver table was cast to null."""
    return [checks.no_cast_nulls(column) for column in SILVER_TABLES[name].cast_fields]


def bronze_ratio_check(
    name: str,
    bronze_row_count: int,
    min_geolocation_ratio: float = MIN_GEOLOCATION_RATIO,
) -> Check:
    """Build a check that a silver table meets its minimum row count ratio against bronze."""
    min_ratio = min_geolocation_ratio if name == "geolocation" else 1.0
    count_exprs = {
        "bronze_rows": str(bronze_row_count),
        "silver_rows": checks.ROW_COUNT,
    }
    return checks.min_row_ratio("row_count_vs_bronze", ERROR, min_ratio, **count_exprs)


def silver_table_checks(
    name: str,
    bronze_row_count: int,
    min_geolocation_ratio: float = MIN_GEOLOCATION_RATIO,
) -> list[Check]:
    """Build all per-table checks for a silver table."""
    return [
        *key_checks(SILVER_TABLES[name]),
        *cast_checks(name),
        bronze_ratio_check(name, bronze_row_count, min_geolocation_ratio),
    ]


def load_constraints(table: Table) -> list[Check]:
    """Build the constraints that rows must satisfy before quality checks are considered.

    A null key fails the load anyway, so the primary key constraint can share a single distinct
    count, and therefore a single shuffle, with the `key_unique` check.
    """
    primary_key = replace(
        checks.key_unique(table.key), name="primary_key", severity=CONSTRAINT
    )
    constraints = [*checks.column_constraints(table), primary_key]
    if table == GOLD_TABLES["dim_products"]:
        constraints.append(
            replace(_VOLUME_CHECK, name="fits_product_volume_cm3", severity=CONSTRAINT)
        )
    return constraints


def silver_integrity_results(silver: Tables) -> DataFrame:
    """Evaluate the referential integrity checks on the silver tables."""
    foreign_keys = {
        f"ref_integrity_{fk.child}_{fk.column}_to_{fk.parent}": fk
        for fk in SILVER_FOREIGN_KEYS
    }
    return checks.integrity_results(silver, foreign_keys)


def silver_cross_results(silver: Tables) -> DataFrame:
    """Evaluate the referential integrity, range and timestamp order checks on the silver tables."""
    range_results = [
        evaluate(silver[name], name, rules)
        for name, rules in SILVER_RANGE_CHECKS.items()
    ]
    milestone_results = evaluate(silver["orders"], "orders", [MILESTONE_ORDER_CHECK])
    return union_all(
        [silver_integrity_results(silver), *range_results, milestone_results]
    )


def gold_and_source_row_counts(gold: Tables, silver: Tables) -> DataFrame:
    """Return the `row_count` of each table in `GOLD_ROW_RATIOS` and of its silver source."""
    sources = {source: silver[source] for source, _ in GOLD_ROW_RATIOS.values()}
    return count_table_rows(sources | {name: gold[name] for name in GOLD_ROW_RATIOS})


def gold_ratio_results(row_counts_df: DataFrame) -> DataFrame:
    """Evaluate the gold-to-silver row ratio checks from the `row_count` of each `table_name`."""

    def build_count_sql(name: str) -> str:
        return f"coalesce(sum(if(table_name = '{name}', row_count, 0)), 0)"

    ratio_checks = []
    for name, (source, min_ratio) in GOLD_ROW_RATIOS.items():
        count_exprs = {
            "silver_rows": build_count_sql(source),
            "gold_rows": build_count_sql(name),
        }
        check = checks.min_row_ratio(
            f"row_count_vs_silver_{source}", WARNING, min_ratio, **count_exprs
        )
        ratio_checks.append((name, check))
    return checks.evaluate_for_tables(row_counts_df, ratio_checks)


def transform_null_results(gold: Tables, silver: Tables) -> DataFrame:
    """Check for derived gold columns that are null although all their silver inputs are non-null."""
    amount_columns = ["price", "freight_value"]
    lineage = {
        "total_value": (amount_columns, "order_items"),
        "order_purchase_date": (["order_purchase_ts"], "orders"),
        "customer_unique_id": (["customer_id"], "orders"),
    }

    def join_inputs(df: DataFrame, source: str, input_columns: list[str]) -> DataFrame:
        join_key = SILVER_TABLES[source].key
        return lookup_join(
            df.drop(*input_columns),
            silver[source].select(*join_key, *input_columns),
            join_key,
        )

    # Only rows with a null can fail these checks, so filter before joining to silver.
    fact_df = gold[FACT_TABLE_NAME].filter(
        " OR ".join(f"{column} IS NULL" for column in lineage)
    )
    # A stored fact table's statistics quickly reveal an empty result, and the silver scan is then skipped.
    fact_df = fact_df.limit(0) if fact_df.isEmpty() else fact_df
    fact_df = join_inputs(fact_df, "order_items", amount_columns)
    fact_df = join_inputs(fact_df, "orders", ["order_purchase_ts", "customer_id"])
    products_df = gold["dim_products"].filter("product_volume_cm3 IS NULL")
    fact_checks = [
        checks.derived_not_null(FACT_TABLE_NAME, column, *origin)
        for column, origin in lineage.items()
    ]
    dim_results = evaluate(
        join_inputs(products_df, "products", _PRODUCT_SIZE_COLUMNS),
        "dim_products",
        [_VOLUME_CHECK],
    )
    return evaluate(fact_df, FACT_TABLE_NAME, fact_checks).unionByName(dim_results)


def gold_cross_results(gold: Tables, silver: Tables) -> DataFrame:
    """Check for orphaned fact rows, out-of-range values and nulls introduced in gold."""
    foreign_keys = {
        f"ref_integrity_{fk.column}_to_{fk.parent}": fk for fk in GOLD_FOREIGN_KEYS
    }
    results = [
        checks.integrity_results(gold, foreign_keys),
        evaluate(gold[FACT_TABLE_NAME], FACT_TABLE_NAME, FACT_RANGE_CHECKS),
        transform_null_results(gold, silver),
    ]
    return union_all(results)
