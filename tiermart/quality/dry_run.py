"""Dry-run each layer's quality checks from the current raw tables, without publishing."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermart.model import GOLD_TABLES, SILVER_TABLES, Tables
from tiermart.operators.frames import union_all
from tiermart.quality import checks, rules
from tiermart.quality.checks import Check, evaluate
from tiermart.session import run_concurrently
from tiermart.sources.raw import RawTables
from tiermart.storage.scratch import materialize
from tiermart.transforms import gold
from tiermart.transforms.orders import SALES_TABLES, sold_items
from tiermart.transforms.silver import conform_to_silver, build_silver_candidate

VERDICT_COLUMNS = ("table_name", "check_name", "severity", "observed", "passed")

# Raw tables needed for cast checks, foreign key checks, star schema keys and the full star schema.
CAST_TABLES = tuple(name for name, table in SILVER_TABLES.items() if table.cast_fields)
LINKED_TABLES = tuple(name for name in SILVER_TABLES if name != "geolocation")
KEY_SOURCES = (*SALES_TABLES, "products", "sellers")
STAR_SOURCES = (*LINKED_TABLES, "category_translation")


def bronze_results(
    raw: RawTables, get_checks: Callable[[str, list[str]], list[Check]]
) -> DataFrame:
    """Evaluate `get_checks(name, stored_columns)` on each raw table, grouped by `snapshot_id`."""

    def check_table(name: str) -> DataFrame:
        df = raw.all_rows(name).withColumnRenamed("_snapshot_id", "snapshot_id")
        return evaluate(
            df, name, get_checks(name, raw.stored_columns(name)), by=["snapshot_id"]
        )

    return union_all(run_concurrently(raw.spark, check_table, raw.names))


def candidate_results(
    raw: RawTables, get_checks: Callable[[str], list[Check]]
) -> DataFrame:
    """Evaluate `get_checks(name)` on each candidate silver table."""
    bronze = raw.current_tables()
    return union_all(
        evaluate(build_silver_candidate(name, bronze), name, get_checks(name))
        for name in SILVER_TABLES
    )


def silver_gate_results(raw: RawTables) -> DataFrame:
    """Evaluate the blocking silver checks: non-empty table, valid keys and row ratio to bronze."""

    def get_blocking_checks(name: str) -> list[Check]:
        ratio_check = rules.bronze_ratio_check(name, raw.current_row_count(name))
        return [*rules.key_checks(SILVER_TABLES[name]), ratio_check]

    return candidate_results(raw, get_blocking_checks)


def cast_results(raw: RawTables) -> DataFrame:
    """Count the cast failures in each typed silver column, before any joins."""
    return union_all(
        evaluate(
            conform_to_silver(name, raw.current(name)), name, rules.cast_checks(name)
        )
        for name in CAST_TABLES
    )


def star_keys(silver: Tables) -> dict[str, DataFrame]:
    """Build the gold tables to check, skipping lookup joins that add columns but no rows."""
    return {
        "dim_customers": gold.dim_customers(silver),
        "dim_products": silver["products"],
        "dim_sellers": gold.dim_sellers(silver),
        rules.FACT_TABLE_NAME: sold_items(silver),
    }


def star_schema(silver: Tables) -> dict[str, DataFrame]:
    """Build the gold tables, materializing the fact table because most checks read it."""
    tables = {name: build(silver) for name, build in gold.STAR_SCHEMA.items()}
    return tables | {
        rules.FACT_TABLE_NAME: materialize(tables[rules.FACT_TABLE_NAME], "fact")
    }


def gold_table_results(gold_tables: Tables, silver: Tables) -> DataFrame:
    """Evaluate key and row ratio checks, reusing row counts so no gold table is computed twice."""
    result_dfs = []
    for name, (source, _) in rules.GOLD_ROW_RATIOS.items():
        result_dfs.append(
            evaluate(gold_tables[name], name, rules.key_checks(GOLD_TABLES[name]))
        )
        result_dfs.append(evaluate(silver[source], source, [checks.not_empty()]))
    combined_df = materialize(union_all(result_dfs), "gold-counts")
    counts_df = combined_df.filter("check_name = 'not_empty'").selectExpr(
        "*", "observed AS row_count"
    )
    gold_results_df = combined_df.filter(F.col("table_name").isin(*GOLD_TABLES))
    return gold_results_df.unionByName(rules.gold_ratio_results(counts_df))
