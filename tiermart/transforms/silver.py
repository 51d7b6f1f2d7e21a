"""Transform raw bronze string columns into typed silver tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tiermart.model import SILVER_TABLES, SOURCE_TABLES, Tables
from tiermart.operators.joins import lookup_join
from tiermart.operators.picks import first_per_key
from tiermart.operators.validity import cast_rows_with_audit, get_valid_rows
from tiermart.sources.raw import RawTables


def deduplicate_geolocation(raw_df: DataFrame) -> DataFrame:
    """Cast geolocation rows and keep the latest row for each zip prefix.

    Ties are broken by the value columns in ascending order, with nulls last.
    """
    table = SOURCE_TABLES["geolocation"]
    order_by = ["-unix_micros(_inserted_at)"]
    for column in table.value_columns:
        order_by += [f"{column} IS NULL", column]
    typed_df = cast_rows_with_audit(raw_df, table, carry=["_inserted_at"])
    return first_per_key(typed_df, table.key, order_by).drop("_inserted_at")


def with_english_category(
    products_df: DataFrame, translations_df: DataFrame
) -> DataFrame:
    """Add `product_category_name_en`, which is null when no translation exists.

    Duplicate translations produce duplicate product rows, which the key constraint catches.
    """
    lookup_df = translations_df.selectExpr(
        "product_category_name",
        "product_category_name_english AS product_category_name_en",
    )
    return lookup_join(products_df, lookup_df, ["product_category_name"], "left")


def conform_to_silver(table_name: str, raw_df: DataFrame) -> DataFrame:
    """Convert a bronze table to typed rows at silver grain, with the `_unreadable` audit column."""
    return (
        deduplicate_geolocation(raw_df)
        if table_name == "geolocation"
        else cast_rows_with_audit(raw_df, SOURCE_TABLES[table_name])
    )


def build_silver_candidate(table_name: str, bronze_tables: Tables) -> DataFrame:
    """Build the candidate rows for a silver table, before constraints and quality checks run."""
    df = conform_to_silver(table_name, bronze_tables[table_name])
    if table_name == "products":
        df = with_english_category(df, bronze_tables["category_translation"])
    return df.selectExpr(*SILVER_TABLES[table_name].columns, "_unreadable")


def build_clean_tables(bronze_tables: Tables) -> dict[str, DataFrame]:
    """Build clean tables with silver schemas, even if the input contains invalid rows.

    Reports accept either these or a warehouse's published silver tables. Geolocation is
    deduplicated, and the other tables are filtered to valid rows. Products are enriched with
    English category names if the translations are among the inputs.
    """
    clean_tables = {
        table_name: (
            deduplicate_geolocation(df).drop("_unreadable")
            if table_name == "geolocation"
            else get_valid_rows(df, SOURCE_TABLES[table_name])
        )
        for table_name, df in bronze_tables.items()
    }
    if "category_translation" in clean_tables:
        translations_df = clean_tables.pop("category_translation")
        clean_tables["products"] = with_english_category(
            clean_tables["products"], translations_df
        )
    return clean_tables


def load_latest_clean_tables(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> dict[str, DataFrame]:
    """Apply `build_clean_tables` to the latest version of each named raw table in `data_dir`."""
    return build_clean_tables(RawTables(spark, data_dir, table_names).current_tables())
