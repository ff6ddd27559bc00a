"""Entry points for source data profiling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.profiling import key_overlap, profile_columns
from tillwise.operators.reshaping import union_tables
from tillwise.sources.tables import read_table

RAW_SOURCES = (
    "click_stream",
    "shop_transactions",
    "shop_customers",
    "shop_catalog_lines",
    "market_orders",
    "market_items",
    "market_payments",
    "market_reviews",
    "market_products",
    "households",
    "flight_fares",
    "ad_responses",
)

# Joins between raw sources used by the analyses, as (source table, join key, referenced table).
FOREIGN_KEYS = (
    ("shop_transactions", "session_id", "click_stream"),
    ("shop_transactions", "customer_id", "shop_customers"),
    ("market_items", "order_id", "market_orders"),
    ("market_items", "product_id", "market_products"),
    ("market_payments", "order_id", "market_orders"),
    ("market_reviews", "order_id", "market_orders"),
)


def profile_inputs(
    spark: SparkSession, folder: str, tables: Sequence[str] = RAW_SOURCES
) -> DataFrame:
    """Profile every raw source column: row count, missing values, distinct values, constants and duplicate rows."""
    return union_tables(
        {name: profile_columns(read_table(spark, folder, name)) for name in tables},
        "table_name",
    )


def check_join_key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report orphaned foreign keys and unreferenced rows for each join between raw sources."""
    overlaps = {
        f"{source}.{key} -> {target}": key_overlap(
            *(read_table(spark, folder, name) for name in (source, target)), key
        )
        for source, key, target in FOREIGN_KEYS
    }
    return union_tables(overlaps, "link")
