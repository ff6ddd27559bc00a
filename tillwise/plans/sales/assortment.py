"""Reports on the store's categories and brands.

The category reports build on `compute_category_totals`, so several of them can share one join of the invoice lines.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lit,
    try_divide,
    try_multiply,
    year,
)

from tillwise.functions.labels import ascii_lower
from tillwise.functions.numbers import format_percent, rounded_percent
from tillwise.operators.joins import join_group_stats
from tillwise.operators.ranking import keep_max_per_group
from tillwise.operators.reshaping import pivot_count_columns


def compute_category_totals(enriched_lines: DataFrame, *grains: str) -> DataFrame:
    """Aggregate each category's line counts, units and amounts by `customer_id`, `order_year`, or each separately.

    With both grains, each forms its own grouping set, and the other grain's column is null in its rows.
    """
    lines = enriched_lines.withColumn("order_year", year("invoiced_at"))
    if len(grains) == 1:
        # Unlike grouping sets, a plain groupBy allows predicate pushdown to the scans.
        grouped = lines.groupBy(*grains, "category")
    else:
        grouped = lines.groupingSets(
            [[grain, "category"] for grain in grains], *grains, "category"
        )
    return grouped.agg(
        count("*").alias("lines"),
        count_if("has_quantity").alias("lines_with_quantity"),
        F.sum("quantity").alias("units"),
        F.sum(try_multiply("unit_price", "quantity")).alias("amount"),
    )


def spend_by_customer_category(customers: DataFrame, totals: DataFrame) -> DataFrame:
    """Return each customer's spend per category at list price."""
    total_spent = col("amount").cast("double").alias("total_spent")
    return totals.join(customers, "customer_id").select(
        "customer_id", "category", "customer_name", total_spent
    )


def top_category_by_country(
    customers_with_country: DataFrame, totals: DataFrame
) -> DataFrame:
    """Return each country's top categories by invoice line count, with their percentage of the country's lines."""
    totals_with_country = totals.filter(col("lines_with_quantity") > 0).join(
        customers_with_country, "customer_id"
    )
    counts = totals_with_country.groupBy("country", "category").agg(
        F.sum("lines_with_quantity").alias("line_count")
    )
    country_stats = counts.groupBy("country").agg(
        F.max("line_count").alias("most"), F.sum("line_count").alias("lines")
    )
    line_percent = rounded_percent("line_count", "lines", digits=2)
    return (
        join_group_stats(counts, country_stats, ["country"])
        .filter(col("line_count") == col("most"))
        .select(
            *counts.columns,
            line_percent.alias("percent_of_lines"),
            format_percent(line_percent).alias("percent_text")
        )
    )


def top_category_by_year(totals: DataFrame) -> DataFrame:
    """Return each year's top categories by units sold."""
    top_categories = keep_max_per_group(
        totals.select("order_year", "category", "units").dropna(),
        "units",
        by=["order_year"],
    )
    return top_categories.select(
        "order_year", "category", col("units").cast("double").alias("total_quantity")
    )


def _filter_by_category(totals: DataFrame, category: str) -> DataFrame:
    return totals.filter(ascii_lower("category") == ascii_lower(lit(category)))


def category_growth(totals: DataFrame, category: str) -> DataFrame:
    """Compute a category's units sold per year and the percent change from the previous year with sales.

    `adjacent` is true when the two years are consecutive, so filtering on it gives strict year-over-year growth.
    """
    yearly_units = (
        _filter_by_category(totals, category)
        .groupBy("order_year")
        .agg(F.sum("units").alias("units"))
        .dropna()
    )
    window = Window.orderBy(
        "order_year"
    )  # An unpartitioned window is safe with one row per year.
    prev_units = lag("units").over(window)
    return yearly_units.select(
        "order_year",
        col("units").cast("double").alias("quantity"),
        prev_units.cast("double").alias("previous_quantity"),
        rounded_percent(col("units") - prev_units, prev_units, digits=2).alias(
            "percent_change"
        ),
        lag("order_year")
        .over(window)
        .eqNullSafe(col("order_year") - 1)
        .alias("adjacent"),
    )


def category_year_pivot(
    totals: DataFrame, category: str, years: Iterable[int]
) -> DataFrame:
    """Pivot a category's invoice line counts into a single row with one column per year."""
    return _filter_by_category(totals, category).agg(
        *pivot_count_columns("order_year", years, "y", weight=col("lines"))
    )


def get_brands_above_average_size(products: DataFrame) -> DataFrame:
    """Return the brands whose mean product size exceeds the catalog mean."""
    brand_stats = products.groupBy("brand").agg(
        F.sum("size").alias("total"), count("size").alias("sized")
    )
    catalog_stats = brand_stats.agg(
        F.sum("total").alias("catalog_total"), F.sum("sized").alias("catalog_sized")
    )

    def multiply_as_decimal(left: str, right: str):
        return col(left).cast("decimal(19,0)") * col(right)

    # Cross-multiply, because two different means may round to the same double.
    is_above_average = multiply_as_decimal(
        "total", "catalog_sized"
    ) > multiply_as_decimal("catalog_total", "sized")
    return (
        join_group_stats(brand_stats, catalog_stats)
        .filter(is_above_average & col("brand").isNotNull())
        .select("brand", try_divide("total", "sized").alias("average_size"))
    )
