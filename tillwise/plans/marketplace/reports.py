"""Summary reports on marketplace customers and orders."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillwise.operators.grouping import value_counts
from tillwise.operators.joins import join_group_stats
from tillwise.operators.ranking import rank_by_count
from tillwise.operators.reshaping import pivot_count_columns, unpivot_columns
from tillwise.sources.workspace import materialize

PROFILE_LABEL_COLUMNS = (
    "order_frequency",
    "activity_status",
    "items_status",
    "usual_month",
    "usual_day",
    "usual_day_part",
    "value_type",
    "preferred_payment_type",
    "category_count",
    "preferred_category",
    "satisfaction_level",
    "growth_status",
)
PROFILE_COUNT_COLUMNS = (
    "total_order",
    "recency_days",
    "health_beauty_items",
    "commented_orders",
)


def count_customers_by_location(profiles: DataFrame) -> DataFrame:
    """Count customers per state and per city, ranking states and cities separately."""
    locations = unpivot_columns(
        profiles,
        {"state": "address_state", "city": "address_city"},
        "place_type",
        "string",
    )
    counts = locations.groupBy("place_type", col("value").alias("place")).agg(
        count("*").alias("customers")
    )
    return rank_by_count(
        materialize(counts), "customers", "place_rank", by=["place_type"]
    )


def compute_label_distribution(profiles: DataFrame, order_fact: DataFrame) -> DataFrame:
    """Count customers per value of each label column in the full profile, and orders per payment type."""
    return value_counts(profiles, PROFILE_LABEL_COLUMNS, "row_count").unionByName(
        value_counts(order_fact, ["payment_type"], "row_count")
    )


def compute_measure_distribution(profiles: DataFrame) -> DataFrame:
    """Count customers per value of each count column in the full profile, excluding nulls."""
    return value_counts(profiles, PROFILE_COUNT_COLUMNS, "row_count")


def rank_categories_by_year(order_fact: DataFrame) -> DataFrame:
    """Count orders per year, category and state, and rank each year's categories by their total across states."""
    keys = ["order_year", "category"]
    state_counts = materialize(
        order_fact.groupBy(*keys, "customer_state").agg(
            count("*").alias("state_orders")
        )
    )
    category_counts = state_counts.groupBy(*keys).agg(
        F.sum("state_orders").alias("category_orders")
    )
    return join_group_stats(
        state_counts,
        rank_by_count(
            category_counts, "category_orders", "category_rank", ["order_year"]
        ),
        keys,
    )


def compute_category_yoy_change(
    order_fact: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Compute each category's yearly order counts and their year-over-year change."""
    counts = order_fact.groupBy("category").agg(
        *pivot_count_columns("order_year", years, "orders_")
    )
    return counts.withColumns(
        {
            f"delta_{year}": col(f"orders_{year}") - col(f"orders_{prev_year}")
            for prev_year, year in pairwise(years)
        }
    )
