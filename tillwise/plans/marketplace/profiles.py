"""Customer profiles built from the order fact table.

Each profile section is a list of aggregate expressions, so any number of sections can share one shuffle by customer.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    hour,
    nullifzero,
    struct,
    try_divide,
    when,
)

from tillwise.functions.dates import weekday_name, elapsed_days
from tillwise.functions.labels import first_match
from tillwise.functions.numbers import sample_stddev
from tillwise.operators.grouping import group_modes
from tillwise.plans.marketplace.orders import day_part

CUSTOMER_KEY = "customer_unique_id"

# Thresholds for bucketing profile metrics.
FEW_ORDERS_MAX = 3
ACTIVE_DAYS_PER_ORDER = (1, 120)
MANY_ITEMS_MIN = 5
NORMAL_VALUE_THRESHOLD = 1000
EXPENSIVE_VALUE_THRESHOLD = 2500
POSITIVE_SCORES = (4, 5)
NEGATIVE_SCORES = (1, 3)

FOCUS_CATEGORY = "health_beauty"
GROWTH_YEARS = (2017, 2018)

# Maps each preference column to the order column it is derived from.
PREFERENCE_COLUMNS = {
    "usual_month": "order_month",
    "usual_day": "day_of_week",
    "usual_day_part": "day_part",
    "preferred_payment_type": "payment_type",
    "preferred_category": "category",
}

PreferenceStrategy = Literal["mode", "max"]


def _activity_agg_exprs(order_fact: DataFrame) -> list[Column]:
    order_count = count("*")
    first_purchase = F.min("purchased_at")
    last_purchase = F.max("purchased_at")
    largest_order = F.min(
        struct(-col("item_count"), "order_id", "customer_state", "customer_city")
    )
    days_per_order = elapsed_days(first_purchase, last_purchase) / order_count
    status_rules = {
        "active": days_per_order.between(*ACTIVE_DAYS_PER_ORDER),
        "passive I": days_per_order > ACTIVE_DAYS_PER_ORDER[1],
    }
    return [
        largest_order["customer_state"].alias("address_state"),
        largest_order["customer_city"].alias("address_city"),
        first_purchase.alias("first_purchase"),
        last_purchase.alias("last_purchase"),
        order_count.alias("total_order"),
        first_match({"few": order_count <= FEW_ORDERS_MAX}, "many").alias(
            "order_frequency"
        ),
        elapsed_days(first_purchase, last_purchase).alias("span_days"),
        days_per_order.alias("days_per_order"),
        first_match(status_rules, "passive II").alias("activity_status"),
        elapsed_days(last_purchase, order_fact.agg(last_purchase).scalar()).alias(
            "recency_days"
        ),
    ]


def _basket_agg_exprs() -> list[Column]:
    order_count = count("*")
    avg_items = avg("item_count")
    total_value = F.sum("order_value")
    value_type_rules = {
        "expensive": total_value >= order_count * EXPENSIVE_VALUE_THRESHOLD,
        "normal": total_value > order_count * NORMAL_VALUE_THRESHOLD,
    }
    return [
        avg_items.alias("avg_items"),
        first_match({"many": avg_items >= MANY_ITEMS_MIN}, "few").alias("items_status"),
        avg("product_weight_g").alias("avg_weight_g"),
        sample_stddev("product_weight_g").alias("std_weight_g"),
        (total_value.cast("double") / order_count).alias("avg_order_value"),
        first_match(value_type_rules, "cheap").alias("value_type"),
        sample_stddev(col("order_value").cast("double")).alias("std_order_value"),
    ]


def _review_agg_exprs(growth_years: tuple[int, int]) -> list[Column]:
    order_count = count("*")
    score = col("review_score")
    commented_count = nullifzero(count_if("commented"))
    positive_count = nullifzero(count_if(score.between(*POSITIVE_SCORES)))
    negative_count = nullifzero(count_if(score.between(*NEGATIVE_SCORES)))
    start_year_total, end_year_total = (
        F.sum(when(col("order_year") == year, score)) for year in growth_years
    )
    growth = try_divide(end_year_total - start_year_total, start_year_total)
    is_satisfied = avg(score).between(*POSITIVE_SCORES)
    growth_rules = {
        "increase": growth > 0,
        "no changes": growth == 0,
        "decrease": growth < 0,
    }
    sentiment_rules = {
        "positive": positive_count > negative_count,
        "negative": positive_count < negative_count,
        "even": positive_count == negative_count,
    }
    return [
        avg(score).alias("average_score"),
        first_match({"satisfied": is_satisfied}, "dissatisfied").alias(
            "satisfaction_level"
        ),
        commented_count.alias("commented_orders"),
        (commented_count / order_count).alias("commented_ratio"),
        growth.alias("score_growth"),
        first_match(growth_rules, "no data").alias("growth_status"),
        (positive_count / order_count).alias("positive_ratio"),
        (negative_count / order_count).alias("negative_ratio"),
        first_match(sentiment_rules).alias("leaning"),
    ]


def _sum_category_items(category: str) -> Column:
    return F.sum(when(col("category") == category, col("item_count"))).alias(
        f"{category}_items"
    )


def _aggregate_preferences(
    order_fact: DataFrame, pick: PreferenceStrategy
) -> DataFrame:
    if pick == "mode":
        preferences = group_modes(
            order_fact,
            [CUSTOMER_KEY],
            PREFERENCE_COLUMNS,
            distinct={"category_count": "category"},
        )
    elif pick == "max":
        agg_exprs = {name: F.max(column) for name, column in PREFERENCE_COLUMNS.items()}
        agg_exprs["usual_day_part"] = day_part(F.max(hour("purchased_at")))
        agg_exprs["category_count"] = count_distinct("category")
        preferences = order_fact.groupBy(CUSTOMER_KEY).agg(
            *[expr.alias(name) for name, expr in agg_exprs.items()]
        )
    else:
        raise ValueError(f"pick must be 'mode' or 'max', not {pick!r}")
    return preferences.select(
        CUSTOMER_KEY,
        "usual_month",
        weekday_name("usual_day").alias("usual_day"),
        "usual_day_part",
        "preferred_payment_type",
        "category_count",
        "preferred_category",
    )


def build_activity_profile(order_fact: DataFrame) -> DataFrame:
    """Return each customer's address (from the largest order), order count, purchase span, activity status and recency."""
    return order_fact.groupBy(CUSTOMER_KEY).agg(*_activity_agg_exprs(order_fact))


def build_basket_profile(order_fact: DataFrame) -> DataFrame:
    """Compute item count, product weight and order value statistics per customer, with bucket labels."""
    return order_fact.groupBy(CUSTOMER_KEY).agg(*_basket_agg_exprs())


def build_review_profile(
    order_fact: DataFrame, growth_years: tuple[int, int] = GROWTH_YEARS
) -> DataFrame:
    """Compute each customer's satisfaction, comment rate, total score growth between two years, and sentiment.

    Counts and ratios are null rather than 0, so `leaning` is set only for customers with both positive and negative scores.
    """
    return order_fact.groupBy(CUSTOMER_KEY).agg(*_review_agg_exprs(growth_years))


def build_preference_profile(
    order_fact: DataFrame,
    focus_category: str = FOCUS_CATEGORY,
    pick: PreferenceStrategy = "mode",
) -> DataFrame:
    """Return each customer's preferred month, day, payment type and category, and item count in `focus_category`.

    Preferences use the mode by default or, with `pick="max"`, the chronological or alphabetical maximum.
    """
    return _aggregate_preferences(order_fact, pick).join(
        order_fact.groupBy(CUSTOMER_KEY).agg(_sum_category_items(focus_category)),
        CUSTOMER_KEY,
    )


def build_full_profile(
    order_fact: DataFrame,
    focus_category: str = FOCUS_CATEGORY,
    growth_years: tuple[int, int] = GROWTH_YEARS,
    pick: PreferenceStrategy = "mode",
) -> DataFrame:
    """Combine all four profiles into one 33-column row per customer."""
    leading_exprs = [*_activity_agg_exprs(order_fact), *_basket_agg_exprs()]
    metrics = (
        order_fact.groupBy(CUSTOMER_KEY)
        .agg(
            *leading_exprs,
            _sum_category_items(focus_category),
            *_review_agg_exprs(growth_years),
        )
        .drop("leaning")
    )
    preferences = _aggregate_preferences(order_fact, pick)
    insert_index = 1 + len(leading_exprs)
    return metrics.join(preferences, CUSTOMER_KEY).select(
        *metrics.columns[:insert_index],
        *preferences.columns[1:],
        *metrics.columns[insert_index:],
    )
