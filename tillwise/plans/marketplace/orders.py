"""Build the order-level fact table from the five marketplace source tables.

Items, payments and reviews are each deduplicated to one row per order before joining, which prevents
join fan-out for orders that have several of each.
"""

import operator
from dataclasses import dataclass, fields
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    month,
    weekday,
    year,
)

from tillwise.functions.dates import start_of_day
from tillwise.functions.labels import first_match
from tillwise.operators.grouping import first_per_key
from tillwise.operators.profiling import run_quality_checks
from tillwise.sources.tables import read_table

NO_TITLE = "no comment title"
NO_MESSAGE = "no comment message"

# Inclusive hour range for each part of the day; the remaining hours are night.
DAY_PARTS = {"morning": (5, 11), "afternoon": (12, 16), "evening": (17, 20)}

MONEY_COLUMNS = ("total_price", "total_freight", "order_value")
REVIEW_TEXT_COLUMNS = ("review_comment_title", "review_comment_message")


@dataclass(frozen=True)
class Marketplace:
    """The five source tables."""

    orders: DataFrame
    items: DataFrame
    payments: DataFrame
    reviews: DataFrame
    products: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Marketplace":
        """Read the `market_*` tables from an input folder."""
        return cls(
            *[
                read_table(spark, folder, f"market_{field.name}")
                for field in fields(cls)
            ]
        )

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by source table name."""
        return {
            f"market_{field.name}": getattr(self, field.name) for field in fields(self)
        }


def _all_columns_not_null(df: DataFrame) -> Column:
    return reduce(operator.and_, [col(column).isNotNull() for column in df.columns])


def _select_last_item(items: DataFrame, products: DataFrame) -> DataFrame:
    """Select each order's highest-numbered item among products with an English category name.

    Items are numbered per unit, so the highest number is used as the order's quantity.
    """
    translated_products = products.select(
        "product_id",
        col("product_category_name_english").alias("category"),
        "product_weight_g",
        _all_columns_not_null(products).alias("product_filled"),
    ).filter(col("category").isNotNull())
    candidates = items.join(translated_products, "product_id").withColumn(
        "item_filled", _all_columns_not_null(items) & col("product_filled")
    )
    return first_per_key(candidates, ["order_id"], [-col("order_item_id")])


def _select_first_payment(payments: DataFrame) -> DataFrame:
    candidates = payments.withColumn("payment_filled", _all_columns_not_null(payments))
    return first_per_key(candidates, ["order_id"], ["payment_sequential"])


def _select_latest_review(reviews: DataFrame) -> DataFrame:
    title_column, message_column = REVIEW_TEXT_COLUMNS
    candidates = reviews.fillna(
        {title_column: NO_TITLE, message_column: NO_MESSAGE}
    ).withColumns(
        {
            "commented": (col(title_column) != NO_TITLE)
            & (col(message_column) != NO_MESSAGE),
            "review_filled": _all_columns_not_null(reviews),
        }
    )
    latest_first = start_of_day(date(1970, 1, 1)) - col("review_answer_timestamp")
    return first_per_key(candidates, ["order_id"], [latest_first, "review_id"])


def join_order_details(market: Marketplace) -> DataFrame:
    """Left join each order to its last item, first payment and latest review.

    Each `*_filled` flag is null if the join has no match, and otherwise indicates whether the record has no nulls.
    """
    return (
        market.orders.withColumn("order_filled", _all_columns_not_null(market.orders))
        .join(_select_last_item(market.items, market.products), "order_id", "left")
        .join(_select_first_payment(market.payments), "order_id", "left")
        .join(_select_latest_review(market.reviews), "order_id", "left")
    )


def _is_complete() -> Column:
    return (
        col("order_filled")
        & col("item_filled")
        & col("payment_filled")
        & col("review_filled")
    )


def dropped_orders(order_details: DataFrame) -> DataFrame:
    """Count incomplete orders from `join_order_details`, in total and by reason; several reasons may apply."""
    detail_types = ("item", "payment", "review")
    completeness_flags = array(
        *[f"{entity}_filled" for entity in ("order", *detail_types)]
    )
    return run_quality_checks(
        order_details,
        {
            "dropped": count("*") - count_if(_is_complete()),
            **{
                f"no_{entity}": count_if(col(f"{entity}_filled").isNull())
                for entity in detail_types
            },
            "missing_value": count_if(array_contains(completeness_flags, False)),
        },
    )


def day_part(hour: Column) -> Column:
    """Bucket an hour into morning, afternoon, evening or night."""
    return first_match(
        {label: hour.between(*bounds) for label, bounds in DAY_PARTS.items()}, "night"
    )


def build_order_fact(order_details: DataFrame) -> DataFrame:
    """Select complete orders from `join_order_details`, adding calendar fields and exact decimal amounts."""
    purchased_at = col("order_purchase_timestamp")
    quantity = col("order_item_id")
    return order_details.filter(_is_complete()).select(
        "order_id",
        "customer_unique_id",
        "customer_state",
        "customer_city",
        purchased_at.alias("purchased_at"),
        year(purchased_at).alias("order_year"),
        month(purchased_at).alias("order_month"),
        weekday(purchased_at).alias("day_of_week"),
        day_part(F.hour(purchased_at)).alias("day_part"),
        "product_id",
        "category",
        "product_weight_g",
        quantity.alias("item_count"),
        (quantity * col("price")).alias("total_price"),
        (quantity * col("freight_value")).alias("total_freight"),
        (quantity * (col("price") + col("freight_value"))).alias("order_value"),
        "payment_type",
        "review_score",
        *[column for column in REVIEW_TEXT_COLUMNS if column in order_details.columns],
        "commented",
    )
