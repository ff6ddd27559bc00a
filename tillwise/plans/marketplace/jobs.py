"""Job entry points for marketplace analytics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.operators.profiling import null_counts
from tillwise.plans.marketplace import orders, profiles, reports
from tillwise.plans.marketplace.orders import Marketplace
from tillwise.sources.output import Output
from tillwise.sources.tables import read_table
from tillwise.sources.workspace import materialize

YEARS = (2016, 2017, 2018)


def _load_order_fact(spark: SparkSession, folder: str) -> DataFrame:
    order_details = orders.join_order_details(Marketplace.read(spark, folder))
    return orders.build_order_fact(order_details).drop(*orders.REVIEW_TEXT_COLUMNS)


def market_order_fact(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Write one fact row per complete order, and the counts of incomplete orders as `dropped_orders`."""
    order_details = materialize(
        orders.join_order_details(Marketplace.read(spark, folder))
    )
    double_casts = {
        column: col(column).cast("double") for column in orders.MONEY_COLUMNS
    }
    tables = {
        "market_order_fact": orders.build_order_fact(order_details)
        .withColumns(double_casts)
        .drop("commented"),
        "dropped_orders": orders.dropped_orders(order_details),
    }
    return Output.at(spark, output_folder).write_all(tables)["market_order_fact"]


def market_dropped_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders excluded from the profiles because of a missing item, payment, review or value."""
    return orders.dropped_orders(
        orders.join_order_details(Marketplace.read(spark, folder))
    )


def customer_360(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Write each customer's 33-column profile, plus the `source_counts` and `dropped_orders` audit tables."""
    market = Marketplace.read(spark, folder)
    order_details = materialize(
        orders.join_order_details(market).drop(*orders.REVIEW_TEXT_COLUMNS)
    )
    tables = {
        "customer_360": profiles.build_full_profile(
            orders.build_order_fact(order_details)
        ),
        "source_counts": null_counts(market.by_name()),
        "dropped_orders": orders.dropped_orders(order_details),
    }
    return Output.at(spark, output_folder).write_all(tables)["customer_360"]


def customer_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's location, order frequency and recency."""
    return profiles.build_activity_profile(materialize(_load_order_fact(spark, folder)))


def customer_basket_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each customer's typical basket."""
    return profiles.build_basket_profile(_load_order_fact(spark, folder))


def customer_preferences(
    spark: SparkSession,
    folder: str,
    focus: str = profiles.FOCUS_CATEGORY,
    pick: profiles.PreferenceStrategy = "mode",
) -> DataFrame:
    """Return each customer's purchase time, payment and product preferences."""
    return profiles.build_preference_profile(
        materialize(_load_order_fact(spark, folder)), focus, pick
    )


def customer_review_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each customer's order reviews."""
    return profiles.build_review_profile(_load_order_fact(spark, folder))


def customers_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Rank states and cities by customer count."""
    return reports.count_customers_by_location(
        profiles.build_activity_profile(_load_order_fact(spark, folder))
    )


def customer_360_label_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distribution of profile labels and payment types."""
    order_fact = materialize(_load_order_fact(spark, folder))
    return reports.compute_label_distribution(
        profiles.build_full_profile(order_fact), order_fact
    )


def customer_360_measure_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute customer distributions for order count, recency, focus item count and commented order count."""
    return reports.compute_measure_distribution(
        profiles.build_full_profile(materialize(_load_order_fact(spark, folder)))
    )


def category_year_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each year's categories by order count, broken down by state."""
    return reports.rank_categories_by_year(_load_order_fact(spark, folder))


def category_year_delta(
    spark: SparkSession, folder: str, years: Sequence[int] = YEARS
) -> DataFrame:
    """Compute the year-over-year change in order count for each category."""
    return reports.compute_category_yoy_change(_load_order_fact(spark, folder), years)


def review_csv_round_trip(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Export the free-text reviews to CSV and read them back unchanged."""
    return Output.at(spark, output_folder).write_csv(
        "reviews_export", read_table(spark, folder, "market_reviews")
    )
