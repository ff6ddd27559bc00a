"""Reports on the shop's bookings. All accept raw transactions, which may contain duplicate rows.

Reports that count bookings deduplicate first. To share that shuffle across reports, pass the output of
`deduplicate_bookings` with `deduplicated=True`.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    hour,
    lit,
    month,
    weekday,
    when,
    year,
    zeroifnull,
)

from tillwise.functions.dates import (
    start_of_day,
    month_index,
    month_start,
    weekday_name,
    elapsed_days,
)
from tillwise.operators.grouping import value_counts
from tillwise.operators.ranking import top_k
from tillwise.operators.reshaping import unpivot_columns
from tillwise.plans.shop.bookings import (
    is_successful,
    filter_purchases,
    deduplicate_bookings,
)


def count_orders_by_period(
    transactions: DataFrame, through_month: int, *, deduplicated: bool = False
) -> DataFrame:
    """Count successful bookings by year (up to and including `through_month`), month of year, weekday and hour."""
    created_at = col("created_at")
    periods = {
        "year": when(month(created_at) <= through_month, year(created_at)),
        "month": month(created_at),
        "weekday": weekday_name(weekday(created_at)),
        "hour": hour(created_at),
    }
    paid_transactions = transactions.filter(is_successful())
    bookings = (
        paid_transactions
        if deduplicated
        else deduplicate_bookings(paid_transactions, "created_at")
    )
    return (
        unpivot_columns(bookings, periods, "grain", "string")
        .dropna()
        .groupBy("grain", col("value").alias("period"))
        .agg(count("*").alias("bookings"))
    )


def count_monthly_active_customers(transactions: DataFrame, since: date) -> DataFrame:
    """Count customers with a paid booking in each month, and how many of them used a promo code."""
    recent_purchases = filter_purchases(transactions).filter(
        col("created_at") >= start_of_day(since)
    )
    customer_months = recent_purchases.groupBy(
        month_start("created_at").alias("order_month"), "customer_id"
    ).agg(count("promo_code").alias("promos"))
    return customer_months.groupBy("order_month").agg(
        count("*").alias("active_customers"),
        count_if(col("promos") > 0).alias("promo_customers"),
    )


def compute_promo_seasonality(transactions: DataFrame) -> DataFrame:
    """Count distinct (customer, year) pairs with a promo code by month of year, regardless of payment status."""
    return (
        transactions.dropna(subset=["promo_code", "customer_id"])
        .groupBy(month("created_at").alias("month_of_year"))
        .agg(count_distinct("customer_id", year("created_at")).alias("customer_months"))
    )


def compute_payment_distribution(
    transactions: DataFrame, *, deduplicated: bool = False
) -> DataFrame:
    """Compute the distribution of payment statuses over all bookings and of payment methods over successful ones."""
    dimensions = {
        "payment_status": col("payment_status"),
        "payment_method": when(is_successful(), col("payment_method")),
    }
    bookings = (
        transactions
        if deduplicated
        else deduplicate_bookings(transactions, *dimensions)
    )
    return value_counts(bookings, dimensions, "bookings")


def compute_promo_performance(
    transactions: DataFrame, *, deduplicated: bool = False
) -> DataFrame:
    """Compute the booking count and mean discount per promo code."""
    promo_transactions = transactions.filter(col("promo_code").isNotNull())
    bookings = (
        promo_transactions
        if deduplicated
        else deduplicate_bookings(promo_transactions, "promo_code", "promo_amount")
    )
    return bookings.groupBy("promo_code").agg(
        count("*").alias("bookings"), avg("promo_amount").alias("average_promo_amount")
    )


def compute_lead_time_distribution(
    transactions: DataFrame, *, deduplicated: bool = False
) -> DataFrame:
    """Count bookings by the number of whole days from order to shipping deadline."""
    count_fn = count if deduplicated else count_distinct
    return (
        transactions.filter(col("shipment_date_limit").isNotNull())
        .groupBy(elapsed_days("created_at", "shipment_date_limit").alias("lead_days"))
        .agg(count_fn("booking_id").alias("bookings"))
    )


def rank_products_by_popularity(
    items: DataFrame, catalog: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top `k` and bottom `k` products by paid units, given booking item rows."""
    paid_items = items.filter(is_successful() & col("product_id").isNotNull())
    units = paid_items.groupBy("product_id").agg(
        zeroifnull(F.sum("quantity")).alias("units")
    )
    unpivoted = unpivot_columns(
        units,
        {"most": -col("units"), "least": "units"},
        "ranking",
        "bigint",
        units.columns,
    )
    ranked = top_k(unpivoted, k, ["value", "product_id"], "place", by=["ranking"])
    return ranked.join(catalog, "product_id", "left").select(
        "ranking", "place", "product_id", "product_name", "units"
    )


def cohort_retention(transactions: DataFrame, since: date) -> DataFrame:
    """Compute the share of each first-purchase cohort that buys in each later month, for cohorts from `since` on.

    In both windows, a partition holds one row per month, regardless of how many bookings a customer has.
    """
    customer_months = (
        filter_purchases(transactions)
        .select("customer_id", month_start("created_at").alias("month"))
        .distinct()
    )
    cohorts = customer_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    counts = (
        cohorts.filter(col("cohort_month") >= since)
        .groupBy(
            "cohort_month", month_index("cohort_month", "month").alias("month_index")
        )
        .agg(count("*").alias("customers"))
    )
    cohort_size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return counts.withColumn("retention", col("customers") / cohort_size)


def cohort_matrix(retention: DataFrame) -> DataFrame:
    """Pivot cohort retention to one row per cohort with `month_<index>` columns, null for months with no buyers."""
    max_index = retention.agg(F.max("month_index")).first()[0] or 1
    return (
        retention.withColumn("heading", concat(lit("month_"), "month_index"))
        .groupBy("cohort_month")
        .pivot("heading", [f"month_{index}" for index in range(1, max_index + 1)])
        .agg(F.max("retention"))
    )
