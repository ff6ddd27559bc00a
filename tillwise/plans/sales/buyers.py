"""Reports on the store's customers. Invoices are aggregated per customer before joining to the customer table."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, count_distinct, lag, month

from tillwise.functions.dates import in_time_range, month_start
from tillwise.operators.ranking import keep_max_per_group


def get_most_frequent_buyers(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return the customers with the most invoices, including ties."""
    order_counts = invoices.groupBy("customer_id").agg(count("*").alias("order_count"))
    buyers = order_counts.join(customers, "customer_id").select(
        "customer_id", "customer_name", "order_count"
    )
    return keep_max_per_group(buyers, "order_count")


def get_multi_year_buyers(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return the customers with purchases in more than one calendar year."""
    year_counts = invoices.groupBy("customer_id").agg(
        count_distinct(F.year("invoiced_at")).alias("year_count")
    )
    multi_year_buyers = year_counts.filter(col("year_count") > 1)
    return multi_year_buyers.join(customers, "customer_id").select(
        "customer_id", "customer_name", "year_count"
    )


def count_consecutive_month_buyers(
    customers: DataFrame, invoices: DataFrame, cross_year: bool = False
) -> DataFrame:
    """Count customers with purchases in two consecutive months; December to January counts only with `cross_year`."""
    purchase_months = (
        invoices.select("customer_id", month_start("invoiced_at").alias("month"))
        .dropna()
        .distinct()
    )
    prev_month = lag("month").over(Window.partitionBy("customer_id").orderBy("month"))
    is_consecutive = add_months(prev_month, 1) == col("month")
    if not cross_year:
        is_consecutive &= month("month") > 1
    buyers = purchase_months.withColumn("follows", is_consecutive).filter("follows")
    return customers.join(buyers, "customer_id", "left_semi").agg(
        count("*").alias("customer_count")
    )


def get_inactive_customers(
    customers: DataFrame, invoices: DataFrame, year: int
) -> DataFrame:
    """Return the customers with no invoices in the given year."""
    invoices_in_year = invoices.filter(
        in_time_range("invoiced_at", date(year, 1, 1), date(year + 1, 1, 1))
    )
    return customers.select("customer_id").join(
        invoices_in_year.select("customer_id").distinct(), "customer_id", "left_anti"
    )


def get_top_spenders_by_country(
    customers_with_country: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return the customers with the highest total spend in each country, including ties."""
    totals = invoices.groupBy("customer_id").agg(F.sum("total").alias("total_spent"))
    top_spenders = keep_max_per_group(
        totals.join(customers_with_country, "customer_id"),
        "total_spent",
        by=["country"],
    )
    return top_spenders.select(
        "country", "customer_id", "customer_name", col("total_spent").cast("double")
    )
