"""Readers that map the store's tables to the schemas used by the sales reports.

Prices and quantities are cast to decimals with scale 2, so totals are exact and floating-point error cannot affect ties.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from tillwise.functions.numbers import to_decimal
from tillwise.sources.tables import read_table


def customers(spark: SparkSession, folder: str) -> DataFrame:
    """Read customers with columns `customer_id`, `customer_name` and `country_id`."""
    return read_table(spark, folder, "customer").select(
        col("c_custkey").alias("customer_id"),
        col("c_name").alias("customer_name"),
        col("c_nationkey").alias("country_id"),
    )


def read_customers_with_country(spark: SparkSession, folder: str) -> DataFrame:
    """Read `customers` inner-joined to their `country`. The country lookup table is small, so it is broadcast."""
    countries = read_table(spark, folder, "nation").select(
        col("n_nationkey").alias("country_id"), col("n_name").alias("country")
    )
    return customers(spark, folder).join(broadcast(countries), "country_id")


def read_agents(spark: SparkSession, folder: str) -> DataFrame:
    """Read sales agents as a single `agent_id` column."""
    return read_table(spark, folder, "supplier").select(
        col("s_suppkey").alias("agent_id")
    )


def products(spark: SparkSession, folder: str) -> DataFrame:
    """Read products with columns `product_id`, `category`, `brand`, `size` and `unit_price`."""
    return read_table(spark, folder, "part").select(
        col("p_partkey").alias("product_id"),
        col("p_type").alias("category"),
        col("p_brand").alias("brand"),
        col("p_size").alias("size"),
        to_decimal("p_retailprice").alias("unit_price"),
    )


def read_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Read invoices with columns `invoice_id`, `customer_id`, `invoiced_at` and `total`."""
    return read_table(spark, folder, "orders").select(
        col("o_orderkey").alias("invoice_id"),
        col("o_custkey").alias("customer_id"),
        col("o_orderdate").alias("invoiced_at"),
        to_decimal("o_totalprice").alias("total"),
    )


def read_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read invoice lines with columns `invoice_id`, `product_id`, `agent_id`, `quantity` and `has_quantity`.

    `has_quantity` is true for any non-null source quantity, including NaN and infinity.
    """
    return read_table(spark, folder, "lineitem").select(
        col("l_orderkey").alias("invoice_id"),
        col("l_partkey").alias("product_id"),
        col("l_suppkey").alias("agent_id"),
        to_decimal("l_quantity").alias("quantity"),
        col("l_quantity").isNotNull().alias("has_quantity"),
    )


def read_enriched_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read invoice lines inner-joined to invoices and to products with a non-null category.

    Both joins shuffle plain scans, so adaptive query execution can split a skewed product or invoice key across tasks.
    """
    categorized_products = products(spark, folder).filter(col("category").isNotNull())
    return (
        read_invoice_lines(spark, folder)
        .join(categorized_products, "product_id")
        .join(read_invoices(spark, folder), "invoice_id")
    )
