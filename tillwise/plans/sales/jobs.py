"""Entry points for the store sales reports."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans.packs import publish_pack
from tillwise.plans.sales import assortment, buyers, revenue, tables
from tillwise.sources.output import Output
from tillwise.sources.workspace import materialize

YEARS = range(1995, 2002)
FOCUS_CATEGORY = "promo"


def _load_category_totals(spark: SparkSession, folder: str, *grains: str) -> DataFrame:
    return assortment.compute_category_totals(
        tables.read_enriched_invoice_lines(spark, folder), *grains
    )


def most_frequent_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the customers with the most invoices."""
    return buyers.get_most_frequent_buyers(
        tables.customers(spark, folder), tables.read_invoices(spark, folder)
    )


def multi_year_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """List the customers with purchases in more than one calendar year."""
    return buyers.get_multi_year_buyers(
        tables.customers(spark, folder), tables.read_invoices(spark, folder)
    )


def consecutive_month_buyers(
    spark: SparkSession, folder: str, cross_year: bool = False
) -> DataFrame:
    """Count the customers with purchases in two consecutive months."""
    customers = tables.customers(spark, folder)
    invoices = tables.read_invoices(spark, folder)
    return buyers.count_consecutive_month_buyers(customers, invoices, cross_year)


def inactive_customers(
    spark: SparkSession, folder: str, year: int = YEARS[0]
) -> DataFrame:
    """List the customers with no invoices in the given year."""
    return buyers.get_inactive_customers(
        tables.customers(spark, folder), tables.read_invoices(spark, folder), year
    )


def spend_by_customer_category(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each customer's spend per category."""
    return assortment.spend_by_customer_category(
        tables.customers(spark, folder),
        _load_category_totals(spark, folder, "customer_id"),
    )


def top_spender_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Find each country's top customers by total spend."""
    return buyers.get_top_spenders_by_country(
        tables.read_customers_with_country(spark, folder),
        tables.read_invoices(spark, folder),
    )


def top_category_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Find each country's best-selling category and its share of the country's invoice lines."""
    customers = tables.read_customers_with_country(spark, folder)
    return assortment.top_category_by_country(
        customers, _load_category_totals(spark, folder, "customer_id")
    )


def top_category_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Find each year's best-selling category by units."""
    return assortment.top_category_by_year(
        _load_category_totals(spark, folder, "order_year")
    )


def category_growth(
    spark: SparkSession, folder: str, category: str = FOCUS_CATEGORY
) -> DataFrame:
    """Report a category's yearly units sold and their growth."""
    return assortment.category_growth(
        _load_category_totals(spark, folder, "order_year"), category
    )


def category_year_pivot(
    spark: SparkSession,
    folder: str,
    category: str = FOCUS_CATEGORY,
    years: Iterable[int] = YEARS,
) -> DataFrame:
    """Pivot a category's invoice line counts by year."""
    return assortment.category_year_pivot(
        _load_category_totals(spark, folder, "order_year"), category, years
    )


def above_average_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find the brands whose mean product size exceeds the catalog mean."""
    return assortment.get_brands_above_average_size(tables.products(spark, folder))


def trailing_months_revenue(
    spark: SparkSession, folder: str, months: int = 6
) -> DataFrame:
    """Report revenue for the trailing months up to the latest invoice."""
    return revenue.compute_trailing_months_revenue(
        tables.read_invoices(spark, folder), months
    )


def quarterly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Report revenue per quarter with its running total and percent change."""
    return revenue.compute_quarterly_revenue(tables.read_invoices(spark, folder))


def agent_year_matrix(
    spark: SparkSession, folder: str, years: Iterable[int] = YEARS
) -> DataFrame:
    """Pivot each sales agent's invoice counts by year and append a total row."""
    invoices = tables.read_invoices(spark, folder)
    lines = tables.read_invoice_lines(spark, folder)
    return revenue.pivot_agent_invoices_by_year(
        tables.read_agents(spark, folder), invoices, lines, years
    )


def publish_sales_reports(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Publish all 14 sales reports as separate tables, overwriting existing ones, and return their row counts."""
    standalone_jobs = (
        most_frequent_buyers,
        multi_year_buyers,
        consecutive_month_buyers,
        inactive_customers,
        top_spender_by_country,
        above_average_groups,
        trailing_months_revenue,
        quarterly_revenue,
        agent_year_matrix,
    )
    totals = materialize(
        _load_category_totals(spark, folder, "customer_id", "order_year")
    )
    reports = {
        **{job.__name__: job(spark, folder) for job in standalone_jobs},
        "spend_by_customer_category": assortment.spend_by_customer_category(
            tables.customers(spark, folder), totals
        ),
        "top_category_by_country": assortment.top_category_by_country(
            tables.read_customers_with_country(spark, folder), totals
        ),
        "top_category_by_year": assortment.top_category_by_year(totals),
        "category_growth": assortment.category_growth(totals, FOCUS_CATEGORY),
        "category_year_pivot": assortment.category_year_pivot(
            totals, FOCUS_CATEGORY, YEARS
        ),
    }
    return publish_pack(Output.at(spark, output_folder), reports)
