"""Entry points for the online shop's load and report jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.concurrency import run_concurrently
from tillwise.operators.joins import hot_key_splits
from tillwise.operators.profiling import null_counts
from tillwise.plans.packs import publish_pack
from tillwise.plans.shop import catalog, clicks, journeys, orders, shoppers
from tillwise.plans.shop.bookings import booking_items, deduplicate_bookings
from tillwise.sources.output import Output
from tillwise.sources.tables import read_columnar, read_table, get_table_fingerprint
from tillwise.sources.workspace import materialize

CLICKS = "click_stream"
TRANSACTIONS = "shop_transactions"
CUSTOMERS = "shop_customers"
BOOKING_ITEMS_TABLE = "booking_items"

# Last day covered by the reports. The final year is incomplete, so years are compared through this date's month.
REPORT_DATE = date(2022, 7, 31)
ACTIVE_SINCE = date(2021, 1, 1)
COHORTS_SINCE = date(2020, 1, 1)
KEYWORD = "Thrift"

_REPORT_ITEM_COLUMNS = (
    "booking_id",
    "session_id",
    "customer_id",
    "payment_status",
    "product_id",
    "quantity",
)


def _load_shoppers(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    customers = read_table(spark, folder, CUSTOMERS)
    transactions = read_table(spark, folder, TRANSACTIONS)
    return shoppers.derive_shopper_attributes(customers, transactions, as_of)


def _materialize_booking_items(
    output: Output, transactions: DataFrame, version: str
) -> DataFrame:
    items = booking_items(transactions)
    if not output.is_stamped(BOOKING_ITEMS_TABLE, version):
        output.write_csv(BOOKING_ITEMS_TABLE, items)
        output.stamp(BOOKING_ITEMS_TABLE, version)
    return output.read_csv(BOOKING_ITEMS_TABLE, items.schema)


def load_catalog(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Publish the ragged product export as a typed `catalog`, and its bad lines as `catalog_invalid_lines`."""
    lines = catalog.read_lines(spark, folder)
    tables = {
        "catalog": catalog.products(lines),
        "catalog_invalid_lines": catalog.get_invalid_lines(lines),
    }
    return Output.at(spark, output_folder).write_all(tables)["catalog"]


def catalog_invalid_lines(spark: SparkSession, folder: str) -> DataFrame:
    """List the invalid lines in the product export with their rejection reasons."""
    return catalog.get_invalid_lines(catalog.read_lines(spark, folder))


def booking_items_explode(
    spark: SparkSession, folder: str, output_folder: str | None = None
) -> DataFrame:
    """Write one CSV row per booking item and return the written rows.

    Reruns on the same transactions reuse the existing files. The output is rewritten if it was left by an
    interrupted run or built from different transactions.
    """
    version = get_table_fingerprint(spark, folder, TRANSACTIONS)
    return _materialize_booking_items(
        Output.at(spark, output_folder),
        read_table(spark, folder, TRANSACTIONS),
        version,
    )


def extract_event_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Parse click event metadata into typed columns."""
    return clicks.parse_event_metadata(read_table(spark, folder, CLICKS))


def report_event_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Report each event type's share of all events."""
    return clicks.compute_event_distribution(
        clicks.count_events(read_table(spark, folder, CLICKS))
    )


def traffic_event_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the distribution of events by traffic source and event type."""
    return clicks.compute_traffic_event_distribution(
        clicks.count_events(read_table(spark, folder, CLICKS), "traffic_source")
    )


def events_same_period(
    spark: SparkSession, folder: str, through_month: int = REPORT_DATE.month
) -> DataFrame:
    """Compare year-to-date event counts across years."""
    counts = clicks.count_events(read_table(spark, folder, CLICKS), "event_month")
    return clicks.count_ytd_events(counts, through_month)


def top_searches(spark: SparkSession, folder: str) -> DataFrame:
    """List the ten most frequent searches."""
    return clicks.get_top_searches(
        clicks.count_searches(read_table(spark, folder, CLICKS))
    )


def search_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Report yearly counts for the three most frequent searches."""
    return clicks.compute_search_trend(
        clicks.count_searches(read_table(spark, folder, CLICKS))
    )


def event_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of distinct customers per event type."""
    events, transactions, customers = (
        read_table(spark, folder, name) for name in (CLICKS, TRANSACTIONS, CUSTOMERS)
    )
    session_splits = hot_key_splits(transactions, "session_id")
    return journeys.compute_event_reach(
        report_event_distribution(spark, folder),
        events,
        transactions,
        customers,
        session_splits,
    )


def report_approx_event_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct sessions and customers per event type, by year and overall, using theta sketches."""
    events = read_table(spark, folder, CLICKS)
    transactions = read_table(spark, folder, TRANSACTIONS)
    return journeys.estimate_event_reach(
        events, transactions, hot_key_splits(transactions, "session_id")
    )


def checkout_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Report the cart-to-booking conversion rate by customer gender and by location."""
    events, transactions, customers = (
        read_table(spark, folder, name) for name in (CLICKS, TRANSACTIONS, CUSTOMERS)
    )
    session_events = clicks.count_events(events, "session_id")
    return journeys.compute_checkout_rate(
        session_events,
        transactions,
        customers,
        hot_key_splits(transactions, "session_id"),
    )


def report_session_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Report the session funnel (visit, cart, booking, payment) by month and traffic source."""
    return journeys.build_session_funnel(
        read_columnar(spark, folder, CLICKS), read_table(spark, folder, TRANSACTIONS)
    )


def keyword_affinity(
    spark: SparkSession, folder: str, keyword: str = KEYWORD
) -> DataFrame:
    """Rank products booked in sessions that mention a keyword. Only those sessions' item lists are parsed."""
    events = read_table(spark, folder, CLICKS)
    transactions = read_table(spark, folder, TRANSACTIONS)
    bookings = transactions.select(
        "booking_id", "session_id", "customer_id", "product_metadata"
    )
    session_events = clicks.count_events(
        clicks.with_keyword_flag(events, keyword), "session_id", "has_keyword"
    )
    keyword_bookings = journeys.join_keyword_mentions(
        bookings, session_events, hot_key_splits(transactions, "session_id")
    )
    products = catalog.read_products(spark, folder)
    return journeys.compute_keyword_affinity(
        booking_items(keyword_bookings), _load_shoppers(spark, folder), products
    )


def report_shopper_attributes(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Derive each customer's region, age, age band, tenure and sign-up year."""
    return _load_shoppers(spark, folder, as_of).drop("first_join_month")


def shopper_mix(
    spark: SparkSession, folder: str, through_month: int = REPORT_DATE.month
) -> DataFrame:
    """Report the distribution of customers by age, gender, location, device and sign-up year."""
    return shoppers.compute_shopper_distribution(
        _load_shoppers(spark, folder), through_month
    )


def shopper_age_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Report age histograms for female and male customers."""
    return shoppers.compute_age_histogram(_load_shoppers(spark, folder))


def catalog_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the distribution of each product attribute in the catalog."""
    return catalog.compute_catalog_distribution(catalog.read_products(spark, folder))


def orders_by_period(
    spark: SparkSession, folder: str, through_month: int = REPORT_DATE.month
) -> DataFrame:
    """Count successful bookings by year, month, weekday and hour."""
    return orders.count_orders_by_period(
        read_table(spark, folder, TRANSACTIONS), through_month
    )


def monthly_active_customers(
    spark: SparkSession, folder: str, since: date = ACTIVE_SINCE
) -> DataFrame:
    """Count each month's buyers and promo users."""
    return orders.count_monthly_active_customers(
        read_table(spark, folder, TRANSACTIONS), since
    )


def promo_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Report promo code usage by month of year."""
    return orders.compute_promo_seasonality(read_table(spark, folder, TRANSACTIONS))


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the distribution of payment methods and statuses."""
    return orders.compute_payment_distribution(read_table(spark, folder, TRANSACTIONS))


def promo_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Report each promo code's usage and mean discount."""
    return orders.compute_promo_performance(read_table(spark, folder, TRANSACTIONS))


def product_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """List the five most and five least ordered products."""
    bookings = read_table(spark, folder, TRANSACTIONS).select(
        "booking_id", "payment_status", "product_metadata"
    )
    return orders.rank_products_by_popularity(
        booking_items(bookings), catalog.read_products(spark, folder)
    )


def shipment_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Report the distribution of days from order to shipping deadline."""
    return orders.compute_lead_time_distribution(
        read_table(spark, folder, TRANSACTIONS)
    )


def cohort_retention(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    since: date = COHORTS_SINCE,
) -> DataFrame:
    """Publish retention for each monthly cohort of new buyers, in long format and pivoted as `cohort_matrix`."""
    output = Output.at(spark, output_folder)
    transactions = read_table(spark, folder, TRANSACTIONS)
    retention = output.write(
        "cohort_retention", orders.cohort_retention(transactions, since)
    )
    output.write("cohort_matrix", orders.cohort_matrix(retention))
    return retention


def publish_shop_reports(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Publish all 18 shop reports and `source_counts`, overwriting earlier output, and return report row counts.

    No report reads a source directly. They share materialized intermediates: per-session event counts, search counts,
    deduplicated bookings, customer attributes, the typed catalog, and the item rows that `booking_items_explode`
    writes to the same output folder.
    """
    output = Output.at(spark, output_folder)
    version = get_table_fingerprint(spark, folder, TRANSACTIONS)
    sources = {
        name: read_columnar(spark, folder, name)
        for name in (CLICKS, TRANSACTIONS, CUSTOMERS)
    }
    events, transactions, customers = sources.values()
    lines = catalog.read_lines(spark, folder)
    grain = ("session_id", "traffic_source", "event_month", "has_keyword")
    booking_columns = transactions.drop(
        "booking_id", "product_metadata", "shipment_fee", "total_amount"
    ).columns

    session_events, search_counts, bookings, products, items, _ = run_concurrently(
        spark,
        lambda: materialize(
            clicks.count_events(clicks.with_keyword_flag(events, KEYWORD), *grain)
        ),
        lambda: materialize(clicks.count_searches(events)),
        lambda: materialize(deduplicate_bookings(transactions, *booking_columns)),
        lambda: materialize(catalog.products(lines)),
        lambda: materialize(
            _materialize_booking_items(output, transactions, version).select(
                *_REPORT_ITEM_COLUMNS
            )
        ),
        lambda: output.write(
            "source_counts", null_counts({**sources, "shop_catalog_lines": lines})
        ),
    )
    event_counts, shopper_attributes, session_splits = run_concurrently(
        spark,
        lambda: materialize(
            clicks.roll_up_event_counts(session_events, "traffic_source", "event_month")
        ),
        lambda: materialize(
            shoppers.derive_shopper_attributes(customers, bookings, as_of)
        ),
        lambda: hot_key_splits(bookings, "session_id"),
    )

    booked_items = items.select("booking_id", "session_id", "customer_id", "product_id")
    keyword_items = journeys.join_keyword_mentions(
        booked_items, session_events, session_splits
    )
    reports = {
        "traffic_event_mix": clicks.compute_traffic_event_distribution(event_counts),
        "events_same_period": clicks.count_ytd_events(event_counts, as_of.month),
        "top_searches": clicks.get_top_searches(search_counts),
        "search_trend": clicks.compute_search_trend(search_counts),
        "event_reach": journeys.compute_event_reach(
            clicks.compute_event_distribution(event_counts),
            session_events,
            bookings,
            shopper_attributes,
            session_splits,
        ),
        "checkout_rate": journeys.compute_checkout_rate(
            session_events,
            bookings,
            shopper_attributes,
            session_splits,
            deduplicated=True,
        ),
        "keyword_affinity": journeys.compute_keyword_affinity(
            keyword_items, shopper_attributes, products
        ),
        "shopper_mix": shoppers.compute_shopper_distribution(
            shopper_attributes, as_of.month
        ),
        "shopper_age_histogram": shoppers.compute_age_histogram(shopper_attributes),
        "catalog_mix": catalog.compute_catalog_distribution(products),
        "orders_by_period": orders.count_orders_by_period(
            bookings, as_of.month, deduplicated=True
        ),
        "monthly_active_customers": orders.count_monthly_active_customers(
            bookings, ACTIVE_SINCE
        ),
        "promo_seasonality": orders.compute_promo_seasonality(bookings),
        "payment_mix": orders.compute_payment_distribution(bookings, deduplicated=True),
        "promo_performance": orders.compute_promo_performance(
            bookings, deduplicated=True
        ),
        "product_popularity": orders.rank_products_by_popularity(items, products),
        "shipment_lead_time": orders.compute_lead_time_distribution(
            bookings, deduplicated=True
        ),
        "cohort_retention": orders.cohort_retention(bookings, COHORTS_SINCE),
    }
    return publish_pack(output, reports)
