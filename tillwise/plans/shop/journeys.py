"""Reports that join clickstream sessions to bookings.

Clicks are pre-aggregated to a few rows per session before the join, which avoids a row explosion for sessions with
many clicks and many bookings. `session_splits` salts these hot keys to spread their bookings across tasks.
`session_events` is the output of `count_events` at session grain or finer, so several reports can share one scan.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    stack,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    year,
    zeroifnull,
)

from tillwise.functions.dates import elapsed_seconds_decimal, month_start
from tillwise.functions.labels import first_match
from tillwise.functions.numbers import percent
from tillwise.operators.joins import (
    join_group_stats,
    hot_key_splits,
    join_features,
    salted_join,
)
from tillwise.operators.quantiles import cumulative_counts, quantile
from tillwise.operators.ranking import top_k
from tillwise.operators.reshaping import unpivot_columns
from tillwise.plans.shop.bookings import is_successful, deduplicate_bookings
from tillwise.plans.shop.shoppers import ADULT_MIN_AGE
from tillwise.sources.workspace import materialize

# A theta sketch retains 2**13 hashes: exact up to that cardinality, with about 1.1% standard error above it.
SKETCH_SIZE_BITS = 13


def _get_session_customers(transactions: DataFrame) -> DataFrame:
    return transactions.select("session_id", "customer_id").dropna().distinct()


def compute_event_reach(
    distribution: DataFrame,
    session_events: DataFrame,
    transactions: DataFrame,
    customers: DataFrame,
    session_splits: Mapping,
) -> DataFrame:
    """Extend the event distribution with the count and share of customers who booked in a session with each event type."""
    session_event_types = session_events.select("session_id", "event_name").distinct()
    customer_counts = (
        salted_join(
            _get_session_customers(transactions),
            session_event_types,
            ["session_id"],
            session_splits,
        )
        .groupBy("event_name")
        .agg(count_distinct("customer_id").alias("customers"))
    )
    total_customers = customers.agg(count("*")).scalar()
    return (
        distribution.join(customer_counts, "event_name", "left")
        .fillna(0, "customers")
        .withColumn("customer_percent", percent("customers", total_customers))
    )


def estimate_event_reach(
    clicks: DataFrame, transactions: DataFrame, session_splits: Mapping
) -> DataFrame:
    """Estimate distinct `sessions` and `customers` per event type, by year and overall (period 'all').

    Yearly sketches are merged into the overall sketch, so the counting step does not shuffle raw IDs.
    """
    events = clicks.select(
        "session_id", "event_name", year("event_time").cast("string").alias("year")
    )
    customer_events = salted_join(
        _get_session_customers(transactions),
        events.distinct(),
        ["session_id"],
        session_splits,
    )

    def estimate_distinct(df: DataFrame, id_col: str, output_col: str) -> DataFrame:
        yearly_sketches = df.groupBy("event_name", "year").agg(
            theta_sketch_agg(id_col, SKETCH_SIZE_BITS).alias("ids")
        )
        period_sketches = yearly_sketches.withColumn(
            "period", explode(array("year", lit("all")))
        )
        merged_sketch = theta_union_agg("ids", SKETCH_SIZE_BITS)
        return period_sketches.groupBy("event_name", "period").agg(
            theta_sketch_estimate(merged_sketch).alias(output_col)
        )

    sessions = estimate_distinct(events, "session_id", "sessions")
    customers = estimate_distinct(customer_events, "customer_id", "customers")
    return sessions.join(customers, ["event_name", "period"], "left").fillna(
        0, "customers"
    )


def compute_checkout_rate(
    session_events: DataFrame,
    transactions: DataFrame,
    customers: DataFrame,
    session_splits: Mapping,
    *,
    deduplicated: bool = False,
) -> DataFrame:
    """Compute the ratio of booking events to add-to-cart events, by gender and by home location.

    Each booking attributes its session's events to its customer. Duplicate transactions are dropped unless
    `deduplicated` is True.
    """
    steps = {"add_to_cart_events": "ADD_TO_CART", "booking_events": "BOOKING"}
    event_name = col("event_name")
    step_counts = [
        F.sum(when(event_name == steps[step], col("events"))).alias(step)
        for step in steps
    ]
    sessions = (
        session_events.filter(event_name.isin(*steps.values()))
        .groupBy("session_id")
        .agg(*step_counts)
    )
    step_totals = [zeroifnull(F.sum(step)).alias(step) for step in steps]
    id_cols = ("session_id", "customer_id")
    bookings = (
        transactions.select("booking_id", *id_cols)
        if deduplicated
        else deduplicate_bookings(transactions, *id_cols)
    )
    customer_totals = (
        salted_join(bookings, sessions, ["session_id"], session_splits)
        .groupBy("customer_id")
        .agg(*step_totals)
    )
    customers_with_totals = customers.join(customer_totals, "customer_id", "left")
    return (
        unpivot_columns(
            customers_with_totals,
            ["gender", "home_location"],
            "dimension",
            "string",
            keep=list(steps),
        )
        .filter(col("value").isNotNull())
        .groupBy("dimension", "value")
        .agg(count("*").alias("customers"), *step_totals)
        .withColumn("checkout_rate", try_divide("booking_events", "add_to_cart_events"))
    )


def _compute_session_steps(clicks: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each session's start month, source, `first_cart` time, cart-to-booking `checkout_seconds` and paid flag."""
    event_name = col("event_name")
    event_time = col("event_time")
    first_event = F.min(struct("event_time", "event_id", "traffic_source"))
    sessions = clicks.groupBy("session_id").agg(
        month_start(first_event["event_time"]).alias("start_month"),
        coalesce(first_event["traffic_source"], lit("unknown")).alias("entry_source"),
        F.min(when(event_name == "ADD_TO_CART", event_time)).alias("first_cart"),
    )
    sessions = materialize(sessions)
    bookings = clicks.filter(event_name == "BOOKING").select(
        "session_id", "event_id", "event_time"
    )
    carts = sessions.select("session_id", "first_cart")
    checkouts = (
        salted_join(
            bookings, carts, ["session_id"], hot_key_splits(bookings, "session_id")
        )
        .filter(event_time >= col("first_cart"))
        .groupBy("session_id")
        .agg(
            F.min(elapsed_seconds_decimal("first_cart", event_time)).alias(
                "checkout_seconds"
            )
        )
    )
    paid_sessions = (
        transactions.filter(is_successful())
        .groupBy("session_id")
        .agg(lit(True).alias("paid"))
    )
    return materialize(
        join_features(sessions, [checkouts, paid_sessions], ["session_id"]).drop(
            "session_id"
        )
    )


def build_session_funnel(clicks: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count the sessions that reach each funnel step, by the month and traffic source of their first event.

    A session is booked if it has a booking event at or after its first add-to-cart event, and paid if it is booked
    and has a successful transaction. The median time from that cart event to the booking is exact.
    """
    keys = ["start_month", "entry_source"]
    steps = _compute_session_steps(clicks, transactions)
    cart_count = count("first_cart")
    booked_count = count("checkout_seconds")
    counts = steps.groupBy(*keys).agg(
        count("*").alias("sessions"),
        cart_count.alias("cart_sessions"),
        booked_count.alias("booked_sessions"),
        count_if(col("paid") & col("checkout_seconds").isNotNull()).alias(
            "paid_sessions"
        ),
        try_divide(cart_count - booked_count, cart_count).alias("abandonment_rate"),
    )
    duration_counts = cumulative_counts(steps, "checkout_seconds", keys)
    return join_group_stats(
        counts,
        duration_counts.groupBy(*keys).agg(
            quantile(0.5).alias("median_checkout_seconds")
        ),
        keys,
        "left",
    )


def join_keyword_mentions(
    df: DataFrame, session_events: DataFrame, session_splits: Mapping
) -> DataFrame:
    """Keep rows whose session has events flagged `has_keyword`, and add the count of those events as `mentions`."""
    mention_counts = (
        session_events.filter("has_keyword")
        .groupBy("session_id")
        .agg(F.sum("events").alias("mentions"))
    )
    return salted_join(df, mention_counts, ["session_id"], session_splits)


def compute_keyword_affinity(
    items: DataFrame, shoppers: DataFrame, catalog: DataFrame, k: int = 20
) -> DataFrame:
    """Return the top `k` product names overall and the top `k` article types for men, women, boys and girls.

    `items` holds item rows from `join_keyword_mentions`; each row is weighted by its `mentions`.
    """
    is_adult = col("age") >= ADULT_MIN_AGE
    is_male = col("gender") == "M"
    is_female = col("gender") == "F"
    audiences = {
        "men": is_male & is_adult,
        "women": is_female & is_adult,
        "boys": is_male & ~is_adult,
        "girls": is_female & ~is_adult,
    }
    product_mentions = (
        items.groupBy("customer_id", "product_id")
        .agg(F.sum("mentions").alias("mentions"))
        .join(shoppers, "customer_id")
        .groupBy("product_id", first_match(audiences).alias("audience"))
        .agg(F.sum("mentions").alias("pairs"))
        .join(catalog, "product_id")
    )
    segment_values = stack(
        lit(2), lit("all"), "product_name", "audience", "article_type"
    )
    totals = (
        product_mentions.select(segment_values.alias("segment", "value"), "pairs")
        .dropna()
        .groupBy("segment", "value")
        .agg(F.sum("pairs").alias("pairs"))
    )
    ranked = top_k(totals, k, [desc("pairs"), "value"], "value_rank", by=["segment"])
    return ranked.select("segment", "value_rank", "value", "pairs")
