"""Streaming aggregations that also work on batch DataFrames.

Duplicates can arrive weeks after the original, and late rows months after their event time, so no watermark
is used. IDs and aggregates stay in state indefinitely, and results do not depend on arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, try_divide

from tillwise.functions.dates import elapsed_seconds_decimal
from tillwise.plans.experiment.responses import in_known_arm, outcomes
from tillwise.plans.shop.bookings import filter_purchases


def _deduplicate_stream(df: DataFrame, id_column: str, *columns: str) -> DataFrame:
    """Select the ID and given columns, keeping the first row to arrive per ID. Only the ID is stored in state."""
    return df.select(id_column, *columns).dropDuplicates([id_column])


def session_summary(clicks: DataFrame) -> DataFrame:
    """Compute each session's first and last event times, duration, event counts and entry traffic source."""
    # Deduplication shuffles every event by ID; two boolean flags are cheaper to shuffle than the event name.
    event_name = col("event_name")
    flagged_df = clicks.withColumns(
        {
            "is_add_to_cart": event_name == "ADD_TO_CART",
            "is_booking": event_name == "BOOKING",
        }
    )
    events_df = _deduplicate_stream(
        flagged_df,
        "event_id",
        "session_id",
        "is_add_to_cart",
        "is_booking",
        "event_time",
        "traffic_source",
    )
    start_time = F.min("event_time")
    end_time = F.max("event_time")
    return events_df.groupBy("session_id").agg(
        start_time.alias("first_event"),
        end_time.alias("last_event"),
        elapsed_seconds_decimal(start_time, end_time)
        .cast("double")
        .alias("duration_seconds"),
        count("*").alias("events"),
        count_if("is_add_to_cart").alias("add_to_cart_events"),
        count_if("is_booking").alias("booking_events"),
        F.min(struct("event_time", "event_id", "traffic_source"))[
            "traffic_source"
        ].alias("entry_source"),
    )


def daily_event_counts(clicks: DataFrame) -> DataFrame:
    """Count total, mobile and web events per day and event type."""
    events_df = _deduplicate_stream(
        clicks, "event_id", "event_name", "event_time", "traffic_source"
    )
    return events_df.groupBy(
        col("event_time").cast("date").alias("event_date"), "event_name"
    ).agg(
        count("*").alias("events"),
        count_if(col("traffic_source") == "MOBILE").alias("mobile_events"),
        count_if(col("traffic_source") == "WEB").alias("web_events"),
    )


def customer_totals(transactions: DataFrame) -> DataFrame:
    """Compute each customer's last order time, order count and total spend from paid bookings."""
    bookings_df = _deduplicate_stream(
        filter_purchases(transactions),
        "booking_id",
        "customer_id",
        "created_at",
        "total_amount",
    )
    return bookings_df.groupBy("customer_id").agg(
        F.max("created_at").alias("last_order_at"),
        count("*").alias("frequency"),
        F.sum("total_amount").alias("monetary"),
    )


def daily_arm_results(responses: DataFrame) -> DataFrame:
    """Compute impressions, responders, successes and success rate per day and experiment arm."""
    impressions_df = _deduplicate_stream(
        responses.filter(in_known_arm()),
        "auction_id",
        "seen_date",
        "experiment",
        "said_yes",
        "said_no",
    )
    successes, failures = (
        count_if(outcomes()[outcome]) for outcome in ("successes", "failures")
    )
    return impressions_df.groupBy("seen_date", "experiment").agg(
        count("*").alias("impressions"),
        (successes + failures).alias("responders"),
        successes.alias("successes"),
        try_divide(successes, successes + failures).alias("success_rate"),
    )
