"""Entry points for the streaming jobs.

Each job processes all available files and returns. Later runs with the same output folder, on any schedule,
resume from the checkpoint and process only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.output import Output
from tillwise.sources.tables import read_stream
from tillwise.streaming import aggregates
from tillwise.streaming.refresh import refresh_table

# Limits how much data is reprocessed after a failure.
FILES_PER_BATCH = 1_000


def stream_session_summary(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each session's duration, event counts and entry source."""
    summary_df = aggregates.session_summary(
        read_stream(spark, folder, "click_stream", files_per_batch)
    )
    return refresh_table(
        summary_df,
        ["session_id"],
        Output.at(spark, output_folder).path("session_summary"),
    )


def stream_daily_event_counts(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the daily counts for each event type."""
    counts_df = aggregates.daily_event_counts(
        read_stream(spark, folder, "click_stream", files_per_batch)
    )
    return refresh_table(
        counts_df,
        ["event_date", "event_name"],
        Output.at(spark, output_folder).path("daily_event_counts"),
    )


def stream_rfm_upsert(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert each customer's RFM inputs (last order time, order count and spend) as new bookings arrive."""
    totals_df = aggregates.customer_totals(
        read_stream(spark, folder, "shop_transactions", files_per_batch)
    )
    return refresh_table(
        totals_df,
        ["customer_id"],
        Output.at(spark, output_folder).path("customer_totals"),
    )


def stream_experiment_monitor(
    spark: SparkSession,
    folder: str,
    output_folder: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update daily impressions, responders and success rate for each arm of a running experiment."""
    results_df = aggregates.daily_arm_results(
        read_stream(spark, folder, "ad_responses", files_per_batch)
    )
    return refresh_table(
        results_df,
        ["seen_date", "experiment"],
        Output.at(spark, output_folder).path("daily_arm_results"),
    )
