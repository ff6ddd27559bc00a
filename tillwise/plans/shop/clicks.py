"""Reports that depend only on the clickstream.

The export contains exact duplicate events, so reports count distinct event IDs. This is their only large shuffle:
it includes just the ID and the grouping columns, and stays balanced even if those columns are skewed. Reports take
the output of `count_events` or `count_searches` at their own grain or finer, so several can share that shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, desc, month, year

from tillwise.functions.dates import month_start
from tillwise.functions.literals import parse_record
from tillwise.functions.numbers import percent
from tillwise.operators.grouping import with_group_total, with_percent
from tillwise.operators.ranking import top_k

# Event metadata keys, grouped by value type.
TEXT_KEYS = ("search_keywords", "promo_code", "payment_status")
INTEGER_KEYS = ("product_id", "quantity", "item_price", "promo_amount")


def parse_event_metadata(clicks: DataFrame) -> DataFrame:
    """Parse non-null event metadata into typed columns. All parsed fields are null in rows flagged `malformed`."""
    events = (
        clicks.select("event_id", "event_name", "event_metadata")
        .dropna(subset="event_metadata")
        .distinct()
    )
    parsed = events.withColumn(
        "fields", parse_record("event_metadata", TEXT_KEYS, INTEGER_KEYS)
    )
    return parsed.select(
        "event_id", "event_name", col("fields").isNull().alias("malformed"), "fields.*"
    )


def count_events(clicks: DataFrame, *grain: str) -> DataFrame:
    """Count distinct `events` by `event_name` and `grain`, which may include click columns and `event_month`."""
    clicks_with_month = clicks.withColumn("event_month", month_start("event_time"))
    return clicks_with_month.groupBy("event_name", *grain).agg(
        count_distinct("event_id").alias("events")
    )


def with_keyword_flag(clicks: DataFrame, keyword: str) -> DataFrame:
    """Add a `has_keyword` column indicating whether the event metadata contains the keyword."""
    return clicks.withColumn("has_keyword", col("event_metadata").contains(keyword))


def roll_up_event_counts(counts: DataFrame, *grain: str) -> DataFrame:
    """Aggregate the output of `count_events` to a coarser grain."""
    return counts.groupBy(*grain, "event_name").agg(F.sum("events").alias("events"))


def compute_event_distribution(counts: DataFrame) -> DataFrame:
    """Compute the count and percentage of each event type."""
    return with_percent(roll_up_event_counts(counts), "events", name="event_percent")


def compute_traffic_event_distribution(counts: DataFrame) -> DataFrame:
    """Compute each traffic source's share of events and event type breakdown from counts by `traffic_source`."""
    events = roll_up_event_counts(
        counts.filter(col("traffic_source").isNotNull()), "traffic_source"
    )
    return with_group_total(
        events, "events", "source_events", by=["traffic_source"]
    ).select(
        *events.columns,
        percent("events", "source_events").alias("percent_of_source"),
        percent("source_events", events.agg(F.sum("events")).scalar()).alias(
            "source_percent"
        ),
    )


def count_ytd_events(counts: DataFrame, through_month: int) -> DataFrame:
    """Count events by year and type, up to and including `through_month`, from counts by `event_month`."""
    ytd_counts = counts.filter(month("event_month") <= through_month)
    return roll_up_event_counts(
        ytd_counts.withColumn("event_year", year("event_month")), "event_year"
    )


def count_searches(clicks: DataFrame) -> DataFrame:
    """Count distinct search events by year and `search_text`, which is the raw, unparsed metadata string."""
    searches = clicks.filter(
        (col("event_name") == "SEARCH") & col("event_metadata").isNotNull()
    )
    return searches.groupBy(
        col("event_metadata").alias("search_text"),
        year("event_time").alias("event_year"),
    ).agg(count_distinct("event_id").alias("searches"))


def get_top_searches(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most frequent searches across all years from the output of `count_searches`."""
    totals = counts.groupBy("search_text").agg(F.sum("searches").alias("searches"))
    ranked = top_k(totals, k, [desc("searches"), "search_text"], "search_rank")
    return ranked.select("search_rank", "search_text", "searches")


def compute_search_trend(counts: DataFrame, k: int = 3) -> DataFrame:
    """Return yearly counts for the `k` most frequent searches from the output of `count_searches`."""
    return counts.join(
        broadcast(get_top_searches(counts, k).select("search_text")), "search_text"
    )
