"""Month-end RFM snapshots and segment transitions.

All snapshots are computed in one pass over the bookings. Each customer's window partition has at most one row per
month, and the broadcast tables have one row per month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    sequence,
    when,
)

from tillwise.functions.dates import month_start, elapsed_days
from tillwise.operators.grouping import with_percent
from tillwise.operators.quantiles import cumulative_counts, equal_frequency_edges
from tillwise.operators.reshaping import unpivot_columns
from tillwise.plans.rfm.scoring import MEASURES, QUINTILES, with_scores, with_segment
from tillwise.plans.shop.bookings import filter_purchases, deduplicate_bookings
from tillwise.sources.workspace import materialize

MONTH_COLUMN = "snapshot_month"
NO_SEGMENT = "None"


def _compute_monthly_measures(transactions: DataFrame) -> DataFrame:
    """For each month with a booking, compute the RFM measures of every customer with a purchase by month end."""
    months = transactions.groupBy(month_start("created_at").alias(MONTH_COLUMN)).agg(
        F.max("created_at").alias("latest")
    )
    months = materialize(months)
    purchases = deduplicate_bookings(
        filter_purchases(transactions), "customer_id", "created_at", "total_amount"
    )
    monthly_activity = purchases.groupBy(
        "customer_id", month_start("created_at").alias("month")
    ).agg(
        F.max("created_at").alias("last_booking"),
        count("*").alias("bookings"),
        F.sum("total_amount").alias("spend"),
    )

    # Forward-fill each customer's running totals through the month before their next purchase.
    window = Window.partitionBy("customer_id").orderBy("month")
    valid_to = coalesce(
        add_months(lead("month").over(window), -1),
        months.agg(F.max(MONTH_COLUMN)).scalar(),
    )
    running_totals = monthly_activity.withColumns(
        {
            "frequency": F.sum("bookings").over(window),
            "monetary": F.sum("spend").over(window),
            "until": valid_to,
        }
    )
    filled_totals = running_totals.withColumn(
        MONTH_COLUMN, explode(sequence("month", "until", expr("interval 1 month")))
    )
    snapshots = filled_totals.join(broadcast(months), MONTH_COLUMN).withColumn(
        "recency", elapsed_days("last_booking", "latest")
    )
    return snapshots.select(MONTH_COLUMN, "customer_id", *MEASURES)


def build_segment_history(transactions: DataFrame) -> DataFrame:
    """Compute each customer's measures, `rfm_code` and `segment` as of each month end."""
    measures = materialize(_compute_monthly_measures(transactions))
    keys = [MONTH_COLUMN, "measure"]
    distribution = cumulative_counts(
        unpivot_columns(measures, MEASURES, "measure", "bigint", keep=[MONTH_COLUMN]),
        "value",
        keys,
    )
    edges = (
        distribution.groupBy(*keys)
        .agg(equal_frequency_edges(QUINTILES).alias("edges"))
        .groupBy(MONTH_COLUMN)
    )
    edges = edges.agg(
        *[
            F.max(when(col("measure") == name, col("edges"))).alias(f"{name}_edges")
            for name in MEASURES
        ]
    )
    edge_exprs = {
        name: [col(f"{name}_edges")[i] for i in range(QUINTILES - 1)]
        for name in MEASURES
    }
    scored = with_scores(measures.join(broadcast(edges), MONTH_COLUMN), edge_exprs)
    return with_segment(scored).select(*measures.columns, "rfm_code", "segment")


def compute_segment_transitions(history: DataFrame) -> DataFrame:
    """Compute the monthly customer count, total spend and percentage of the source segment for each transition."""
    prev_segment = lag("segment", default=NO_SEGMENT).over(
        Window.partitionBy("customer_id").orderBy(MONTH_COLUMN)
    )
    transitions = history.select(
        MONTH_COLUMN,
        prev_segment.alias("from_segment"),
        col("segment").alias("to_segment"),
        "monetary",
    )
    counts = transitions.groupBy(MONTH_COLUMN, "from_segment", "to_segment").agg(
        count("*").alias("customers"), F.sum("monetary").alias("total_monetary")
    )
    return with_percent(
        materialize(counts), "customers", by=[MONTH_COLUMN, "from_segment"]
    )
