"""Time series reports on the store's invoices. Window functions run over period aggregates, never raw invoices."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    date_format,
    date_sub,
    lag,
    lit,
    quarter,
    year,
)

from tillwise.functions.dates import month_start
from tillwise.functions.numbers import rounded_percent
from tillwise.operators.reshaping import (
    pivot_count_columns,
    unpivot_columns,
    with_total_row,
)


def compute_trailing_months_revenue(invoices: DataFrame, months: int) -> DataFrame:
    """Compute monthly and cumulative revenue up to the latest invoice for two trailing window definitions.

    'truncated' covers the latest month and `months` full months before it. 'shifted' covers `months` months
    including the latest, plus one more if the latest invoice falls on the first day of its month.
    """
    monthly_revenue = invoices.groupBy(month_start("invoiced_at").alias("month")).agg(
        F.sum("total").alias("revenue"),
        F.max("invoiced_at").cast("date").alias("last_day"),
    )
    monthly_revenue = monthly_revenue.withColumn(
        "latest", F.max("last_day").over(Window.partitionBy())
    )
    window_starts = {
        "truncated": add_months(month_start("latest"), -months),
        "shifted": add_months(month_start(date_sub("latest", 1)), 1 - months),
    }
    revenue_by_rule = unpivot_columns(
        monthly_revenue, window_starts, "window_rule", "date", keep=["month", "revenue"]
    )
    running_total = F.sum("revenue").over(
        Window.partitionBy("window_rule").orderBy("month")
    )
    return revenue_by_rule.filter(
        (col("month") >= col("value")) & col("revenue").isNotNull()
    ).select(
        "window_rule",
        date_format("month", "yyyy-MM").alias("year_month"),
        col("revenue").cast("double").alias("revenue"),
        running_total.cast("double").alias("cumulative_revenue"),
    )


def compute_quarterly_revenue(invoices: DataFrame) -> DataFrame:
    """Compute quarterly revenue, its running total across years, and the change from the previous quarter with sales."""
    period_keys = [
        year("invoiced_at").alias("order_year"),
        quarter("invoiced_at").alias("quarter"),
    ]
    quarterly_totals = (
        invoices.groupBy(*period_keys).agg(F.sum("total").alias("total")).dropna()
    )
    window = Window.orderBy("order_year", "quarter")
    prev_total = lag("total").over(window)
    return quarterly_totals.select(
        "order_year",
        concat(lit("Q"), "quarter").alias("order_quarter"),
        col("total").cast("double").alias("revenue"),
        F.sum("total").over(window).cast("double").alias("cumulative_revenue"),
        rounded_percent(col("total") - prev_total, prev_total, digits=2).alias(
            "percent_change"
        ),
    )


def pivot_agent_invoices_by_year(
    agents: DataFrame,
    invoices: DataFrame,
    invoice_lines: DataFrame,
    years: Iterable[int],
) -> DataFrame:
    """Pivot agent invoice counts by year and append a total row. An invoice counts once for each agent on its lines."""
    agent_invoices = (
        invoice_lines.select("agent_id", "invoice_id")
        .distinct()
        .join(invoices, "invoice_id")
    )
    pivoted = agent_invoices.groupBy("agent_id").agg(
        *pivot_count_columns(year("invoiced_at"), years, "y")
    )
    return with_total_row(
        pivoted.join(agents, "agent_id").withColumnRenamed("agent_id", "agent"), "agent"
    )
