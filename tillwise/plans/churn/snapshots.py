"""Point-in-time churn tables: each buyer's features as of a cutoff date, labelled with subsequent churn."""

from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last_day, lead, lit, struct, when

from tillwise.functions.dates import (
    add_months,
    in_time_range,
    elapsed_average_months,
    elapsed_average_years,
    month_index,
    month_start,
)
from tillwise.operators.joins import join_features
from tillwise.plans.churn.features import (
    KEYS,
    PERIOD,
    PeriodOf,
    booking_table,
    order_features,
    session_features,
)
from tillwise.plans.shop.bookings import filter_purchases
from tillwise.plans.shop.shoppers import map_province_to_region

LABEL = "churn"


@dataclass(frozen=True)
class ShopHistory:
    """The shop's raw tables. Without the typed `catalog`, snapshots omit the distinct products feature."""

    transactions: DataFrame
    clicks: DataFrame
    customers: DataFrame
    catalog: DataFrame | None = None

    def between(self, start: date, end: date) -> "ShopHistory":
        """Filter transactions and clicks to [`start`, `end`); the predicates are pushed down to the scans."""
        return replace(
            self,
            transactions=self.transactions.filter(
                in_time_range("created_at", start, end)
            ),
            clicks=self.clicks.filter(in_time_range("event_time", start, end)),
        )

    def bookings(self) -> DataFrame:
        """Build and eagerly materialize the `booking_table`."""
        return booking_table(self.transactions, with_products=self.catalog is not None)


def _label(
    is_retained: Column, label_end_date: Column, transactions: DataFrame
) -> Column:
    """Return the 0/1 churn label, or null if the data ends before `label_end_date`, as the customer may still buy."""
    max_date = transactions.agg(F.max("created_at").cast("date")).scalar()
    return when(label_end_date <= max_date, when(is_retained, 0).otherwise(1))


def monthly_labels(
    transactions: DataFrame, months: tuple[date, date] | None = None
) -> DataFrame:
    """Return `last_booking` and `churn` per buyer and month; `churn` is 1 if they make no purchase the next month.

    `months` limits the result to an inclusive (first, last) month range.
    """
    return _build_labels(transactions, transactions, months)


def _build_labels(
    bookings: DataFrame, transactions: DataFrame, months: tuple[date, date] | None
) -> DataFrame:
    purchases = filter_purchases(bookings)
    period_filter = lit(True)
    if months:
        purchases = purchases.filter(
            in_time_range("created_at", months[0], add_months(months[1], 2))
        )
        period_filter = col(PERIOD) <= months[1]
    next_month = F.add_months(PERIOD, 1)
    # Each window partition has one row per month, regardless of how many bookings the customer has.
    is_retained = (
        lead(PERIOD).over(Window.partitionBy("customer_id").orderBy(PERIOD))
        == next_month
    )
    return (
        purchases.groupBy(month_start("created_at").alias(PERIOD), "customer_id")
        .agg(F.max("created_at").alias("last_booking"))
        .withColumn(LABEL, _label(is_retained, last_day(next_month), transactions))
        .filter(period_filter)
    )


def _behaviour_features(
    bookings: DataFrame, history: ShopHistory, period_fn: PeriodOf
) -> DataFrame:
    """Join session and order features for each customer and period with a paid booking."""
    session_features_df = session_features(bookings, history.clicks, period_fn)
    return session_features_df.join(
        order_features(bookings, history.catalog, period_fn), KEYS
    )


def _with_customer_attributes(
    df: DataFrame, keys: list[str], customers: DataFrame, as_of_date: Column
) -> DataFrame:
    """Add customer attributes at `as_of_date` after the key columns; they are null if the customer signed up later."""
    attributes = {
        "home_region": map_province_to_region(),
        "gender": col("gender"),
        "device_type": col("device_type"),
        "age": elapsed_average_years("birthdate", as_of_date),
        "account_length": elapsed_average_months("first_join_date", as_of_date),
    }
    attribute_cols = [
        when(col("first_join_date") <= as_of_date, expr).alias(name)
        for name, expr in attributes.items()
    ]
    return df.join(customers, "customer_id", "left").select(
        *keys, *attribute_cols, *df.drop(*keys).columns
    )


def monthly_snapshots(
    history: ShopHistory, months: tuple[date, date] | None = None
) -> DataFrame:
    """Build features and a label per buyer and month, optionally limited to the inclusive `months` range."""
    # Labels need one more month of data than the features.
    bookings = (
        history.between(months[0], add_months(months[1], 2)) if months else history
    ).bookings()
    labels = _build_labels(bookings, history.transactions, months).drop("last_booking")
    if months:
        end = add_months(months[1], 1)
        history = history.between(months[0], end)
        bookings = bookings.filter(in_time_range("created_at", months[0], end))
    labelled_df = _behaviour_features(bookings, history, month_start).join(labels, KEYS)
    return _with_customer_attributes(
        labelled_df, KEYS, history.customers, last_day(PERIOD)
    )


def window_snapshot(
    history: ShopHistory, start: date, num_periods: int, months_per_period: int
) -> DataFrame:
    """Return one row per customer who purchased in all `num_periods` consecutive periods from the month of `start`.

    Each behaviour feature has one column per period, suffixed `_p1`, `_p2` and so on, so that a model can learn
    trends. The label covers the month after the last period.
    """
    period_starts = [
        add_months(start, i * months_per_period) for i in range(num_periods)
    ]
    end = add_months(start, num_periods * months_per_period)

    def truncate_to_period(timestamp_col: str) -> Column:
        month_offset = month_index(lit(period_starts[0]), timestamp_col) - 1
        return F.add_months(
            lit(period_starts[0]), month_offset - month_offset % months_per_period
        )

    window_history = history.between(period_starts[0], end)
    features_df = _behaviour_features(
        window_history.bookings(), window_history, truncate_to_period
    )
    feature_names = features_df.drop(*KEYS).columns
    periods = {
        f"p{i}": period_start for i, period_start in enumerate(period_starts, start=1)
    }
    pivoted_df = features_df.groupBy("customer_id").agg(
        *[
            F.max(when(col(PERIOD) == period_start, struct(*feature_names))).alias(
                suffix
            )
            for suffix, period_start in periods.items()
        ]
    )
    repeat_buyers_df = pivoted_df.dropna().select(
        "customer_id",
        *[
            col(suffix)[name].alias(f"{name}_{suffix}")
            for suffix in periods
            for name in feature_names
        ],
    )

    next_month_purchases = filter_purchases(
        history.between(end, add_months(end, 1)).transactions
    )
    retained_df = next_month_purchases.groupBy("customer_id").agg(
        lit(True).alias("returned")
    )
    label = _label(col("returned"), last_day(lit(end)), history.transactions)
    labelled_df = (
        join_features(repeat_buyers_df, [retained_df], ["customer_id"])
        .withColumn(LABEL, label)
        .drop("returned")
    )
    return _with_customer_attributes(
        labelled_df, ["customer_id"], history.customers, lit(end - timedelta(days=1))
    )
