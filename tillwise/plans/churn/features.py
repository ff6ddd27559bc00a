"""Customer activity features per period.

Raw bookings are read, parsed and deduplicated once into a narrow table shared by all features. Rows are tagged
with their period, so all periods are computed in one pass. Events, sessions, bookings and items are each aggregated
at their own grain before being joined, and always within a single period, so future data cannot leak into a
period's features.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_position,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    dayofyear,
    explode,
    hour,
    lit,
    rank,
    row_number,
    struct,
    when,
    zeroifnull,
)

from tillwise.functions.dates import elapsed_seconds_decimal, month_start, elapsed_days
from tillwise.functions.numbers import sample_stddev
from tillwise.operators.grouping import group_modes
from tillwise.operators.joins import hot_key_splits, salted_join
from tillwise.plans.shop.bookings import (
    is_successful,
    parse_items,
    filter_purchases,
    deduplicate_bookings,
)
from tillwise.sources.workspace import materialize

PERIOD = "snapshot_month"
KEYS = [PERIOD, "customer_id"]

# Maps a timestamp column to the first day of its period.
PeriodOf = Callable[[str], Column]

EVENT_NAMES = (
    "CLICK",
    "HOMEPAGE",
    "ADD_TO_CART",
    "SCROLL",
    "ITEM_DETAIL",
    "SEARCH",
    "BOOKING",
    "PROMO_PAGE",
    "ADD_PROMO",
)
EVENT_COUNTS = {f"tot_{name.lower()}": name for name in EVENT_NAMES}


def booking_table(transactions: DataFrame, with_products: bool) -> DataFrame:
    """Return one row per booking with a non-null customer ID.

    Paid bookings include their total `quantity` and, if `with_products` is set, their `product_ids`.
    """
    item_fields = ("quantity", "product_id") if with_products else ("quantity",)
    bookings = deduplicate_bookings(
        transactions.filter(col("customer_id").isNotNull()),
        "customer_id",
        "session_id",
        "created_at",
        "payment_status",
        "payment_method",
        "promo_amount",
        "shipment_fee",
        col("total_amount").alias("amount"),
        col("promo_code").isNotNull().alias("promoted"),
        elapsed_days("created_at", "shipment_date_limit").alias("shipment_days"),
        when(is_successful(), parse_items(*item_fields)).alias("items"),
    )
    quantities = array_compact("items.quantity")
    null_bigint = lit(None).cast("bigint")
    derived = {
        "quantity": aggregate(
            quantities, null_bigint, lambda acc, x: zeroifnull(acc) + x
        )
    }
    if with_products:
        derived["product_ids"] = col("items.product_id")
    return materialize(bookings.withColumns(derived).drop("booking_id", "items"))


def _deduplicate_events(clicks: DataFrame, period_fn: PeriodOf) -> DataFrame:
    """Deduplicate events, adding `place` (row number per session hour) and `kind` (1-based `EVENT_NAMES` index).

    Duplicates share a session and timestamp, so the window is also partitioned by hour. A typical session stays
    in one or two tasks, allowing partial aggregation before the next shuffle, while very long sessions are still
    spread across tasks.
    """
    events = clicks.select(
        "event_id",
        "session_id",
        "traffic_source",
        period_fn("event_time").alias(PERIOD),
        (dayofyear("event_time") * 24 + hour("event_time")).alias("hour"),
        array_position(lit(list(EVENT_NAMES)), col("event_name")).alias("kind"),
        "event_time",
    )
    hour_window = Window.partitionBy("session_id", PERIOD, "hour")
    rank_window = hour_window.orderBy(
        "event_time", "event_id", "traffic_source", "kind"
    )
    ranked = events.withColumns(
        {
            "place": row_number().over(rank_window),
            "first_copy": rank().over(rank_window),
        }
    )
    return ranked.filter(col("place") == col("first_copy"))


def _aggregate_sessions(clicks: DataFrame, period_fn: PeriodOf) -> DataFrame:
    events = _deduplicate_events(clicks, period_fn)
    # First events from different hours never tie on time, so `event_id` need not be shuffled again as a tiebreaker.
    first_event = F.min(when(col("place") == 1, struct("event_time", "traffic_source")))
    return events.groupBy("session_id", PERIOD).agg(
        elapsed_seconds_decimal(first_event["event_time"], F.max("event_time")).alias(
            "seconds"
        ),
        first_event["traffic_source"].alias("source"),
        *[
            count_if(col("kind") == kind).alias(count_name)
            for kind, count_name in enumerate(EVENT_COUNTS, start=1)
        ],
    )


def session_features(
    bookings: DataFrame, clicks: DataFrame, period_fn: PeriodOf = month_start
) -> DataFrame:
    """Compute browsing features from sessions with a booking, paid or not. `bookings` must be deduplicated.

    Time spent and traffic source are counted once per session; events are counted once per booking.
    """
    booking_counts = (
        bookings.filter(col("customer_id").isNotNull())
        .groupBy("session_id", period_fn("created_at").alias(PERIOD), "customer_id")
        .agg(count("*").alias("bookings"))
    )
    splits = hot_key_splits(bookings, "session_id")
    sessions = salted_join(
        booking_counts,
        _aggregate_sessions(clicks, period_fn),
        ["session_id", PERIOD],
        splits,
        "left",
    )
    per_source = sessions.groupBy(*KEYS, "source").agg(
        count("*").alias("sessions"),
        F.sum("seconds").alias("seconds"),
        *[
            F.sum(col(count_name) * col("bookings")).alias(count_name)
            for count_name in EVENT_COUNTS
        ],
    )
    source_sort_key = when(
        col("source").isNotNull(), struct(-col("sessions"), "source")
    )
    return per_source.groupBy(*KEYS).agg(
        F.sum("sessions").alias("tot_session"),
        zeroifnull(F.sum("seconds").cast("double")).alias("tot_time_spent"),
        F.min(source_sort_key)["source"].alias("fav_traffic_source"),
        *[
            zeroifnull(F.sum(count_name)).alias(count_name)
            for count_name in EVENT_COUNTS
        ],
    )


def _spending_features(bookings: DataFrame) -> DataFrame:
    purchases = filter_purchases(bookings)
    agg_exprs = []
    for name in ("amount", "quantity", "promo_amount", "shipment_fee"):
        agg_exprs += [
            zeroifnull(F.sum(name)).alias(f"tot_{name}"),
            avg(name).alias(f"avg_{name}"),
            sample_stddev(name).alias(f"std_{name}"),
        ]
    spending = purchases.groupBy(*KEYS).agg(
        count("*").alias("tot_order"),
        *agg_exprs,
        avg("shipment_days").alias("avg_shipment_time"),
        count_if("promoted").alias("num_promo_code_used"),
        count_if(col("shipment_fee") == 0).alias("num_0_shipment_fee"),
        F.max("created_at").alias("last_booking"),
    )
    # Safe to broadcast: there is only one row per period.
    latest_by_period = broadcast(
        purchases.groupBy(PERIOD).agg(F.max("created_at").alias("latest_booking"))
    )
    recency = elapsed_days("last_booking", "latest_booking")
    return (
        spending.join(latest_by_period, PERIOD)
        .withColumn("recency", recency)
        .drop("last_booking", "latest_booking")
    )


def _count_distinct_products(bookings: DataFrame, catalog: DataFrame) -> DataFrame:
    purchases = filter_purchases(bookings)
    product_id = explode("product_ids")
    purchased_products = purchases.select(
        *KEYS, product_id.alias("product_id")
    ).distinct()
    variant_key = struct("base_colour", "product_year", "product_name")
    variants = catalog.filter(col("product_name").isNotNull()).select(
        "product_id", variant_key.alias("look")
    )
    joined = salted_join(
        purchased_products,
        variants,
        ["product_id"],
        hot_key_splits(purchases, product_id),
    )
    return joined.groupBy(*KEYS).agg(
        count_distinct("look").alias("num_order_distinct_product")
    )


def order_features(
    bookings: DataFrame, catalog: DataFrame | None, period_fn: PeriodOf = month_start
) -> DataFrame:
    """Compute amount, quantity, promo, fee, lead time and recency features from paid rows of `booking_table`.

    The most frequent payment method also counts failed bookings. The distinct product count treats products
    with the same colour, year and name as one, and is omitted if `catalog` is None.
    """
    bookings = bookings.withColumn(PERIOD, period_fn("created_at"))
    top_payment_methods = group_modes(
        bookings, KEYS, {"fav_payment_method": "payment_method"}
    )
    features = _spending_features(bookings).join(top_payment_methods, KEYS, "left")
    if catalog is None:
        return features
    return features.join(
        _count_distinct_products(bookings, catalog), KEYS, "left"
    ).fillna(0, "num_order_distinct_product")
