"""Known-answer tests that run jobs on small synthetic edge cases and compare with hand-calculated results."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import assert_rows_equal, write_tables
from tillwise.plans.churn import jobs as churn
from tillwise.plans.churn.drift import feature_drift
from tillwise.plans.marketplace import jobs as marketplace
from tillwise.plans.rfm import jobs as rfm
from tillwise.plans.sales import jobs as sales
from tillwise.plans.shop import jobs as shop
from tillwise.sources.workspace import create_small_dataframe

JANUARY, FEBRUARY, MARCH, APRIL = (date(2022, month, 1) for month in (1, 2, 3, 4))
MARKET_START = datetime(2017, 6, 1, 12)


def _make_rows(columns: str, *rows: tuple, **defaults) -> list[dict]:
    return [{**defaults, **dict(zip(columns.split(), row))} for row in rows]


def _make_bookings(columns: str, *rows: tuple) -> list[dict]:
    """Build bookings that default to a successful payment, plus a duplicate of the first one."""
    default_amounts = {"promo_amount": 0, "shipment_fee": 0, "total_amount": 1}
    records = _make_rows(
        columns, *rows, session_id="s", payment_status="Success", **default_amounts
    )
    bookings = [{**row, "booking_id": str(index)} for index, row in enumerate(records)]
    return [*bookings, bookings[0]]


def _make_clicks(*rows: tuple) -> list[dict]:
    """Build click events with sequential IDs and return them reversed, plus a duplicate of the first event."""
    records = _make_rows("session_id event_name event_time traffic_source", *rows)
    events = [{**row, "event_id": f"{index:02d}"} for index, row in enumerate(records)]
    return [*reversed(events), events[0]]


def _run_quarterly_revenue(spark, tmp_path, *orders: tuple):
    rows = _make_rows(
        "o_orderkey o_orderdate o_totalprice",
        *[(key, *order) for key, order in enumerate(orders)],
    )
    return sales.quarterly_revenue(spark, write_tables(tmp_path, {"orders": rows}))


def test_quarterly_revenue_handles_gaps_zeros_and_rounding(spark, tmp_path):
    actual_df = _run_quarterly_revenue(
        spark,
        tmp_path,
        (datetime(2020, 1, 1), 799.875),
        (datetime(2020, 3, 31, 23, 59), 0.12),
        (datetime(2020, 4, 1), math.nan),
        (None, 5.0),
        (datetime(2020, 10, 1), 799.0),
        (datetime(2021, 1, 1), 0.0),
        (datetime(2021, 7, 1), 10.0),
    )
    expected = [
        (2020, "Q1", 800.0, 800.0, None),
        (2020, "Q4", 799.0, 1599.0, -0.13),
        (2021, "Q1", 0.0, 1599.0, -100.0),
        (2021, "Q3", 10.0, 1609.0, None),
    ]
    assert_rows_equal(actual_df, expected)


def test_quarterly_revenue_tolerates_price_overflow(spark, tmp_path):
    orders = [
        (datetime(2020, month, 1), price)
        for month, price in [(1, 1.0), (4, 1e17), (7, 1e300)]
    ]
    assert_rows_equal(
        _run_quarterly_revenue(spark, tmp_path, *orders),
        [(2020, "Q1", 1.0, 1.0, None), (2020, "Q2", 1e17, 1e17, 1e19)],
    )


def _write_marketplace_tables(tmp_path, columns: str, *rows: tuple) -> str:
    """Write the marketplace tables with one complete customer order per input row and return their directory."""
    orders = _make_rows(
        columns, *rows, day=0, items=1, price="10", score=5, title=None, message=None
    )
    tables = {
        f"market_{name}": [] for name in ("orders", "items", "payments", "reviews")
    }
    for index, order in enumerate(orders):
        timestamp = MARKET_START + timedelta(days=order["day"])
        row = {
            **dict.fromkeys(
                ("order_id", "customer_id", "review_id", "customer_city"),
                f"{index:02d}",
            ),
            **dict.fromkeys(
                (
                    "order_purchase_timestamp",
                    "review_creation_date",
                    "review_answer_timestamp",
                ),
                timestamp,
            ),
            **dict.fromkeys(
                "customer_zip_code_prefix customer_state order_status product_id seller_id".split(),
                "x",
            ),
            **{
                "customer_unique_id": order["person"],
                "order_item_id": order["items"],
                "payment_sequential": 1,
            },
            **{
                "price": Decimal(order["price"]),
                "freight_value": Decimal(1),
                "payment_value": Decimal(1),
            },
            **{"review_score": order["score"], "payment_type": "card"},
            **{
                "review_comment_title": order["title"],
                "review_comment_message": order["message"],
            },
        }
        for table in tables.values():
            table.append(row)
    measures = "name_length description_length photos_qty weight_g length_cm height_cm width_cm".split()
    product = {f"product_{name}": 1 for name in measures}
    product |= dict.fromkeys(
        ("product_id", "product_category_name", "product_category_name_english"), "x"
    )
    return write_tables(tmp_path, {**tables, "market_products": [product]})


def test_activity_profile_order_count_and_days_per_order_boundaries(spark, tmp_path):
    days_by_customer = {
        "daily": (0, 1, 3),
        "hasty": (0, 1, 2, 3.99),
        "slow": (0, 240),
        "gone": (0, 241.5),
        "once": (241,),
    }
    orders = [
        (customer_id, day, 1 + (day == 1))
        for customer_id, days in days_by_customer.items()
        for day in days
    ]
    profile_df = marketplace.customer_activity_profile(
        spark, _write_marketplace_tables(tmp_path, "person day items", *orders)
    )
    expected = [
        ("daily", "01", 3, "few", 3, 1.0, "active", 238),
        ("hasty", "04", 4, "many", 3, 0.75, "passive II", 237),
        ("slow", "07", 2, "few", 240, 120.0, "active", 1),
        ("gone", "09", 2, "few", 241, 120.5, "passive I", 0),
        ("once", "11", 1, "few", 0, 0.0, "passive II", 0),
    ]
    assert_rows_equal(
        profile_df.drop("address_state", "first_purchase", "last_purchase"), expected
    )


def test_basket_profile_item_count_and_value_boundaries(spark, tmp_path):
    orders = [
        ("a", 1, "999"),
        ("b", 1, "999.01"),
        ("c", 5, "499"),
        ("d", 5, "499"),
        ("d", 4, "623.99"),
    ]
    profile_df = marketplace.customer_basket_profile(
        spark, _write_marketplace_tables(tmp_path, "person items price", *orders)
    )
    expected = [
        ("a", 1.0, "few", 1000.0, "cheap", None),
        ("b", 1.0, "few", 1000.01, "normal", None),
        ("c", 5.0, "many", 2500.0, "expensive", None),
        ("d", 4.5, "few", 2499.98, "normal", 0.04 / math.sqrt(2)),
    ]
    assert_rows_equal(profile_df.drop("avg_weight_g", "std_weight_g"), expected)


def test_review_profiles(spark, tmp_path):
    orders = [
        ("up", 0, 3, "t", "m"),
        ("up", 300, 5, "t", None),
        ("flat", 0, 4, "", ""),
        ("flat", 300, 4, "t", "m"),
    ]
    orders += [
        ("down", 0, 4, None, "m"),
        ("down", 1, 4, None, None),
        ("down", 300, 2),
        ("new", 300, 1),
    ]
    profile_df = marketplace.customer_review_profile(
        spark,
        _write_marketplace_tables(tmp_path, "person day score title message", *orders),
    )
    expected = [
        ("up", 4.0, "satisfied", 1, 0.5, 2 / 3, "increase", 0.5, 0.5, "even"),
        ("flat", 4.0, "satisfied", 2, 1.0, 0.0, "no changes", 1.0, None, None),
        (
            "down",
            10 / 3,
            "dissatisfied",
            None,
            None,
            -0.75,
            "decrease",
            2 / 3,
            1 / 3,
            "positive",
        ),
        ("new", 1.0, "dissatisfied", None, None, None, "no data", None, 1.0, None),
    ]
    assert_rows_equal(profile_df, expected)


def test_shopper_attributes_age_and_tenure_boundaries(spark, tmp_path):
    customers = _make_rows(
        "customer_id birthdate home_location first_join_date",
        (1, date(2007, 1, 1), "Norvath", date(2022, 7, 1)),
        (2, date(2006, 12, 31), "Little Ylvessa", date(2022, 6, 30)),
        (3, date(1986, 1, 1), "Selmara ", date(2021, 7, 31)),
        (4, date(1985, 12, 31), "Kestrim", date(2022, 8, 1)),
        (5, None, None, date(2021, 7, 30)),
    )
    tables = {
        "shop_customers": customers,
        "shop_transactions": _make_bookings("created_at", (datetime(2021, 1, 1),)),
    }
    actual_df = shop.report_shopper_attributes(spark, write_tables(tmp_path, tables))
    expected = [
        (1, "North", 14, "< 15", 0, 2022),
        (2, "Isles", 15, "15 - 35", 1, 2022),
        (3, "Other", 35, "15 - 35", 11, 2021),
        (4, "Highlands", 36, "> 35", -1, 2022),
        (5, "Other", None, None, 12, 2021),
    ]
    assert_rows_equal(
        actual_df.drop("gender", "device_type", "home_location"), expected
    )


def test_session_features_count_events_per_booking_and_time_per_session(
    spark, tmp_path
):
    month_end = datetime(2022, 1, 31, 23, 59, 50)
    bookings = _make_bookings(
        "customer_id session_id created_at payment_status",
        *[
            (1, "a", month_end),
            (1, "a", month_end, "Failed"),
            (1, "b", month_end),
            (1, "silent", month_end),
        ],
        *[(2, "c", month_end), (None, "a", month_end)],
    )
    clicks = _make_clicks(
        ("a", "CLICK", month_end, "WEB"),
        ("a", "SEARCH", month_end, "MOBILE"),
        ("a", "CLICK", month_end + timedelta(seconds=2.5), "MOBILE"),
        ("a", "BOOKING", month_end + timedelta(seconds=10), "MOBILE"),
        ("b", "CLICK", month_end, "MOBILE"),
        ("c", "click", month_end, None),
        ("c", "BOOKING", month_end + timedelta(seconds=1), "WEB"),
    )
    input_dir = write_tables(
        tmp_path, {"shop_transactions": bookings, "click_stream": clicks}
    )
    columns = "customer_id tot_session tot_time_spent fav_traffic_source tot_click tot_search tot_booking".split()
    expected = [(1, 3, 2.5, "MOBILE", 5, 2, 0), (2, 1, 1.0, None, 0, 0, 1)]
    assert_rows_equal(
        churn.churn_session_features(spark, input_dir).select(columns), expected
    )


def test_order_features(spark, tmp_path):
    def serialize_items(*pairs: tuple) -> str:
        return repr(
            [
                {"product_id": product_id, "quantity": quantity, "item_price": 1}
                for product_id, quantity in pairs
            ]
        )

    first_ts = datetime(2022, 1, 3, 12)
    second_ts = datetime(2022, 1, 10, 12)
    last_ts = datetime(2022, 1, 20, 11)
    bookings = _make_bookings(
        "customer_id created_at payment_method payment_status total_amount product_metadata shipment_date_limit"
        " shipment_fee promo_code promo_amount",
        (
            1,
            first_ts,
            "Card",
            "Success",
            100,
            serialize_items((1, 2), (2, None)),
            first_ts + timedelta(days=2, hours=23),
            0,
            "P",
            10,
        ),
        (
            1,
            second_ts,
            None,
            "Success",
            300,
            serialize_items((3, 4), (9, 2)),
            second_ts - timedelta(hours=1),
            8,
        ),
        (1, datetime(2022, 1, 30), "Cash", "Failed"),
        (1, datetime(2022, 1, 31), "Cash", "Failed"),
        (2, last_ts, None, "Success", 50, "[{'product_id': 1"),
        (None, datetime(2022, 1, 29)),
    )
    colours = {1: "", 2: "", 3: "Red"}
    catalog_lines = [
        (key, f"{key},Men,Wear,Tops,Tees,{colour},Fall,2018,Daily,Tee")
        for key, colour in colours.items()
    ]
    tables = {
        "shop_transactions": bookings,
        "shop_catalog_lines": _make_rows("line_no raw_line", *catalog_lines),
    }
    sqrt2 = math.sqrt(2)
    summary_stats = (
        400,
        200.0,
        100 * sqrt2,
        8,
        4.0,
        2 * sqrt2,
        10,
        5.0,
        5 * sqrt2,
        8,
        4.0,
        4 * sqrt2,
    )
    multi_order_features = (2, *summary_stats, 0.5, 1, 1, 9, "Cash", 2)
    single_order_features = (
        1,
        50,
        50.0,
        None,
        0,
        None,
        None,
        0,
        0.0,
        None,
        0,
        0.0,
        None,
        None,
        0,
        1,
        0,
        None,
        0,
    )
    actual_df = churn.churn_order_features(spark, write_tables(tmp_path, tables))
    assert_rows_equal(
        actual_df,
        [(JANUARY, 1, *multi_order_features), (JANUARY, 2, *single_order_features)],
    )


def test_churn_recency_rule_mid_month_cutoff(spark, tmp_path):
    before_cutoff = datetime(2022, 1, 15, 23, 59)
    after_cutoff = datetime(2022, 1, 16)
    january_orders = [
        (1, before_cutoff),
        (2, before_cutoff),
        (3, before_cutoff),
        (4, after_cutoff),
        (5, before_cutoff),
        (5, after_cutoff),
        (6, after_cutoff),
        (7, after_cutoff),
    ]
    february_orders = [
        (customer_id, datetime(2022, 2, 28)) for customer_id in (3, 6, 7)
    ]
    input_dir = write_tables(
        tmp_path,
        {
            "shop_transactions": _make_bookings(
                "customer_id created_at", *january_orders, *february_orders
            )
        },
    )
    expected = [
        ("0", 3, 2, 1, 1 / 2, 2 / 3, 4 / 7, 4 / 7),
        ("1", 4, 2, 2, 2 / 3, 1 / 2, 4 / 7, 4 / 7),
        ("macro", 7, 4, 3, 7 / 12, 7 / 12, 4 / 7, 4 / 7),
        ("weighted", 7, 4, 3, 25 / 42, 4 / 7, 4 / 7, 4 / 7),
    ]
    assert_rows_equal(churn.churn_rule_report(spark, input_dir), expected)


def test_rfm_summary_when_ties_leave_quintiles_empty(spark, tmp_path):
    # Quintile edges: recency 0, 0, 0, 0; frequency 1, 1, 1, 1; monetary 10, 10, 30, 30. RFM codes: 555, 513 and 111.
    latest_ts = datetime(2022, 1, 31)
    rows = [
        (1, latest_ts, 50),
        (1, datetime(2022, 1, 1), 20),
        (2, latest_ts, 30),
        (3, latest_ts - timedelta(days=9.5), 10),
    ]
    input_dir = write_tables(
        tmp_path,
        {
            "shop_transactions": _make_bookings(
                "customer_id created_at total_amount", *rows
            )
        },
    )
    columns = ["segment", "percent", "recency_max", "frequency_mean", "monetary_median"]
    actual_df = rfm.build_rfm_summary(spark, input_dir).select(columns)
    expected = [
        ("Champions", 0, 2.0, 70.0),
        ("Promising", 0, 1.0, 30.0),
        ("Lost Customers", 9, 1.0, 10.0),
    ]
    assert_rows_equal(
        actual_df, [(segment, 33.333, *stats) for segment, *stats in expected]
    )


def test_segment_migration_snapshots_each_month_with_bookings(spark, tmp_path):
    # RFM codes are 111 and 515 in January, 555 and 111 in March. The failed booking adds an April snapshot.
    rows = [
        (1, datetime(2022, 1, 1), 10),
        (2, datetime(2022, 1, 9), 20),
        (1, datetime(2022, 3, 5), 30),
    ]
    rows.append((None, datetime(2022, 4, 1), 99, "Failed"))
    bookings = _make_bookings(
        "customer_id created_at total_amount payment_status", *rows
    )
    expected = [
        (JANUARY, "None", "Lost Customers", 1, 10, 50.0),
        (JANUARY, "None", "Promising", 1, 20, 50.0),
        (MARCH, "Lost Customers", "Champions", 1, 40, 100.0),
        (MARCH, "Promising", "Lost Customers", 1, 20, 100.0),
        (APRIL, "Champions", "Champions", 1, 40, 100.0),
        (APRIL, "Lost Customers", "Lost Customers", 1, 20, 100.0),
    ]
    assert_rows_equal(
        rfm.rfm_segment_migration(
            spark, write_tables(tmp_path, {"shop_transactions": bookings})
        ),
        expected,
    )


def test_session_funnel_requires_booking_at_or_after_first_cart_event(spark, tmp_path):
    def make_timestamp(seconds: float) -> datetime:
        return datetime(2022, 1, 31, 23, 59, 58) + timedelta(seconds=seconds)

    steps_by_session = {
        "paid": [
            ("BOOKING", 0),
            ("ADD_TO_CART", 1),
            ("ADD_TO_CART", 3),
            ("BOOKING", 4.5),
            ("BOOKING", 9),
        ],
        "unpaid": [("ADD_TO_CART", 0), ("BOOKING", 0)],
        "abandoned": [("BOOKING", 0), ("ADD_TO_CART", 1)],
    }
    events = [
        (session_id, name, make_timestamp(seconds), "WEB")
        for session_id, steps in steps_by_session.items()
        for name, seconds in steps
    ]
    clicks = _make_clicks(
        *events,
        ("lost", "CLICK", make_timestamp(2), None),
        ("lost", "BOOKING", make_timestamp(2), "WEB"),
    )
    bookings = _make_bookings(
        "session_id payment_status",
        ("paid",),
        ("unpaid", "Failed"),
        ("abandoned",),
        ("lost",),
    )
    actual_df = shop.report_session_funnel(
        spark,
        write_tables(tmp_path, {"click_stream": clicks, "shop_transactions": bookings}),
    )
    assert_rows_equal(
        actual_df,
        [
            (JANUARY, "WEB", 3, 3, 2, 1, 1 / 3, 1.75),
            (FEBRUARY, "unknown", 1, 0, 0, 0, None, None),
        ],
    )


def test_feature_drift_from_uniform_deciles_to_one_bin_and_without_training_rows(spark):
    rows = [(JANUARY, "train", float(value)) for value in range(10)] + [
        (FEBRUARY, "test", 8.0000004)
    ]
    df = create_small_dataframe(
        spark, rows, "snapshot_month date, split string, x double"
    )
    expected_psi = 0.9 * math.log(10) + 9 * 0.0999 * math.log(1_000)
    expected = [
        (JANUARY, "x", "train", 10, 4.5, 4.5, 0.0),
        (FEBRUARY, "x", "test", 1, 8.0, 4.5, expected_psi),
    ]
    assert_rows_equal(feature_drift(df, ["x"]), expected)
    assert_rows_equal(
        feature_drift(df.filter("split = 'test'"), ["x"]),
        [(FEBRUARY, "x", "test", 1, 8.0, None, None)],
    )
