"""Test the customer profile's CSV ingestion, order count reconciliation and job options."""

import calendar

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    run_sql_definition,
    export_csv,
    read_pandas,
)
from tillwise.plans.marketplace import jobs

SOURCE_TABLES = (
    "market_orders",
    "market_items",
    "market_payments",
    "market_reviews",
    "market_products",
)


def test_customer_360_from_csv_reconciles_order_counts(spark, odd_folder, tmp_path):
    input_dir = export_csv(spark, odd_folder, tmp_path / "input", SOURCE_TABLES)
    output_dir = tmp_path / "output"
    assert_matches_sql(
        jobs.customer_360(spark, input_dir, str(output_dir)), odd_folder, "customer_360"
    )

    profile = read_pandas(output_dir, "customer_360")
    sources = {name: read_pandas(odd_folder, name) for name in SOURCE_TABLES}
    dropped_counts = (
        read_pandas(output_dir, "dropped_orders").set_index("check_name").row_count
    )
    assert profile.shape[1] == 33 and profile.recency_days.min() == 0
    assert profile.total_order.sum() + dropped_counts["dropped"] == len(
        sources["market_orders"]
    )

    expected_counts = [
        (name, column, len(table), table[column].isna().sum())
        for name, table in sources.items()
        for column in table
    ]
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/source_counts"), expected_counts
    )


def test_dropped_order_counts_by_reason(spark, odd_folder):
    orders, items, payments, reviews, products = (
        read_pandas(odd_folder, name) for name in SOURCE_TABLES
    )
    valid_items = items.merge(products.dropna(subset="product_category_name_english"))
    tables_by_reason = {
        "no_item": valid_items,
        "no_payment": payments,
        "no_review": reviews,
    }
    counts = dict(
        jobs.market_dropped_orders(spark, odd_folder)
        .select("check_name", "row_count")
        .collect()
    )
    assert counts["dropped"] == len(orders) - len(
        run_sql_definition(odd_folder, "market_order_fact")
    )
    for reason, table in tables_by_reason.items():
        assert counts[reason] == (~orders.order_id.isin(table.order_id)).sum()
    assert (
        0
        < counts["missing_value"]
        < counts["dropped"]
        <= sum(counts[reason] for reason in (*tables_by_reason, "missing_value"))
    )


def test_preferences_with_max_aggregation_and_custom_focus_category(spark, odd_folder):
    expected = [
        (
            customer_id,
            orders.order_month.max(),
            calendar.day_name[orders.day_of_week.max()],
            orders.day_part[orders.purchased_at.dt.hour.idxmax()],
            orders.payment_type.max(),
            orders.category.nunique(),
            orders.category.max(),
            orders.item_count[orders.category == "toys"].sum() or None,
        )
        for customer_id, orders in run_sql_definition(
            odd_folder, "market_order_fact"
        ).groupby("customer_unique_id")
    ]
    assert_rows_equal(
        jobs.customer_preferences(spark, odd_folder, focus="toys", pick="max"), expected
    )
