"""Physical plan checks for the optimizations that keep jobs fast on large inputs."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, monotonically_increasing_id, when

from tests.support import (
    data_folder,
    count_table_scans,
    physical_plan,
    session_settings,
)
from tillwise.plans.churn import features, snapshots, training
from tillwise.plans.churn import jobs as churn
from tillwise.plans.fares import jobs as fares
from tillwise.plans.marketplace import jobs as marketplace
from tillwise.plans.sales import jobs as sales
from tillwise.plans.shop import jobs as shop
from tillwise.sources.tables import read_table
from tillwise.sources.workspace import materialize


@pytest.mark.parametrize(
    "job, pushed",
    [
        (sales.inactive_customers, "GreaterThanOrEqual(o_orderdate,1995-01-01"),
        (shop.monthly_active_customers, "GreaterThanOrEqual(created_at,2021-01-01"),
        (shop.top_searches, "EqualTo(event_name,SEARCH)"),
        (shop.keyword_affinity, "StringContains(event_metadata,Thrift)"),
    ],
)
def test_filters_are_pushed_down(spark, generated_folder, job, pushed):
    assert pushed in "".join(
        re.findall(r"PushedFilters: .*", physical_plan(job(spark, generated_folder)))
    )


@pytest.mark.parametrize(
    "job, unread",
    [
        (shop.traffic_event_mix, "event_metadata"),
        (shop.checkout_rate, "product_metadata"),
        (marketplace.customer_basket_profile, "review_comment_message"),
    ],
)
def test_unused_text_columns_are_pruned(spark, generated_folder, job, unread):
    assert unread not in "".join(
        re.findall(r"ReadSchema: .*", physical_plan(job(spark, generated_folder)))
    )


def test_training_date_range_is_pushed_down_to_single_click_scan(
    spark, generated_folder
):
    tables = [
        read_table(spark, generated_folder, name)
        for name in (shop.TRANSACTIONS, shop.CLICKS, shop.CUSTOMERS)
    ]
    plan = physical_plan(
        training.split_snapshots(snapshots.ShopHistory(*tables), date(2022, 7, 1))
    )
    (filters,) = re.findall(r"click_stream.parquet.*\n(PushedFilters: .*)", plan)
    assert (
        "GreaterThanOrEqual(event_time,2021-07-01" in filters
        and "LessThan(event_time,2022-08-01" in filters
    )


def test_snapshots_scan_bookings_twice_and_parse_items_once(
    spark, generated_folder, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        features,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    result = churn.churn_snapshots(spark, generated_folder)
    result.collect()
    (bookings,) = materialized_dfs
    assert [count_table_scans(df, shop.TRANSACTIONS) for df in (bookings, result)] == [
        1,
        1,
    ]
    assert "product_metadata" not in physical_plan(result)


def test_snapshots_shuffle_events_once_by_session_and_hour(spark, odd_folder):
    plan = physical_plan(churn.churn_snapshots(spark, odd_folder))
    ((columns, keys),) = re.findall(
        r"Exchange\nInput (.*event_id.*)\nArguments: hashpartitioning(.*)", plan
    )
    assert re.findall(r"(\w+)#", keys) == ["session_id", features.PERIOD, "hour"]
    assert "event_name" not in columns


def test_shop_reports_scan_bookings_and_customers_once(spark, odd_folder, monkeypatch):
    plans = []
    monkeypatch.setattr(
        shop,
        "materialize",
        lambda df: plans.append(physical_plan(df)) or materialize(df),
    )
    monkeypatch.setattr(
        shop,
        "publish_pack",
        lambda output, reports: "".join(map(physical_plan, reports.values())),
    )
    report_plans = shop.publish_shop_reports(spark, odd_folder)
    scanned = re.findall(r"Location: .*/(\w+)\.parquet", "".join(plans) + report_plans)
    assert sorted(scanned) == [
        shop.CLICKS,
        shop.CLICKS,
        "shop_catalog_lines",
        shop.CUSTOMERS,
        shop.TRANSACTIONS,
    ]
    assert not re.search(r"hashpartitioning\(.*booking_id", report_plans)


@pytest.mark.parametrize("job", [fares.fare_price_sample, shop.product_popularity])
def test_top_n_limit_is_applied_before_shuffle(spark, generated_folder, job):
    assert re.search(
        r"row_number\(\), \d+, Partial", physical_plan(job(spark, generated_folder))
    )


@pytest.mark.parametrize(
    "job, table",
    [
        (sales.top_category_by_country, "lineitem"),
        (sales.top_category_by_year, "lineitem"),
        (sales.agent_year_matrix, "lineitem"),
        (sales.most_frequent_buyers, "orders"),
        (sales.top_spender_by_country, "orders"),
        (shop.traffic_event_mix, "click_stream"),
        (shop.search_trend, "click_stream"),
        (shop.payment_mix, "shop_transactions"),
        (shop.catalog_mix, "shop_catalog_lines"),
        (shop.shopper_mix, "shop_customers"),
        (fares.fare_booking_mix, "flight_fares"),
    ],
)
def test_totals_reuse_exchange_from_counts(spark, generated_folder, job, table):
    result = job(spark, generated_folder)
    result.collect()
    assert count_table_scans(result, table) == 1


@pytest.mark.parametrize(
    "job, table, key, task_size",
    [
        (sales.top_category_by_country, "lineitem", "l_partkey", "400k"),
        (sales.spend_by_customer_category, "lineitem", "l_orderkey", "400k"),
        (marketplace.category_year_delta, "market_items", "product_id", "50k"),
    ],
)
def test_aqe_splits_skewed_join_partitions(spark, tmp_path, job, table, key, task_size):
    # At smaller scale factors, the fixed overhead of shuffle blocks masks the skew.
    source_dir = Path(data_folder("sf0.1"))
    for file in source_dir.iterdir():
        if file.stem != table:
            (tmp_path / file.name).symlink_to(file)
    df = read_table(spark, str(source_dir), table)
    skewed_key = when(
        monotonically_increasing_id() % 3 == 0, df.first()[key]
    ).otherwise(col(key))
    df.withColumn(key, skewed_key).repartition(4).write.parquet(
        f"{tmp_path}/{table}.parquet"
    )

    # Use Spark's default behaviour, with its size thresholds scaled down for the test data.
    settings = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_size,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": task_size,
    }
    with session_settings(spark, settings):
        result = job(spark, str(tmp_path))
        result.toArrow()
    assert "skew=true" in physical_plan(result)
