"""Tests for shop data loading, persisted booking items, approximate counts and report publishing."""

import shutil
from functools import partial

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    export_csv,
    read_pandas,
    to_sorted_rows,
    run_sql,
    write_tables,
)
from tillwise.operators.joins import hot_key_splits
from tillwise.plans.shop import jobs, journeys
from tillwise.plans.shop.jobs import CLICKS, CUSTOMERS, TRANSACTIONS

HEADER = "id,gender,masterCategory,subCategory,articleType,baseColour,season,year,usage,productDisplayName"


def test_loads_catalog_from_ragged_csv(spark, tmp_path):
    # Synthetic lines, some deliberately malformed.
    fields = "Men,Wear,Tops,Tees,,Fall,2018,Daily"
    lines = [
        HEADER,
        f"1,{fields},a, b, c",
        "",
        f"01,{fields},again",
        f'2,{fields},"q',
        f"x,{fields},a",
        "3,Men",
    ]
    (tmp_path / "shop_catalog.csv").write_text(
        "\r\n".join([*lines, f"4,{fields},a,b,c,d"])
    )

    products = jobs.load_catalog(spark, str(tmp_path), f"{tmp_path}/output")
    parsed_fields = ("Men", "Wear", "Tops", "Tees", None, "Fall", 2018, "Daily")
    assert_rows_equal(
        products, [(1, *parsed_fields, "a b c"), (2, *parsed_fields, '"q')]
    )
    invalid = spark.read.parquet(f"{tmp_path}/output/catalog_invalid_lines").select(
        "line_no", "defect"
    )
    assert_rows_equal(
        invalid,
        [
            (1, "header"),
            (3, "blank"),
            (6, "bad_id"),
            (7, "too_few_fields"),
            (8, "too_many_fields"),
        ],
    )


def test_persisted_items_are_reused_only_if_complete_and_up_to_date(
    spark, odd_folder, generated_folder, tmp_path
):
    folder = str(tmp_path)
    output = tmp_path / "output"

    def run_and_list_files() -> set[str]:
        items = jobs.booking_items_explode(spark, folder, str(output))
        assert_matches_sql(items, folder, "booking_items_explode")
        return set(items.inputFiles())

    shutil.copyfile(
        f"{odd_folder}/{TRANSACTIONS}.parquet", f"{folder}/{TRANSACTIONS}.parquet"
    )
    initial_files = run_and_list_files()
    assert run_and_list_files() == initial_files

    # Simulate an interrupted run, which would not have written its marker file.
    next((output / "booking_items").glob("_MADE_FROM_*")).unlink()
    assert run_and_list_files().isdisjoint(initial_files)

    shutil.copyfile(
        f"{generated_folder}/{TRANSACTIONS}.parquet", f"{folder}/{TRANSACTIONS}.parquet"
    )
    assert run_and_list_files().isdisjoint(initial_files)


@pytest.mark.parametrize(
    "job", [jobs.event_reach, jobs.checkout_rate, jobs.keyword_affinity]
)
def test_splitting_hot_session_keys_preserves_results(
    spark, odd_folder, many_partitions, monkeypatch, job
):
    monkeypatch.setattr(
        jobs, "hot_key_splits", partial(hot_key_splits, rows_per_split=20)
    )
    assert_matches_sql(job(spark, odd_folder), odd_folder, job.__name__)


def test_approx_reach_is_exact_for_small_counts(spark, odd_folder):
    exact_sql = """
        SELECT event_name, coalesce(year(event_time)::VARCHAR, 'all'),
            count(DISTINCT session_id), count(DISTINCT customer_id)
        FROM click_stream LEFT JOIN shop_transactions USING (session_id)
        GROUP BY event_name, ROLLUP (year(event_time))"""
    assert_rows_equal(
        jobs.report_approx_event_reach(spark, odd_folder),
        to_sorted_rows(run_sql(odd_folder, exact_sql)),
    )


def test_approx_reach_is_close_for_large_counts_and_ignores_duplicates_and_partitioning(
    spark,
):
    ids = spark.range(90_000).selectExpr(
        "string(id) AS session_id", "id % 40000 AS customer_id", "id % 2 AS late"
    )
    clicks = ids.selectExpr(
        "session_id",
        "'CLICK' AS event_name",
        "make_date(2020 + int(late), 1, 1) AS event_time",
    )
    baseline = to_sorted_rows(
        journeys.estimate_event_reach(clicks.coalesce(1), ids, {})
    )
    estimates = [count for row in baseline for count in row[2:]]
    assert estimates == pytest.approx(
        [45_000, 20_000, 45_000, 20_000, 90_000, 40_000], rel=0.05
    )
    assert_rows_equal(
        journeys.estimate_event_reach(clicks.union(clicks).repartition(5), ids, {}),
        baseline,
    )


def test_age_histogram_handles_single_distinct_age(spark, odd_folder, tmp_path):
    customers = (
        read_pandas(odd_folder, CUSTOMERS)
        .dropna()
        .head(1)
        .assign(gender="F")
        .to_dict("records")
    )
    folder = write_tables(tmp_path, {CUSTOMERS: customers})
    shutil.copyfile(
        f"{odd_folder}/{TRANSACTIONS}.parquet", f"{folder}/{TRANSACTIONS}.parquet"
    )
    assert (
        assert_matches_sql(
            jobs.shopper_age_histogram(spark, folder), folder, "shopper_age_histogram"
        )
        == 20
    )


def test_cohort_matrix_matches_retention_rates(spark, odd_folder, tmp_path):
    retention = jobs.cohort_retention(spark, odd_folder, str(tmp_path))
    unpivoted = read_pandas(tmp_path, "cohort_matrix").melt("cohort_month").dropna()
    expected = [
        (cohort, int(column.removeprefix("month_")), rate)
        for cohort, column, rate in unpivoted.values
    ]
    assert_rows_equal(retention.drop("customers"), expected)


def test_publishes_all_reports_from_csv_exports(spark, odd_folder, tmp_path):
    csv_folder = export_csv(
        spark, odd_folder, tmp_path / "input", (CLICKS, TRANSACTIONS, CUSTOMERS)
    )
    lines = (
        read_pandas(odd_folder, "shop_catalog_lines").sort_values("line_no").raw_line
    )
    (tmp_path / "input" / "shop_catalog.csv").write_text(
        "\n".join([HEADER, *lines]), encoding="utf-8"
    )

    row_counts = dict(
        jobs.publish_shop_reports(spark, csv_folder, f"{tmp_path}/output").collect()
    )
    assert len(row_counts) == 18
    for name, count in row_counts.items():
        assert (
            assert_matches_sql(
                spark.read.parquet(f"{tmp_path}/output/{name}"), odd_folder, name
            )
            == count
        )
    assert read_pandas(tmp_path / "output", "source_counts").table_name.nunique() == 4


@pytest.mark.parametrize("tables", ["odd_folder", "empty_folder"])
def test_reports_handle_nulls_duplicates_skew_and_empty_sources(
    spark, request, tmp_path, monkeypatch, tables
):
    folder = request.getfixturevalue(tables)
    monkeypatch.setattr(
        jobs, "hot_key_splits", partial(hot_key_splits, rows_per_split=20)
    )
    for name, count in jobs.publish_shop_reports(
        spark, folder, str(tmp_path)
    ).collect():
        assert (
            assert_matches_sql(spark.read.parquet(f"{tmp_path}/{name}"), folder, name)
            == count
        )
    counts = (
        read_pandas(tmp_path, "source_counts").groupby("table_name").row_count.max()
    )
    assert (
        counts.to_dict()
        == {name: len(read_pandas(folder, name)) for name in counts.index}
        and len(counts) == 4
    )
