"""Tests for streaming tables across micro-batches, restarts, failures and duplicate deliveries."""

import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    export_csv,
    physical_plan,
    write_tables,
)
from tillwise.sources.tables import read_stream
from tillwise.sources.workspace import create_small_dataframe
from tillwise.streaming import aggregates, jobs
from tillwise.streaming.keyed_table import KeyedTable


@pytest.fixture
def deliver(odd_folder, tmp_path):
    """Return a function that writes selected thirds of an edge-case table to the input folder.

    The table's rows, including duplicates, are in random order.
    """

    def write_chunks(name: str, *chunk_ids: int) -> str:
        table = pq.read_table(f"{odd_folder}/{name}.parquet")
        landing_dir = tmp_path / "input" / f"{name}.parquet"
        landing_dir.mkdir(parents=True, exist_ok=True)
        for chunk_id in chunk_ids:
            file = landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
            pq.write_table(table.take(list(range(chunk_id, len(table), 3))), file)
        return str(landing_dir.parent)

    return write_chunks


@pytest.mark.parametrize(
    "job, source",
    [
        (jobs.stream_session_summary, "click_stream"),
        (jobs.stream_daily_event_counts, "click_stream"),
        (jobs.stream_rfm_upsert, "shop_transactions"),
        (jobs.stream_experiment_monitor, "ad_responses"),
    ],
)
def test_restarted_stream_counts_late_and_duplicate_rows_once(
    spark, deliver, tmp_path, job, source
):
    output = str(tmp_path / "output")
    folder = deliver(source, 2)
    assert_matches_sql(job(spark, folder, output), folder, job.__name__)
    deliver(source, 0, 2, 1)
    assert_matches_sql(
        job(spark, folder, output, files_per_batch=2), folder, job.__name__
    )


@pytest.mark.parametrize("after_writing", [False, True])
def test_failed_batch_is_replayed_without_double_counting(
    spark, deliver, tmp_path, monkeypatch, after_writing
):
    folder = deliver("shop_transactions", 0, 1, 2)
    output = str(tmp_path / "output")
    upsert = KeyedTable.upsert

    def failing_upsert(table, changes, batch_id):
        if batch_id == 0 or after_writing:
            upsert(table, changes, batch_id)
        if batch_id == 1:
            raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        jobs.stream_rfm_upsert(spark, folder, output, files_per_batch=1)
    assert_matches_sql(
        jobs.stream_rfm_upsert(spark, folder, output), folder, "stream_rfm_upsert"
    )


def test_merge_on_read_table_upserts_compacts_and_ignores_incomplete_and_replayed_batches(
    spark, tmp_path
):
    def make_df(*pairs):
        return create_small_dataframe(spark, pairs, "key int, value string")

    table = KeyedTable(spark, str(tmp_path), make_df().schema, ["key"], max_parts=2)
    assert_rows_equal(table.read(), [])
    for batch_id, changes in enumerate(
        [[(1, "a"), (2, "b")], [(1, None)], [(3, "c")], [(2, "d")]]
    ):
        table.upsert(make_df(*changes), batch_id)
    table.upsert(make_df((2, "b")), 0)

    # Simulate partial output from an interrupted write.
    (tmp_path / "000000004-changes").mkdir()
    (tmp_path / "000000004-changes" / "part-0.parquet").write_text("cut off")
    assert_rows_equal(table.read(), [(1, None), (2, "d"), (3, "c")])
    assert {file.split("/")[-2] for file in table.read().inputFiles()} == {
        "000000002-snapshot",
        "000000003-changes",
    }
    assert table.superseded_folders() == [
        f"{tmp_path}/00000000{batch_id}-changes" for batch_id in (0, 1)
    ]


@pytest.mark.parametrize(
    "aggregate, source",
    [
        (aggregates.session_summary, "click_stream"),
        (aggregates.daily_event_counts, "click_stream"),
        (aggregates.customer_totals, "shop_transactions"),
        (aggregates.daily_arm_results, "ad_responses"),
    ],
)
def test_streaming_plan_deduplicates_without_python_operators(
    spark, odd_folder, aggregate, source
):
    plan = physical_plan(
        aggregate(read_stream(spark, odd_folder, source, files_per_batch=1))
    )
    assert "StreamingDeduplicate" in plan and not re.search("Python|Arrow|Pandas", plan)


def test_session_summary_does_not_shuffle_event_names(spark, odd_folder):
    summary = aggregates.session_summary(
        read_stream(spark, odd_folder, "click_stream", files_per_batch=1)
    )
    shuffle_inputs = re.findall(r"Exchange\nInput (.*)", physical_plan(summary))
    assert len(shuffle_inputs) == 2 and not re.search(
        "event_name|event_metadata", "".join(shuffle_inputs)
    )


def test_session_summary_counts_events_with_null_name_session_or_time(spark, tmp_path):
    start = datetime(2022, 1, 1)
    end = datetime(2022, 1, 1, 0, 0, 1, 500_000)
    # Synthetic events, some deliberately malformed.
    events = [
        *[("e2", "s", "ADD_TO_CART", start, "WEB")] * 2,
        ("e1", "s", None, start, None),
        ("e3", "s", "booking", end, "WEB"),
        *[("e4", None, "BOOKING", None, "MOBILE")] * 2,
    ]
    columns = ("event_id", "session_id", "event_name", "event_time", "traffic_source")
    folder = write_tables(
        tmp_path, {"click_stream": [dict(zip(columns, event)) for event in events]}
    )
    expected = [
        ("s", start, end, 1.5, 3, 1, 0, None),
        (None, None, None, None, 1, 0, 1, "MOBILE"),
    ]
    assert_rows_equal(jobs.stream_session_summary(spark, folder), expected)


def test_uses_disk_backed_state_store_without_changing_session_config(
    spark, odd_folder, tmp_path
):
    jobs.stream_experiment_monitor(spark, odd_folder, str(tmp_path))
    assert list(tmp_path.glob("*/progress/state/**/*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_streams_from_csv_files(spark, odd_folder, tmp_path):
    csv_folder = export_csv(spark, odd_folder, tmp_path, ["ad_responses"])
    assert_matches_sql(
        jobs.stream_experiment_monitor(spark, csv_folder),
        odd_folder,
        "stream_experiment_monitor",
    )


def test_updating_existing_table_without_checkpoint_raises(spark, odd_folder, tmp_path):
    (tmp_path / "customer_totals" / "table").mkdir(parents=True)
    with pytest.raises(ValueError, match="cannot be updated"):
        jobs.stream_rfm_upsert(spark, odd_folder, str(tmp_path))
