"""Tests for reading each input format and writing output safely. The edge-case strings are synthetic."""

from datetime import datetime
from itertools import product
from types import SimpleNamespace

import pytest

from tests.support import (
    assert_rows_equal,
    jobs_started,
    to_sorted_rows,
    session_settings,
)
from tillwise.concurrency import map_concurrently
from tillwise.sources import workspace
from tillwise.sources.delimited import read_csv, write_csv
from tillwise.sources.lines import read_numbered_lines
from tillwise.sources.output import Output
from tillwise.sources.schemas import SCHEMAS
from tillwise.sources.tables import (
    MULTILINE_SETTING,
    read_columnar,
    read_table,
    get_table_fingerprint,
)
from tillwise.sources.workspace import create_small_dataframe


@pytest.fixture
def small_blocks(spark):
    """Split small files into many input partitions to simulate large files."""
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        yield


@pytest.mark.parametrize("separator", [",", "\t"])
def test_arbitrary_text_round_trips_through_delimited_files(spark, tmp_path, separator):
    chars = [
        "",
        "a",
        ",",
        '"',
        "\\",
        "\t",
        "\n",
        "\r",
        " ",
        "#",
        "\0",
        "\ufeff",
        "\U0001f600",
    ]
    texts = [
        None,
        "NULL",
        "null",
        "\\N",
        "first",
        "x" * 100_000,
        *map("".join, product(chars, repeat=3)),
    ]
    rows = [(text, datetime(2022, 3, 13, 2, 30, 0, 1), text) for text in texts] + [
        (None, None, None)
    ]
    df = create_small_dataframe(
        spark, rows, "first string, time timestamp_ntz, last string"
    ).repartition(3)
    write_csv(df, str(tmp_path / "files"), separator)
    assert_rows_equal(
        read_csv(spark, str(tmp_path / "files"), df.schema, separator, multiline=True),
        rows,
    )


def test_all_tables_round_trip_through_text_exports(spark, generated_folder, tmp_path):
    def assert_round_trip(name: str) -> None:
        df = read_table(spark, generated_folder, name)
        extension, separator = ("tsv", "\t") if name == "households" else ("csv", ",")
        write_csv(df, f"{tmp_path}/{name}.{extension}", separator)
        assert_rows_equal(read_columnar(spark, str(tmp_path), name), to_sorted_rows(df))

    map_concurrently(spark, assert_round_trip, SCHEMAS)


def test_reads_single_csv_file_with_crlf_line_endings(spark, tmp_path):
    header = (
        "review_id,order_id,review_score,review_comment_title,review_comment_message"
    )
    header += ",review_creation_date,review_answer_timestamp"
    line = 'r,o,5,,"two\r\nlines",2018-01-02 00:00:00,2018-01-03T04:05:06.7'
    (tmp_path / "market_reviews.csv").write_bytes(f"{header}\r\n{line}\r\n".encode())
    ((*fields, message, created_at, answered_at),) = to_sorted_rows(
        read_table(spark, str(tmp_path), "market_reviews")
    )
    assert fields == ["r", "o", 5, None] and message.splitlines() == ["two", "lines"]
    assert (created_at, answered_at) == (
        datetime(2018, 1, 2),
        datetime(2018, 1, 3, 4, 5, 6, 700_000),
    )


@pytest.mark.parametrize(
    "text",
    [
        "n_name,n_nationkey,n_regionkey\n1,2,3\n",
        "n_nationkey,n_name,n_regionkey\nx,y,3\n",
    ],
)
def test_invalid_header_or_value_raises_instead_of_returning_null(
    spark, tmp_path, text
):
    (tmp_path / "nation.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_table(spark, str(tmp_path), "nation").collect()


def test_large_csv_with_unescaped_quote_is_partitioned_without_prescan(
    spark, tmp_path, small_blocks
):
    lines = ["n_nationkey,n_name,n_regionkey", '3,5" nail,4', *['1,"a, ""b""",2'] * 100]
    (tmp_path / "nation.csv").write_text("\n".join(lines))
    with jobs_started(spark) as started_jobs:
        df = read_table(spark, str(tmp_path), "nation")
    assert not started_jobs and df.rdd.getNumPartitions() > 1
    assert_rows_equal(df, [(3, '5" nail', 4), *[(1, 'a, "b"', 2)] * 100])


def test_multiline_values_require_multiline_setting(spark, tmp_path):
    (tmp_path / "nation.csv").write_text('n_nationkey,n_name,n_regionkey\n3,"c\nd",4\n')
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_table(spark, str(tmp_path), "nation").collect()
    with session_settings(spark, {MULTILINE_SETTING: "market_reviews, nation"}):
        assert_rows_equal(read_table(spark, str(tmp_path), "nation"), [(3, "c\nd", 4)])


def test_table_fingerprint_detects_file_changes_without_reading_contents(
    spark, tmp_path
):
    (folder := tmp_path / "nation.parquet").mkdir()
    fingerprints = [get_table_fingerprint(spark, str(tmp_path), "nation")]
    for name, content in [
        ("a", "no Parquet at all"),
        ("b", "nor this"),
        ("a", "rewritten"),
    ]:
        (folder / name).write_text(content)
        fingerprints.append(get_table_fingerprint(spark, str(tmp_path), "nation"))
    assert (
        len(set(fingerprints)) == 4
        and get_table_fingerprint(spark, str(tmp_path), "nation") == fingerprints[-1]
    )


def test_infers_types_when_schema_is_omitted(spark, tmp_path):
    (tmp_path / "any.csv").write_text("a,b,c\n1,0.5,x\n,,\n")
    assert read_csv(spark, str(tmp_path / "any.csv")).dtypes == [
        ("a", "int"),
        ("b", "double"),
        ("c", "string"),
    ]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table nation"):
        read_table(spark, str(tmp_path), "nation")


def test_lines_are_numbered_across_partitions_and_files(
    spark, tmp_path, many_partitions, small_blocks
):
    lines = ["x" * (i % 9) for i in range(300)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:50]) + "\n")
    (tmp_path / "b.txt").write_text("\n".join(lines[50:]) + "\n")
    assert_rows_equal(
        read_numbered_lines(spark, str(tmp_path)), enumerate(lines, start=1)
    )


def test_output_overwrites_only_its_own_tables(spark, tmp_path):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "keep.txt").write_text("keep")
    Output(spark, str(tmp_path)).write("numbers", spark.range(5))

    rerun_output = Output(spark, str(tmp_path))
    assert_rows_equal(rerun_output.write("numbers", spark.range(1)), [(0,)])
    with pytest.raises(FileExistsError):
        rerun_output.write("notes", spark.range(1))
    assert (tmp_path / "notes" / "keep.txt").read_text() == "keep"


def test_intermediate_output_defaults_to_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in Output.at(spark, None).folder


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
