"""Helpers for finding test data, building small tables and comparing results."""

import math
import os
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.sources.delimited import write_csv
from tillwise.sources.schemas import SCHEMAS
from tillwise.sources.tables import read_table
from tillwise.sql_definitions import build_sql_query


def data_folder(scale: str) -> str:
    """Return the folder of generated tables for a scale factor, such as `sf0.01`."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def jobs_started(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of Spark jobs started inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def write_tables(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write tables to an input folder as Parquet. Columns missing from a row are null."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def export_csv(
    spark: SparkSession,
    source: str,
    folder: Path,
    names: Iterable[str],
    extension: str = "csv",
) -> str:
    """Export input tables to a new input folder as CSV or TSV."""
    for name in names:
        write_csv(
            read_table(spark, source, name),
            f"{folder}/{name}.{extension}",
            "," if extension == "csv" else "\t",
        )
    return str(folder)


def read_pandas(folder: str | Path, name: str) -> pd.DataFrame:
    """Read an input or output table into pandas without using Spark."""
    table_path = Path(folder) / name
    return pq.read_table(
        table_path if table_path.exists() else f"{table_path}.parquet"
    ).to_pandas()


def to_pandas(rows: DataFrame) -> pd.DataFrame:
    """Collect a small Spark DataFrame into pandas."""
    return rows.toArrow().to_pandas()


def run_sql(folder: str, query: str) -> pa.Table:
    """Run DuckDB SQL over the tables of an input folder."""
    with duckdb.connect() as connection:
        for file in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(file / "*.parquet" if file.is_dir() else file)
            ).create_view(file.stem)
        return connection.sql(query).to_arrow_table()


def run_sql_definition(folder: str, definition: str) -> pd.DataFrame:
    """Run a named SQL definition and return the result as a pandas DataFrame."""
    return run_sql(folder, build_sql_query(definition)).to_pandas()


def _sort_key(row: Sequence) -> tuple:
    row = [value.item() if isinstance(value, np.generic) else value for value in row]
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), [
        float(f"{value:.6g}") for value in row if isinstance(value, float)
    ]


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, sorted deterministically by value."""
    columns = (table.toArrow() if isinstance(table, DataFrame) else table).columns
    return sorted(zip(*[column.to_pylist() for column in columns]), key=_sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order and floating-point rounding error."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert rows_match, f"\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, folder: str, definition: str) -> int:
    """Assert that a result's columns, types and rows match its SQL definition, and return the row count."""
    actual = result_df.toArrow()
    expected = run_sql(folder, build_sql_query(definition))
    types, expected_types = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    )
    assert types == expected_types, f"\nfound  {types}\nwanted {expected_types}"
    assert_rows_equal(actual, to_sorted_rows(expected))
    return actual.num_rows


def physical_plan(rows: DataFrame) -> str:
    """Return the formatted physical plan: a tree of numbered operators, followed by the details of each."""
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


def count_table_scans(rows: DataFrame, table: str) -> int:
    """Count scans of a table in the final adaptive plans of an already collected DataFrame, including subqueries."""
    plan = physical_plan(rows)
    final_plans = "".join(
        re.findall(r"(?s)== Final Plan ==(.*?)== Initial Plan ==", plan)
    )
    scan_ids = re.findall(
        rf"\((\d+)\) Scan parquet.*\n(?:.+\n)*?Location: .*/{table}\.parquet", plan
    )
    return len(set(scan_ids) & set(re.findall(r"Scan parquet +\((\d+)\)", final_plans)))
