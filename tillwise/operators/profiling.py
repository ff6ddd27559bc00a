"""Data profiling: row counts, nulls, duplicates, summary statistics and data quality checks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    explode,
    lit,
    map_from_arrays,
    min_by,
    struct,
    when,
    zeroifnull,
)

from tillwise.functions.numbers import percent, sample_stddev
from tillwise.operators.quantiles import cumulative_counts, quartiles
from tillwise.operators.reshaping import NamedColumns, unpivot_columns, union_tables
from tillwise.sources.workspace import create_small_dataframe


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `row_count` and `null_count` for every column of the given tables, scanning each table once."""

    def count_nulls(df: DataFrame) -> DataFrame:
        nulls = array(*[F.count("*") - F.count(column) for column in df.columns])
        totals = df.agg(
            F.count("*").alias("row_count"),
            map_from_arrays(lit(df.columns), nulls).alias("nulls"),
        )
        return totals.select(
            explode("nulls").alias("column_name", "null_count"), "row_count"
        )

    counts = union_tables(
        {name: count_nulls(df) for name, df in tables.items()}, "table_name"
    )
    return counts.select("table_name", "column_name", "row_count", "null_count")


def repeated_rows(df: DataFrame) -> Column:
    """Return a scalar subquery counting duplicate rows, excluding first occurrences. Nulls compare as equal."""
    occurrences = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return occurrences.agg(zeroifnull(F.sum(col("_copies") - 1))).scalar()


def _value_counts(df: DataFrame, columns: NamedColumns) -> DataFrame:
    unpivoted = unpivot_columns(df, columns, "column_name", "string")
    return unpivoted.groupBy("column_name", "value").agg(F.count("*").alias("cells"))


def _column_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column name, so summaries list every column even for an empty table."""
    return create_small_dataframe(
        df.sparkSession, [(column,) for column in columns], "column_name string"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null and exact distinct counts, `is_constant`, and the table's duplicate row count."""
    # Values are compared as strings, so add 0.0 to normalize -0.0 to 0.0.
    normalized = {
        column: col(column) + 0.0 if dtype in ("float", "double") else column
        for column, dtype in df.dtypes
    }
    names = _column_names(df, df.columns)
    counts = _value_counts(df, normalized).unionByName(names, allowMissingColumns=True)
    profile = counts.groupBy("column_name").agg(
        zeroifnull(F.sum("cells")).alias("row_count"),
        zeroifnull(F.sum(when(col("value").isNull(), col("cells")))).alias(
            "null_count"
        ),
        F.count("value").alias("distinct_count"),
        (F.count("value") == 1).alias("is_constant"),
    )
    return profile.withColumn("repeated_rows", repeated_rows(df))


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min, max and exact quartiles, ignoring nulls."""
    unpivoted = unpivot_columns(df, columns, "column_name", "double")
    with_all_columns = unpivoted.unionByName(
        _column_names(df, columns), allowMissingColumns=True
    )
    summary = with_all_columns.groupBy("column_name").agg(
        F.count("value").alias("value_count"),
        avg("value").alias("mean"),
        sample_stddev("value").alias("std"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    )
    quartile_stats = (
        cumulative_counts(unpivoted, "value", ["column_name"])
        .groupBy("column_name")
        .agg(*quartiles())
    )
    return summary.join(quartile_stats, "column_name", "left").select(
        "column_name",
        "value_count",
        "mean",
        "std",
        "minimum",
        "q1",
        "median",
        "q3",
        "maximum",
    )


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, distinct count, mode and mode frequency. Ties go to the value that sorts first."""
    non_null_counts = _value_counts(df, columns).filter(col("value").isNotNull())
    summary = non_null_counts.groupBy("column_name").agg(
        F.sum("cells").alias("value_count"),
        F.count("*").alias("distinct_count"),
        min_by("value", struct(-col("cells"), "value")).alias("top_value"),
        F.max("cells").alias("top_count"),
    )
    with_all_columns = _column_names(df, columns).join(summary, "column_name", "left")
    return with_all_columns.fillna(0, ["value_count", "distinct_count", "top_count"])


def run_quality_checks(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Return one row per check with its `row_count` and `percent`. Each check is an aggregate that counts rows."""
    totals = df.agg(
        F.count("*").alias("_rows"),
        *[count.alias(name) for name, count in checks.items()]
    )
    results = unpivot_columns(
        totals, list(checks), "check_name", "bigint", keep=["_rows"]
    )
    return results.select(
        "check_name",
        col("value").alias("row_count"),
        percent("value", "_rows").alias("percent"),
    )


def key_overlap(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Summarize referential integrity in one row: matched keys, orphaned child keys and rows, unused parent keys."""

    def count_by_key(df: DataFrame, name: str) -> DataFrame:
        return (
            df.filter(col(key).isNotNull()).groupBy(key).agg(F.count("*").alias(name))
        )

    key_counts = count_by_key(child_df, "uses").join(
        count_by_key(parent_df, "entries"), key, "full"
    )
    is_orphaned = col("entries").isNull()
    is_unused = col("uses").isNull()
    return key_counts.agg(
        count_if(~is_orphaned & ~is_unused).alias("matched_keys"),
        count_if(is_orphaned).alias("dangling_keys"),
        zeroifnull(F.sum(when(is_orphaned, col("uses")))).alias("dangling_rows"),
        count_if(is_unused).alias("unused_keys"),
    )
