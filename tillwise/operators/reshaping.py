"""Reshaping between wide and long formats."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, when, zeroifnull

from tillwise.functions import ColumnOrName, as_column

NamedColumns = Sequence[str] | Mapping[str, ColumnOrName]


def unpivot_columns(
    df: DataFrame,
    columns: NamedColumns,
    name: str,
    value_type: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot `columns` to long format, returning the `keep` columns, the source column name in `name`, and `value`."""
    expressions = (
        columns
        if isinstance(columns, Mapping)
        else {column: column for column in columns}
    )
    stack_args = []
    for label, expression in expressions.items():
        stack_args += [lit(label), as_column(expression).cast(value_type)]
    return df.select(
        *keep, stack(lit(len(expressions)), *stack_args).alias(name, "value")
    )


def union_tables(tables: Mapping[object, DataFrame], name: str) -> DataFrame:
    """Union tables with the same columns, adding a leading column `name` that identifies each row's source table."""
    labelled = [
        table.select(lit(label).alias(name), "*") for label, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, labelled)


def pivot_count_columns(
    key: ColumnOrName, values: Iterable, prefix: str, weight: Column | int = 1
) -> list[Column]:
    """Return aggregates that pivot counts into one `<prefix><value>` column per value, with 0 for absent values."""
    key = as_column(key)
    return [
        zeroifnull(F.sum(when(key == value, weight))).alias(f"{prefix}{value}")
        for value in values
    ]


def with_total_row(counts: DataFrame, key: str, label: str = "Total") -> DataFrame:
    """Append a grand total row, labelled in the `key` column. Unlike a rollup, this adds it even for empty input."""
    measures = [column for column in counts.columns if column != key]
    sum_exprs = [zeroifnull(F.sum(column)).alias(column) for column in measures]
    total_row = counts.agg(lit(label).alias(key), *sum_exprs)
    return counts.withColumn(key, col(key).cast("string")).unionByName(total_row)
