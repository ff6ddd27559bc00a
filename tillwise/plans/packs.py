"""Batch publishing of reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillwise.concurrency import map_concurrently
from tillwise.sources.output import Output
from tillwise.sources.workspace import create_small_dataframe


def publish_pack(output: Output, reports: Mapping[str, DataFrame]) -> DataFrame:
    """Write each report to its own table and return each `report` name with the written table's `row_count`."""
    row_counts = map_concurrently(
        output.spark, lambda name: output.write(name, reports[name]).count(), reports
    )
    return create_small_dataframe(
        output.spark, zip(reports, row_counts), "report string, row_count bigint"
    )
