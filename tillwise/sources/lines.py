"""Read text files as numbered lines, for exports too irregular for a CSV reader."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from tillwise.operators.running import with_row_number


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text as `line_no` (1-based) and `raw_line`. Numbering continues across files in path order."""
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("raw_line"),
    )
    return with_row_number(lines, "line_no", ["file", "block", "read_order"]).select(
        "line_no", "raw_line"
    )
