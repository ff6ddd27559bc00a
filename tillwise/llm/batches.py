"""Helpers for applying vectorized functions to a text column in size-bounded slices of rows."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tillwise.llm.arrays import split_by_weight

SLICE_BYTES = 1 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Fixed overhead added to the size of every text, even an empty one, as some costs are per row rather than per byte.
_BYTES_PER_TEXT = 1 << 10


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already sets a limit. This does not affect results.

    Each batch is buffered several times off-heap, and text data fills Spark's default batch size of 64 MB.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, "4m")


def sanitize_text(column_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column_name).cast("string")), lit(""))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split rows into consecutive slices of at most `max_bytes`. An oversized text stays intact in its own slice."""
    return split_by_weight(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_TEXT, max_bytes
    )


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *extra_columns: Column | str,
    max_bytes: int = SLICE_BYTES
) -> Column:
    """Apply `func` as an Arrow UDF to slices of `text` and any `extra_columns`. Other columns stay in the JVM."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in text_slices(columns[0], max_bytes):
                yield func(*[column[row_slice] for column in columns]).cast(arrow_type)

    return arrow_udf(process_batches, return_type)(sanitize_text(), *extra_columns)
