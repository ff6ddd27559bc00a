"""CSV and TSV readers and writers that round-trip data losslessly.

The dialect is RFC 4180 with a header: quotes are doubled, null is an empty field and an empty string is `""`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',  # The default is NUL, which would be dropped from quoted values.
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads an empty field, and any string equal to `nullValue`, as null. The default is the empty
# string, which would turn `""` into null as well. Unicode reserves these characters for internal use.
_NULL_SENTINEL = "\ufdd0null\ufdd1"

# Multiline files are not splittable (each is read by a single task), so cap the file size.
ROWS_PER_FILE = 1_000_000


def csv_read_options(separator: str, multiline: bool) -> dict[str, object]:
    """Return options for batch and streaming reads. A header mismatch or malformed value fails the job."""
    return {
        **_CSV_OPTIONS,
        "sep": separator,
        "multiLine": multiline,
        "nullValue": _NULL_SENTINEL,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    separator: str = ",",
    multiline: bool = False,
) -> DataFrame:
    """Read a delimited file or folder. Without `schema`, types are inferred in an extra pass.

    Large files are split across tasks unless `multiline` is set to allow line breaks in quoted values.
    """
    reader = spark.read.options(**csv_read_options(separator, multiline))
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def write_csv(
    df: DataFrame, path: str, separator: str = ",", mode: str = "errorifexists"
) -> None:
    """Write a folder of delimited UTF-8 files, each with a header."""
    writer = df.write.options(
        **_CSV_OPTIONS,
        sep=separator,
        lineSep="\n",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=ROWS_PER_FILE,
    )
    writer.mode(mode).csv(path)
