"""Readers for named input tables.

An input folder stores each table as `<name>.parquet`, `<name>.csv` or `<name>.tsv`; each may be a single file
or a folder of files. All three formats are read with the declared schema, without schema inference.

`MULTILINE_TABLES` declares which CSV/TSV tables may contain multiline records. The session setting
`MULTILINE_SETTING`, a comma-separated list of table names, overrides that default for every job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64, zeroifnull

from tillwise.sources.delimited import csv_read_options, read_csv
from tillwise.sources.files import exists
from tillwise.sources.schemas import MULTILINE_TABLES, SCHEMAS
from tillwise.sources.workspace import generate_temp_path

MULTILINE_SETTING = "spark.tillwise.multilineTables"

_SEPARATORS = {"csv": ",", "tsv": "\t"}
_EXTENSIONS = ("parquet", *_SEPARATORS)


def _detect_extension(spark: SparkSession, folder: str, table_name: str) -> str:
    for extension in _EXTENSIONS:
        if exists(spark, f"{folder}/{table_name}.{extension}"):
            return extension
    raise FileNotFoundError(
        f"{folder} holds no table {table_name} as any of: {', '.join(_EXTENSIONS)}"
    )


def _is_multiline(spark: SparkSession, table_name: str) -> bool:
    return table_name in spark.conf.get(
        MULTILINE_SETTING, ",".join(MULTILINE_TABLES)
    ).replace(" ", "").split(",")


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Load a table from the input folder lazily, without scanning any rows."""
    extension = _detect_extension(spark, folder, table_name)
    path = f"{folder}/{table_name}.{extension}"
    if extension == "parquet":
        return spark.read.schema(SCHEMAS[table_name]).parquet(path)
    return read_csv(
        spark,
        path,
        SCHEMAS[table_name],
        _SEPARATORS[extension],
        _is_multiline(spark, table_name),
    )


def read_columnar(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table for repeated scans, staging CSV/TSV input as Parquet first."""
    df = read_table(spark, folder, table_name)
    if _detect_extension(spark, folder, table_name) == "parquet":
        return df
    staging_path = generate_temp_path(spark, table_name)
    df.write.parquet(staging_path)
    return spark.read.schema(df.schema).parquet(staging_path)


def get_table_fingerprint(spark: SparkSession, folder: str, table_name: str) -> str:
    """Return a hash that changes when a table file is added, removed or rewritten. Only file metadata is read."""
    path = f"{folder}/{table_name}.{_detect_extension(spark, folder, table_name)}"
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.agg(
        F.hex(zeroifnull(bit_xor(xxhash64("path", "length", "modificationTime"))))
    ).first()[0]


def read_stream(
    spark: SparkSession, folder: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a file stream, processing the oldest files first."""
    extension = _detect_extension(spark, folder, table_name)
    # The file stream source rejects a single-file path but accepts a glob, which also matches a folder.
    pattern = f"{folder}/{{{table_name}.{extension}}}"
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    if extension == "parquet":
        return reader.parquet(pattern)
    return reader.options(
        **csv_read_options(_SEPARATORS[extension], _is_multiline(spark, table_name))
    ).csv(pattern)
