"""Publish a job's output tables."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.concurrency import map_concurrently
from tillwise.sources import delimited
from tillwise.sources.files import exists, touch
from tillwise.sources.workspace import generate_temp_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Output:
    """An output folder with one subfolder per published table.

    Republishing a table overwrites it. Other content is never overwritten, even if its name matches a table's.
    Every write returns the table read back from storage, so downstream steps do not recompute it.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> "Output":
        """Create an `Output` for `folder`, defaulting to a new temporary folder on shared storage."""
        return cls(spark, folder or generate_temp_path(spark, "output"))

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}"

    def _claim(self, name: str) -> str:
        """Create the table's ownership marker before a write and return its path. Raise if it exists unmarked."""
        marker_path = f"{self.folder}/_published_{name}"
        if exists(self.spark, self.path(name)) and not exists(self.spark, marker_path):
            raise FileExistsError(
                f"{self.path(name)} was not published by a job and will not be replaced"
            )
        touch(self.spark, marker_path)
        log.info("publishing %s", self.path(name))
        return self.path(name)

    def stamp(self, name: str, version: str) -> None:
        """Write a marker recording a completed table's input version. Overwriting the table removes the marker."""
        touch(self.spark, f"{self.path(name)}/_MADE_FROM_{version}")

    def is_stamped(self, name: str, version: str) -> bool:
        """Return whether the table is complete and was built from the given input version."""
        return exists(self.spark, f"{self.path(name)}/_MADE_FROM_{version}")

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Publish one Parquet table."""
        df.write.mode("overwrite").parquet(self._claim(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish independent Parquet tables concurrently."""
        written = map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, written))

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Publish one table as CSV files with headers."""
        delimited.write_csv(df, self._claim(name), mode="overwrite")
        return self.read_csv(name, df.schema)

    def read_csv(self, name: str, schema: StructType) -> DataFrame:
        """Read a table published by `write_csv`."""
        return delimited.read_csv(self.spark, self.path(name), schema, multiline=True)
