"""A merge-on-read Parquet table that supports upserts by key."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillwise.operators.grouping import first_per_key
from tillwise.sources.files import list_completed_subfolders, mark_complete
from tillwise.sources.workspace import create_small_dataframe

_CHANGES, _SNAPSHOT = "changes", "snapshot"


@dataclass(frozen=True)
class KeyedTable:
    """A table that writes each batch of changes to its own folder and resolves the latest row per key on read.

    Write cost scales with the batch size rather than the table size, and an interrupted write cannot corrupt
    committed data. Every `max_parts` batches the table is compacted into a full snapshot, after which older
    folders are no longer read.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    max_parts: int = 16

    def _all_parts(self) -> list[tuple[int, str]]:
        parsed_names = (
            name.split("-")
            for name in list_completed_subfolders(self.spark, self.folder)
        )
        return sorted(
            (int(batch_id), part_type) for batch_id, part_type in parsed_names
        )

    def _parts(self) -> list[tuple[int, str]]:
        """Return `(batch_id, part_type)` for the latest snapshot and all subsequent changes, oldest first."""
        parts = self._all_parts()
        latest_snapshot_id = max(
            (batch_id for batch_id, part_type in parts if part_type == _SNAPSHOT),
            default=0,
        )
        return [part for part in parts if part[0] >= latest_snapshot_id]

    def _path(self, batch_id: int, part_type: str) -> str:
        return f"{self.folder}/{batch_id:09d}-{part_type}"

    def _load(self, parts: list[tuple[int, str]]) -> list[DataFrame]:
        return [
            self.spark.read.schema(self.schema).parquet(self._path(*part))
            for part in parts
        ]

    def _merged(self, dfs_oldest_first: list[DataFrame]) -> DataFrame:
        if len(dfs_oldest_first) == 1:
            return dfs_oldest_first[0]
        dfs_with_age = [
            df.withColumn("_age", lit(age))
            for age, df in enumerate(reversed(dfs_oldest_first))
        ]
        return first_per_key(
            reduce(DataFrame.unionByName, dfs_with_age), self.keys, ["_age"]
        ).select(*self.schema.names)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        parts = self._parts()
        return (
            self._merged(self._load(parts))
            if parts
            else create_small_dataframe(self.spark, [], self.schema.toDDL())
        )

    def superseded_folders(self) -> list[str]:
        """Return the folders older than the latest snapshot, which the table's owner may delete in any order.

        They are not deleted automatically, because a reader that started before that snapshot may still need them.
        """
        active_parts = self._parts()
        return [
            self._path(*part)
            for part in self._all_parts()
            if active_parts and part < active_parts[0]
        ]

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Insert rows with new keys and replace those with existing keys. Replaying a committed batch is idempotent."""
        parts = self._parts()
        if parts and batch_id <= parts[-1][0]:
            # Force evaluation with a noop write; streaming state only advances if the batch is computed.
            changes_df.write.format("noop").mode("overwrite").save()
            return
        if len(parts) < self.max_parts:
            output_df = changes_df
            path = self._path(batch_id, _CHANGES)
        else:
            output_df = self._merged([*self._load(parts), changes_df])
            path = self._path(batch_id, _SNAPSHOT)
        output_df.write.mode("overwrite").parquet(path)
        mark_complete(self.spark, path)
