"""Path and marker file utilities for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.createNewFile(hadoop_path)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write a `_SUCCESS` marker to a folder. Spark writes one by default, but the cluster may disable this."""
    touch(spark, f"{folder}/_SUCCESS")


def list_completed_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of subfolders that have a `_SUCCESS` marker, which excludes partial writes."""
    file_system, marker_glob = _get_fs_and_path(spark, f"{folder}/*/_SUCCESS")
    return [
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(marker_glob) or []
    ]
