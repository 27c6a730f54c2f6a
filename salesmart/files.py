"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    file_system, path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def create_empty_file(spark: SparkSession, uri: str) -> None:
    """Create an empty file, failing if it already exists."""
    file_system, path = resolve_hadoop_path(spark, uri)
    file_system.create(path, False).close()


def resolve_hadoop_path(spark: SparkSession, uri: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
