"""Filesystem access for folders, from the Spark driver or executors."""

from __future__ import annotations

from pyspark.sql import SparkSession


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a full URI, resolved as Spark resolves it: without a scheme, on the default filesystem."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return hadoop_path.makeQualified(filesystem.getUri(), filesystem.getWorkingDirectory()).toString()


def filesystem(uri: str):
    """A pyarrow filesystem and path for a folder URI, as ``qualified`` returns it."""
    from pyarrow import fs as pafs

    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri)
