"""Helpers for the Hadoop FileSystem API, which PySpark doesn't expose."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def partition_columns(spark: SparkSession, folder: str) -> list[str]:
    """Infer a table's partition columns from the first partition folder at each level."""
    fs, pattern = _resolve_hadoop_path(spark, f"{folder}/*=*")
    for status in fs.globStatus(pattern) or ():
        if status.isDirectory():
            name = status.getPath().getName()
            return [
                name.partition("=")[0],
                *partition_columns(spark, f"{folder}/{name}"),
            ]
    return []


def partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """List the ``<column>=<value>`` partition values that have only word characters and dashes."""
    fs, pattern = _resolve_hadoop_path(spark, f"{folder}/{column}=*")
    statuses = fs.globStatus(pattern)
    # Fetch the listing from the JVM as one string, so it takes one Py4J call regardless of size.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = _get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return re.findall(rf"/{column}=([\w-]+)[,}}]", listing)


def read_or_create_text_file(
    spark: SparkSession, path: str, default: str | None
) -> str | None:
    """Read a small text file. If it is missing, write ``default`` (unless None) and return it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        with closing(fs.open(hadoop_path)) as stream:
            return stream.readAllBytes().decode()
    if default is not None:
        _, temp_path = _resolve_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}")
        with closing(fs.create(temp_path)) as stream:
            stream.write(default.encode())
        fs.rename(temp_path, hadoop_path)
    return default


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location in any session."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a full URI. Paths without a scheme use Spark's default file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Return a URI that tasks can open with Arrow, mapping Hadoop's s3a scheme to s3."""
    return re.sub(r"\As3a:", "s3:", qualified_uri(spark, path))


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder under ``parent`` and delete it on exit."""
    folder = f"{parent.rstrip('/')}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)
