"""File listing and marker file helpers for Hadoop-compatible file systems. Nothing here deletes."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def find(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under ``directory`` that match a glob pattern."""
    escaped_dir = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", directory)
    fs, glob_path = get_filesystem_and_path(spark, f"{escaped_dir}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (status.getPath().toString() for status in fs.globStatus(glob_path) or ())
    return sorted("/".join(path.split("/")[-depth:]) for path in matches)


def find_first_data_file(spark: SparkSession, directory: str) -> str | None:
    """Return the path of one data file in an existing directory, without a full listing."""
    fs, hadoop_path = get_filesystem_and_path(spark, directory)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        name = statuses.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return f"{directory}/{name}"
    return None


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create a directory if it doesn't exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Create an empty file if it doesn't exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)
