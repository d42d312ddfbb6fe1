"""File utilities for any Hadoop-compatible file system. None of them deletes files."""

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the table at ``path`` has the ``_SUCCESS`` marker, which Spark writes last."""
    return exists(spark, f"{path}/_SUCCESS")


def mark_committed(spark: SparkSession, path: str) -> None:
    """Create the ``_SUCCESS`` marker for a table that needed post-processing after the write."""
    file_system, hadoop_path = _get_fs_and_path(spark, f"{path}/_SUCCESS")
    file_system.create(hadoop_path, True).close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute URI without a trailing slash."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/")


def is_subpath(spark: SparkSession, path: str, parent_dir: str) -> bool:
    """Return whether ``path`` equals or is under ``parent_dir``, comparing qualified paths."""
    return f"{qualify_path(spark, path)}/".startswith(
        f"{qualify_path(spark, parent_dir)}/"
    )


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a directory, atomically where supported. ``target`` must not already exist."""
    file_system, source = _get_fs_and_path(spark, path)
    _, destination = _get_fs_and_path(spark, target)
    file_system.mkdirs(destination.getParent())
    if file_system.exists(destination) or not file_system.rename(source, destination):
        raise OSError(f"could not move {path} to {target}")


def list_names(spark: SparkSession, path: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in a directory that match a glob, or ``[]`` if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return sorted(
        entry.getPath().getName()
        for entry in file_system.listStatus(hadoop_path, glob_filter)
    )


def listing_digest(spark: SparkSession, paths: Sequence[str]) -> list[int]:
    """Fingerprint ``paths`` to detect added, removed, resized or rewritten files."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    digest = "zeroifnull(bit_xor(xxhash64(path, length, modificationTime)))"
    return list(listing.selectExpr("count(*)", digest).first())


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small document, such as a model config, as a single line of JSON."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    content = (json.dumps(document) + "\n").encode()
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document written by `write_json`."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
