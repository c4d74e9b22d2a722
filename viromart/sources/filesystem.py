"""Lightweight metadata operations on any Hadoop file system available to the Spark session."""

from __future__ import annotations

import uuid
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded URI of ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def from_uri(uri: str) -> str:
    """Decode a percent-encoded URI into a normalized path suitable for string comparison."""
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, normalized by :func:`from_uri`."""
    return from_uri(to_uri(spark, path))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the immediate subfolders of ``folder``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(hadoop_path)
    return sorted(
        status.getPath().getName() for status in statuses if status.isDirectory()
    )


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the last file in sort order that matches a glob, or None if none match."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def create_temp_folder(spark: SparkSession, folder: str) -> None:
    """Create a new folder and register it for deletion on application exit."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def remove_temp_folder(spark: SparkSession, folder: str) -> None:
    """Delete a temporary folder created by this application. Any other path is ignored."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``, which must not exist."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise FileExistsError(target)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    temp_path = f"{path.rpartition('/')[0]}/.pending-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)
