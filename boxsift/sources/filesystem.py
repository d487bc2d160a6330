"""Small-file utilities for the session's configured Hadoop file system."""

import glob
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return True if a file or directory exists at the location."""
    filesystem, path = resolve_path(spark, location)
    return filesystem.exists(path)


def is_within(spark: SparkSession, location: str, directory: str) -> bool:
    """Return True if the location is `directory` or a path under it."""
    resolved = (resolve_path(spark, raw_path) for raw_path in (location, directory))
    location_uri, directory_uri = (
        f"{filesystem.makeQualified(path).toString()}/" for filesystem, path in resolved
    )
    return location_uri.startswith(directory_uri)


def split_glob(spark: SparkSession, location: str) -> tuple[list[str], str | None]:
    """Split a location into the directory URIs to list and an optional file name or glob to match in them."""
    filesystem, path = resolve_path(spark, location)
    path = filesystem.makeQualified(path)
    if filesystem.isDirectory(path):
        return [path.toUri().toASCIIString()], None
    if filesystem.isFile(path):
        return [path.getParent().toUri().toASCIIString()], path.getName()
    parents = (
        filesystem.globStatus(path.getParent()) if glob.has_magic(location) else None
    )
    if not (
        directories := [
            status.getPath().toUri().toASCIIString()
            for status in parents or ()
            if status.isDirectory()
        ]
    ):
        raise FileNotFoundError(location)
    return directories, path.getName()


def is_file(spark: SparkSession, location: str) -> bool:
    """Return True if the location exists and is not a directory."""
    filesystem, path = resolve_path(spark, location)
    return filesystem.isFile(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List a directory's entry names non-recursively, or return an empty list if it does not exist."""
    filesystem, path = resolve_path(spark, directory)
    if not filesystem.exists(path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(path)]


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, path = resolve_path(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a small file atomically by renaming a temporary file. Raise FileExistsError if the target exists."""
    filesystem, path = resolve_path(spark, location)
    _, temp_path = resolve_path(spark, f"{location}.{uuid.uuid4().hex}.draft")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if filesystem.exists(path) or not filesystem.rename(temp_path, path):
        raise FileExistsError(location)
