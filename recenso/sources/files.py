"""File utilities for any Hadoop-compatible file system available to the Spark session."""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that equivalent paths compare equal."""
    hadoop_path, fs = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under `folder` that match a glob pattern, or an empty list if the folder is missing."""
    glob, fs = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(status.getPath().toString() for status in fs.globStatus(glob) or [])


def exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def move(spark: SparkSession, path: str, target_path: str) -> None:
    (source, fs), (target, _) = _resolve_hadoop_path(spark, path), _resolve_hadoop_path(
        spark, target_path
    )
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"Could not move {path} to {target_path}")


def concatenate(
    spark: SparkSession, parts: Iterable[tuple[str, int]], path: str
) -> None:
    """Stream files, each from its given byte offset, into a single file, overwriting it if it exists."""
    target, target_fs = _resolve_hadoop_path(spark, path)
    if target_fs.getUri().getScheme() == "file":
        # Use the raw file system to avoid writing a checksum file next to the output.
        target_fs = target_fs.getRawFileSystem()
    with closing(target_fs.create(target, True)) as output:
        for part_path, offset in parts:
            source, source_fs = _resolve_hadoop_path(spark, part_path)
            with closing(source_fs.open(source)) as stream:
                stream.seek(offset)
                stream.transferTo(output)


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder under `parent` and delete it recursively on exit."""
    folder = f"{parent}/_incoming-{uuid.uuid4().hex}"
    hadoop_path, fs = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)
