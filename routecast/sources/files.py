"""File and folder utilities for any Hadoop-compatible file system that Spark is configured to use."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# By default, a file stream ignores files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"

_SEPARATOR = "\0"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme and host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the full paths under ``folder`` that match a glob, in sorted order."""
    matches = _glob(spark, folder, pattern)
    java = spark._jvm.java
    hadoop = spark._jvm.org.apache.hadoop
    if not matches:
        return []
    # Fetch the paths as a single string, because one Py4J call per path would take longer than the listing.
    path_array = spark.sparkContext._gateway.new_array(java.lang.Object, len(matches))
    java.lang.System.arraycopy(
        hadoop.fs.FileUtil.stat2Paths(matches), 0, path_array, 0, len(matches)
    )
    return hadoop.util.StringUtils.join(
        _SEPARATOR, java.util.Arrays.asList(path_array)
    ).split(_SEPARATOR)


def names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names in ``folder`` that match a glob, in sorted order."""
    return [posixpath.basename(path) for path in list_paths(spark, folder, pattern)]


def find_last_file_name(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the last matching name in sorted order, if any, without fetching the others from the JVM."""
    matches = _glob(spark, folder, pattern)
    return matches[len(matches) - 1].getPath().getName() if len(matches) else None


def hidden_folders(spark: SparkSession, root: str, holding: str) -> list[str]:
    """List the folders under ``root`` that contain a file named ``holding`` but are skipped by Spark's file listing.

    Spark skips names that start with a dot or an underscore, but reads such a folder if given its path explicitly.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, root)
    hidden_paths = set()
    stack = [(hadoop_path, "", None)] if fs.exists(hadoop_path) else []
    while stack:
        folder, relative_path, hidden_ancestor = stack.pop()
        for entry in fs.listStatus(folder):
            if entry.isDirectory():
                name = entry.getPath().getName()
                child_path = posixpath.join(relative_path, name)
                is_hidden = name.startswith(("_", ".")) or name.endswith("._COPYING_")
                stack.append(
                    (
                        entry.getPath(),
                        child_path,
                        child_path if is_hidden else hidden_ancestor,
                    )
                )
            elif hidden_ancestor and entry.getPath().getName() == holding:
                hidden_paths.add(hidden_ancestor)
    return sorted(hidden_paths)


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that ``text`` matches literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", text)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising ``FileExistsError`` if ``target`` already exists."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, which must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


@contextmanager
def atomic_folder(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging folder path and atomically rename it to ``target`` if the block succeeds.

    The staging folder has a name that Spark's readers skip. Like Spark's own streaming checkpoints, this requires a
    file system with atomic renames.
    """
    staging_path = posixpath.join(
        posixpath.dirname(target), f"_draft-{uuid.uuid4().hex}"
    )
    yield staging_path
    move(spark, staging_path, target)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return fs.globStatus(hadoop_path) or []
