"""File operations missing from the DataFrame API, for any file system that Spark supports.

Output is committed with marker files only, since object stores cannot rename a folder atomically.
A write claims its folder with ``_STARTED`` and commits with ``_SUCCESS``, which readers check for.
Nothing is overwritten or deleted, so partial output from an interrupted write stays in place, and
the next attempt writes to a numbered retry subfolder.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrameWriter, SparkSession

RETRY_PREFIX = "retry-"

_STARTED_MARK = "_STARTED"
_FINISHED_MARK = "_SUCCESS"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List the sorted names of a folder's entries that match a glob such as ``run-*/_SUCCESS``.

    The listing is transferred from the JVM as a single string, regardless of the number of entries.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, f"{literal(folder)}/{pattern}")
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.globStatus(hadoop_path)
    )
    joined_paths = (
        spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0") if paths else ""
    )
    depth = 1 + pattern.count("/")
    return sorted(path.split("/")[-depth] for path in joined_paths.split("\0") if path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file via a temporary file, so readers never see partial content."""
    fs, target_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, target_path):
        raise OSError(f"could not write {path}; is another job writing there?")


def mark_finished(spark: SparkSession, path: str) -> None:
    """Commit a folder by creating its ``_SUCCESS`` marker."""
    _create_marker_file(spark, path, _FINISHED_MARK)


def find_committed_path(spark: SparkSession, path: str) -> str | None:
    """Return the folder of the committed write to ``path``, or None if there is none."""
    if exists(spark, f"{path}/{_FINISHED_MARK}"):
        return path
    retries = list_names(spark, path, f"{RETRY_PREFIX}*/{_FINISHED_MARK}")
    return f"{path}/{retries[0]}" if retries else None


def list_committed_names(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> list[str]:
    """Like ``list_names``, but list only folders that have a committed write."""
    committed = set(list_names(spark, folder, f"{pattern}/{_FINISHED_MARK}"))
    incomplete = (
        set(list_names(spark, folder, f"{pattern}/{_STARTED_MARK}")) - committed
    )
    return sorted(
        committed
        | {
            name
            for name in incomplete
            if find_committed_path(spark, f"{folder}/{name}")
        }
    )


def resolve_read_path(spark: SparkSession, path: str) -> str:
    """Return the location of the data written to ``path``. Raise if the write is uncommitted."""
    if not exists(spark, f"{path}/{_STARTED_MARK}"):
        return path
    if folder := find_committed_path(spark, path):
        return folder
    raise FileNotFoundError(f"no write to {path} has run to its end")


def is_occupied(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains anything other than output from uncommitted writes."""
    if exists(spark, f"{path}/{_STARTED_MARK}"):
        return find_committed_path(spark, path) is not None
    return (
        bool(list_names(spark, path)) if is_folder(spark, path) else exists(spark, path)
    )


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an output folder, and commit it under the new ``path`` if the block succeeds.

    An interrupted job is safe to retry. If the earlier attempt is still running, only the later
    attempt is committed.
    """
    if is_occupied(spark, path):
        raise FileExistsError(f"{path} exists already")
    retries = list_names(spark, path, f"{RETRY_PREFIX}*")
    if exists(spark, f"{path}/{_STARTED_MARK}"):
        retries.append(f"{RETRY_PREFIX}{len(retries) + 1:04d}")
    folder = "/".join([path, *retries[-1:]])
    _create_marker_file(spark, folder, _STARTED_MARK)
    yield folder
    if (
        find_committed_path(spark, path)
        or list_names(spark, path, f"{RETRY_PREFIX}*") != retries
    ):
        raise OSError(f"could not publish {path}; another job has written there since")
    mark_finished(spark, folder)


def publish(spark: SparkSession, writer: DataFrameWriter, path: str) -> str:
    """Write data via ``publishing`` and return the output folder: ``path`` or a retry subfolder."""
    with publishing(spark, path) as folder:
        no_marker_writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        no_marker_writer.mode("append").save(folder)
    return folder


def _create_marker_file(spark: SparkSession, folder: str, name: str) -> None:
    """Create an empty marker file. If two jobs try concurrently, one fails."""
    fs, marker_path = resolve_hadoop_path(spark, f"{folder}/{name}")
    fs.create(marker_path, False).close()
