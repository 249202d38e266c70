"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Above this many files, a distributed scan is faster than opening them on the driver.
MAX_PEEKED_FILES = 10_000
PEEK_THREADS = 16


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` exists, so that a long job fails fast rather than at write time."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already, and is never overwritten")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match ``pattern``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def peek_files(files: Sequence, read_fn: Callable) -> list | None:
    """Read a few bytes of each file on the driver with ``read_fn`` and return the results.

    Return None if there are too many files or one is unreadable. Callers should then fall back to
    a Spark scan, which retries, skips or reports unreadable files according to the session config.
    """
    if len(files) > MAX_PEEKED_FILES:
        return None
    try:
        with ThreadPoolExecutor(PEEK_THREADS) as pool:
            return list(pool.map(read_fn, files))
    except Py4JJavaError:
        return None


def read_first_lines(
    spark: SparkSession, uris: Sequence[str]
) -> list[tuple[str, bytes]] | None:
    """Return each file's path and first line as the text source would, via :func:`peek_files`."""
    jvm = spark._jvm
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    hadoop = jvm.org.apache.hadoop
    new_uri = jvm.java.net.URI
    new_path = hadoop.fs.Path
    new_text = hadoop.io.Text
    new_reader = hadoop.util.LineReader
    open_decompressed = (
        jvm.org.apache.spark.sql.execution.datasources.CodecStreams.createInputStream
    )

    def read_first_line(uri: str) -> tuple[str, bytes]:
        # Rebuild the path from its string form so that it matches the ``_metadata`` column.
        path = new_path(new_path(new_uri(uri)).toString())
        line = new_text()
        with closing(new_reader(open_decompressed(hadoop_conf, path))) as reader:
            reader.readLine(line)
        return path.toUri().toString(), bytes(line.copyBytes()).removeprefix(BOM_UTF8)

    return peek_files(uris, read_first_line)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
