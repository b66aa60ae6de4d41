"""File and folder operations for any Hadoop-compatible file system."""

import json
import logging
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """The names in a folder in ascending order; none if the folder does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not already exist."""
    _raise_if_exists(spark, target)
    fs, hadoop_path = resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small amount of text, such as settings or totals, to a new file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_summary(spark: SparkSession, folder: str, **figures: object) -> None:
    """Write a job's key figures to ``summary.json`` in its output folder."""
    write_text_file(
        spark, f"{folder}/summary.json", json.dumps(figures, indent=2) + "\n"
    )


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a file written by :func:`write_text_file`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


@contextmanager
def publishing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden staging folder and rename it to ``target`` if the block succeeds.

    Readers never see partial output, and an interrupted run does not block the next one.
    Raises before any work is done if ``target`` exists; nothing is ever overwritten.
    """
    _raise_if_exists(spark, target)
    parent = posixpath.dirname(target.rstrip("/"))
    staging_path = posixpath.join(parent, f".draft-{uuid.uuid4().hex}")
    fs, hadoop_path = resolve_hadoop_path(spark, staging_path)
    fs.mkdirs(hadoop_path)
    try:
        yield staging_path
        move_folder(spark, staging_path, target)
    except Exception:
        fs.delete(hadoop_path, True)
        raise
    log.info("published %s", target)


def _raise_if_exists(spark: SparkSession, path: str) -> None:
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")
