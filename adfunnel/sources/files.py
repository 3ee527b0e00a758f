"""Names, small texts and clean-up below stored tables, through Hadoop's file system API."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Folders of table files that this process wrote; only these may be deleted by it.
_MADE: set[str] = set()


def _path(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def names(spark: SparkSession, folder: str) -> list[str]:
    """The names of a folder's entries (none when it does not exist)."""
    hpath, fs = _path(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def read_text(spark: SparkSession, path: str) -> str:
    hpath, fs = _path(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> bool:
    """Put a text file in place whole, by one rename; False when there is one already."""
    context, jvm = spark.sparkContext, spark.sparkContext._jvm
    folder, _, name = path.rpartition("/")
    unfinished, fs = _path(spark, f"{folder}/.{name}-{uuid.uuid4().hex[:12]}")
    stream = fs.create(unfinished)
    stream.write(text.encode("utf-8"))
    stream.close()
    no_options = context._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    target = jvm.org.apache.hadoop.fs.Path(path)
    if not fs.exists(target):
        try:
            jvm.org.apache.hadoop.fs.FileContext.getFileContext(
                target.toUri(), context._jsc.hadoopConfiguration()).rename(unfinished, target, no_options)
            return True
        except Py4JJavaError:
            if not fs.exists(target):
                raise
    fs.delete(unfinished, False)
    return False


def mark_made(folder: str) -> None:
    _MADE.add(folder)


def made_here(folder: str) -> bool:
    """Whether this process wrote the folder, or the write folder around a partition."""
    return folder in _MADE or folder.rpartition("/")[0] in _MADE


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this process wrote."""
    if not made_here(folder):
        raise ValueError(f"{folder} was not written by this process")
    hpath, fs = _path(spark, folder)
    fs.delete(hpath, True)
