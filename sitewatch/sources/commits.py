"""Making finished work visible all at once, and looking at folders, through Spark's file systems."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _files(spark: SparkSession, path: str):
    return _path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there."""
    return _files(spark, path).exists(_path(spark, path))


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, sorted; none if the folder is missing."""
    if not exists(spark, folder):
        return []
    return sorted(s.getPath().getName() for s in _files(spark, folder).listStatus(_path(spark, folder)))


def publish(spark: SparkSession, staged: str, target: str) -> bool:
    """Give finished work its final name in one step; False, with nothing changed, if the name is taken.

    Readers of ``target`` see all of it or nothing, and of several writers one wins.
    """
    if exists(spark, target):
        return False
    fs = spark._jvm.org.apache.hadoop.fs
    files = fs.FileContext.getFileContext(_path(spark, target).toUri(), spark._jsc.hadoopConfiguration())
    parent = _path(spark, target).getParent()
    _files(spark, target).mkdirs(parent)
    strict = spark.sparkContext._gateway.new_array(getattr(fs, "Options$Rename"), 0)
    try:
        files.rename(_path(spark, staged), _path(spark, target), strict)
    except Exception:
        if exists(spark, target):
            return False
        raise
    return True


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that must not be there yet."""
    stream = _files(spark, path).create(_path(spark, path), False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The contents of a small text file."""
    stream = _files(spark, path).open(_path(spark, path))
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself."""
    _files(spark, path).delete(_path(spark, path), True)
