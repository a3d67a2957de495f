"""Small file-system helpers over Hadoop's FileSystem (works for any scheme)."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import SparkSession


@lru_cache(maxsize=1)
def _path_class(jvm):
    """Hadoop's Path. Each part of a class name is a request to the JVM, which thousands of files would repeat."""
    return jvm.org.apache.hadoop.fs.Path


def _fs_and_path(spark: SparkSession, path: str):
    hpath = _path_class(spark.sparkContext._jvm)(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Move a file; the target's parent folder is created if needed."""
    jvm = spark.sparkContext._jvm
    fs, src = _fs_and_path(spark, source)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    fs.mkdirs(dst.getParent())
    return bool(fs.rename(src, dst))


def glob_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files matching a glob pattern, in one listing call."""
    fs, hpath = _fs_and_path(spark, pattern)
    found = fs.globStatus(hpath) or []
    return [s.getPath().toString() for s in found if s.isFile()]


def make_dirs(spark: SparkSession, folders) -> None:
    for folder in folders:
        fs, hpath = _fs_and_path(spark, folder)
        fs.mkdirs(hpath)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file whose target folder exists; fails loudly if it cannot."""
    fs, src = _fs_and_path(spark, source)
    if not fs.rename(src, _path_class(spark.sparkContext._jvm)(target)):
        raise OSError(f"could not move {source} to {target}")


def replace(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file over another one in one step: readers find the old or the new one."""
    jvm = spark.sparkContext._jvm
    paths = jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    kind = getattr(paths, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(kind, 1)
    options[0] = kind.OVERWRITE
    target_path = _fs_and_path(spark, target)[1]
    paths.FileContext.getFileContext(target_path.toUri(), conf).rename(
        _fs_and_path(spark, source)[1], target_path, options)


def copy(spark: SparkSession, source: str, target: str) -> None:
    fs, src = _fs_and_path(spark, source)
    jvm = spark.sparkContext._jvm
    jvm.org.apache.hadoop.fs.FileUtil.copy(fs, src, fs, jvm.org.apache.hadoop.fs.Path(target), False,
                                           spark.sparkContext._jsc.hadoopConfiguration())


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder that the calling job created in this run."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)
