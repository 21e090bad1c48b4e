"""Publish the outputs of a run together, or none of them.

Uses Hadoop's file interface, so paths may lie in any storage that Spark reads. A rename is one
step on HDFS and on local disks; object stores copy file by file.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from hardfit.session import fresh_folder


def _rename(spark: SparkSession, source: str, target: str, replace: bool) -> None:
    jvm, gateway = spark._jvm, spark.sparkContext._gateway
    path = jvm.org.apache.hadoop.fs.Path
    option = jvm.org.apache.hadoop.fs.Options.Rename
    options = gateway.new_array(option, 1)
    options[0] = option.OVERWRITE if replace else option.NONE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(path(target).toUri(), spark._jsc.hadoopConfiguration())
    files.rename(path(source), path(target), options)


def _file_system(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


class Staging:
    """A run's output folder that appears in one step, complete.

    Write the tables below ``folder``; ``publish`` renames it to ``target``, which must not exist.
    A run that fails before leaves ``target`` absent, and its unpublished tables beside it.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.target = spark, target.rstrip("/")
        files, path = _file_system(spark, self.target)
        if files.exists(path):
            raise FileExistsError(f"{target} exists already")
        self.folder = fresh_folder(*self.target.rsplit("/", 1)) + ".unpublished"

    def publish(self) -> None:
        _rename(self.spark, self.folder, self.target, replace=False)


def replace_file(spark: SparkSession, path: str, text: str) -> None:
    """Give a file a new text. Readers see the old text or the new one, never a part."""
    new = fresh_folder(*path.rsplit("/", 1)) + ".new"
    files, target = _file_system(spark, new)
    stream = files.create(target, False)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    _rename(spark, new, path, replace=True)
