"""Files of a table store, on any file system that Spark can write to.

Spark writes whole folders but offers no way to list, publish or remove single
files, so these few calls go to the Hadoop file API that Spark itself uses.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    target, fs = _located(spark, path)
    return fs.exists(target)


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """Every data file below ``folder``; markers and checksums are left out."""
    target, fs = _located(spark, folder)
    if not fs.exists(target):
        return []
    found, files = [], fs.listFiles(target, True)
    while files.hasNext():
        path = files.next().getPath()
        if not path.getName().startswith(("_", ".")):
            found.append(path.toString())
    return found


def publish(spark: SparkSession, folder: str, target: str) -> bool:
    """Moves the one data file of ``folder`` to ``target``, unless that exists.

    The file system decides in one step, so of several writers only one gets
    the name. Returns whether it was this one.
    """
    source, fs = _located(spark, data_files(spark, folder)[0])
    destination, _ = _located(spark, target)
    fs.mkdirs(destination.getParent())
    hadoop = spark._jvm.org.apache.hadoop.fs
    no_options = spark.sparkContext._gateway.new_array(getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename"), 0)
    context = hadoop.FileContext.getFileContext(
        fs.makeQualified(source).toUri(), spark._jsc.hadoopConfiguration())
    try:
        context.rename(fs.makeQualified(source), fs.makeQualified(destination), no_options)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" not in error.java_exception.getClass().getName():
            raise
        return False
    return True


def remove(spark: SparkSession, folder: str) -> None:
    """Removes a folder that the caller has made itself."""
    target, fs = _located(spark, folder)
    fs.delete(target, True)
