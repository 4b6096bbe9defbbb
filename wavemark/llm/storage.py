"""Intermediate tables and result files in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from wavemark.session import scratch_folder


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder that driver and executors share."""
    return scratch_folder(spark, purpose)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Later steps then see one and the same result, and a lost executor costs
    a new read of the files, not a new run of everything before.
    """
    folder = new_folder(df.sparkSession, purpose)
    df.write.parquet(folder, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def file_system(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and plain path of a folder given as a path or URI."""
    if "://" not in folder and not folder.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), folder
    if folder.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + folder[5:].lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(folder)


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pyarrow.NativeFile]:
    """Opens a file for writing that appears under its name only when complete.

    Repeated and concurrent attempts of a task each write a file of their own,
    and the last one to finish takes the name; all write the same content.
    """
    fs, path = file_system(folder)
    fs.create_dir(path, recursive=True)
    draft = f"{path}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(draft) as out:
        yield out
    fs.move(draft, f"{path}/{name}")
