"""Intermediate tables and files in the folder that all executors share.

The folder is the session's ``spark.checkpoint.dir``, or the warehouse if the
session names none.  A written table cuts lineage: after an executor is lost,
Spark reads it again instead of computing it again.
"""

import uuid
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from aurix.storage import warehouse_root


def new_folder(spark: SparkSession, name: str, root: str | None = None) -> str:
    """The path of a folder that no other run uses."""
    root = root or spark.conf.get("spark.checkpoint.dir", None) or warehouse_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back."""
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


@contextmanager
def written(path: str):
    """A stream whose content appears under ``path`` only once it is complete, so
    that a repeated or speculative task can't leave half a file."""
    store, place = filesystem(path)
    folder, _, name = place.rpartition("/")
    store.create_dir(folder, recursive=True)
    part = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(part) as stream:
        yield stream
    store.move(part, place)
