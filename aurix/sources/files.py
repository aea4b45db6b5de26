"""Files and folders on any Hadoop file system, and headed CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _located(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its (Hadoop-compatible) file system."""
    fs, hpath = _located(spark, path)
    return fs.exists(hpath)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _located(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    fs, hpath = _located(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(hpath)] if fs.exists(hpath) else []


def read_csv(spark: SparkSession, path: str, schema: StructType, line_breaks: bool = True) -> DataFrame:
    """Headed UTF-8 CSV with RFC-4180 quoting; a missing path reads as no rows.

    A quoted value may hold line breaks, so each file is read by one task.  Without
    ``line_breaks`` in its values, Spark splits a large file over many."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", line_breaks)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_parquet_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parquet folder with an explicit schema; a missing path reads as no rows."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
