"""Named Parquet tables under a data folder, and the canonical tick view.

Every job reads its inputs as ``<data_dir>/<name>.parquet``.  Reads are lazy:
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurix.functions.stamps import stamp_date, stamp_to_ts


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def with_tick_time(ticks: DataFrame, stamp: str = "stamp") -> DataFrame:
    """Add ``ts`` (stamp read as UTC) and ``date`` (its UTC day) to stored ticks."""
    return ticks.withColumns({"ts": stamp_to_ts(F.col(stamp)), "date": stamp_date(F.col(stamp))})


def stored_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored tick table with ``ts`` and ``date`` derived from ``stamp``."""
    return with_tick_time(read_table(spark, data_dir, "price_ticks"))
