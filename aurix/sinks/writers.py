"""File sinks.

Appends and overwrites go through Spark's file committer, so a failed job
leaves no partial output behind; partition overwrites are dynamic, replacing
only the partitions present in the written rows.
"""

from pyspark.sql import DataFrame


def clustered(df: DataFrame, partition_by: list, split_by: list | None = None) -> DataFrame:
    """Range-partition rows on the output partition columns, so each task writes
    a contiguous run of partitions (few files per partition).  ``split_by``
    extends the range key, so one large partition value (a busy day) is still
    spread over several tasks."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *partition_by, *(split_by or []))


def append_parquet(df: DataFrame, path: str, partition_by: list | None = None, split_by: list | None = None) -> None:
    w = (clustered(df, partition_by, split_by) if partition_by else df).write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list, split_by: list | None = None) -> None:
    """Replace exactly the partitions present in ``df``; others stay.  Used for
    upserts: callers merge the stored rows of every partition they rewrite
    (read and checkpointed in the same run) into ``df``, so no stored row is lost."""
    (
        clustered(df, partition_by, split_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def append_csv(df: DataFrame, path: str, partition_by: list | None = None) -> None:
    """Append headed CSV part files (each part has its own header line)."""
    w = df.write.mode("append").option("header", True).option("escape", '"')
    w = w.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def mart_month(date_col: str = "date"):
    """Partition value of a mart row: its calendar month, ``yyyy-MM``."""
    from pyspark.sql import functions as F

    return F.date_format(F.col(date_col), "yyyy-MM")


def write_mart(df: DataFrame, path: str, key: str = "series") -> None:
    """Write mart rows partitioned by month, replacing only the months present.
    A month holds one row per series and day, so files stay reasonably sized
    where daily partitions would be tiny; callers pass every row of each
    month they rewrite."""
    overwrite_partitions(df.withColumn("month", mart_month()), path, ["month"], [key, "date"])
