"""Dense surrogate ids in a chosen order, without a single-task global window.

``row_number()`` over an unpartitioned window sorts everything in one task.
Instead rows are range-partitioned on the order columns and sorted within
partitions; a reliable checkpoint pins each row's partition and position;
per-partition counts (one row per partition, so a proven size bound) are
turned into offsets and broadcast back.  Ids are ``start, start + 1, ...``
in the given order, and identical input gives identical ids on a rerun
provided the order columns form a total order (rows equal in all of them
are interchangeable).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aurix.storage import materialize


def sequential_ids(
    df: DataFrame,
    order: list,
    start: Column | int,
    id_col: str = "id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = start + 0-based position of the row in ``order``; with an
    empty ``order`` rows are numbered as they lie, without a sort."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if order:
        ranged = df.repartitionByRange(max(1, n), *order).sortWithinPartitions(*order)
    else:
        ranged = df
    ranged = ranged.withColumns(
        {"_pid": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()}
    )
    pinned = materialize(ranged)
    counts = pinned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_base"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_off", "_base")
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = pinned.join(F.broadcast(offsets), "_pid")
    out = out.withColumn(
        id_col, (start_col + F.col("_off") + (F.col("_pos") - F.col("_base"))).cast("long")
    )
    return out.drop("_pid", "_pos", "_off", "_base")


def next_id(table: DataFrame, id_col: str = "id") -> int:
    """One above the greatest id of ``table`` (1 for an empty table)."""
    hi = table.agg(F.max(id_col)).first()[0]
    return (int(hi) if hi is not None else 0) + 1
