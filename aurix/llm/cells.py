"""Cells: groups of rows that one task compares with each other, of bounded size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_cells(rows: DataFrame, key: str, id_col: str, weight: Column, limit: int) -> DataFrame:
    """``rows`` whose key has other rows too, with ``low``, ``high`` and ``block``.

    Rows that agree in (key, low, high) form a cell, and any two rows of a key meet in
    at least one cell.  A key whose weights sum to more than ``limit`` is cut into
    blocks; each cell then holds two blocks, or one if ``low = high``.  So no task
    gathers a large group, and none of its pairs is lost.  The rows of a large key are
    spread by a join that Spark can split.
    """
    sizes = rows.groupBy(key).agg(F.count("*").alias("n_rows"), F.sum(weight).alias("size"))
    sizes = sizes.where("n_rows > 1").select(key, F.ceil(F.col("size") / limit).cast("int").alias("n_blocks"))
    cut = rows.join(sizes, key).withColumn("block", F.pmod(F.xxhash64(id_col), F.col("n_blocks")).cast("int"))
    met = cut.withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    return met.withColumns({"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}).drop("partner", "n_blocks")


def task_of(*cell: str, tasks: int) -> Column:
    """A group number that deals cells out to ``tasks`` groups."""
    return F.pmod(F.xxhash64(*cell), F.lit(tasks)).cast("int")


def rows_by_cell(table: pa.Table, *names: str):
    """Row numbers of each cell of a task's table."""
    keys = [table.column(n).to_numpy() for n in names]
    order = np.lexsort(keys)
    new = np.any([np.diff(k[order], prepend=k[order[0]] - 1) != 0 for k in keys], axis=0)
    new[0] = True
    return np.split(order, np.flatnonzero(new)[1:])
