"""Stacking labelled inputs and stamping batches."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_labelled(parts: dict, label: str = "source") -> DataFrame:
    """Stack DataFrames with the same columns, each tagged with its label in
    column ``label``; duplicates are kept (UNION ALL)."""
    tagged = [df.select(F.lit(name).alias(label), *df.columns) for name, df in parts.items()]
    return reduce(lambda a, b: a.unionByName(b), tagged)


def stamp_batch(rows: DataFrame, stamp: str, column: str = "stamp") -> DataFrame:
    """Give every row of a batch the same ingestion stamp (14-digit text)."""
    return rows.withColumn(column, F.lit(stamp))
