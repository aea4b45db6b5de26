"""Connected components of a graph given by its edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurix.llm.scratch import stored


def _state(edges: DataFrame):
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of an edge, where the component is the
    smallest node that it reaches.

    ``edges`` has two integer columns; nulls, loops and repeats are ignored.  Each
    pass hangs the neighbours of a node on the smallest of them, first for the
    larger neighbours and then for the smaller ones, until all edges lead to the
    smallest node (large-star and small-star).  Passes grow with the logarithm of
    the longest chain.  A node with very many edges only makes a skewed join.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges = stored(edges.where("high > low").distinct(), "edges")
    before = _state(edges)
    while before[0]:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
        both = both.union(edges.select("low", "high"))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        hung = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        least = hung.groupBy("high").agg(F.min("low").alias("least"))
        turned = hung.join(least, "high").select(F.when(F.col("low") > F.col("least"), F.col("low")).otherwise(F.col("high")).alias("high"), F.col("least").alias("low"))
        edges = stored(turned.distinct(), "edges")
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
