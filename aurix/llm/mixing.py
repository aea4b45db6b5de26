"""Mixing sources to target weights, with DataFrame operations only.

Each document has a fixed place between 0 and 2^63 by the hash of its id.  A source takes
every document a whole number of times, and once more those below a threshold.  The
threshold comes from a histogram of words by place: the bucket in which the budget runs
out is found, then its content alone is cut into finer buckets, and so on until it holds
one document.  Documents are never sorted, and a larger budget takes all that a smaller
one does.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aurix.llm.scratch import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Bits of a place that each histogram splits by.
BITS = 10


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """``(of, source_size, target)`` per source of ``sizes``.

    Sources in code point order, null last, take the weights in turn and share the words
    of all sources by them.  None gets more than ``max_repeats`` times its own words; what
    it leaves goes to the others by weight.  So there is one level for which the others
    get level times weight; it is found in order of how soon sources are full.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.pmod(turn, F.lit(len(weights))).cast("int") + 1)
    sources = sources.withColumns({"weight": weight, "most": F.col("source_size") * float(max_repeats)})
    soonest = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    every = soonest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.coalesce(F.sum("most").over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(soonest.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("level", (F.sum("source_size").over(every) - full) / sharing)
    open_level = F.first(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level")), ignorenulls=True).over(every)
    sources = sources.withColumn("target", F.least("most", F.coalesce(open_level * F.col("weight"), "most")))
    return sources.select(F.col("source").alias("of"), "source_size", "target")


def _thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """``(cut_of, below)``: the place below which a source's documents hold its budget of
    words, to within half a document.  A source that its budget covers whole has none."""
    closed, bits = [], 63
    open_ones = budgets.where("budget > 0").select("of", "budget", F.lit(0).cast("long").alias("below"))
    while bits:
        inside = F.shiftright("place", bits) == F.shiftright("below", bits)
        bits = max(0, bits - BITS)
        rows = sizes.where("size > 0").join(open_ones, F.col("source").eqNullSafe(F.col("of")) & inside)
        buckets = rows.groupBy("of", "budget", F.shiftright("place", bits).alias("bucket")).agg(F.sum("size").alias("words"), F.count("*").alias("n"))
        before = F.sum("words").over(Window.partitionBy("of").orderBy("bucket")) - F.col("words")
        last = buckets.withColumn("before", before).where("before + words > budget").groupBy("of").agg(F.min(F.struct("bucket", "before", "words", "n", "budget")).alias("b"))
        last = stored(last.select("of", (F.col("b.budget") - F.col("b.before")).alias("budget"), F.shiftleft("b.bucket", bits).alias("below"), "b.words", "b.n"), "mix-cuts")
        taken = F.when(2 * F.col("budget") >= F.col("words"), F.lit(1 << bits)).otherwise(0)
        closed.append(last.where((F.col("n") == 1) | F.lit(bits == 0)).select(F.col("of").alias("cut_of"), (F.col("below") + taken).alias("below")))
        open_ones = last.where("n > 1").select("of", "budget", "below")
        if open_ones.isEmpty():
            break
    return reduce(DataFrame.union, closed)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``(id, source, size, source_size, target, copies)`` for every row: its number of
    words, those of its source, the words the source should give, and how often the mix
    takes the document.

    A null text has no words.  A null source is a source of its own.  Rows that repeat an
    id are taken equally often.  The same documents always give the same mix.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    place = F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 1)
    sizes = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"), place.alias("place")), "sizes")
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = source_targets(sizes, weights, max_repeats).withColumn("repeats", repeats)
    targets = stored(targets.withColumn("budget", F.col("target") - F.col("repeats") * F.col("source_size")), "targets")
    targets = targets.join(_thresholds(sizes, targets), F.col("of").eqNullSafe(F.col("cut_of")), "left")
    once_more = F.coalesce(F.col("place") < F.col("below"), F.col("budget") > 0).cast("long")
    mixed = sizes.join(targets, F.col("source").eqNullSafe(F.col("of")))
    return mixed.select("id", "source", "size", "source_size", "target", F.least(F.col("repeats") + once_more, F.lit(max_repeats)).cast("long").alias("copies"))
