from pyspark.sql import functions as F

from aurix.sources.tables import with_tick_time

TICK_SCHEMA = "id long, series string, buy double, sell double, stamp string"


def ticks(spark, rows):
    """Stored-tick rows (id, series, buy, sell, stamp) with ts and date."""
    return with_tick_time(spark.createDataFrame(rows, TICK_SCHEMA))


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def approx(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def col_names(df):
    return [f.name for f in df.schema.fields]


__all__ = ["ticks", "by_key", "approx", "col_names", "F"]
