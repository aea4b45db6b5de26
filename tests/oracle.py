"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "price_ticks",
    "raw_ticks",
    "quote_snapshots",
    "tick_marts",
    "price_pages",
    "alert_recipients",
    "sent_alerts",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v + 0.0
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return _norm(pd.Timestamp(v))
    return v


def canonical(df: pd.DataFrame, columns: list, date_columns=()) -> list:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        vals = [_norm(x) for x in rec]
        for i, c in enumerate(columns):
            if c in date_columns and vals[i] is not None and hasattr(vals[i], "date"):
                vals[i] = vals[i].date()
        rows.append(tuple(vals))
    # Numbers come last, as they may differ in their last digits.
    return sorted(rows, key=lambda r: ([(x is None, str(x)) for x in r if not isinstance(x, float)], [x for x in r if isinstance(x, float)]))


def _same(a, b) -> bool:
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6) if isinstance(a, float) and isinstance(b, float) else a == b


def spark_rows(sdf) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in sdf.collect()], columns=sdf.columns)


def assert_same(sdf, folder: str, sql: str) -> int:
    got = spark_rows(sdf)
    want = duckdb_rows(folder, sql)
    cols = list(sdf.columns)
    assert list(want.columns) == cols, (list(want.columns), cols)
    dates = {f.name for f in sdf.schema.fields if f.dataType.typeName() == "date"}
    g, w = canonical(got, cols, dates), canonical(want, cols, dates)
    assert len(g) == len(w), f"{len(g)} rows != {len(w)} expected"
    bad = [(a, b) for a, b in zip(g, w) if not all(map(_same, a, b))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
    return len(g)
