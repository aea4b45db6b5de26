import datetime as dt

import pytest
from pyspark.sql import functions as F

from aurix.functions.prices import parse_price, price_default_int, price_trunc_int
from aurix.functions.stamps import ALERT_FORMAT, format_local, normalize_stamp, stamp_date, stamp_to_ts


# Made-up price texts for the test, several deliberately malformed.
@pytest.mark.parametrize(
    "text,price,trunc,default",
    [
        ("1,234.56", 1234.56, 1234, 1235),
        (" 41,250 ", 41250.0, 41250, 41250),
        ("\t977.46\n", 977.46, 977, 977),
        ("", None, None, None),
        (None, None, None, 0),
        ("n/a", None, None, None),
        ("nan", None, None, None),
        ("inf", None, None, None),
        ("12d", None, None, None),
        ("1_000", None, None, None),
        ("-5", None, None, None),
        ("12.", None, None, None),
        ("0.5", 0.5, 0, 1),
        ("2.5", 2.5, 2, 3),
    ],
)
def test_price_parsing(spark, text, price, trunc, default):
    df = spark.createDataFrame([(text,)], "t string")
    r = df.select(
        parse_price(F.col("t")).alias("p"), price_trunc_int(F.col("t")).alias("i"), price_default_int(F.col("t")).alias("d")
    ).first()
    assert (r.p, r.i, r.d) == (price, trunc, default)


# Made-up stamps for the test, several deliberately malformed.
@pytest.mark.parametrize(
    "raw,norm,valid",
    [
        ("2024-01-05 10:10:10", "20240105101010", True),
        ("20240105101010", "20240105101010", True),
        ("2024-01-05T10:10:10", "20240105T101010", False),
        ("20240230101010", "20240230101010", False),
        ("20241132000000", "20241132000000", False),
        ("bad", "bad", False),
        (None, None, False),
    ],
)
def test_stamps(spark, raw, norm, valid):
    df = spark.createDataFrame([(raw,)], "s string").select(normalize_stamp(F.col("s")).alias("n"))
    r = df.select("n", stamp_to_ts(F.col("n")).alias("ts"), stamp_date(F.col("n")).alias("d")).first()
    assert r.n == norm
    assert (r.ts is not None) == valid
    assert (r.d is not None) == valid


def test_alert_time_and_mart_date_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("20240105173000",)], "s string").select(stamp_to_ts(F.col("s")).alias("ts"), "s")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/New_York", "Asia/Tokyo"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = df.select(format_local(F.col("ts"), ALERT_FORMAT).alias("t"), stamp_date(F.col("s")).alias("d")).first()
            assert r.t == "06/01/2024 00:30"
            assert r.d == dt.date(2024, 1, 5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
