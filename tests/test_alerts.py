"""Change detection on the latest pair of every series, alert text and fan-out."""

import pytest
from helpers import ticks

from aurix.operators import alerts

# Made-up price pairs for the test.
CASES = {
    # series: (previous buy, sell), (current buy, sell)
    "SAME": ((90.0, 100.0), (90.0, 100.0)),
    "BOTH": ((90.0, 100.0), (95.0, 110.0)),
    "SELL": ((90.0, 100.0), (90.0, 110.0)),
    "BUY": ((90.0, 100.0), (85.0, 100.0)),
    "NULL": ((90.0, 100.0), (None, 110.0)),
}


@pytest.fixture(scope="module")
def t(spark):
    rows, i = [], 1
    for s, (p, c) in CASES.items():
        rows.append((i, s, p[0], p[1], "20240105100000"))
        rows.append((i + 1, s, c[0], c[1], "20240105173000"))
        i += 2
    rows.append((i, "LONE", 90.0, 100.0, "20240105100000"))
    return ticks(spark, rows)


def test_latest_pair_and_changes(t):
    pairs = {r.series: r for r in alerts.latest_pair(t).collect()}
    assert set(pairs) == {"SAME", "BOTH", "SELL", "BUY"}
    ch = {r.series: r for r in alerts.detect_price_change(alerts.latest_pair(t)).collect()}
    assert set(ch) == {"BOTH", "SELL", "BUY"}
    assert (ch["BOTH"].buy_direction, ch["BOTH"].diff_buy, ch["BOTH"].sell_direction, ch["BOTH"].diff_sell) == ("up", 5, "up", 10)
    assert (ch["SELL"].buy_direction, ch["SELL"].diff_buy, ch["SELL"].sell_direction) == ("down", 0, "up")
    assert (ch["BUY"].buy_direction, ch["BUY"].diff_buy, ch["BUY"].sell_direction, ch["BUY"].diff_sell) == ("down", -5, "down", 0)


def test_message_and_local_time(t):
    msgs = {r.series: r for r in alerts.with_message(alerts.detect_price_change(alerts.latest_pair(t))).collect()}
    m = msgs["BOTH"]
    assert m.local_time == "06/01/2024 00:30"
    lines = m.message.split("\n")
    assert len(lines) == 4
    assert "BOTH" in lines[0] and "06/01/2024 00:30" in lines[0]
    assert "90.00" in lines[1] and "100.00" in lines[1]
    assert "95.00" in lines[2] and "up" in lines[2] and "+5.00" in lines[2]
    assert "110.00" in lines[3] and "+10.00" in lines[3]
    assert "E" not in m.message.replace("BOTH", "")


def test_fan_out_and_require_all(spark, t):
    changes = alerts.detect_price_change(alerts.latest_pair(t))
    rec = spark.createDataFrame([("a", "chat", True), ("b", "mail", False), ("c", "chat", None)], "recipient string, channel string, enabled boolean")
    assert alerts.fan_out(changes, alerts.enabled_recipients(rec)).count() == 3
    assert alerts.fan_out(changes, alerts.enabled_recipients(rec, require_all=True)).count() == 0
    all_on = spark.createDataFrame([("a", "chat", True), ("b", "mail", True)], "recipient string, channel string, enabled boolean")
    assert alerts.fan_out(changes, alerts.enabled_recipients(all_on, require_all=True)).count() == 6


def test_latest_n_plans_a_partial_group_limit(t):
    plan = alerts.latest_n(t, 2)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_undelivered_skips_sent(spark, t):
    changes = alerts.detect_price_change(alerts.latest_pair(t))
    rec = spark.createDataFrame([("a", "chat", True)], "recipient string, channel string, enabled boolean")
    cands = alerts.fan_out(changes, alerts.enabled_recipients(rec))
    first = cands.where("series = 'BOTH'").select("series", "cur_id", "recipient").first()
    sent = spark.createDataFrame([(first.series, first.cur_id, first.recipient)], "series string, tick_id long, recipient string")
    left = {r.series for r in alerts.undelivered(cands, sent).collect()}
    assert left == {"SELL", "BUY"}
