"""Change arithmetic and alert text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_pct(cur: Column, prev: Column) -> Column:
    """100 * (cur - prev) / prev; 0 when prev is null or 0."""
    return F.coalesce(F.try_divide(F.lit(100.0) * (cur - prev), prev), F.lit(0.0))


def direction(diff: Column, up: str = "up", down: str = "down") -> Column:
    """'up' for a positive change, otherwise 'down' -- zero shows as down."""
    return F.when(diff > 0, F.lit(up)).otherwise(F.lit(down))


def money(c: Column) -> Column:
    """Two decimals, never an exponent (12345678.0 -> '12345678.00')."""
    return F.format_string("%.2f", c)


def signed_money(c: Column) -> Column:
    """Two decimals with an explicit sign for deltas ('+5.00', '-5.00')."""
    return F.format_string("%+.2f", c)


def alert_text(
    series: Column,
    local_time: Column,
    prev_buy: Column,
    prev_sell: Column,
    buy: Column,
    sell: Column,
    buy_direction: Column,
    diff_buy: Column,
    sell_direction: Column,
    diff_sell: Column,
) -> Column:
    """Multi-line alert: series and local time; previous prices; current buy
    with direction and delta; current sell with direction and delta."""
    return F.concat_ws(
        "\n",
        F.concat(series, F.lit(" price update "), local_time),
        F.concat(F.lit("previous buy "), money(prev_buy), F.lit(" sell "), money(prev_sell)),
        F.concat(F.lit("buy "), money(buy), F.lit(" "), buy_direction, F.lit(" "), signed_money(diff_buy)),
        F.concat(F.lit("sell "), money(sell), F.lit(" "), sell_direction, F.lit(" "), signed_money(diff_sell)),
    )


def plain_change_text(prev_buy: Column, prev_sell: Column, buy: Column, sell: Column) -> Column:
    """Older alert form: previous and current prices only."""
    return F.concat_ws(
        "\n",
        F.lit("price changed"),
        F.concat(F.lit("previous buy "), money(prev_buy), F.lit(" sell "), money(prev_sell)),
        F.concat(F.lit("current buy "), money(buy), F.lit(" sell "), money(sell)),
    )
