"""The six hourly fact measures, declared once for batch and streaming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,4)"


def bid4(c: str = "bid") -> Column:
    """The bid rounded half-up to 4 places, as exact decimal money."""
    return F.col(c).cast(MONEY)


def is_type(name: str, c: str = "custom_track") -> Column:
    """Exact, case-sensitive, untrimmed event-type test."""
    return F.col(c) == F.lit(name)


def click_bid(bid_col: str = "bid") -> Column:
    return F.when(is_type("click"), bid4(bid_col))


def spend_expr(bid_col: str = "bid") -> Column:
    """Sum of click bids: 0 when a group has no priced click but other rows,
    NULL only when every row of the group is a click without a bid."""
    return F.sum(F.when(is_type("click"), bid4(bid_col)).otherwise(F.lit(0).cast(MONEY)))


def fact_measures(bid_col: str = "bid", with_priced_clicks: bool = False) -> list[Column]:
    """Aggregate expressions of the hourly fact measures, in one pass.

    ``priced_clicks`` (clicks that carry a bid) lets ``bid_set`` be recomputed
    exactly when facts of several runs are summed.
    """
    out = [
        F.count_if(is_type("click")).alias("clicks"),
        bid_set_from_totals(F.sum(click_bid(bid_col)), F.count(click_bid(bid_col))).alias("bid_set"),
        spend_expr(bid_col).alias("spend_hour"),
        F.count_if(is_type("conversion")).alias("conversion"),
        F.count_if(is_type("qualified")).alias("qualified_application"),
        F.count_if(is_type("unqualified")).alias("disqualified_application"),
    ]
    if with_priced_clicks:
        out.insert(1, F.count(click_bid(bid_col)).alias("priced_clicks"))
    return out


def bid_set_from_totals(spend: Column, priced: Column) -> Column:
    """Mean click bid from summed spend and priced-click count, half-up to 2 places."""
    return F.round(F.try_divide(spend, priced.cast("decimal(20,0)")), 2).cast("decimal(18,2)")


# Reference SQL (DuckDB) of the six measures over rows holding ``custom_track``
# and ``bid``; bid_set uses integer arithmetic so half-up rounding (away from
# zero) is exact.
FACT_MEASURES_SQL = r"""
count(CASE WHEN custom_track = 'click' THEN 1 END)::BIGINT AS clicks,
CAST(CAST(sign(sum(CASE WHEN custom_track = 'click' THEN bid::DECIMAL(18,4) END))
     * (((abs(sum(CASE WHEN custom_track = 'click' THEN bid::DECIMAL(18,4) END)) * 10000)::HUGEINT
         + 50 * count(CASE WHEN custom_track = 'click' THEN bid END))
        // nullif(100 * count(CASE WHEN custom_track = 'click' THEN bid END), 0)) AS DECIMAL(18,0))
     * 0.01::DECIMAL(3,2) AS DECIMAL(18,2)) AS bid_set,
CAST(sum(CASE WHEN custom_track = 'click' THEN bid::DECIMAL(18,4) ELSE 0 END) AS DECIMAL(28,4)) AS spend_hour,
count(CASE WHEN custom_track = 'conversion' THEN 1 END)::BIGINT AS conversion,
count(CASE WHEN custom_track = 'qualified' THEN 1 END)::BIGINT AS qualified_application,
count(CASE WHEN custom_track = 'unqualified' THEN 1 END)::BIGINT AS disqualified_application
"""
