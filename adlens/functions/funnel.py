"""The nine funnel measures, under the two rule sets the reports use.

``flat`` is the rule of the SQL reports; ``nested`` is the rule of the
program reports, where a win also needs a bid and raw requests only count
process nodes 1 to 3. Counts are longs. Money columns are stored in
thousandths; the sums are divided once at the end so the result does not
depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURES = [
    "raw_requests", "valid_requests", "ad_requests", "bids", "wins",
    "impressions", "clicks", "win_cost", "ad_spend",
]
COUNT_MEASURES = MEASURES[:7]
MONEY_MEASURES = MEASURES[7:]
RULES = ("flat", "nested")


def _i(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def _d(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0.0))


def measure_conditions(rule: str) -> dict[str, Column]:
    """Row predicates for the seven counts and the money rows, per rule."""
    if rule not in RULES:
        raise ValueError(f"unknown funnel rule {rule!r}; expected one of {RULES}")
    mode, node = _i("requestmode"), _i("processnode")
    billable = (_i("iseffective") == 1) & (_i("isbilling") == 1)
    effective = _i("iseffective") == 1
    if rule == "flat":
        raw = (mode == 1) & (node >= 1)
        valid = (mode == 1) & (node >= 2)
        win = billable & (_i("iswin") == 1) & (_i("adorderid") != 0)
        money = billable & (_i("iswin") == 1)
    else:
        raw = (mode == 1) & node.isin(1, 2, 3)
        valid = (mode == 1) & node.isin(2, 3)
        win = billable & (_i("isbid") == 1) & (_i("iswin") == 1) & (_i("adorderid") != 0)
        money = win
    return {
        "raw_requests": raw,
        "valid_requests": valid,
        "ad_requests": (mode == 1) & (node == 3),
        "bids": billable & (_i("isbid") == 1),
        "wins": win,
        "impressions": (mode == 2) & effective,
        "clicks": (mode == 3) & effective,
        "money": money,
    }


def measure_aggs(rule: str) -> list[Column]:
    """Aggregate expressions producing the nine measures, named and typed."""
    cond = measure_conditions(rule)
    aggs = [F.count_if(cond[m]).cast("long").alias(m) for m in COUNT_MEASURES]
    aggs.append(
        (F.sum(F.when(cond["money"], _d("winprice")).otherwise(F.lit(0.0))) / 1000).alias("win_cost")
    )
    aggs.append(
        (F.sum(F.when(cond["money"], _d("adpayment")).otherwise(F.lit(0.0))) / 1000).alias("ad_spend")
    )
    return aggs


def measure_columns_needed() -> list[str]:
    return [
        "requestmode", "processnode", "iseffective", "isbilling", "isbid",
        "iswin", "adorderid", "winprice", "adpayment",
    ]


def partial_aggs(rule: str) -> list[Column]:
    """Re-summable partial measures: the seven counts and the raw money sums.

    Used to aggregate before a join (for example to a cell or an app id) and
    finish after it with :func:`final_aggs`; money stays in thousandths until
    the final division.
    """
    cond = measure_conditions(rule)
    aggs = [F.count_if(cond[m]).cast("long").alias(m) for m in COUNT_MEASURES]
    aggs.append(F.sum(F.when(cond["money"], _d("winprice")).otherwise(F.lit(0.0))).alias("_win_sum"))
    aggs.append(F.sum(F.when(cond["money"], _d("adpayment")).otherwise(F.lit(0.0))).alias("_pay_sum"))
    return aggs


def final_aggs() -> list[Column]:
    aggs = [F.sum(m).cast("long").alias(m) for m in COUNT_MEASURES]
    aggs.append((F.sum("_win_sum") / 1000).alias("win_cost"))
    aggs.append((F.sum("_pay_sum") / 1000).alias("ad_spend"))
    return aggs
