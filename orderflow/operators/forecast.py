"""Forecast of the portions sold of each dish.

A dish's usual sales are a percentile (by default the median) of its last weeks, so single large parties don't count.
Optionally they follow the week: each weekday has a factor from the kitchen's total sales. How many weeks count, and
whether weekdays differ, is decided by trying every choice on the fortnights before the first day and taking the one
that would have missed by least.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow import config
from orderflow.functions import time as T
from orderflow.operators.analytics import check_days
from orderflow.operators.common import attach_scalar

WEEKS = (4, 8, 12)
TRIALS = 2
TRIAL_DAYS = 14


def daily_portions(menu: DataFrame, orders: DataFrame, lines: DataFrame, first: dt.date, end: dt.date,
                   tz: str = config.DEFAULT_TZ) -> DataFrame:
    """The portions of each menu dish (``item_name``) sold on each local ``day`` from ``first`` up to before ``end``.

    Days without sales are there with 0. Orders outside these days are never read further than their time.
    """
    start, stop = (T.ts_literal(T.local_midnight_utc(day, tz)) for day in (first, end))
    live = orders.where((F.col("created_at") >= start) & (F.col("created_at") < stop) & (F.col("status") != "CANCELLED"))
    live = live.select(F.col("id").alias("order_id"), T.local_day("created_at", tz).alias("day"))
    dishes = menu.select("item_name").distinct()
    sold = (lines.join(dishes, "item_name", "left_semi").join(live, "order_id").groupBy("item_name", "day")
            .agg(F.sum("quantity").alias("portions")))
    days = dishes.select("item_name", F.explode(F.sequence(F.lit(first), F.lit(end - dt.timedelta(days=1)))).alias("day"))
    return days.join(sold, ["item_name", "day"], "left").select(
        "item_name", "day", F.coalesce("portions", F.lit(0)).cast("double").alias("portions"))


def _spans(first_day: dt.date) -> Column:
    """The weeks before each trial (``ago`` days before ``first_day``) and before the forecast itself, which hold a day."""
    spans = []
    for trial in range(TRIALS + 1):
        end = first_day - dt.timedelta(days=trial * TRIAL_DAYS)
        for weeks in WEEKS:
            inside = (F.col("day") >= F.lit(end - dt.timedelta(weeks=weeks))) & (F.col("day") < F.lit(end))
            spans.append(F.when(inside, F.struct(F.lit(trial * TRIAL_DAYS).alias("ago"), F.lit(weeks).alias("weeks"))))
    return F.explode(F.array_compact(F.array(*spans)))


def demand_forecast(menu: DataFrame, orders: DataFrame, lines: DataFrame, first_day: dt.date, days: int = 14,
                    tz: str = config.DEFAULT_TZ, share: float = 0.5) -> DataFrame:
    """``portions`` of each menu dish (``item_name``) expected on each local ``day``, ``days`` days from ``first_day``.

    ``share`` is the part of days on which the forecast should be enough: a half misses by least on the whole, more
    keeps dishes from running out. Nothing ordered from ``first_day`` on changes the forecast; a dish without sales in
    the last weeks is expected not to sell.
    """
    check_days(days)
    past = first_day - dt.timedelta(days=TRIALS * TRIAL_DAYS, weeks=max(WEEKS))
    # As many rows as the menu has dishes, times some hundred days.
    known = daily_portions(menu, orders, lines, past, first_day, tz)
    weekday = F.dayofweek("day").alias("weekday")
    history = known.select("item_name", "day", weekday, "portions", _spans(first_day).alias("span")).select(
        "item_name", "day", "weekday", "portions", "span.*")

    totals = history.groupBy("ago", "weeks", "weekday", "day").agg(F.sum("portions").alias("total"))
    usual = totals.groupBy("ago", "weeks", "weekday").agg(F.percentile("total", 0.5).alias("usual"))
    mean = usual.groupBy("ago", "weeks").agg(F.avg("usual").alias("mean"))
    factor = F.coalesce(F.try_divide(F.col("usual"), F.col("mean")), F.lit(1.0))
    shapes = F.array(F.struct(F.lit(False).alias("by_weekday"), F.lit(1.0).alias("factor")),
                     F.struct(F.lit(True).alias("by_weekday"), factor.alias("factor")))
    factors = usual.join(mean, ["ago", "weeks"]).select("ago", "weeks", "weekday", F.inline(shapes))

    levels = history.join(factors, ["ago", "weeks", "weekday"]).groupBy("ago", "weeks", "by_weekday", "item_name").agg(
        F.percentile(F.try_divide(F.col("portions"), F.col("factor")), share).alias("level"))
    expected = levels.join(factors, ["ago", "weeks", "by_weekday"]).select(
        "ago", "weeks", "by_weekday", "item_name", "weekday",
        F.coalesce(F.col("level") * F.col("factor"), F.lit(0.0)).alias("portions"))

    # What each choice would have missed by in the fortnights before; the shorter and simpler one wins a tie.
    ago = F.datediff(F.lit(first_day), F.col("day"))
    tried = known.where(ago <= TRIALS * TRIAL_DAYS).select(
        "item_name", weekday, F.col("portions").alias("sold"),
        (F.ceil(ago / TRIAL_DAYS) * TRIAL_DAYS).cast("int").alias("ago"))
    over = expected["portions"] - tried["sold"]
    missed = F.when(over < 0, -over * F.lit(2 * share)).otherwise(over * F.lit(2 * (1 - share)))
    best = (expected.join(tried, ["ago", "item_name", "weekday"]).groupBy("weeks", "by_weekday")
            .agg(F.round(F.sum(missed), 6).alias("missed"))
            .agg(F.min(F.struct("missed", "by_weekday", "weeks")).alias("best")))
    chosen = attach_scalar(expected.where("ago = 0"), best).where(
        "weeks = best.weeks AND by_weekday = best.by_weekday").select("item_name", "weekday", "portions")
    coming = menu.select("item_name").distinct().select("item_name", F.explode(F.sequence(
        F.lit(first_day), F.lit(first_day + dt.timedelta(days=days - 1)))).alias("day"))
    return coming.withColumn("weekday", F.dayofweek("day")).join(chosen, ["item_name", "weekday"], "left").select(
        "item_name", "day", F.coalesce("portions", F.lit(0.0)).alias("portions"))
