"""Daily sales of every restaurant, and what to expect of the coming days.

Restaurants follow the week far more than anything else, and single days stand out: parties, closures, an upload that is
still missing. So a day's forecast is the median of the same weekday over the latest weeks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEASON_WEEKS = 12
BRANCH = ["company_id", "restaurant_id"]


def daily_sales(timed: DataFrame) -> DataFrame:
    """Sales of each restaurant and date with timed lines."""
    days = timed.groupBy(*BRANCH, F.to_date("opened_at").alias("date"))
    return days.agg(F.sum("price_with_tax").cast("decimal(22,2)").alias("sales"))


def _median(values: Column) -> Column:
    """The middle of a sorted array, or the mean of its two middle values."""
    at = lambda place: F.get(values, F.floor(place).cast("int"))
    return (at((F.size(values) - 1) / 2) + at(F.size(values) / 2)) / 2


def forecast(daily: DataFrame, first_day: dt.date, days: int = 28) -> DataFrame:
    """``restaurant_id``, ``date``, ``company_id`` and ``forecast`` for ``days`` days from ``first_day``.

    Only earlier sales count. Each restaurant with any gets a row for every day. Days without sales count as 0, but weeks
    before its first sale don't count.
    """
    weeks_ago = F.floor((F.datediff(F.lit(first_day), "date") - 1) / 7).cast("int")
    past = daily.where(F.col("date") < F.lit(first_day)).withColumn("weeks_ago", weeks_ago)
    known = past.groupBy(*BRANCH).agg(F.least(F.max("weeks_ago") + 1, F.lit(SEASON_WEEKS)).alias("weeks"))
    recent = past.where(F.col("weeks_ago") < SEASON_WEEKS).groupBy("restaurant_id", F.weekday("date").alias("weekday"))
    seasons = recent.agg(F.collect_list(F.col("sales").cast("double")).alias("found"))
    asked = F.explode(F.sequence(F.lit(first_day), F.lit(first_day + dt.timedelta(days - 1))))
    rows = known.withColumn("date", asked).withColumn("weekday", F.weekday("date")).join(seasons, ["restaurant_id", "weekday"], "left")
    found = F.coalesce("found", F.array().cast("array<double>"))
    season = F.sort_array(F.concat(found, F.array_repeat(F.lit(0.0), F.col("weeks") - F.size(found))))
    return rows.select("restaurant_id", "date", "company_id", _median(season).alias("forecast"))


def backtest(daily: DataFrame, days: int = 28) -> DataFrame:
    """The forecast of the latest ``days`` days from what came before them, beside the ``actual`` sales."""
    latest = daily.agg(F.max("date")).first()[0]
    if latest is None:
        latest = dt.date(1970, 1, 1)  # no sales, so no restaurants
    predicted = forecast(daily, latest - dt.timedelta(days - 1), days)
    actual = daily.select("restaurant_id", "date", F.col("sales").alias("actual"))
    return predicted.join(actual, ["restaurant_id", "date"], "left").select(
        "restaurant_id", "date", "company_id", F.coalesce("actual", F.lit(0)).cast("decimal(22,2)").alias("actual"), "forecast"
    )
