"""Expected appointments per specialization and day, for planning sessions and capacity.

Sessions repeat weekly, so demand is forecast by weekday: the mean demand of the
specialization on that weekday over all past dates, days without appointments included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.ordering import weekday_name
from clinicflow.operators.slots import calendar
from clinicflow.sources.tables import Clinic

SINCE = dt.date(2024, 1, 1)
TEST_START = dt.date(2026, 5, 25)
TODAY = dt.date(2026, 6, 22)
LAST = dt.date(2026, 7, 19)


def daily_demand(c: Clinic) -> DataFrame:
    """Appointments of any status per specialization (the session's copy) and date."""
    per_session = c.appointment.groupBy("availability_id", "appointment_date").agg(
        F.count(F.lit(1)).alias("n"))
    return (per_session.join(c.availability.select("availability_id", "specialization"),
                             "availability_id")
            .groupBy("specialization", F.col("appointment_date").alias("demand_date"))
            .agg(F.sum("n").alias("demand")))


def weekday_means(demand: DataFrame, since: dt.date, until: dt.date) -> DataFrame:
    """Mean demand per specialization and weekday over the dates from ``since`` up to, but
    without, ``until``."""
    last = until - dt.timedelta(days=1)
    days = calendar(demand, since, last).groupBy("day_name").agg(
        F.count(F.lit(1)).alias("days"))
    return (demand.where(F.col("demand_date").between(since, last))
            .groupBy("specialization", weekday_name("demand_date").alias("day_name"))
            .agg(F.sum("demand").alias("total"))
            .join(F.broadcast(days), "day_name")  # seven rows
            .select("specialization", "day_name", (F.col("total") / F.col("days")).alias("mean")))


def forecast_daily_demand(c: Clinic, since: dt.date = SINCE, test_start: dt.date = TEST_START,
                          today: dt.date = TODAY, last: dt.date = LAST) -> DataFrame:
    """Forecast for every specialization and date from ``test_start`` to ``last``.

    Dates before ``today`` are a held-out test: they carry the actual demand, and their
    forecasts learn only from dates before ``test_start``. Later ones learn from all dates
    before ``today``.
    """
    demand = daily_demand(c)
    means = (weekday_means(demand, since, test_start).withColumn("ahead", F.lit(False))
             .union(weekday_means(demand, since, today).withColumn("ahead", F.lit(True))))
    dates = (c.availability.select("specialization").distinct()
             .select("specialization", F.explode(F.sequence(F.lit(test_start), F.lit(last)))
                     .alias("demand_date"))
             .withColumn("day_name", weekday_name("demand_date"))
             .withColumn("ahead", F.col("demand_date") >= F.lit(today)))
    recent = demand.where(F.col("demand_date").between(test_start, today - dt.timedelta(days=1)))
    return (dates.join(means, ["specialization", "day_name", "ahead"], "left")
            .join(recent, ["specialization", "demand_date"], "left")
            .select("specialization", "demand_date",
                    F.when(~F.col("ahead"), F.coalesce("demand", F.lit(0))).cast("long")
                    .alias("actual"),
                    F.coalesce("mean", F.lit(0.0)).cast("double").alias("forecast")))
