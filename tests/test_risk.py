"""The cancellation model on held-out dates, and on made-up data with a clear signal."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from clinicflow.operators import risk
from clinicflow.schemas import SCHEMAS
from clinicflow.sources.tables import Clinic, read_clinic


def test_held_out_loss_not_worse_than_base_rate(spark):
    c = read_clinic(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    feats = risk.appointment_features(c).where(F.col("appointment_date") < risk.AS_OF)
    cut = dt.date(2026, 1, 1)
    train, test = feats.where(F.col("appointment_date") < cut), feats.where(
        F.col("appointment_date") >= cut)
    model = risk.fit(train)
    base = train.agg(F.avg("label")).first()[0]
    model_loss = risk.log_loss(risk.score(model, test))
    base_loss = risk.log_loss(test.withColumn("risk", F.lit(base)))
    assert model_loss <= base_loss * 1.02


def test_learns_a_clear_signal(spark):
    # Made-up appointments: long lead times are cancelled, short ones are not.
    rnd = random.Random(7)
    start = dt.date(2025, 1, 6)
    rows = []
    for i in range(1200):
        day = start + dt.timedelta(days=rnd.randrange(500))
        lead = rnd.randrange(60)
        cancelled = lead > 30 if rnd.random() < 0.9 else lead <= 30
        booked = dt.datetime.combine(day - dt.timedelta(days=lead), dt.time(9))
        rows.append((f"A{i:04d}", f"P{i % 97:03d}", "D001", "AV001", day, "09:00", 1, booked,
                     None, "Cancelled" if cancelled else "Completed"))
    appts = spark.createDataFrame(rows, SCHEMAS["appointment"])
    c = Clinic(appointment=appts,
               availability=spark.createDataFrame(
                   [("AV001", "Mon", "Morning", "R1", "08:00", "10:00", "D001", "GP", 10,
                     "Active")], SCHEMAS["availability"]),
               patient=spark.createDataFrame([], SCHEMAS["patient"]),
               doctor=spark.createDataFrame(
                   [("D001", "Dr. A", "L", "GP", "9", None, 1, Decimal(1), "Active", None)],
                   SCHEMAS["doctor"]))
    feats = risk.appointment_features(c)
    model = risk.fit(feats.where(F.col("appointment_date") < dt.date(2026, 1, 1)))
    scored = risk.score(model, feats.where(F.col("appointment_date") >= dt.date(2026, 1, 1)))
    hit = scored.select(((F.col("risk") > 0.5) == (F.col("label") == 1)).cast("double")
                        .alias("ok")).agg(F.avg("ok")).first()[0]
    assert hit > 0.8
