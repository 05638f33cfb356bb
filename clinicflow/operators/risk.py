"""Cancellation risk of future Booked appointments, learned from past appointments.

Features use only what is known before an appointment: booking lead time, weekday,
clock hour, session type, the patient's age, and the patient's earlier appointments
and cancellations (a running window over that patient's own history). A logistic
regression (Spark ML, trained distributed) is fit on appointments dated before
``as_of`` and scores Booked appointments on or after it; the result feeds reminder
and overbooking lists, highest risk first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.ordering import with_position
from clinicflow.functions.times import minutes_of
from clinicflow.sources.tables import Clinic

AS_OF = dt.date(2026, 6, 22)
PRIOR_WEIGHT = 5.0
FEATURES = ["lead_days", "lead_missing", "weekday", "hour", "evening", "age", "age_missing",
            "prior_visits", "prior_rate"]


def appointment_features(c: Clinic) -> DataFrame:
    """One row per appointment with its features and ``label`` (1 when Cancelled)."""
    a = c.appointment.select("appointment_id", "patient_id", "doctor_id", "availability_id",
                             "appointment_date", "appointment_time", "booking_date", "status")
    w = (Window.partitionBy("patient_id").orderBy("appointment_date", "appointment_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    cancelled = (F.col("status") == "Cancelled").cast("double")
    base_rate = F.lit(0.09)
    a = (a.withColumn("label", cancelled)
         .withColumn("prior_visits", F.coalesce(F.count(F.lit(1)).over(w), F.lit(0))
                     .cast("double"))
         .withColumn("prior_cancels", F.coalesce(F.sum(cancelled).over(w), F.lit(0.0))))
    lead = F.datediff("appointment_date", F.to_date("booking_date"))
    sessions = c.availability.select("availability_id", "session_type")
    patients = c.patient.select("patient_id", "age")
    return (a.join(sessions, "availability_id", "left").join(patients, "patient_id", "left")
            .select("appointment_id", "patient_id", "doctor_id", "appointment_date", "status",
                    "label",
                    F.coalesce(lead, F.lit(0)).cast("double").alias("lead_days"),
                    lead.isNull().cast("double").alias("lead_missing"),
                    F.dayofweek("appointment_date").cast("double").alias("weekday"),
                    F.coalesce(minutes_of("appointment_time") / 60, F.lit(12.0))
                    .cast("double").alias("hour"),
                    (F.col("session_type") == "Evening").cast("double").alias("evening"),
                    F.coalesce("age", F.lit(40)).cast("double").alias("age"),
                    F.col("age").isNull().cast("double").alias("age_missing"),
                    "prior_visits",
                    ((F.col("prior_cancels") + base_rate * PRIOR_WEIGHT)
                     / (F.col("prior_visits") + PRIOR_WEIGHT)).alias("prior_rate"))
            .fillna(0.0, ["evening"]))


def fit(train: DataFrame) -> PipelineModel:
    """Fit the risk model on labelled feature rows."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    return pipeline.fit(train)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``risk``: the model's probability of cancellation."""
    return (model.transform(rows)
            .withColumn("risk", vector_to_array("probability")[1])
            .drop("features", "rawPrediction", "probability", "prediction"))


def cancellation_risk(c: Clinic, as_of: dt.date = AS_OF) -> DataFrame:
    """Future Booked appointments ranked by the learned risk of cancellation."""
    feats = appointment_features(c)
    model = fit(feats.where(F.col("appointment_date") < F.lit(as_of)))
    future = feats.where((F.col("appointment_date") >= F.lit(as_of))
                         & (F.col("status") == "Booked"))
    scored = score(model, future).select("appointment_id", "patient_id", "doctor_id",
                                         "appointment_date", "risk")
    return with_position(scored, [F.col("risk").desc(), F.col("appointment_id")],
                         "risk_rank").select("risk_rank", "appointment_id", "patient_id",
                                             "doctor_id", "appointment_date", "risk")


def log_loss(scored: DataFrame) -> float:
    """Mean log loss of ``risk`` against ``label`` (one aggregate row)."""
    p = F.least(F.greatest(F.col("risk"), F.lit(1e-6)), F.lit(1 - 1e-6))
    loss = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    return scored.agg(F.avg(loss)).first()[0]
