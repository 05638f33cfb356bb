"""Releasing the visit history for research without revealing who the patients are."""

from __future__ import annotations

import hmac
import secrets

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.ordering import with_position
from clinicflow.functions.text import clean_text
from clinicflow.session import materialize
from clinicflow.sources.tables import Clinic

#: Patients who must share what is shown about them.
CROWD = 10
TRAITS = ["age_band", "gender", "city"]


def shown_traits(patients: DataFrame) -> DataFrame:
    """Keep of each patient's age band, gender and city what enough others share.

    All three are tried first, then the first two among the patients left, then the age band
    alone. NULL is a value like any other.
    """
    left, done = patients, []
    for n in range(len(TRAITS), 0, -1):
        shared = TRAITS[:n]
        sizes = left.groupBy(*shared).agg(F.count(F.lit(1)).alias("size")).select(
            "size", *[F.col(t).alias(f"their_{t}") for t in shared])
        same = [F.col(t).eqNullSafe(F.col(f"their_{t}")) for t in shared]
        sized = materialize(left.join(sizes, same).select(*patients.columns, "size"))
        enough = sized.where(F.col("size") >= CROWD)
        done.append(enough.select("patient_id", *[
            F.col(t) if t in shared else F.lit(None).cast("string").alias(t) for t in TRAITS]))
        left = sized.where(F.col("size") < CROWD).drop("size")
    done.append(left.select("patient_id", *[F.lit(None).cast("string").alias(t) for t in TRAITS]))
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def deidentified_visits(c: Clinic, secret: bytes | None = None) -> DataFrame:
    """One row for each appointment of a stored patient, with a code in place of the patient,
    days since the first visit in place of dates, and only traits and diagnoses that at least
    ten patients share.

    Codes depend on ``secret``. Whoever keeps it can link later releases to this one; without
    one, a new secret is drawn and forgotten, and nobody can. It is used in a Python function,
    since a literal would show in query plans and event logs. Rows are ordered by code, as any
    order that stems from the tables would give patients away.
    """
    key = secret or secrets.token_bytes(32)

    @F.pandas_udf("string")
    def code(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.digest(key, i.encode(), "sha256").hex())

    band = F.floor(F.col("age") / 10) * 10
    visits = materialize(with_position(
        c.appointment.select("patient_id", "appointment_id", "appointment_date")
        .join(c.patient.select("patient_id"), "patient_id", "left_semi"),
        ["patient_id", "appointment_date", "appointment_id"], "place"))
    seen = visits.groupBy("patient_id").agg(F.min("place").alias("first_place"),
                                            F.min("appointment_date").alias("first_date"))
    traits = shown_traits(c.patient.join(seen, "patient_id", "left_semi").select(
        "patient_id", F.concat(band.cast("string"), F.lit("-"), (band + 9).cast("string")).alias("age_band"),
        "gender", F.lower(clean_text("city")).alias("city")))
    # A random secret must give a patient one code even if a task runs twice, so it is drawn above.
    people = materialize(traits.join(seen, "patient_id").withColumn("patient_code", code("patient_id")))
    found = materialize(
        visits.select("appointment_id", "patient_id")
        .join(c.consultation.groupBy("appointment_id").agg(
            F.min_by(F.struct("diagnosis"), "consultation_id").alias("first")), "appointment_id")
        .select("appointment_id", "patient_id", F.lower(clean_text("first.diagnosis")).alias("diagnosis"))
        .where("diagnosis is not null"))
    common = (found.select("diagnosis", "patient_id").distinct().groupBy("diagnosis")
              .agg(F.count(F.lit(1)).alias("patients")).where(F.col("patients") >= CROWD))
    shown = found.join(common, "diagnosis", "left_semi").select("appointment_id", "diagnosis")
    return (visits.join(people, "patient_id").join(shown, "appointment_id", "left")
            .select("patient_code", (F.col("place") - F.col("first_place") + 1).cast("int").alias("visit_no"),
                    F.datediff("appointment_date", "first_date").alias("day"), *TRAITS, "diagnosis")
            .orderBy("patient_code", "visit_no"))
