"""Merging patients who were registered more than once.

Of each group of records that probably are one person, the record with the smallest ID is
kept and takes over the others' appointments. Every moved appointment is logged with its old
owner, so a merge can be undone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.operators.changes import Change
from clinicflow.operators.duplicates import duplicate_patient_candidates
from clinicflow.session import materialize
from clinicflow.sources.tables import Clinic


def merge_duplicate_patients(c: Clinic) -> Change:
    """New ``patient`` and ``appointment`` tables. The outcome has one row per record merged
    away: the whole old record, the record kept, what they share, and the appointments moved."""
    away = materialize(duplicate_patient_candidates(c)
                       .where(F.col("patient_id") != F.col("cluster_id"))
                       .select("patient_id", F.col("cluster_id").alias("kept_id"), "matched_on"))
    moved = (c.appointment.join(away.select("patient_id"), "patient_id", "left_semi")
             .groupBy("patient_id").agg(F.array_sort(F.collect_list("appointment_id"))
                                        .alias("moved_appointments")))
    log = (c.patient.join(away, "patient_id").join(moved, "patient_id", "left")
           .withColumn("moved_appointments", F.coalesce("moved_appointments", F.array())))
    appointment = (c.appointment.join(away.select("patient_id", "kept_id"), "patient_id", "left")
                   .withColumn("patient_id", F.coalesce("kept_id", "patient_id"))
                   .select(*c.appointment.columns))
    return Change(outcome=log, tables={
        "patient": c.patient.join(away, "patient_id", "left_anti"), "appointment": appointment})


def undo_merges(c: Clinic, log: DataFrame) -> Clinic:
    """The tables as they were before the merges in ``log``."""
    back = log.select(F.col("patient_id").alias("old_id"),
                      F.explode("moved_appointments").alias("appointment_id"))
    appointment = (c.appointment.join(back, "appointment_id", "left")
                   .withColumn("patient_id", F.coalesce("old_id", "patient_id"))
                   .select(*c.appointment.columns))
    return c.replace(patient=c.patient.unionByName(log.select(*c.patient.columns)),
                     appointment=appointment)
