"""Each patient's whole record as one document: visits, consultations and bills.

Used for handing a record over or for a referral. Facts are gathered per patient before
they meet the patient table, so every table is shuffled once by patient.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.sources.tables import Clinic

VISIT = ["appointment_id", "appointment_date", "appointment_time", "doctor_name", "room_no",
         "reason_for_visit", "status"]
CONSULTATION = ["consultation_id", "appointment_id", "symptoms", "diagnosis", "prescription",
                "follow_up_date", "doctor_notes", "consultation_status"]
BILL = ["bill_id", "appointment_id", "final_amount", "payment_status"]


def _listed(rows: DataFrame, order: list[str], fields: list[str], name: str, *more) -> DataFrame:
    """Per patient, the ``fields`` of all rows as one list in ``order``."""
    entry = F.struct(F.struct(*order).alias("place"), F.struct(*fields).alias("entry"))
    return rows.groupBy("patient_id").agg(
        F.sort_array(F.collect_list(entry))["entry"].alias(name), *more)


def patient_records(c: Clinic) -> DataFrame:
    """One row per patient: ``visits`` by date and ID, ``consultations`` and ``bills`` in the
    order of their visits, and the sum still ``unpaid``. Patients without appointments have
    empty lists."""
    visits = (c.appointment
              .join(c.doctor.select("doctor_id", "doctor_name"), "doctor_id", "left")
              .join(c.availability.select("availability_id", "room_no"), "availability_id", "left"))
    owner = c.appointment.select("appointment_id", "patient_id", "appointment_date")
    place = ["appointment_date", "appointment_id"]
    unpaid = F.sum(F.when(F.col("payment_status") == "Unpaid", F.col("final_amount")))
    lists = [
        _listed(visits, place, VISIT, "visits"),
        _listed(c.consultation.join(owner, "appointment_id"), [*place, "consultation_id"],
                CONSULTATION, "consultations"),
        _listed(c.billing.join(owner, "appointment_id"), [*place, "bill_id"], BILL, "bills",
                unpaid.alias("unpaid")),
    ]
    records = c.patient.select("patient_id", "patient_name")
    for part in lists:
        records = records.join(part, "patient_id", "left")
    return records.select(
        "patient_id", "patient_name",
        *[F.coalesce(name, F.array()).alias(name) for name in ("visits", "consultations", "bills")],
        F.coalesce("unpaid", F.lit(0)).cast("decimal(20,2)").alias("unpaid"))


def write_documents(records: DataFrame, path: str) -> DataFrame:
    """Write one JSON document per patient, fields without a value included, and read them."""
    records.write.option("ignoreNullFields", False).json(path)
    return records.sparkSession.read.schema(records.schema).json(path)
