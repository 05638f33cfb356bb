"""Clinic reports: counts, revenue, workload, summaries and ID bookkeeping.

Facts (appointments, bills) are aggregated by their grouping key before they
meet the doctor dimension, so the big tables shuffle only their partial
aggregates; dimension joins are left outer so zero rows are kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.ids import format_id, id_number
from clinicflow.functions.ordering import with_position
from clinicflow.schemas import CLINIC_TABLES, ID_PREFIX, KEYS
from clinicflow.sources.tables import Clinic

DEFAULT_DAY = dt.date(2026, 6, 15)


def doctor_revenue(c: Clinic) -> DataFrame:
    """Bill count and revenue per doctor; Unpaid bills and doctors without bills included.

    A bill counts for the doctor named on its appointment.
    """
    per_doctor = (c.billing.select("appointment_id", "final_amount")
                  .join(c.appointment.select("appointment_id", "doctor_id"), "appointment_id")
                  .groupBy("doctor_id")
                  .agg(F.count(F.lit(1)).alias("bill_count"),
                       F.sum("final_amount").alias("total_revenue")))
    out = (c.doctor.select("doctor_id", "doctor_name", "specialization")
           .join(per_doctor, "doctor_id", "left")
           .select("doctor_id", "doctor_name", "specialization",
                   F.coalesce("bill_count", F.lit(0)).cast("long").alias("bill_count"),
                   F.coalesce("total_revenue", F.lit(0)).cast("decimal(20,2)")
                   .alias("total_revenue")))
    return with_position(out, ["doctor_id"]).select("position", *out.columns)


DOCTOR_REVENUE_SQL = """
SELECT row_number() OVER (ORDER BY d.doctor_id) AS position, d.doctor_id, d.doctor_name,
       d.specialization, coalesce(x.bill_count, 0) AS bill_count,
       CAST(coalesce(x.total_revenue, 0) AS DECIMAL(20,2)) AS total_revenue
FROM doctor d LEFT JOIN (
  SELECT a.doctor_id, count(*) AS bill_count, sum(b.final_amount) AS total_revenue
  FROM billing b JOIN appointment a ON a.appointment_id = b.appointment_id
  GROUP BY a.doctor_id) x ON x.doctor_id = d.doctor_id
"""


def doctor_appointment_count(c: Clinic) -> DataFrame:
    """Appointments of every status per doctor, doctors without any kept at zero."""
    per_doctor = c.appointment.groupBy("doctor_id").agg(F.count(F.lit(1)).alias("n"))
    out = (c.doctor.select("doctor_id", "doctor_name", "specialization")
           .join(per_doctor, "doctor_id", "left")
           .select("doctor_id", "doctor_name", "specialization",
                   F.coalesce("n", F.lit(0)).cast("long").alias("total_appointments")))
    return with_position(out, ["doctor_id"]).select("position", *out.columns)


DOCTOR_APPOINTMENT_COUNT_SQL = """
SELECT row_number() OVER (ORDER BY d.doctor_id) AS position, d.doctor_id, d.doctor_name,
       d.specialization, coalesce(x.n, 0) AS total_appointments
FROM doctor d LEFT JOIN (SELECT doctor_id, count(*) AS n FROM appointment GROUP BY doctor_id) x
  ON x.doctor_id = d.doctor_id
"""


def city_patient_count(c: Clinic) -> DataFrame:
    """Patients per city as stored (case and spaces matter); NULL city is 'Not Provided'."""
    out = (c.patient.groupBy(F.coalesce("city", F.lit("Not Provided")).alias("city"))
           .agg(F.count(F.lit(1)).alias("total_patients")))
    return with_position(out, [F.col("total_patients").desc(), "city"]).select(
        "position", "city", "total_patients")


CITY_PATIENT_COUNT_SQL = """
SELECT row_number() OVER (ORDER BY total_patients DESC, city) AS position, city, total_patients
FROM (SELECT coalesce(city, 'Not Provided') AS city, count(*) AS total_patients
      FROM patient GROUP BY 1)
"""


def daily_summary(c: Clinic, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Appointments on one date counted by status; absent statuses give no row."""
    out = (c.appointment.where(F.col("appointment_date") == F.lit(day))
           .groupBy("appointment_date", "status").agg(F.count(F.lit(1)).alias("total")))
    return with_position(out, ["status"]).select("position", "appointment_date", "status", "total")


DAILY_SUMMARY_SQL = """
SELECT row_number() OVER (ORDER BY status) AS position, appointment_date, status, count(*) AS total
FROM appointment WHERE appointment_date = DATE '2026-06-15' GROUP BY appointment_date, status
"""


def daily_summary_all_days(c: Clinic) -> DataFrame:
    """The daily summary for every date present, as one table."""
    return (c.appointment.groupBy("appointment_date", "status")
            .agg(F.count(F.lit(1)).alias("total")))


DAILY_SUMMARY_ALL_DAYS_SQL = """
SELECT appointment_date, status, count(*) AS total FROM appointment GROUP BY 1, 2
"""


def doctor_workload(c: Clinic) -> DataFrame:
    """Weekly sessions per doctor and nominal hours (two per session, any length or status)."""
    per_doctor = c.availability.groupBy("doctor_id").agg(F.count(F.lit(1)).alias("n"))
    out = (c.doctor.select("doctor_id", "doctor_name", "specialization")
           .join(per_doctor, "doctor_id", "left")
           .withColumn("total_sessions", F.coalesce("n", F.lit(0)).cast("long"))
           .withColumn("total_hours", (F.col("total_sessions") * 2).cast("long"))
           .drop("n"))
    return with_position(out, ["doctor_id"]).select("position", *out.columns)


DOCTOR_WORKLOAD_SQL = """
SELECT row_number() OVER (ORDER BY d.doctor_id) AS position, d.doctor_id, d.doctor_name,
       d.specialization, coalesce(x.n, 0) AS total_sessions, 2 * coalesce(x.n, 0) AS total_hours
FROM doctor d LEFT JOIN (SELECT doctor_id, count(*) AS n FROM availability GROUP BY doctor_id) x
  ON x.doctor_id = d.doctor_id
"""


def table_counts(c: Clinic) -> DataFrame:
    """Row count of each of the six clinic tables."""
    parts = [c.table(n).agg(F.count(F.lit(1)).alias("total_rows"))
             .select(F.lit(n).alias("table_name"), "total_rows") for n in CLINIC_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS total_rows FROM {n}" for n in CLINIC_TABLES)


def _appointment_children(c: Clinic) -> DataFrame:
    """Per appointment: number of consultations and bills hanging on it."""
    cons = c.consultation.groupBy("appointment_id").agg(F.count(F.lit(1)).alias("nc"))
    bills = c.billing.groupBy("appointment_id").agg(F.count(F.lit(1)).alias("nb"))
    return (c.appointment.select("appointment_id", "doctor_id", "availability_id")
            .join(cons, "appointment_id", "left").join(bills, "appointment_id", "left")
            .fillna(0, ["nc", "nb"]))


def doctor_impact(c: Clinic) -> DataFrame:
    """What deleting each doctor would remove: sessions, appointments (by doctor or by
    one of the doctor's sessions, each once), and their consultations and bills."""
    session_doctor = c.availability.select("availability_id",
                                           F.col("doctor_id").alias("session_doctor"))
    linked = (_appointment_children(c).join(session_doctor, "availability_id", "left")
              .select("appointment_id", "nc", "nb", F.explode(F.array_distinct(F.array_compact(
                  F.array("doctor_id", "session_doctor")))).alias("doctor_id")))
    per_doctor = linked.groupBy("doctor_id").agg(
        F.count(F.lit(1)).alias("appointments"), F.sum("nc").alias("consultations"),
        F.sum("nb").alias("bills"))
    sessions = c.availability.groupBy("doctor_id").agg(F.count(F.lit(1)).alias("sessions"))
    return (c.doctor.select("doctor_id").join(sessions, "doctor_id", "left")
            .join(per_doctor, "doctor_id", "left")
            .select("doctor_id", *[F.coalesce(k, F.lit(0)).cast("long").alias(k) for k in
                                   ("sessions", "appointments", "consultations", "bills")]))


DOCTOR_IMPACT_SQL = """
WITH nc AS (SELECT appointment_id, count(*) AS nc FROM consultation GROUP BY 1),
nb AS (SELECT appointment_id, count(*) AS nb FROM billing GROUP BY 1),
links AS (
  SELECT a.appointment_id, a.doctor_id FROM appointment a
  UNION
  SELECT a.appointment_id, s.doctor_id FROM appointment a
  JOIN availability s ON s.availability_id = a.availability_id),
per AS (
  SELECT l.doctor_id, count(*) AS appointments, sum(coalesce(nc.nc, 0)) AS consultations,
         sum(coalesce(nb.nb, 0)) AS bills
  FROM links l LEFT JOIN nc ON nc.appointment_id = l.appointment_id
  LEFT JOIN nb ON nb.appointment_id = l.appointment_id GROUP BY 1),
ses AS (SELECT doctor_id, count(*) AS sessions FROM availability GROUP BY 1)
SELECT d.doctor_id, coalesce(ses.sessions, 0) AS sessions,
       coalesce(per.appointments, 0) AS appointments,
       CAST(coalesce(per.consultations, 0) AS BIGINT) AS consultations,
       CAST(coalesce(per.bills, 0) AS BIGINT) AS bills
FROM doctor d LEFT JOIN ses ON ses.doctor_id = d.doctor_id
LEFT JOIN per ON per.doctor_id = d.doctor_id
"""


def session_impact(c: Clinic) -> DataFrame:
    """What deleting each session would remove: its appointments and their
    consultations and bills."""
    per = _appointment_children(c).groupBy("availability_id").agg(
        F.count(F.lit(1)).alias("appointments"), F.sum("nc").alias("consultations"),
        F.sum("nb").alias("bills"))
    return (c.availability.select("availability_id").join(per, "availability_id", "left")
            .select("availability_id", *[F.coalesce(k, F.lit(0)).cast("long").alias(k)
                                         for k in ("appointments", "consultations", "bills")]))


SESSION_IMPACT_SQL = """
WITH nc AS (SELECT appointment_id, count(*) AS nc FROM consultation GROUP BY 1),
nb AS (SELECT appointment_id, count(*) AS nb FROM billing GROUP BY 1),
per AS (
  SELECT a.availability_id, count(*) AS appointments, sum(coalesce(nc.nc, 0)) AS consultations,
         sum(coalesce(nb.nb, 0)) AS bills
  FROM appointment a LEFT JOIN nc ON nc.appointment_id = a.appointment_id
  LEFT JOIN nb ON nb.appointment_id = a.appointment_id GROUP BY 1)
SELECT s.availability_id, coalesce(per.appointments, 0) AS appointments,
       CAST(coalesce(per.consultations, 0) AS BIGINT) AS consultations,
       CAST(coalesce(per.bills, 0) AS BIGINT) AS bills
FROM availability s LEFT JOIN per ON per.availability_id = s.availability_id
"""


def active_specializations(c: Clinic) -> DataFrame:
    """Distinct specializations (exact text) of Active doctors, sorted, for the search menu."""
    out = c.doctor.where(F.col("status") == "Active").select("specialization").distinct()
    return with_position(out, ["specialization"]).select("position", "specialization")


ACTIVE_SPECIALIZATIONS_SQL = """
SELECT row_number() OVER (ORDER BY specialization) AS position, specialization
FROM (SELECT DISTINCT specialization FROM doctor WHERE status = 'Active')
"""


def patient_id_range(c: Clinic) -> DataFrame:
    """First and last patient ID in numeric order (first digit run; IDs without digits
    last, then ID text) and the number of patients."""
    num = F.regexp_extract("patient_id", r"([0-9]+)", 1)
    key = F.struct(F.when(num == "", 1).otherwise(0).alias("nodigits"),
                   F.nullif(num, F.lit("")).try_cast("decimal(38,0)").alias("n"),
                   F.col("patient_id").alias("id"))
    return c.patient.agg(F.min_by("patient_id", key).alias("first_id"),
                         F.max_by("patient_id", key).alias("last_id"),
                         F.count(F.lit(1)).alias("total_patients"))


PATIENT_ID_RANGE_SQL = """
WITH k AS (SELECT patient_id, regexp_extract(patient_id, '([0-9]+)', 1) AS num FROM patient)
SELECT arg_min(patient_id, (CASE WHEN num = '' THEN 1 ELSE 0 END,
                            TRY_CAST(nullif(num, '') AS DECIMAL(38,0)), patient_id)) AS first_id,
       arg_max(patient_id, (CASE WHEN num = '' THEN 1 ELSE 0 END,
                            TRY_CAST(nullif(num, '') AS DECIMAL(38,0)), patient_id)) AS last_id,
       count(*) AS total_patients
FROM k
"""


def next_ids(c: Clinic) -> DataFrame:
    """Next free ID of each table: prefix + (largest number of a prefix+digits ID, plus 1)."""
    parts = []
    for n in CLINIC_TABLES:
        prefix = ID_PREFIX[n]
        parts.append(c.table(n).agg(F.max(id_number(KEYS[n], prefix)).alias("m")).select(
            F.lit(n).alias("table_name"),
            format_id(prefix, F.coalesce("m", F.lit(0)) + 1).alias("next_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _next_id_sql(n: str) -> str:
    p, k = ID_PREFIX[n], KEYS[n]
    return (f"SELECT '{n}' AS table_name, '{p}' || CASE WHEN length(s) < 3 THEN lpad(s, 3, '0') "
            f"ELSE s END AS next_id FROM (SELECT CAST(coalesce(max(CASE WHEN regexp_full_match("
            f"{k}, '{p}[0-9]+') THEN CAST(substr({k}, {len(p) + 1}) AS DECIMAL(38,0)) END), 0) + 1"
            f" AS VARCHAR) AS s FROM {n})")


NEXT_IDS_SQL = " UNION ALL ".join(_next_id_sql(n) for n in CLINIC_TABLES)
