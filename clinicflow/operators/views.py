"""Listings, joined views and work queues over the clinic tables.

All joins are equi-joins; Catalyst and AQE choose broadcast or sort-merge from
runtime sizes. Ordered outputs carry a ``position`` column computed by a
range-partitioned rank, so no view funnels rows through a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.ordering import weekday_index, with_position
from clinicflow.functions.text import like_contains
from clinicflow.functions.times import format_12, format_24, minutes_of
from clinicflow.sources.tables import Clinic

DEFAULT_DAY = dt.date(2026, 6, 15)


def _positioned(df: DataFrame, order: list[Column | str], cols: list[str]) -> DataFrame:
    return with_position(df, order).select("position", *cols)


def one_per_appointment(consultation: DataFrame) -> DataFrame:
    """At most one consultation per appointment (the lowest consultation_id), so that
    views keep one row per appointment even if stored data repeats the link."""
    lowest = consultation.groupBy("appointment_id").agg(
        F.min("consultation_id").alias("consultation_id"))
    return consultation.join(lowest, ["appointment_id", "consultation_id"], "left_semi")


# ---------------------------------------------------------------- doctors, patients

DOCTOR_PROFILE = ["doctor_id", "doctor_name", "doctor_licence_no", "specialization", "phone",
                  "email", "experience_years", "consultation_fee", "status"]


def list_doctors(c: Clinic, status_filter: str = "all") -> DataFrame:
    """Doctors with nine profile columns, all or by exact status, in ID text order."""
    df = c.doctor
    if status_filter != "all":
        df = df.where(F.col("status") == status_filter)
    return _positioned(df.select(*DOCTOR_PROFILE), ["doctor_id"], DOCTOR_PROFILE)


LIST_DOCTORS_SQL = f"""
SELECT row_number() OVER (ORDER BY doctor_id) AS position, {', '.join(DOCTOR_PROFILE)} FROM doctor
"""


def doctors_by_specialization(c: Clinic, text: str = "ent") -> DataFrame:
    """Doctors whose specialization contains ``text`` ignoring case; '%' and '_' stay
    wildcards, so 'ENT' also matches 'Dentistry'. Status is not filtered."""
    cols = ["doctor_id", "doctor_name", "specialization", "status"]
    df = c.doctor.where(like_contains("specialization", text)).select(*cols)
    return _positioned(df, ["doctor_id"], cols)


DOCTORS_BY_SPECIALIZATION_SQL = """
SELECT row_number() OVER (ORDER BY doctor_id) AS position, doctor_id, doctor_name, specialization,
       status
FROM doctor WHERE upper(specialization) LIKE '%' || upper('ent') || '%'
"""


def doctor_picker(c: Clinic, active_only: bool = False) -> DataFrame:
    """Doctors for selection lists: Active first, then doctor_id text order."""
    cols = ["doctor_id", "doctor_name", "specialization", "status"]
    df = c.doctor
    if active_only:
        df = df.where(F.col("status") == "Active")
    df = df.select(*cols, F.when(F.col("status") == "Active", 0).otherwise(1).alias("__a"))
    return _positioned(df, ["__a", "doctor_id"], cols)


DOCTOR_PICKER_SQL = """
SELECT row_number() OVER (ORDER BY CASE WHEN status = 'Active' THEN 0 ELSE 1 END, doctor_id)
       AS position, doctor_id, doctor_name, specialization, status
FROM doctor
"""

PATIENT_LIST = ["patient_id", "patient_name", "age", "gender", "phone", "email", "address",
                "city", "blood_group", "registration_date"]


def list_patients(c: Clinic, patient_id: str | None = None, phone: str | None = None) -> DataFrame:
    """Patients with ten columns (no emergency contact), optionally one ID or one exact
    phone, in ID text order."""
    df = c.patient
    if patient_id is not None:
        df = df.where(F.col("patient_id") == patient_id)
    if phone is not None:
        df = df.where(F.col("phone") == phone)
    return _positioned(df.select(*PATIENT_LIST), ["patient_id"], PATIENT_LIST)


LIST_PATIENTS_SQL = f"""
SELECT row_number() OVER (ORDER BY patient_id) AS position, {', '.join(PATIENT_LIST)} FROM patient
"""


def patients_by_city(c: Clinic, text: str = "port") -> DataFrame:
    """Patients whose city contains ``text`` ignoring case; a NULL city never matches."""
    cols = ["patient_id", "patient_name", "city", "phone"]
    df = c.patient.where(like_contains("city", text)).select(*cols)
    return _positioned(df, ["patient_id"], cols)


PATIENTS_BY_CITY_SQL = """
SELECT row_number() OVER (ORDER BY patient_id) AS position, patient_id, patient_name, city, phone
FROM patient WHERE upper(city) LIKE '%' || upper('port') || '%'
"""

# ---------------------------------------------------------------- timetable

SESSION_ORDER_SQL = ("CASE day_name WHEN 'Mon' THEN 1 WHEN 'Tue' THEN 2 WHEN 'Wed' THEN 3 "
                     "WHEN 'Thu' THEN 4 WHEN 'Fri' THEN 5 WHEN 'Sat' THEN 6 WHEN 'Sun' THEN 7 END")


def _timetable_order() -> list[Column]:
    return [weekday_index("day_name").asc_nulls_last(), F.col("__start").asc_nulls_last(),
            F.col("room_no"), F.col("availability_id")]


def availability_view(c: Clinic, active_only: bool = True) -> DataFrame:
    """Weekly timetable with doctor names: Mon..Sun, start minute, room, session ID."""
    cols = ["availability_id", "day_name", "session_type", "room_no", "start_time", "end_time",
            "doctor_id", "doctor_name", "specialization", "max_patients", "status"]
    df = c.availability.join(
        c.doctor.select("doctor_id", "doctor_name", F.col("status").alias("__dstatus")),
        "doctor_id")
    if active_only:
        df = df.where((F.col("status") == "Active") & (F.col("__dstatus") == "Active"))
    df = df.withColumn("__start", minutes_of("start_time"))
    return _positioned(df, _timetable_order(), cols)


def weekly_timetable(c: Clinic) -> DataFrame:
    """Full weekly timetable, Inactive sessions included, with doctor name and licence."""
    cols = ["day_name", "session_type", "room_no", "start_time", "end_time", "availability_id",
            "doctor_id", "doctor_name", "doctor_licence_no", "specialization", "max_patients",
            "status"]
    df = (c.availability.join(c.doctor.select("doctor_id", "doctor_name", "doctor_licence_no"),
                              "doctor_id")
          .withColumn("__start", minutes_of("start_time")))
    return _positioned(df, _timetable_order(), cols)


# ---------------------------------------------------------------- appointments

APPOINTMENT_VIEW = ["appointment_id", "appointment_date", "appointment_time", "token_no",
                    "patient_name", "doctor_name", "specialization", "room_no", "session_type",
                    "reason_for_visit", "status"]


def appointment_rows(c: Clinic) -> DataFrame:
    """Appointments joined to patient, doctor and session (rows missing any are dropped),
    with ``__minutes`` (time of day) and the doctor's own ``doctor_id`` kept for filters."""
    return (c.appointment
            .join(c.patient.select("patient_id", "patient_name"), "patient_id")
            .join(c.doctor.select("doctor_id", "doctor_name", "specialization"), "doctor_id")
            .join(c.availability.select("availability_id", "room_no", "session_type"),
                  "availability_id")
            .withColumn("__minutes", minutes_of("appointment_time")))


def _chronological() -> list[Column]:
    return [F.col("appointment_date"), F.col("__minutes").asc_nulls_last(),
            F.col("appointment_id")]


def appointment_view(c: Clinic, date: dt.date | None = None, patient_id: str | None = None,
                     doctor_id: str | None = None, specialization: str | None = None,
                     status: str | None = None) -> DataFrame:
    """Appointments with patient, doctor and session details in chronological order."""
    df = appointment_rows(c)
    if date is not None:
        df = df.where(F.col("appointment_date") == F.lit(date))
    if patient_id is not None:
        df = df.where(F.col("patient_id") == patient_id)
    if doctor_id is not None:
        df = df.where(F.upper("doctor_id") == doctor_id.upper())
    if specialization is not None:
        df = df.where(like_contains("specialization", specialization))
    if status is not None:
        df = df.where(F.col("status") == status)
    return _positioned(df, _chronological(), APPOINTMENT_VIEW)


def appointments_at_time(c: Clinic, date: dt.date = DEFAULT_DAY, minutes: int = 600) -> DataFrame:
    """Appointments at one date and clock time, stored as 'HH:mm' or 'hh:mm AM'."""
    t = F.lit(minutes)
    df = appointment_rows(c).where(
        (F.col("appointment_date") == F.lit(date))
        & F.col("appointment_time").isin(format_24(t), format_12(t)))
    return _positioned(df, _chronological(), APPOINTMENT_VIEW)


def appointments_without_consultation(c: Clinic) -> DataFrame:
    """Appointments of any status that have no consultation record."""
    df = appointment_rows(c).join(c.consultation.select("appointment_id"), "appointment_id",
                                  "left_anti")
    return _positioned(df, _chronological(), APPOINTMENT_VIEW)


def unbilled_appointments(c: Clinic) -> DataFrame:
    """Completed appointments with no bill: the billing desk's work list."""
    df = (appointment_rows(c).where(F.col("status") == "Completed")
          .join(c.billing.select("appointment_id"), "appointment_id", "left_anti"))
    return _positioned(df, _chronological(), APPOINTMENT_VIEW)


_TIME_MINUTES_SQL = """CASE WHEN regexp_full_match(upper(trim({c})), '([0-9]{{1,2}}):([0-9]{{2}})\\s*(AM|PM)?')
  THEN (CASE WHEN regexp_extract(upper(trim({c})), '([0-9]{{1,2}}):([0-9]{{2}})\\s*(AM|PM)?', 3) = ''
          THEN CASE WHEN CAST(regexp_extract(upper(trim({c})), '([0-9]{{1,2}}):', 1) AS INT) <= 23
                     AND CAST(regexp_extract(upper(trim({c})), ':([0-9]{{2}})', 1) AS INT) <= 59
                    THEN CAST(regexp_extract(upper(trim({c})), '([0-9]{{1,2}}):', 1) AS INT) * 60
                       + CAST(regexp_extract(upper(trim({c})), ':([0-9]{{2}})', 1) AS INT) END
          ELSE CASE WHEN CAST(regexp_extract(upper(trim({c})), '([0-9]{{1,2}}):', 1) AS INT) BETWEEN 1 AND 12
                     AND CAST(regexp_extract(upper(trim({c})), ':([0-9]{{2}})', 1) AS INT) <= 59
                    THEN (CAST(regexp_extract(upper(trim({c})), '([0-9]{{1,2}}):', 1) AS INT) % 12) * 60
                       + CAST(regexp_extract(upper(trim({c})), ':([0-9]{{2}})', 1) AS INT)
                       + CASE WHEN regexp_extract(upper(trim({c})), '(AM|PM)', 1) = 'PM' THEN 720 ELSE 0 END
               END END) END"""


def time_minutes_sql(column: str) -> str:
    """DuckDB expression of the clinic's time rule (for reference SQL)."""
    return _TIME_MINUTES_SQL.format(c=column)


_VIEW_SQL = f"""
SELECT a.appointment_id, a.appointment_date, a.appointment_time, a.token_no, p.patient_name,
       d.doctor_name, d.specialization, s.room_no, s.session_type, a.reason_for_visit, a.status,
       {time_minutes_sql('a.appointment_time')} AS m
FROM appointment a JOIN patient p ON p.patient_id = a.patient_id
JOIN doctor d ON d.doctor_id = a.doctor_id JOIN availability s ON s.availability_id = a.availability_id
"""
_VIEW_COLS = ", ".join(APPOINTMENT_VIEW)

APPOINTMENT_VIEW_SQL = f"""
SELECT row_number() OVER (ORDER BY appointment_date, m NULLS LAST, appointment_id) AS position,
       {_VIEW_COLS} FROM ({_VIEW_SQL})
"""

APPOINTMENTS_AT_TIME_SQL = f"""
SELECT row_number() OVER (ORDER BY appointment_date, m NULLS LAST, appointment_id) AS position,
       {_VIEW_COLS} FROM ({_VIEW_SQL})
WHERE appointment_date = DATE '2026-06-15' AND appointment_time IN ('10:00', '10:00 AM')
"""

APPOINTMENTS_WITHOUT_CONSULTATION_SQL = f"""
SELECT row_number() OVER (ORDER BY appointment_date, m NULLS LAST, appointment_id) AS position,
       {_VIEW_COLS} FROM ({_VIEW_SQL}) v
WHERE NOT EXISTS (SELECT 1 FROM consultation c WHERE c.appointment_id = v.appointment_id)
"""

UNBILLED_APPOINTMENTS_SQL = f"""
SELECT row_number() OVER (ORDER BY appointment_date, m NULLS LAST, appointment_id) AS position,
       {_VIEW_COLS} FROM ({_VIEW_SQL}) v
WHERE status = 'Completed'
  AND NOT EXISTS (SELECT 1 FROM billing b WHERE b.appointment_id = v.appointment_id)
"""


def appointment_details(c: Clinic) -> DataFrame:
    """Appointments with patient phone, doctor licence, room and session; ordered by date,
    raw time text, appointment ID."""
    cols = ["appointment_id", "appointment_date", "appointment_time", "token_no",
            "patient_name", "phone", "doctor_name", "doctor_licence_no", "specialization",
            "room_no", "session_type", "status"]
    df = (c.appointment
          .join(c.patient.select("patient_id", "patient_name", "phone"), "patient_id")
          .join(c.doctor.select("doctor_id", "doctor_name", "doctor_licence_no",
                                "specialization"), "doctor_id")
          .join(c.availability.select("availability_id", "room_no", "session_type"),
                "availability_id"))
    return _positioned(df, ["appointment_date", "appointment_time", "appointment_id"], cols)


APPOINTMENT_DETAILS_SQL = """
SELECT row_number() OVER (ORDER BY a.appointment_date, a.appointment_time, a.appointment_id)
       AS position, a.appointment_id, a.appointment_date, a.appointment_time, a.token_no,
       p.patient_name, p.phone, d.doctor_name, d.doctor_licence_no, d.specialization, s.room_no,
       s.session_type, a.status
FROM appointment a JOIN patient p ON p.patient_id = a.patient_id
JOIN doctor d ON d.doctor_id = a.doctor_id JOIN availability s ON s.availability_id = a.availability_id
"""

# ---------------------------------------------------------------- consultation queues


def _not_cancelled() -> Column:
    return F.upper("status") != "CANCELLED"


def _queue_rows(c: Clinic) -> DataFrame:
    cons = one_per_appointment(c.consultation).select("appointment_id", "consultation_status")
    return (c.appointment
            .join(c.patient.select("patient_id", "patient_name"), "patient_id")
            .join(c.doctor.select("doctor_id", "doctor_name"), "doctor_id")
            .join(cons, "appointment_id", "left")
            .withColumn("__has_consultation", F.col("consultation_status").isNotNull())
            .withColumn("consultation_status",
                        F.coalesce("consultation_status", F.lit("Pending"))))


def todays_queue(c: Clinic, as_of: dt.date = DEFAULT_DAY) -> DataFrame:
    """Every doctor's queue for one day: non-cancelled appointments and consultation status."""
    cols = ["appointment_id", "doctor_id", "doctor_name", "token_no", "appointment_time",
            "patient_id", "patient_name", "reason_for_visit", "consultation_status"]
    df = _queue_rows(c).where((F.col("appointment_date") == F.lit(as_of)) & _not_cancelled())
    order = ["doctor_name", "token_no", "appointment_time", "appointment_id"]
    # One day of one doctor is bounded by that doctor's sessions of the day.
    df = df.withColumn("queue_position", F.row_number().over(
        Window.partitionBy("doctor_id").orderBy(*order)).cast("long"))
    return with_position(df, order).select("position", "queue_position", *cols)


TODAYS_QUEUE_SQL = """
WITH q AS (
  SELECT a.appointment_id, a.doctor_id, d.doctor_name, a.token_no, a.appointment_time,
         a.patient_id, p.patient_name, a.reason_for_visit,
         coalesce(c.consultation_status, 'Pending') AS consultation_status
  FROM appointment a JOIN patient p ON p.patient_id = a.patient_id
  JOIN doctor d ON d.doctor_id = a.doctor_id
  LEFT JOIN consultation c ON c.appointment_id = a.appointment_id
  WHERE a.appointment_date = DATE '2026-06-15' AND upper(a.status) <> 'CANCELLED')
SELECT row_number() OVER (ORDER BY doctor_name, token_no, appointment_time, appointment_id)
         AS position,
       row_number() OVER (PARTITION BY doctor_id
                          ORDER BY doctor_name, token_no, appointment_time, appointment_id)
         AS queue_position,
       appointment_id, doctor_id, doctor_name, token_no, appointment_time, patient_id,
       patient_name, reason_for_visit, consultation_status
FROM q
"""


def remaining_queue(c: Clinic) -> DataFrame:
    """Non-cancelled appointments of any date whose consultation is missing or not Completed."""
    cols = ["appointment_id", "appointment_date", "doctor_id", "doctor_name", "token_no",
            "appointment_time", "patient_id", "patient_name", "consultation_status"]
    df = _queue_rows(c).where(_not_cancelled()
                              & (F.upper("consultation_status") != "COMPLETED"))
    return _positioned(df, ["appointment_date", "doctor_name", "token_no", "appointment_time",
                            "appointment_id"], cols)


REMAINING_QUEUE_SQL = """
SELECT row_number() OVER (ORDER BY a.appointment_date, d.doctor_name, a.token_no,
                                   a.appointment_time, a.appointment_id) AS position,
       a.appointment_id, a.appointment_date, a.doctor_id, d.doctor_name, a.token_no,
       a.appointment_time, a.patient_id, p.patient_name,
       coalesce(c.consultation_status, 'Pending') AS consultation_status
FROM appointment a JOIN patient p ON p.patient_id = a.patient_id
JOIN doctor d ON d.doctor_id = a.doctor_id
LEFT JOIN consultation c ON c.appointment_id = a.appointment_id
WHERE upper(a.status) <> 'CANCELLED'
  AND (c.consultation_status IS NULL OR upper(c.consultation_status) <> 'COMPLETED')
"""


def completed_consultations(c: Clinic) -> DataFrame:
    """Completed consultations, newest first (NULL dates first), cancelled appointments too."""
    cols = ["consultation_id", "appointment_id", "consultation_date", "doctor_id",
            "doctor_name", "token_no", "patient_id", "patient_name", "diagnosis",
            "appointment_status"]
    df = (c.consultation.where(F.upper("consultation_status") == "COMPLETED")
          .select("consultation_id", "appointment_id", "consultation_date", "token_no",
                  "diagnosis")
          .join(c.appointment.select("appointment_id", "patient_id", "doctor_id",
                                     F.col("status").alias("appointment_status")),
                "appointment_id")
          .join(c.patient.select("patient_id", "patient_name"), "patient_id")
          .join(c.doctor.select("doctor_id", "doctor_name"), "doctor_id"))
    return _positioned(df, [F.col("consultation_date").desc_nulls_first(), F.col("doctor_name"),
                            F.col("token_no"), F.col("consultation_id")], cols)


COMPLETED_CONSULTATIONS_SQL = """
SELECT row_number() OVER (ORDER BY c.consultation_date DESC NULLS FIRST, d.doctor_name,
                                   c.token_no, c.consultation_id) AS position,
       c.consultation_id, c.appointment_id, c.consultation_date, a.doctor_id, d.doctor_name,
       c.token_no, a.patient_id, p.patient_name, c.diagnosis, a.status AS appointment_status
FROM consultation c JOIN appointment a ON a.appointment_id = c.appointment_id
JOIN patient p ON p.patient_id = a.patient_id JOIN doctor d ON d.doctor_id = a.doctor_id
WHERE upper(c.consultation_status) = 'COMPLETED'
"""


def consultation_record(c: Clinic) -> DataFrame:
    """Full clinical record of every appointment, cancelled ones included."""
    cons = one_per_appointment(c.consultation).select(
        "appointment_id", "consultation_id", "consultation_date", "symptoms", "diagnosis",
        "prescription", "follow_up_date", "doctor_notes",
        F.col("consultation_status").alias("__cs"))
    return (c.appointment
            .join(c.patient.select("patient_id", "patient_name"), "patient_id")
            .join(c.doctor.select("doctor_id", "doctor_name"), "doctor_id")
            .join(cons, "appointment_id", "left")
            .select("appointment_id", "appointment_date", "appointment_time", "token_no",
                    "patient_id", "patient_name", "doctor_id", "doctor_name", "reason_for_visit",
                    "consultation_id", "consultation_date", "symptoms", "diagnosis",
                    "prescription", "follow_up_date", "doctor_notes",
                    F.coalesce("__cs", F.lit("Pending")).alias("consultation_status")))


CONSULTATION_RECORD_SQL = """
SELECT a.appointment_id, a.appointment_date, a.appointment_time, a.token_no, a.patient_id,
       p.patient_name, a.doctor_id, d.doctor_name, a.reason_for_visit, c.consultation_id,
       c.consultation_date, c.symptoms, c.diagnosis, c.prescription, c.follow_up_date,
       c.doctor_notes, coalesce(c.consultation_status, 'Pending') AS consultation_status
FROM appointment a JOIN patient p ON p.patient_id = a.patient_id
JOIN doctor d ON d.doctor_id = a.doctor_id
LEFT JOIN consultation c ON c.appointment_id = a.appointment_id
"""


def consultation_details(c: Clinic) -> DataFrame:
    """Every consultation with patient and doctor names and its clinical text."""
    cols = ["consultation_id", "appointment_id", "appointment_date", "token_no", "patient_name",
            "doctor_name", "symptoms", "diagnosis", "prescription", "follow_up_date",
            "consultation_status"]
    df = (c.consultation
          .join(c.appointment.select("appointment_id", "appointment_date", "patient_id",
                                     "doctor_id"), "appointment_id")
          .join(c.patient.select("patient_id", "patient_name"), "patient_id")
          .join(c.doctor.select("doctor_id", "doctor_name"), "doctor_id"))
    return _positioned(df, ["consultation_id"], cols)


CONSULTATION_DETAILS_SQL = """
SELECT row_number() OVER (ORDER BY c.consultation_id) AS position, c.consultation_id,
       c.appointment_id, a.appointment_date, c.token_no, p.patient_name, d.doctor_name,
       c.symptoms, c.diagnosis, c.prescription, c.follow_up_date, c.consultation_status
FROM consultation c JOIN appointment a ON a.appointment_id = c.appointment_id
JOIN patient p ON p.patient_id = a.patient_id JOIN doctor d ON d.doctor_id = a.doctor_id
"""


def bill_view(c: Clinic, payment_filter: str = "all") -> DataFrame:
    """Bills with patient and doctor names, all or by exact payment status, by bill ID."""
    cols = ["bill_id", "appointment_id", "patient_name", "doctor_name", "consultation_fee",
            "medicine_charges", "test_charges", "gross_amount", "discount", "final_amount",
            "payment_status", "payment_method"]
    df = c.billing
    if payment_filter != "all":
        df = df.where(F.col("payment_status") == payment_filter)
    df = (df.join(c.appointment.select("appointment_id", "patient_id", "doctor_id"),
                  "appointment_id")
          .join(c.patient.select("patient_id", "patient_name"), "patient_id")
          .join(c.doctor.select("doctor_id", "doctor_name"), "doctor_id"))
    return _positioned(df, ["bill_id"], cols)


BILL_VIEW_SQL = """
SELECT row_number() OVER (ORDER BY b.bill_id) AS position, b.bill_id, b.appointment_id,
       p.patient_name, d.doctor_name, b.consultation_fee, b.medicine_charges, b.test_charges,
       b.gross_amount, b.discount, b.final_amount, b.payment_status, b.payment_method
FROM billing b JOIN appointment a ON a.appointment_id = b.appointment_id
JOIN patient p ON p.patient_id = a.patient_id JOIN doctor d ON d.doctor_id = a.doctor_id
"""


AVAILABILITY_VIEW_SQL = f"""
SELECT row_number() OVER (ORDER BY {SESSION_ORDER_SQL.replace('day_name', 's.day_name')} NULLS LAST,
                          {time_minutes_sql('s.start_time')} NULLS LAST, s.room_no,
                          s.availability_id) AS position,
       s.availability_id, s.day_name, s.session_type, s.room_no, s.start_time, s.end_time,
       s.doctor_id, d.doctor_name, s.specialization, s.max_patients, s.status
FROM availability s JOIN doctor d ON d.doctor_id = s.doctor_id
WHERE s.status = 'Active' AND d.status = 'Active'
"""

WEEKLY_TIMETABLE_SQL = f"""
SELECT row_number() OVER (ORDER BY {SESSION_ORDER_SQL.replace('day_name', 's.day_name')} NULLS LAST,
                          {time_minutes_sql('s.start_time')} NULLS LAST, s.room_no,
                          s.availability_id) AS position,
       s.day_name, s.session_type, s.room_no, s.start_time, s.end_time, s.availability_id,
       s.doctor_id, d.doctor_name, d.doctor_licence_no, s.specialization, s.max_patients, s.status
FROM availability s JOIN doctor d ON d.doctor_id = s.doctor_id
"""


# ---------------------------------------------------------------- follow-ups
EXTRACTED = dt.date(2026, 6, 22)


def overdue_follow_ups(c: Clinic, today: dt.date = EXTRACTED) -> DataFrame:
    """Patients told to come back before ``today`` who have no later appointment that is not
    cancelled, with any doctor: whom the desk should call."""
    # A patient's last booked date answers for every consultation of that patient.
    last = (c.appointment.where(~F.col("status").eqNullSafe("Cancelled"))
            .groupBy("patient_id").agg(F.max("appointment_date").alias("__last")))
    due = (c.consultation.where(F.col("follow_up_date") < F.lit(today))
           .select("consultation_id", "appointment_id", "follow_up_date")
           .join(c.appointment.select("appointment_id", "patient_id", "doctor_id",
                                      "appointment_date"), "appointment_id")
           .join(last, "patient_id", "left")
           .where(F.col("__last").isNull() | (F.col("__last") <= F.col("appointment_date"))))
    return (due.join(c.patient.select("patient_id", "patient_name", "phone"), "patient_id")
            .join(c.doctor.select("doctor_id", "doctor_name"), "doctor_id")
            .select("consultation_id", "patient_id", "patient_name", "phone", "doctor_name",
                    "follow_up_date", F.datediff(F.lit(today), "follow_up_date")
                    .alias("days_overdue")))


OVERDUE_FOLLOW_UPS_SQL = """
SELECT n.consultation_id, a.patient_id, p.patient_name, p.phone, d.doctor_name, n.follow_up_date,
       CAST(DATE '2026-06-22' - n.follow_up_date AS INTEGER) AS days_overdue
FROM consultation n JOIN appointment a USING (appointment_id)
JOIN patient p ON p.patient_id = a.patient_id JOIN doctor d ON d.doctor_id = a.doctor_id
WHERE n.follow_up_date < DATE '2026-06-22' AND NOT EXISTS (
    SELECT 1 FROM appointment b WHERE b.patient_id = a.patient_id
    AND b.appointment_date > a.appointment_date AND b.status IS DISTINCT FROM 'Cancelled')
"""
