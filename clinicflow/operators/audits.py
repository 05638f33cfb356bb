"""Audits and monthly scorecards over appointments, consultations and bills.

Facts are reduced to one row per appointment first (has a completed consultation,
bill count and amounts), so every later join is one-to-one on appointment_id and
the doctor-month aggregation runs as partial + final aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.sources.tables import Clinic


def _per_appointment(c: Clinic) -> DataFrame:
    cons = c.consultation.groupBy("appointment_id").agg(
        F.lit(True).alias("has_consultation"),
        F.max((F.col("consultation_status") == "Completed").cast("int")).cast("boolean")
        .alias("has_completed"))
    bills = c.billing.groupBy("appointment_id").agg(
        F.count(F.lit(1)).alias("n_bills"), F.sum("final_amount").alias("billed"),
        F.sum(F.when(F.col("payment_status") == "Paid", F.col("final_amount"))).alias("paid"))
    return (c.appointment.select("appointment_id", "doctor_id", "appointment_date", "status")
            .join(cons, "appointment_id", "left").join(bills, "appointment_id", "left")
            .fillna(False, ["has_consultation", "has_completed"]).fillna(0, ["n_bills"]))


def bill_arithmetic_audit(c: Clinic) -> DataFrame:
    """Bills whose gross or final amount disagrees with their parts, or whose fee is not
    the appointment doctor's current fee."""
    fee = (c.appointment.select("appointment_id", "doctor_id")
           .join(c.doctor.select("doctor_id", F.col("consultation_fee").alias("__fee")),
                 "doctor_id").select("appointment_id", "__fee"))
    b = (c.billing.join(fee, "appointment_id", "left")
         .withColumn("expected_gross", (F.col("consultation_fee") + F.col("medicine_charges")
                                        + F.col("test_charges")).cast("decimal(12,2)"))
         .withColumn("expected_final", F.greatest(F.lit(0), F.col("gross_amount")
                                                  - F.col("discount")).cast("decimal(12,2)"))
         .withColumn("gross_ok", F.col("gross_amount") == F.col("expected_gross"))
         .withColumn("final_ok", F.col("final_amount") == F.col("expected_final"))
         .withColumn("fee_current", F.col("consultation_fee") == F.col("__fee")))
    return (b.where(~F.col("gross_ok") | ~F.col("final_ok")
                    | ~F.coalesce(F.col("fee_current"), F.lit(True)))
            .select("bill_id", "expected_gross", "expected_final", "gross_ok", "final_ok",
                    "fee_current"))


BILL_ARITHMETIC_AUDIT_SQL = """
WITH f AS (SELECT a.appointment_id, d.consultation_fee AS fee FROM appointment a
           JOIN doctor d ON d.doctor_id = a.doctor_id),
b AS (SELECT b.bill_id,
             CAST(b.consultation_fee + b.medicine_charges + b.test_charges AS DECIMAL(12,2))
               AS expected_gross,
             CAST(greatest(0, b.gross_amount - b.discount) AS DECIMAL(12,2)) AS expected_final,
             b.gross_amount, b.final_amount, b.consultation_fee, f.fee
      FROM billing b LEFT JOIN f ON f.appointment_id = b.appointment_id)
SELECT bill_id, expected_gross, expected_final, gross_amount = expected_gross AS gross_ok,
       final_amount = expected_final AS final_ok, consultation_fee = fee AS fee_current
FROM b WHERE gross_amount <> expected_gross OR final_amount <> expected_final
   OR coalesce(consultation_fee = fee, true) = false
"""


def status_consistency_audit(c: Clinic) -> DataFrame:
    """Appointments whose consultation or bill contradicts their status, one row per
    appointment and problem."""
    a = _per_appointment(c)
    problems = F.array_compact(F.array(
        F.when((F.col("status") == "Cancelled") & F.col("has_completed"),
               F.lit("consulted_but_cancelled")),
        F.when((F.col("status") == "Completed") & ~F.col("has_consultation"),
               F.lit("completed_without_consultation")),
        F.when((F.col("status") == "Booked") & F.col("has_completed"),
               F.lit("status_behind_consultation")),
        F.when((F.col("n_bills") > 0) & (F.col("status") != "Completed"),
               F.lit("billed_not_completed"))))
    return a.select("appointment_id", F.explode(problems).alias("problem"), "status")


STATUS_CONSISTENCY_AUDIT_SQL = """
WITH c AS (SELECT appointment_id, bool_or(consultation_status = 'Completed') AS done
           FROM consultation GROUP BY 1),
b AS (SELECT DISTINCT appointment_id FROM billing),
a AS (SELECT a.appointment_id, a.status, c.appointment_id IS NOT NULL AS has_c,
             coalesce(c.done, false) AS done, b.appointment_id IS NOT NULL AS has_b
      FROM appointment a LEFT JOIN c ON c.appointment_id = a.appointment_id
      LEFT JOIN b ON b.appointment_id = a.appointment_id)
SELECT appointment_id, 'consulted_but_cancelled' AS problem, status FROM a
  WHERE status = 'Cancelled' AND done
UNION ALL SELECT appointment_id, 'completed_without_consultation', status FROM a
  WHERE status = 'Completed' AND NOT has_c
UNION ALL SELECT appointment_id, 'status_behind_consultation', status FROM a
  WHERE status = 'Booked' AND done
UNION ALL SELECT appointment_id, 'billed_not_completed', status FROM a
  WHERE has_b AND status <> 'Completed'
"""


def doctor_month_scorecard(c: Clinic) -> DataFrame:
    """Each doctor's month: appointments by status, completed consultations, bills,
    revenue (Unpaid included) and paid revenue."""
    a = _per_appointment(c).join(c.doctor.select("doctor_id"), "doctor_id")
    return (a.groupBy("doctor_id", F.trunc("appointment_date", "month").alias("month"))
            .agg(F.sum((F.col("status") == "Booked").cast("long")).alias("booked"),
                 F.sum((F.col("status") == "Completed").cast("long")).alias("completed"),
                 F.sum((F.col("status") == "Cancelled").cast("long")).alias("cancelled"),
                 F.sum(F.col("has_completed").cast("long")).alias("consulted"),
                 F.sum((F.col("n_bills") > 0).cast("long")).alias("bills"),
                 F.coalesce(F.sum("billed"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
                 F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(20,2)")
                 .alias("paid_revenue")))


DOCTOR_MONTH_SCORECARD_SQL = """
WITH c AS (SELECT appointment_id, bool_or(consultation_status = 'Completed') AS done
           FROM consultation GROUP BY 1),
b AS (SELECT appointment_id, count(*) AS n, sum(final_amount) AS billed,
             sum(CASE WHEN payment_status = 'Paid' THEN final_amount END) AS paid
      FROM billing GROUP BY 1)
SELECT a.doctor_id, CAST(date_trunc('month', a.appointment_date) AS DATE) AS month,
       count(*) FILTER (WHERE a.status = 'Booked') AS booked,
       count(*) FILTER (WHERE a.status = 'Completed') AS completed,
       count(*) FILTER (WHERE a.status = 'Cancelled') AS cancelled,
       count(*) FILTER (WHERE coalesce(c.done, false)) AS consulted,
       count(*) FILTER (WHERE b.n > 0) AS bills,
       CAST(coalesce(sum(b.billed), 0) AS DECIMAL(20,2)) AS revenue,
       CAST(coalesce(sum(b.paid), 0) AS DECIMAL(20,2)) AS paid_revenue
FROM appointment a JOIN doctor d ON d.doctor_id = a.doctor_id
LEFT JOIN c ON c.appointment_id = a.appointment_id
LEFT JOIN b ON b.appointment_id = a.appointment_id
GROUP BY 1, 2
"""


def approx_distinct_patients(c: Clinic, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct patients per doctor and month (HyperLogLog++ sketches, merged
    map-side, so a hot doctor costs no more than any other)."""
    return (c.appointment.groupBy("doctor_id",
                                  F.trunc("appointment_date", "month").alias("month"))
            .agg(F.approx_count_distinct("patient_id", rsd).cast("double").alias("patients")))


def booking_lead_time_quantiles(c: Clinic, accuracy: int = 10_000) -> DataFrame:
    """Booking lead time (days from booking to appointment) percentiles per specialization,
    from mergeable quantile sketches."""
    lead = F.datediff("appointment_date", F.to_date("booking_date"))
    a = (c.appointment.where(F.col("booking_date").isNotNull())
         .join(c.doctor.select("doctor_id", "specialization"), "doctor_id")
         .select("specialization", lead.alias("lead")))
    q = F.percentile_approx("lead", [0.5, 0.9, 0.99], accuracy)
    return (a.groupBy("specialization")
            .agg(F.count(F.lit(1)).alias("bookings"), q.alias("q"))
            .select("specialization", "bookings", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))


def session_overlaps(c: Clinic) -> DataFrame:
    """Sessions that partly overlap an earlier-starting session of the same doctor on the
    same weekday (exact repeats are caught by the unique keys; partial overlaps are not).

    A sweep per (doctor, weekday) in start order: a session overlaps when it starts
    before the latest end among the sessions before it. Overnight ends are unwrapped.
    No pairs are listed, so a doctor with many sessions costs one sort.
    """
    from clinicflow.functions.times import minutes_of, session_span

    s = (c.availability
         .select("availability_id", "doctor_id", "day_name", "start_time", "end_time",
                 minutes_of("start_time").alias("start_minutes"),
                 minutes_of("end_time").alias("__e"))
         .where(F.col("start_minutes").isNotNull() & F.col("__e").isNotNull())
         .withColumn("end_minutes", session_span(F.col("start_minutes"), F.col("__e"))))
    w = (Window.partitionBy("doctor_id", "day_name").orderBy("start_minutes", "availability_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    return (s.withColumn("earlier_end", F.max("end_minutes").over(w))
            .where(F.col("start_minutes") < F.col("earlier_end"))
            .select("availability_id", "doctor_id", "day_name", "start_time", "end_time",
                    "start_minutes", "end_minutes", "earlier_end"))


def appointment_time_mismatch(c: Clinic) -> DataFrame:
    """Appointments whose stored time is not their token's time under the slot rule
    (unparseable times included), for sessions whose own times parse."""
    from clinicflow.functions.times import minutes_of
    from clinicflow.operators.slots import token_grid

    grid = token_grid(c.availability).select(
        "availability_id", "token_no", F.pmod("minute_of_session", F.lit(1440)).alias("__m"),
        F.col("time_24").alias("expected_time"))
    return (c.appointment.select("appointment_id", "availability_id", "token_no",
                                 "appointment_time",
                                 minutes_of("appointment_time").alias("__stored"))
            .join(grid, ["availability_id", "token_no"])
            .where(~F.col("__stored").eqNullSafe(F.col("__m")))
            .select("appointment_id", "availability_id", "token_no", "appointment_time",
                    "expected_time"))
