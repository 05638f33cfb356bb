"""Desk-driven table changes: bookings, consultations, bills, payments, cancellations.

Each job takes the whole desk log and the stored tables and returns a
``Change``: one outcome row per entry plus the rows to append or the changed
tables. Nothing is changed in place.

Entries of one job apply one at a time in ``request_seq`` order. Instead of a
loop, each job expresses that order with keyed windows: entries only interact
through a shared key (a session-date, an appointment, a bill), so "earlier
accepted entries" becomes a running count or a first-valid marker inside that
key's partition. New IDs are the stored maximum plus the rank among accepted
rows, computed by a range-partitioned rank rather than a single-task window.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.ids import max_id_number
from clinicflow.functions.ordering import number_rows, weekday_name
from clinicflow.functions.text import is_digits, parse_date, parse_decimal
from clinicflow.functions.times import format_24
from clinicflow.operators import slots
from clinicflow.operators.desk_lookups import match_id, resolve_appointment_values
from clinicflow.operators.views import one_per_appointment
from clinicflow.schemas import APPOINTMENT, BILLING, CONSULTATION, MOST_MONEY, PAYMENT_METHODS
from clinicflow.session import materialize
from clinicflow.sources import desk as desk_log
from clinicflow.sources.tables import Clinic


@dataclass
class Change:
    """Result of a change job: per-entry outcomes, appended rows and replaced tables.

    ``ids`` may name, for a replaced table, the IDs of all rows that were changed, added or
    dropped; every other row is as it was. Those who keep tables up to date need not write
    the whole table then.
    """

    outcome: DataFrame
    appended: dict[str, DataFrame] = field(default_factory=dict)
    tables: dict[str, DataFrame] = field(default_factory=dict)
    rejects: DataFrame | None = None
    ids: dict[str, DataFrame] = field(default_factory=dict)


def _first_outcome(checks: list[tuple[str, Column]], success: str) -> Column:
    """The name of the first failed check, else ``success``."""
    out = None
    for name, failed in checks:
        out = (F.when(failed, name) if out is None else out.when(failed, name))
    return out.otherwise(success)


def _rejects(outcome: DataFrame, success: list[str]) -> DataFrame:
    return outcome.where(~F.col("outcome").isin(*success))


# ------------------------------------------------------------------ bookings
BOOK_FIELDS = ["patient", "availability_id", "date", "token_no", "reason"]


def booking_checks(desk: DataFrame, c: Clinic) -> DataFrame:
    """Booking entries with every check that does not depend on other entries.

    Adds the resolved stored IDs, the session's rules and ``static`` (the first failed
    check among those, or NULL when the entry can compete for its token).
    """
    e = desk_log.form_entries(desk, "book", BOOK_FIELDS)
    by_phone = c.patient.groupBy(F.col("phone").alias("patient")).agg(
        F.min("patient_id").alias("__by_phone"))
    e = (match_id(e, "patient", c.patient, "patient_id", "__by_id")
         .join(by_phone, "patient", "left")
         .withColumn("patient_id", F.coalesce("__by_id", "__by_phone"))
         .drop("__by_id", "__by_phone"))
    e = match_id(e, "availability_id", c.availability, "availability_id", "__sid")
    sess = slots.session_rules(c.availability).select(
        F.col("availability_id").alias("__sid"), F.col("doctor_id").alias("__doctor"),
        F.col("day_name").alias("__day"), "max_patients", "s", "e2", "step",
        F.col("status").alias("__sstatus"))
    docs = c.doctor.select(F.col("doctor_id").alias("__doctor"),
                           F.col("status").alias("__dstatus"))
    e = (e.join(sess, "__sid", "left").join(docs, "__doctor", "left")
         .withColumn("__date", parse_date("date"))
         .withColumn("__token", F.when(is_digits("token_no"), F.col("token_no").try_cast("int"))))
    static = _first_outcome([
        ("unknown_patient", F.col("patient_id").isNull()),
        ("unknown_session", F.col("__sid").isNull()),
        ("bad_date", F.col("__date").isNull()),
        ("bad_token", F.col("__token").isNull() | (F.col("__token") <= 0)),
        ("missing_reason", F.col("reason").isNull()),
        ("inactive", (F.col("__sstatus") != "Active")
         | ~F.coalesce(F.col("__dstatus") == "Active", F.lit(False))),
        ("wrong_day", weekday_name("__date") != F.col("__day")),
        ("bad_session_time", F.col("s").isNull() | F.col("e2").isNull()),
        ("token_out_of_range", F.col("__token") > F.col("max_patients")),
    ], "")
    return e.withColumn("static", F.nullif(static, F.lit("")))


def process_bookings(desk: DataFrame, c: Clinic) -> Change:
    """Apply the desk's booking entries to the appointment table.

    Per session-date, the first request for each token not already taken is a
    candidate; candidates are accepted in request order while the session-date
    has room (stored used tokens, cancelled ones included, count against capacity).
    A later request finds the session full, or its token taken.
    """
    e = materialize(booking_checks(desk, c))
    ok = e.where(F.col("static").isNull())
    keys = ok.select("__sid", "__date").distinct()
    stored = (slots.used_tokens(c.appointment.join(
        keys.select(F.col("__sid").alias("availability_id"),
                    F.col("__date").alias("appointment_date")),
        ["availability_id", "appointment_date"], "left_semi"))
        .select(F.col("availability_id").alias("__sid"), F.col("appointment_date").alias("__date"),
                "tokens", F.col("used").alias("__u0")))
    group = ["__sid", "__date"]
    ok = (ok.join(stored, group, "left")
          .withColumn("__u0", F.coalesce("__u0", F.lit(0)))
          .withColumn("__in_stored", F.coalesce(F.array_contains("tokens", F.col("__token")),
                                                F.lit(False)))
          .withColumn("__room", F.greatest(F.col("max_patients") - F.col("__u0"), F.lit(0))))
    # The first request for each free token is that token's candidate. Found by an
    # aggregation, so even a session-date holding a huge share of the requests is
    # combined map-side; candidates per session-date are bounded by its capacity.
    firsts = (ok.where(~F.col("__in_stored")).groupBy(*group, "__token")
              .agg(F.min("request_seq").alias("__first_seq")))
    rooms = ok.groupBy(*group).agg(F.first("__room").alias("__room_g"))
    # Candidates are accepted in request order while there is room: the session-date
    # fills at the request of its room-th candidate.
    fill = (firsts.withColumn("__crank", F.row_number().over(
        Window.partitionBy(*group).orderBy("__first_seq")))
            .join(rooms, group).where(F.col("__crank") == F.col("__room_g"))
            .select(*group, F.col("__first_seq").alias("__fill_seq")))
    ok = (ok.join(firsts, [*group, "__token"], "left").join(fill, group, "left")
          .withColumn("__candidate", ~F.col("__in_stored")
                      & (F.col("request_seq") == F.col("__first_seq")))
          .withColumn("__full", (F.col("__room") == 0)
                      | F.coalesce(F.col("__fill_seq") < F.col("request_seq"), F.lit(False)))
          .withColumn("static", F.when(F.col("__full"), "session_full")
                      .when(~F.col("__candidate"), "token_taken")))
    decided = materialize(e.where(F.col("static").isNotNull())
                          .unionByName(ok, allowMissingColumns=True))
    booked = decided.where(F.col("static").isNull())
    base = max_id_number(c.appointment, "appointment_id", "A")
    numbered = number_rows(booked, ["request_seq"], base, "A", "appointment_id")
    numbered = numbered.withColumn(
        "appointment_time", format_24(slots.token_time(F.col("__token"))))
    new_rows = numbered.select(
        "appointment_id", "patient_id", F.col("__doctor").alias("doctor_id"),
        F.col("__sid").alias("availability_id"), F.col("__date").alias("appointment_date"),
        "appointment_time", F.col("__token").alias("token_no"),
        F.col("submitted_at").alias("booking_date"), F.col("reason").alias("reason_for_visit"),
        F.lit("Booked").alias("status"))
    new_rows = new_rows.select([F.col(f.name).cast(f.dataType) for f in APPOINTMENT.fields])
    outcome = (decided.where(F.col("static").isNotNull())
               .select("request_seq", F.col("static").alias("outcome"),
                       F.lit(None).cast("string").alias("appointment_id"),
                       F.lit(None).cast("string").alias("appointment_time"))
               .unionByName(numbered.select("request_seq", F.lit("booked").alias("outcome"),
                                            "appointment_id", "appointment_time")))
    return Change(outcome, appended={"appointment": new_rows},
                  rejects=_rejects(outcome, ["booked"]))


# ------------------------------------------------------------------ cancellations
def cancel_appointments(desk: DataFrame, c: Clinic) -> Change:
    """A Booked appointment becomes Cancelled on its first cancel entry; every other
    entry for it is refused ('not_booked'). The token stays taken."""
    e = desk_log.form_entries(desk, "cancel", ["appointment_id"])
    e = match_id(e.withColumnRenamed("appointment_id", "__typed"), "__typed", c.appointment,
                 "appointment_id", "appointment_id")
    status = c.appointment.select("appointment_id", F.col("status").alias("__status"))
    first = (e.where(F.col("appointment_id").isNotNull()).groupBy("appointment_id")
             .agg(F.min("request_seq").alias("__first")))
    e = materialize(e.join(status, "appointment_id", "left").join(first, "appointment_id", "left")
                    .withColumn("__n", F.when(F.col("request_seq") == F.col("__first"), 1)
                                .otherwise(2)))
    outcome = e.select(
        "request_seq", "appointment_id",
        F.when(F.col("appointment_id").isNull(), "unknown_appointment")
        .when((F.col("__status") == "Booked") & (F.col("__n") == 1), "cancelled")
        .otherwise("not_booked").alias("outcome"))
    done = outcome.where(F.col("outcome") == "cancelled").select(
        "appointment_id", F.lit(True).alias("__cancel"))
    table = (c.appointment.join(done, "appointment_id", "left")
             .withColumn("status", F.when(F.col("__cancel"), "Cancelled")
                         .otherwise(F.col("status")))
             .select(*APPOINTMENT.fieldNames()))
    return Change(outcome, tables={"appointment": table},
                  rejects=_rejects(outcome, ["cancelled"]),
                  ids={"appointment": done.select("appointment_id")})


# ------------------------------------------------------------------ payments
def process_payments(desk: DataFrame, c: Clinic) -> Change:
    """Apply payment updates to existing bills; per bill the last accepted entry decides."""
    e = desk_log.form_entries(desk, "pay", ["bill_id", "payment_status", "payment_method"])
    e = match_id(e.withColumnRenamed("bill_id", "__typed"), "__typed", c.billing, "bill_id",
                 "bill_id")
    accepted = (F.col("bill_id").isNotNull() & F.col("payment_status").isin("Paid", "Unpaid")
                & ((F.col("payment_status") == "Unpaid")
                   | F.col("payment_method").isin(*PAYMENT_METHODS)))
    e = materialize(e.withColumn("__ok", F.coalesce(accepted, F.lit(False))))
    last = (e.where("__ok").groupBy("bill_id").agg(
        F.max_by(F.struct(
            F.col("payment_status"),
            F.when(F.col("payment_status") == "Paid", F.col("payment_method"))
            .alias("payment_method"),
            F.when(F.col("payment_status") == "Paid", F.col("submitted_at"))
            .alias("payment_date")), F.col("request_seq")).alias("__last"),
        F.count(F.lit(1)).cast("int").alias("accepted")))
    result = last.select("bill_id", "__last.payment_status", "__last.payment_method",
                         "__last.payment_date", "accepted")
    table = (c.billing.join(result.select("bill_id", F.col("payment_status").alias("__ps"),
                                          F.col("payment_method").alias("__pm"),
                                          F.col("payment_date").alias("__pd")),
                            "bill_id", "left")
             .withColumn("__hit", F.col("__ps").isNotNull())
             .withColumn("payment_status", F.when(F.col("__hit"), F.col("__ps"))
                         .otherwise(F.col("payment_status")))
             .withColumn("payment_method", F.when(F.col("__hit"), F.col("__pm"))
                         .otherwise(F.col("payment_method")))
             .withColumn("payment_date", F.when(F.col("__hit"), F.col("__pd"))
                         .otherwise(F.col("payment_date")))
             .select(*BILLING.fieldNames()))
    rejects = e.where(~F.col("__ok")).select("request_seq", "__typed", "payment_status",
                                             "payment_method")
    return Change(result, tables={"billing": table}, rejects=rejects,
                  ids={"billing": result.select("bill_id")})


# ------------------------------------------------------------------ bills
BILL_FIELDS = ["appointment_id", "medicine_charges", "test_charges", "discount", "paid",
               "payment_method"]


def process_bills(desk: DataFrame, c: Clinic) -> Change:
    """Price completed, unbilled appointments from bill forms and append the bills.

    Per appointment, the first entry that passes every other check is billed; any
    entry after it (or any entry when a stored bill exists) is 'already_billed'.
    """
    e = desk_log.form_entries(desk, "bill", BILL_FIELDS)
    e = match_id(e.withColumnRenamed("appointment_id", "__typed"), "__typed", c.appointment,
                 "appointment_id", "appointment_id")
    appt = c.appointment.select("appointment_id", F.col("status").alias("__status"),
                                F.col("doctor_id").alias("__doctor"))
    fee = c.doctor.select(F.col("doctor_id").alias("__doctor"),
                          F.col("consultation_fee").alias("__fee"))
    billed = c.billing.select("appointment_id").distinct().withColumn("__stored_bill", F.lit(True))
    amounts = {k: parse_decimal(k) for k in ("medicine_charges", "test_charges", "discount")}
    e = (e.join(appt, "appointment_id", "left").join(fee, "__doctor", "left")
         .join(billed, "appointment_id", "left")
         .select("*", *[v.alias(f"__{k}") for k, v in amounts.items()])
         .withColumn("__paid", F.lower(F.col("paid")) == "yes"))
    bad_amount = F.lit(False)
    for k in amounts:
        bad_amount = bad_amount | F.col(f"__{k}").isNull() | (F.col(f"__{k}") < 0)
    # An amount or a sum that the billing table cannot hold is refused, not a failure of the job.
    bad_amount = (bad_amount | (F.col("__discount") > MOST_MONEY) | F.coalesce(
        F.col("__fee") + F.col("__medicine_charges") + F.col("__test_charges") > MOST_MONEY,
        F.lit(False)))
    bad_method = F.coalesce(F.col("__paid"), F.lit(False)) & ~F.coalesce(
        F.col("payment_method").isin(*PAYMENT_METHODS), F.lit(False))
    e = materialize(e.withColumn("__bad_amount", bad_amount).withColumn("__bad_method", bad_method)
                    .withColumn("__valid", F.col("appointment_id").isNotNull()
                                & (F.col("__status") == "Completed") & ~F.col("__bad_amount")
                                & ~F.col("__bad_method")))
    first_valid = (e.where(F.col("__valid")).groupBy("appointment_id")
                   .agg(F.min("request_seq").alias("__first_valid")))
    e = (e.join(first_valid, "appointment_id", "left")
         .withColumn("__valid_before",
                     F.coalesce(F.col("__first_valid") < F.col("request_seq"), F.lit(False))))
    outcome_col = _first_outcome([
        ("unknown_appointment", F.col("appointment_id").isNull()),
        ("not_completed", F.coalesce(F.col("__status") != "Completed", F.lit(True))),
        ("already_billed", F.col("__stored_bill").isNotNull() | F.col("__valid_before")),
        ("bad_amount", F.col("__bad_amount")),
        ("bad_method", F.col("__bad_method")),
    ], "billed")
    e = materialize(e.withColumn("outcome", outcome_col))
    gross = (F.col("__fee") + F.col("__medicine_charges") + F.col("__test_charges"))
    e = (e.withColumn("gross_amount", F.when(F.col("outcome") == "billed", gross)
                      .try_cast("decimal(12,2)"))
         .withColumn("final_amount", F.when(F.col("outcome") == "billed", F.greatest(
             F.lit(0), F.col("gross_amount") - F.col("__discount"))).try_cast("decimal(12,2)"))
         .withColumn("payment_status", F.when(F.col("outcome") == "billed", F.when(
             F.col("__paid"), "Paid").otherwise("Unpaid"))))
    good = e.where(F.col("outcome") == "billed")
    base = max_id_number(c.billing, "bill_id", "B")
    numbered = number_rows(good, ["request_seq"], base, "B", "bill_id")
    new_rows = numbered.select(
        "bill_id", "appointment_id", F.col("submitted_at").alias("bill_date"),
        F.col("__fee").alias("consultation_fee"),
        F.col("__medicine_charges").alias("medicine_charges"),
        F.col("__test_charges").alias("test_charges"), "gross_amount",
        F.col("__discount").alias("discount"), "final_amount", "payment_status",
        F.when(F.col("__paid"), F.col("payment_method")).alias("payment_method"),
        F.when(F.col("__paid"), F.col("submitted_at")).alias("payment_date"))
    new_rows = new_rows.select([F.col(f.name).cast(f.dataType) for f in BILLING.fields])
    cols = ["request_seq", "outcome", "bill_id", "gross_amount", "final_amount",
            "payment_status"]
    outcome = (e.where(F.col("outcome") != "billed")
               .withColumn("bill_id", F.lit(None).cast("string")).select(*cols)
               .unionByName(numbered.select(*cols)))
    return Change(outcome, appended={"billing": new_rows}, rejects=_rejects(outcome, ["billed"]))


# ------------------------------------------------------------------ consultations
CONSULT_FIELDS = ["doctor_id", "appointment", "symptoms", "diagnosis", "prescription",
                  "follow_up_date", "consultation_status", "doctor_notes"]


def process_consultations(desk: DataFrame, c: Clinic) -> Change:
    """Apply consultation forms as upserts by appointment and move each appointment's
    status to match (Completed consultation gives Completed, Pending gives Booked).

    Per appointment: once a consultation (stored, or saved by an earlier valid entry)
    is Completed, later entries are refused; the first successful save inserts when
    no consultation exists, later ones update it and keep its ID and date.
    """
    e = desk_log.form_entries(desk, "consult", CONSULT_FIELDS)
    e = resolve_appointment_values(e, c.appointment)
    stored = one_per_appointment(c.consultation).select(
        "appointment_id", F.col("consultation_id").alias("__stored_id"),
        F.col("consultation_status").alias("__stored_status"),
        F.col("consultation_date").alias("__stored_date"))
    appt = c.appointment.select("appointment_id", F.col("token_no").alias("__token"))
    status = F.coalesce(F.col("consultation_status"), F.lit("Completed"))
    e = materialize(
        e.join(stored, "appointment_id", "left").join(appt, "appointment_id", "left")
        .withColumn("__follow", parse_date("follow_up_date"))
        .withColumn("__status", status)
        .withColumn("__valid", F.col("appointment_id").isNotNull()
                    & F.col("symptoms").isNotNull() & F.col("diagnosis").isNotNull()
                    & (F.col("follow_up_date").isNull() | F.col("__follow").isNotNull())
                    & F.col("__status").isin("Completed", "Pending")))
    # Per appointment, the first valid save and the first valid Completed save decide what
    # later entries see; aggregations, so unresolved entries never share one partition.
    firsts = (e.where(F.col("__valid")).groupBy("appointment_id")
              .agg(F.min("request_seq").alias("__first_valid"),
                   F.min(F.when(F.col("__status") == "Completed", F.col("request_seq")))
                   .alias("__first_completed")))
    e = (e.join(firsts, "appointment_id", "left")
         .withColumn("__completed_before",
                     F.coalesce(F.col("__first_completed") < F.col("request_seq"), F.lit(False)))
         .withColumn("__valid_before",
                     F.coalesce(F.col("__first_valid") < F.col("request_seq"), F.lit(False))))
    outcome_col = _first_outcome([
        ("unknown_appointment", F.col("appointment_id").isNull()),
        ("already_completed", F.coalesce(F.col("__stored_status") == "Completed", F.lit(False))
         | F.col("__completed_before")),
        ("missing_symptoms", F.col("symptoms").isNull()),
        ("missing_diagnosis", F.col("diagnosis").isNull()),
        ("bad_follow_up", F.col("follow_up_date").isNotNull() & F.col("__follow").isNull()),
        ("bad_status", ~F.col("__status").isin("Completed", "Pending")),
    ], "saved")
    e = materialize(e.withColumn("outcome", F.when(
        outcome_col == "saved",
        F.when(F.col("__stored_id").isNull() & ~F.col("__valid_before"), "inserted")
        .otherwise("updated")).otherwise(outcome_col)))
    inserts = e.where(F.col("outcome") == "inserted")
    base = max_id_number(c.consultation, "consultation_id", "C")
    numbered = number_rows(inserts, ["request_seq"], base, "C", "new_id").select(
        "appointment_id", "new_id", F.col("submitted_at").alias("__new_date"))
    saved = (e.where(F.col("outcome").isin("inserted", "updated"))
             .join(numbered, "appointment_id", "left")
             .withColumn("consultation_id", F.coalesce("__stored_id", "new_id"))
             .withColumn("appointment_status",
                         F.when(F.col("__status") == "Completed", "Completed").otherwise("Booked")))
    cols = ["request_seq", "outcome", "appointment_id", "consultation_id", "appointment_status"]
    outcome = (e.where(~F.col("outcome").isin("inserted", "updated"))
               .select("request_seq", "outcome",
                       *[F.lit(None).cast("string").alias(k) for k in cols[2:]])
               .unionByName(saved.select(*cols)))
    # Final state per appointment: the last successful save wins.
    last = saved.groupBy("appointment_id").agg(F.max_by(F.struct(
        "consultation_id", F.coalesce("__stored_date", "__new_date").alias("consultation_date"),
        "symptoms", "diagnosis", "prescription", F.col("__follow").alias("follow_up_date"),
        F.col("__status").alias("consultation_status"), "doctor_notes", "appointment_status",
        F.col("__token").alias("token_no")), F.col("request_seq")).alias("x"))
    final = materialize(last.select("appointment_id", "x.*"))
    consult_cols = CONSULTATION.fieldNames()
    upserts = final.select(*consult_cols)
    table = (c.consultation.join(upserts.select("consultation_id"), "consultation_id",
                                 "left_anti")
             .unionByName(upserts.select([F.col(f.name).cast(f.dataType)
                                          for f in CONSULTATION.fields])))
    changed = final.select("appointment_id", F.col("appointment_status").alias("__new"))
    appts = _apply_status(c.appointment, changed)
    return Change(outcome, tables={"consultation": table, "appointment": appts},
                  rejects=_rejects(outcome, ["inserted", "updated"]),
                  ids={"consultation": upserts.select("consultation_id"),
                       "appointment": changed.select("appointment_id")})


def _apply_status(appointment: DataFrame, changed: DataFrame) -> DataFrame:
    """Set ``status`` from ``__new`` where given, never touching Cancelled appointments."""
    return (appointment.join(changed, "appointment_id", "left")
            .withColumn("status", F.when(F.col("__new").isNotNull()
                                         & (F.col("status") != "Cancelled"), F.col("__new"))
                        .otherwise(F.col("status")))
            .select(*APPOINTMENT.fieldNames()))


def sync_appointment_status(c: Clinic) -> Change:
    """Align appointments with their consultation: Completed consultation gives Completed,
    any other gives Booked; Cancelled appointments and those without one are left alone."""
    cons = one_per_appointment(c.consultation).select("appointment_id", "consultation_status")
    wanted = (c.appointment.join(cons, "appointment_id")
              .where(F.col("status") != "Cancelled")
              .withColumn("new_status", F.when(F.col("consultation_status") == "Completed",
                                               "Completed").otherwise("Booked")))
    diff = wanted.where(F.col("status") != F.col("new_status")).select(
        "appointment_id", F.col("status").alias("old_status"), "new_status")
    appts = _apply_status(c.appointment, diff.select("appointment_id",
                                                     F.col("new_status").alias("__new")))
    return Change(diff, tables={"appointment": appts})


SYNC_APPOINTMENT_STATUS_SQL = """
SELECT a.appointment_id, a.status AS old_status,
       CASE WHEN c.consultation_status = 'Completed' THEN 'Completed' ELSE 'Booked' END AS new_status
FROM appointment a JOIN consultation c ON c.appointment_id = a.appointment_id
WHERE a.status <> 'Cancelled'
  AND a.status <> CASE WHEN c.consultation_status = 'Completed' THEN 'Completed' ELSE 'Booked' END
"""


def propagate_specialization(c: Clinic) -> Change:
    """Copy each doctor's current specialization to their sessions whose copy went stale."""
    stale = (c.availability.select("availability_id", "doctor_id",
                                   F.col("specialization").alias("old_specialization"))
             .join(c.doctor.select("doctor_id",
                                   F.col("specialization").alias("new_specialization")),
                   "doctor_id")
             .where(~F.col("old_specialization").eqNullSafe(F.col("new_specialization")))
             .select("availability_id", "doctor_id", "old_specialization",
                     "new_specialization"))
    table = (c.availability.join(stale.select("availability_id", "new_specialization"),
                                 "availability_id", "left")
             .withColumn("specialization", F.coalesce("new_specialization", "specialization"))
             .select(*c.availability.columns))
    return Change(stale, tables={"availability": table})


PROPAGATE_SPECIALIZATION_SQL = """
SELECT s.availability_id, s.doctor_id, s.specialization AS old_specialization,
       d.specialization AS new_specialization
FROM availability s JOIN doctor d ON d.doctor_id = s.doctor_id
WHERE s.specialization IS DISTINCT FROM d.specialization
"""
