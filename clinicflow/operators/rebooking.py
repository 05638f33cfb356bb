"""Moving coming bookings off sessions that no longer take place.

Displaced patients are served in order of their date, each with the first free slot of their
specialization from that date on. That is a queue: since everybody prefers earlier slots and
stands in line by date, the patient in place n gets the slot right after the one of the patient
before, or the first slot on or after the own date if that is later. So with slots and patients
numbered along the queue, each patient's slot number is the own place plus a running maximum, and
no patient waits for another one's turn to be computed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.ids import max_id_number
from clinicflow.functions.ordering import number_rows, running_max_before, with_position
from clinicflow.functions.times import format_24
from clinicflow.operators import slots
from clinicflow.operators.changes import Change
from clinicflow.schemas import APPOINTMENT
from clinicflow.session import materialize
from clinicflow.sources.tables import Clinic

AS_OF = dt.datetime(2026, 6, 22, 6)
#: Keeps the queues of different specializations apart in one running maximum.
APART = 1 << 40


def displaced_appointments(c: Clinic, first: dt.date) -> DataFrame:
    """Booked appointments from ``first`` on whose session or its doctor is not Active, with the
    specialization to look for (``spec``, in capitals)."""
    doctor = c.doctor.select("doctor_id", F.col("status").alias("doctor_status"))
    inactive = (c.availability.join(doctor, "doctor_id", "left")
                .where((F.col("status") != "Active") | F.col("doctor_status").isNull()
                       | (F.col("doctor_status") != "Active"))
                .select("availability_id", F.upper("specialization").alias("spec")))
    return (c.appointment.where((F.col("status") == "Booked") & (F.col("appointment_date") >= first))
            .join(inactive, "availability_id"))


def slots_in_turn(c: Clinic, specs: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Every slot that the specializations ``specs`` can still fill, numbered by ``place`` in the
    order in which searches would be given them."""
    sessions = (slots.dated_with_tokens(c, first, last)
                .join(c.availability.select("availability_id", "room_no",
                                            F.upper("specialization").alias("spec")), "availability_id")
                .join(specs, "spec", "left_semi")
                .where("s is not null and e2 is not null and max_patients > used"))
    taken = F.coalesce("tokens", F.array().cast("array<int>"))
    free = F.slice(F.array_except(F.sequence(F.lit(1), F.col("max_patients")), taken), F.lit(1),
                   F.col("max_patients") - F.col("used"))
    # A session offers its lowest free token only. Those after midnight would sort first, but
    # come up when the last one before midnight is gone; then nothing sorts before them.
    evening = F.array_max(F.filter("free", lambda k: slots.token_time(k) < 1440))
    minute = slots.token_time(F.col("token_no"))
    return with_position(
        sessions.withColumn("free", free).withColumn("evening", slots.token_time(evening))
        .select("spec", "slot_date", "availability_id", "room_no", "s", "step", "evening",
                F.explode("free").alias("token_no"))
        .select("spec", "slot_date", "room_no", "availability_id", "token_no",
                format_24(minute).alias("time_24"),
                F.when(minute < 1440, minute).otherwise(F.coalesce("evening", minute - 1440))
                .alias("turn")),
        ["spec", "slot_date", "turn", "room_no", "availability_id", "token_no"], "place")


def first_places(free: DataFrame, waiting: DataFrame) -> DataFrame:
    """For each specialization and date of ``waiting`` the place of the first slot from then on.

    The window runs over the dates of one specialization, not over its slots.
    """
    dates = (free.groupBy("spec", "slot_date").agg(F.min("place").alias("place"))
             .unionByName(waiting.select("spec", "slot_date", F.lit(None).cast("long").alias("place"))
                          .distinct())
             .groupBy("spec", "slot_date").agg(F.min("place").alias("place")))
    ahead = Window.partitionBy("spec").orderBy("slot_date").rowsBetween(0, Window.unboundedFollowing)
    return dates.select("spec", "slot_date", F.min("place").over(ahead).alias("from_place"))


def serve(free: DataFrame, waiting: DataFrame, days: int) -> DataFrame:
    """Give each row of ``waiting`` (``appointment_id``, ``spec``, ``slot_date``) the slot that it
    gets when all are served in order of date and ID; none later than ``days`` days on.

    Who finds no slot in time takes none, and the others move up. Each round settles that for
    the first such patient of every specialization and all who would find no slot either.
    """
    number = Window.orderBy("spec")  # over one row for each specialization
    specs = waiting.select("spec").distinct().withColumn("queue", F.row_number().over(number))
    waiting = materialize(waiting.join(first_places(free, waiting), ["spec", "slot_date"])
                          .join(specs, "spec").where("from_place is not null"))
    while True:
        queued = with_position(waiting, ["spec", "slot_date", "appointment_id"], "n").withColumn(
            "lead", F.col("from_place") - F.col("n") + F.col("queue") * APART)
        led = running_max_before(queued, "n", "lead", "before").select(
            "appointment_id", "n", F.col("spec"), F.col("slot_date").alias("wanted"),
            (F.greatest("lead", "before") - F.col("queue") * APART + F.col("n")).alias("place"))
        given = materialize(led.join(free.withColumnRenamed("spec", "slot_spec"), "place", "left")
                            .withColumn("late", F.coalesce(
                                (F.col("slot_spec") != F.col("spec"))
                                | (F.datediff("slot_date", "wanted") >= days), F.lit(True))))
        if given.where("late").isEmpty():
            return given.drop("slot_spec", "late", "wanted")
        # The slot that the first late one was offered; none if the specialization has no more.
        stuck = given.where("late").groupBy("spec").agg(F.min_by(F.struct("n", F.when(
            F.col("slot_spec") == F.col("spec"), F.col("slot_date")).alias("next")), "n").alias("at"))
        gone = given.join(stuck, "spec").where(
            (F.col("n") >= F.col("at.n"))
            & (F.col("at.next").isNull() | (F.datediff("at.next", "wanted") >= days)))
        waiting = materialize(waiting.join(gone.select("appointment_id"), "appointment_id", "left_anti"))


def rebook_displaced(c: Clinic, as_of: dt.datetime = AS_OF, days: int = slots.SEARCH_DAYS) -> Change:
    """Move every displaced booking from ``as_of`` on to the next free slot of its specialization.

    The outcome names each displaced appointment's new slot, or NULLs where there is none within
    ``days`` days. New bookings are appended and the old ones become Cancelled; those without a
    new slot stay Booked and are listed among the rejects.
    """
    first = as_of.date()
    displaced = materialize(displaced_appointments(c, first))
    latest = displaced.agg(F.max("appointment_date")).first()[0] or first
    free = materialize(slots_in_turn(c, displaced.select("spec").distinct(), first,
                                     latest + dt.timedelta(days=days - 1)))
    served = serve(free, displaced.select("appointment_id", "spec",
                                          F.col("appointment_date").alias("slot_date")), days)
    new = served.select("appointment_id", "n", "slot_date",
                        F.col("availability_id").alias("new_availability_id"), "token_no", "time_24")
    outcome = materialize(displaced.select("appointment_id").join(new, "appointment_id", "left"))
    moved = outcome.where("token_no is not null")
    session = c.availability.select(F.col("availability_id").alias("new_availability_id"), "doctor_id")
    rows = (moved.withColumnRenamed("appointment_id", "old_id")
            .join(displaced.select(F.col("appointment_id").alias("old_id"), "patient_id",
                                   "reason_for_visit", "appointment_date"), "old_id")
            .join(session, "new_availability_id")
            .select("old_id", "appointment_date", "patient_id", "doctor_id", "reason_for_visit", "token_no",
                    F.col("new_availability_id").alias("availability_id"), "slot_date",
                    F.col("time_24").alias("appointment_time"), F.lit("Booked").alias("status"),
                    F.lit(as_of).alias("booking_date")))
    booked = number_rows(rows, ["appointment_date", "old_id"],
                         max_id_number(c.appointment, "appointment_id", "A"), "A", "appointment_id")
    booked = booked.drop("appointment_date").withColumnRenamed("slot_date", "appointment_date").select(
        [F.col(f.name).cast(f.dataType) for f in APPOINTMENT.fields])
    old = c.appointment.join(moved.select("appointment_id", F.lit(True).alias("__moved")),
                             "appointment_id", "left")
    table = old.withColumn("status", F.when(F.col("__moved"), "Cancelled").otherwise(F.col("status"))).select(
        *c.appointment.columns)
    outcome = outcome.drop("n")
    return Change(outcome, appended={"appointment": booked}, tables={"appointment": table},
                  rejects=outcome.where("token_no is null"))
