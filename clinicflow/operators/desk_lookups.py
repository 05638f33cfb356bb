"""Lookups the desk makes while typing: patients, doctors, appointments, slot checks.

Every lookup is a batch over the whole desk log: typed values are matched to
stored rows with equi-joins on an upper-cased key, never one query per entry.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.ordering import weekday_name
from clinicflow.functions.text import is_digits, parse_date
from clinicflow.functions.times import format_24, minutes_of
from clinicflow.operators import slots
from clinicflow.session import materialize
from clinicflow.sources import desk as desk_log
from clinicflow.sources.tables import Clinic


def id_index(table: DataFrame, id_col: str, name: str | None = None) -> DataFrame:
    """Stored IDs keyed by their upper-cased text (``__key``), for case-insensitive
    matching; if two stored IDs differ only in case the smallest wins."""
    return (table.groupBy(F.upper(id_col).alias("__key"))
            .agg(F.min(id_col).alias(name or id_col)))


def match_id(df: DataFrame, value: str, table: DataFrame, id_col: str, name: str) -> DataFrame:
    """Add ``name``: the stored ``id_col`` equal to column ``value`` ignoring case, or NULL."""
    idx = id_index(table, id_col, name)
    return (df.withColumn("__key", F.upper(value)).join(idx, "__key", "left").drop("__key"))


# ------------------------------------------------------------------ patients, doctors
def resolve_patients(desk: DataFrame, c: Clinic) -> DataFrame:
    """Resolve the patient typed on each booking entry: an ID in any case, else an
    exact phone. An ID match wins over a phone match."""
    e = desk_log.form_entries(desk, "book", ["patient"]).withColumnRenamed("patient", "value")
    by_phone = c.patient.groupBy(F.col("phone").alias("value")).agg(
        F.min("patient_id").alias("__by_phone"))
    e = match_id(e, "value", c.patient, "patient_id", "__by_id").join(by_phone, "value", "left")
    return e.select("request_seq", "value",
                    F.coalesce("__by_id", "__by_phone").alias("patient_id"),
                    F.when(F.col("__by_id").isNotNull(), "id")
                    .when(F.col("__by_phone").isNotNull(), "phone").alias("matched_by"))


def _desk_sql_field(name: str) -> str:
    return (f"nullif(regexp_replace(list_filter(fields, lambda f: f.name = '{name}')[1].value, "
            f"'^\\s+|\\s+$', '', 'g'), '')")


DESK_ENTRIES_SQL = ("(SELECT * FROM desk_entry QUALIFY row_number() OVER "
                    "(PARTITION BY request_seq ORDER BY submitted_at) = 1)")

RESOLVE_PATIENTS_SQL = f"""
WITH e AS (SELECT request_seq, {_desk_sql_field('patient')} AS value FROM {DESK_ENTRIES_SQL}
           WHERE form = 'book'),
i AS (SELECT upper(patient_id) AS k, min(patient_id) AS pid FROM patient GROUP BY 1),
p AS (SELECT phone, min(patient_id) AS pid FROM patient GROUP BY 1)
SELECT e.request_seq, e.value, coalesce(i.pid, p.pid) AS patient_id,
       CASE WHEN i.pid IS NOT NULL THEN 'id' WHEN p.pid IS NOT NULL THEN 'phone' END AS matched_by
FROM e LEFT JOIN i ON i.k = upper(e.value) LEFT JOIN p ON p.phone = e.value
"""


def find_doctors(desk: DataFrame, c: Clinic) -> DataFrame:
    """Doctors named (ignoring case) by consultation entries, with how many entries named
    each."""
    e = desk_log.form_entries(desk, "consult", ["doctor_id"])
    hits = (match_id(e, "doctor_id", c.doctor, "doctor_id", "__doctor")
            .where(F.col("__doctor").isNotNull())
            .groupBy("__doctor").agg(F.countDistinct("request_seq").alias("lookups")))
    return (hits.join(c.doctor, hits["__doctor"] == c.doctor["doctor_id"])
            .select("doctor_id", "doctor_name", "specialization", "consultation_fee", "status",
                    "lookups"))


FIND_DOCTORS_SQL = f"""
WITH e AS (SELECT request_seq, {_desk_sql_field('doctor_id')} AS value FROM {DESK_ENTRIES_SQL}
           WHERE form = 'consult'),
i AS (SELECT upper(doctor_id) AS k, min(doctor_id) AS did FROM doctor GROUP BY 1),
h AS (SELECT i.did, count(DISTINCT e.request_seq) AS lookups FROM e JOIN i ON i.k = upper(e.value)
      GROUP BY 1)
SELECT d.doctor_id, d.doctor_name, d.specialization, d.consultation_fee, d.status, h.lookups
FROM h JOIN doctor d ON d.doctor_id = h.did
"""


# ------------------------------------------------------------------ appointments
def resolve_appointments(desk: DataFrame, c: Clinic) -> DataFrame:
    """Resolve each consultation entry's ``appointment`` value for its doctor: digits
    mean a token of the day of submission (earliest time, then lowest ID, wins when
    several match); anything else is an appointment ID in any case. Cancelled
    appointments never match."""
    e = desk_log.form_entries(desk, "consult", ["doctor_id", "appointment"])
    return resolve_appointment_values(e, c.appointment).select(
        "request_seq", "value", "kind", "appointment_id")


def resolve_appointment_values(e: DataFrame, appointment: DataFrame) -> DataFrame:
    """For rows with ``request_seq``, ``submitted_at``, ``doctor_id`` and ``appointment``:
    add ``value``, ``kind`` and the matched stored ``appointment_id`` (or NULL)."""
    live = (appointment.where(F.upper("status") != "CANCELLED")
            .select("appointment_id", F.upper("doctor_id").alias("__doc"), "appointment_date",
                    "token_no", minutes_of("appointment_time").alias("__m")))
    e = (e.withColumnRenamed("appointment", "value")
         .withColumn("kind", F.when(is_digits("value"), "token").otherwise("id"))
         .withColumn("__doc", F.upper("doctor_id")))
    tokens = e.where(F.col("kind") == "token").select(
        "request_seq", "__doc", F.to_date("submitted_at").alias("appointment_date"),
        F.col("value").try_cast("int").alias("token_no"))
    by_token = (tokens.join(live, ["__doc", "appointment_date", "token_no"])
                .groupBy("request_seq")
                .agg(F.min_by("appointment_id", F.struct(
                    F.col("__m").isNull(), F.col("__m"), F.col("appointment_id")))
                    .alias("__by_token")))
    by_id = (e.where(F.col("kind") == "id")
             .select("request_seq", "__doc", F.upper("value").alias("__key"))
             .join(live.select(F.upper("appointment_id").alias("__key"), "__doc",
                               "appointment_id"), ["__key", "__doc"])
             .groupBy("request_seq").agg(F.min("appointment_id").alias("__by_id")))
    return (e.join(by_token, "request_seq", "left").join(by_id, "request_seq", "left")
            .withColumn("appointment_id", F.coalesce("__by_token", "__by_id"))
            .drop("__by_token", "__by_id", "__doc"))


# ------------------------------------------------------------------ slot checks
def recheck_slots(desk: DataFrame, c: Clinic) -> DataFrame:
    """For booking entries with a session, a date and a positive token: is the session
    Active, its doctor Active, and the token still free in the stored tables?"""
    e = desk_log.form_entries(desk, "book", ["availability_id", "date", "token_no"])
    e = (e.withColumn("__date", parse_date("date"))
         .withColumn("__token", F.when(is_digits("token_no"), F.col("token_no").try_cast("int")))
         .where(F.col("availability_id").isNotNull() & F.col("__date").isNotNull()
                & (F.col("__token") > 0)))
    e = match_id(e, "availability_id", c.availability, "availability_id", "__sid")
    sess = c.availability.select(F.col("availability_id").alias("__sid"),
                                 F.col("status").alias("__sstatus"), "doctor_id")
    docs = c.doctor.select("doctor_id", F.col("status").alias("__dstatus"))
    taken = (c.appointment.select(F.col("availability_id").alias("__sid"),
                                  F.col("appointment_date").alias("__date"),
                                  F.col("token_no").alias("__token")).distinct()
             .withColumn("__taken", F.lit(True)))
    out = (e.join(sess, "__sid", "left").join(docs, "doctor_id", "left")
           .join(taken, ["__sid", "__date", "__token"], "left"))
    return out.select(
        "request_seq",
        F.coalesce(F.col("__sstatus") == "Active", F.lit(False)).alias("session_active"),
        F.coalesce(F.col("__dstatus") == "Active", F.lit(False)).alias("doctor_active"),
        F.col("__taken").isNull().alias("token_free"),
    ).withColumn("ok", F.col("session_active") & F.col("doctor_active") & F.col("token_free"))


def schedule_conflicts(desk: DataFrame, c: Clinic) -> DataFrame:
    """Proposed sessions whose room or doctor already holds an Active session with the same
    day and the same start and end minutes (partial overlaps are not conflicts)."""
    e = desk_log.form_entries(desk, "add_session",
                              ["doctor_id", "day_name", "room_no", "start_time", "end_time"])
    e = (e.withColumn("__s", minutes_of("start_time")).withColumn("__e", minutes_of("end_time"))
         .where(F.col("__s").isNotNull() & F.col("__e").isNotNull()))
    active = (c.availability.where(F.col("status") == "Active")
              .select("availability_id", "day_name", "room_no",
                      F.upper("doctor_id").alias("__doc"),
                      minutes_of("start_time").alias("__s"), minutes_of("end_time").alias("__e"))
              .where(F.col("__s").isNotNull() & F.col("__e").isNotNull()))
    room = (e.join(active.drop("__doc"), ["day_name", "room_no", "__s", "__e"])
            .select("request_seq", "availability_id", F.lit("room").alias("__kind")))
    doctor = (e.withColumn("__doc", F.upper("doctor_id"))
              .join(active.drop("room_no"), ["day_name", "__doc", "__s", "__e"])
              .select("request_seq", "availability_id", F.lit("doctor").alias("__kind")))
    return (room.unionByName(doctor).groupBy("request_seq").agg(
        F.max(F.col("__kind") == "room").alias("room_conflict"),
        F.max(F.col("__kind") == "doctor").alias("doctor_conflict"),
        F.array_sort(F.collect_set("availability_id")).alias("conflicting_ids")))


# ------------------------------------------------------------------ desk slot searches
SEARCH_FIELDS = ["start_date", "end_date", "specialization", "preferred_time"]


def search_requests(desk: DataFrame) -> DataFrame:
    """Valid desk searches: request_seq, first and last date, specialization text and
    preferred minutes. Missing or bad start, bad end, end before start, or an
    unparseable preferred time make an entry invalid."""
    e = desk_log.form_entries(desk, "search", SEARCH_FIELDS)
    first = parse_date("start_date")
    last = F.coalesce(parse_date("end_date"), F.date_add(first, slots.SEARCH_DAYS - 1))
    pref = minutes_of("preferred_time")
    valid = (first.isNotNull()
             & (F.col("end_date").isNull() | parse_date("end_date").isNotNull())
             & (last >= first)
             & (F.col("preferred_time").isNull() | pref.isNotNull()))
    return e.where(valid).select("request_seq", first.alias("first"), last.alias("last"),
                                 F.col("specialization"), pref.alias("pref"))


def _matches(stored: Column, typed: Column) -> Column:
    """Whether a session's specialization contains the typed text (upper-case, wildcards kept)."""
    pattern = F.concat(F.lit("%"), F.regexp_replace(typed, r"\\", r"\\\\"), F.lit("%"))
    return F.coalesce(F.like(F.upper(stored), pattern), F.lit(False))


def search_kinds(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """The distinct (``spec``, ``pref``) of ``requests`` with each stored specialization that
    they match. The stored ones are compared as one list, of as many as the clinic has."""
    stored = sessions.agg(F.collect_set("specialization")).scalar()
    return (requests.select("spec", "pref").distinct().withColumn("stored", stored)
            .select("spec", "pref", F.explode(F.filter(
                "stored", lambda x: _matches(x, F.col("spec")))).alias("specialization")))


def slot_index(wanted: DataFrame, kinds: DataFrame, sessions: DataFrame, c: Clinic) -> DataFrame:
    """The first page of slots for every (``spec``, ``pref``, ``slot_date``) of ``wanted``, in
    order and numbered by ``place`` for each (``spec``, ``pref``)."""
    page = slots.PAGE_SIZE
    # Only appointments inside the searched span count toward used tokens.
    low, high = (wanted.agg(f("slot_date")).scalar() for f in (F.min, F.max))
    taken = (slots.used_tokens(c.appointment.where(F.col("appointment_date").between(low, high)))
             .select("availability_id", F.col("appointment_date").alias("slot_date"), "tokens", "used"))
    offers = (wanted.withColumn("day_name", weekday_name("slot_date")).join(kinds, ["spec", "pref"])
              .join(sessions, ["specialization", "day_name"])
              .join(taken, ["availability_id", "slot_date"], "left")
              .withColumn("token_no", slots.first_free(F.coalesce("used", F.lit(0)),
                                                       F.nullif(F.col("pref"), F.lit(-1))))
              .where(F.col("token_no").isNotNull())
              .withColumn("minute", slots.token_time(F.col("token_no"))))
    order = [F.pmod(F.col("minute"), F.lit(1440)), "room_no", "availability_id"]
    day = Window.partitionBy("spec", "pref", "slot_date").orderBy(*order)
    kind = Window.partitionBy("spec", "pref").orderBy("slot_date", "nth")  # a page a day at most
    return (offers.withColumn("nth", F.row_number().over(day)).where(F.col("nth") <= page)
            .withColumn("place", F.row_number().over(kind))
            .select("spec", "pref", "slot_date", "place", "availability_id", "token_no",
                    format_24(F.col("minute")).alias("time_24")))


def batch_slot_search(desk: DataFrame, c: Clinic) -> DataFrame:
    """Every desk search answered with the first page (five slots) of its search.

    Many searches ask for the same specialization and time, so the first slots of a date are
    found once for each such kind of search. A search then reads its page from that index, from
    its first date on. Slots come by date, so a week fills nearly every page; the few searches
    that are still short go on with the following weeks, four times as many in each round.
    """
    page = slots.PAGE_SIZE
    sessions = materialize(slots.bookable_sessions(c).select(
        "availability_id", "day_name", "room_no", "max_patients", "specialization")
        .join(slots.session_rules(c.availability).select("availability_id", "s", "e2", "step"),
              "availability_id"))
    requests = search_requests(desk).select(
        "request_seq", F.col("first").alias("low"), "last", F.lit(page).alias("need"),
        F.upper(F.coalesce("specialization", F.lit(""))).alias("spec"),
        F.coalesce("pref", F.lit(-1)).alias("pref"))
    kinds = materialize(search_kinds(requests, sessions))
    pending = materialize(requests.join(kinds, ["spec", "pref"], "left_semi"))
    found = []
    width = 7
    while not found or not pending.isEmpty():
        pending = pending.withColumn("high", F.least("last", F.date_add("low", width - 1)))
        wanted = materialize(pending.select("spec", "pref", F.explode(F.sequence("low", "high"))
                                            .alias("slot_date")).distinct())
        index = materialize(slot_index(wanted, kinds, sessions, c))
        ahead = (Window.partitionBy("spec", "pref").orderBy("slot_date")
                 .rowsBetween(0, Window.unboundedFollowing))
        begins = (wanted.join(index.groupBy("spec", "pref", "slot_date")
                              .agg(F.min("place").alias("place")), ["spec", "pref", "slot_date"], "left")
                  .select("spec", "pref", F.col("slot_date").alias("low"),
                          F.min("place").over(ahead).alias("begin")))
        places = pending.join(begins, ["spec", "pref", "low"]).where("begin is not null").select(
            "request_seq", "spec", "pref", "high", "need",
            F.posexplode(F.sequence("begin", F.col("begin") + F.col("need") - 1)).alias("nth", "place"))
        found.append(materialize(
            places.join(index, ["spec", "pref", "place"]).where("slot_date <= high")
            .select("request_seq", (F.col("nth") + 1 + page - F.col("need")).alias("rank"),
                    "slot_date", "availability_id", "token_no", "time_24")))
        got = found[-1].groupBy("request_seq").agg(F.count(F.lit(1)).cast("int").alias("got"))
        pending = materialize(
            pending.where("high < last").join(got, "request_seq", "left")
            .select("request_seq", F.date_add("high", 1).alias("low"), "last",
                    (F.col("need") - F.coalesce("got", F.lit(0))).alias("need"), "spec", "pref")
            .where("need > 0"))
        width *= 4
    return reduce(DataFrame.unionByName, found)
