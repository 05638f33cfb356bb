"""Free-slot search over the weekly timetable.

A session names a weekday, not a date; dated sessions come from joining the
timetable to a generated calendar (bounded by the requested range). Tokens of
one session on one date are numbered 1..max_patients and timed by the clinic
rule (minutes since midnight, overnight sessions unwrapped past 1440):

    end'    = end + 1440 if end <= start, else end
    step    = max(1, floor((end' - start) / max_patients))
    time(k) = start + (k - 1) * step

A session-date offers one slot: the lowest free token (at or after a preferred
time if one is given). It offers none when the used tokens (any status,
cancelled included) already reach max_patients, or when the preferred time is
outside [start, end'). All of it is built-in expressions over small arrays
bounded by the session capacity, so no Python runs on executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.ordering import weekday_name, with_position
from clinicflow.functions.text import like_contains
from clinicflow.functions.times import (format_12, format_24, minutes_of, session_span,
                                        token_step, unwrap_time)
from clinicflow.operators.views import time_minutes_sql
from clinicflow.sources.tables import Clinic

SEARCH_START = dt.date(2026, 6, 22)
SEARCH_DAYS = 60
PAGE_SIZE = 5


def normalize_session_times(availability: DataFrame) -> DataFrame:
    """Start and end of every session as minutes and canonical 24- and 12-hour text."""
    s, e = minutes_of("start_time"), minutes_of("end_time")
    return (availability.select("availability_id", s.alias("start_minutes"),
                                e.alias("end_minutes"))
            .select("availability_id", "start_minutes", "end_minutes",
                    format_24(F.col("start_minutes")).alias("start_24"),
                    format_24(F.col("end_minutes")).alias("end_24"),
                    format_12(F.col("start_minutes")).alias("start_12"),
                    format_12(F.col("end_minutes")).alias("end_12"),
                    F.when(F.col("start_minutes").isNotNull() & F.col("end_minutes").isNotNull(),
                           F.col("end_minutes") <= F.col("start_minutes")).alias("overnight")))


def normalize_appointment_times(appointment: DataFrame) -> DataFrame:
    """Minutes of every appointment's stored time and which spelling it uses."""
    m = minutes_of("appointment_time")
    t = F.col("appointment_time")
    return (appointment.select("appointment_id", "appointment_time", m.alias("minutes"))
            .select("appointment_id", "minutes", format_24(F.col("minutes")).alias("time_24"),
                    F.when(F.col("minutes").isNull(), "bad")
                    .when(t == format_24(F.col("minutes")), "24h")
                    .when(t == format_12(F.col("minutes")), "12h")
                    .otherwise("other").alias("format")))


def session_rules(availability: DataFrame) -> DataFrame:
    """Per session: parsed start ``s``, unwrapped end ``e2`` and token ``step``."""
    s, e = minutes_of("start_time"), minutes_of("end_time")
    return (availability.withColumn("s", s).withColumn("e", e)
            .withColumn("e2", session_span(F.col("s"), F.col("e")))
            .withColumn("step", F.when(F.col("max_patients") > 0,
                                       token_step(F.col("s"), F.col("e"), F.col("max_patients"))))
            .drop("e"))


def token_time(k: Column) -> Column:
    """Minute of token ``k`` (not reduced modulo a day) given ``s`` and ``step`` columns."""
    return F.col("s") + (k - 1) * F.col("step")


def token_grid(availability: DataFrame) -> DataFrame:
    """Clock time of every token of every parseable session with capacity > 0."""
    rules = session_rules(availability).where(
        F.col("s").isNotNull() & F.col("e2").isNotNull() & (F.col("max_patients") > 0))
    return (rules.select("availability_id", "s", "step",
                         F.explode(F.sequence(F.lit(1), F.col("max_patients"))).alias("token_no"))
            .withColumn("minute_of_session", token_time(F.col("token_no")).cast("int"))
            .select("availability_id", F.col("token_no").cast("int"), "minute_of_session",
                    format_24(F.col("minute_of_session")).alias("time_24"),
                    format_12(F.col("minute_of_session")).alias("time_12"),
                    (F.col("minute_of_session") >= 1440).alias("next_day")))


def calendar(spark_df: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row per date of [first, last] with its weekday name; size is the range length."""
    return (spark_df.sparkSession.range(1)
            .select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("slot_date"))
            .withColumn("day_name", weekday_name("slot_date")))


def _range(first: dt.date | None, last: dt.date | None) -> tuple[dt.date, dt.date]:
    first = first or SEARCH_START
    return first, last or first + dt.timedelta(days=SEARCH_DAYS - 1)


def bookable_sessions(c: Clinic, specialization: str | None = None) -> DataFrame:
    """Sessions that are Active, of an Active doctor, optionally matching a specialization
    text (the session's own copy, ignoring case, wildcards kept)."""
    s = c.availability.where(F.col("status") == "Active").join(
        c.doctor.where(F.col("status") == "Active").select("doctor_id", "doctor_name"),
        "doctor_id")
    if specialization is not None:
        s = s.where(like_contains("specialization", specialization))
    return s


def expand_sessions(c: Clinic, first: dt.date | None = None, last: dt.date | None = None,
                    specialization: str | None = None) -> DataFrame:
    """Dated sessions: every date in the range times every bookable session of that weekday."""
    first, last = _range(first, last)
    # The calendar holds one row per day of the requested range: a proven, small bound.
    cal = F.broadcast(calendar(c.availability, first, last))
    return (bookable_sessions(c, specialization).join(cal, "day_name")
            .select("slot_date", "availability_id", "doctor_id", "day_name"))


def used_tokens(appointment: DataFrame) -> DataFrame:
    """Distinct tokens taken per session and date, by appointments of any status."""
    return (appointment.groupBy("availability_id", "appointment_date")
            .agg(F.array_sort(F.collect_set("token_no")).alias("tokens"))
            .withColumn("used", F.size("tokens").cast("int"))
            .withColumn("max_token", F.array_max("tokens").cast("int")))


def sessions_covering_time(availability: DataFrame, minutes: int = 30) -> DataFrame:
    """Sessions whose half-open range [start, end') holds a clock time, across midnight too."""
    r = session_rules(availability)
    t = unwrap_time(F.lit(minutes), F.col("s"))
    return (r.where((F.col("s") <= t) & (t < F.col("e2")))
            .select("availability_id", "day_name", F.col("s").alias("start_minutes"),
                    minutes_of("end_time").alias("end_minutes")))


def first_free(used: Column, preferred: Column | None = None) -> Column:
    """Lowest free token of a dated session, or NULL.

    Needs columns ``s``, ``e2``, ``step``, ``max_patients`` and the session-date's
    sorted ``tokens`` array (may be NULL). ``preferred`` may be a NULL-able column:
    NULL means no preferred time. The work is bounded by the tokens in use, not by
    the session's capacity.
    """
    tokens = F.coalesce(F.col("tokens"), F.array().cast("array<int>"))
    n = F.col("max_patients")
    if preferred is None:
        preferred = F.lit(None).cast("int")
    p2 = unwrap_time(preferred, F.col("s"))
    inside = preferred.isNull() | ((F.col("s") <= p2) & (p2 < F.col("e2")))
    # First token whose time is at or after the preferred time (token 1 without one).
    lowest = F.when(preferred.isNull(), F.lit(1)).otherwise(F.greatest(
        F.lit(1), (F.ceil((p2 - F.col("s")) / F.col("step")) + 1).cast("int")))
    # Among lowest .. lowest + used at least one token is free; native set difference
    # finds the smallest, with work bounded by the tokens in use.
    free = F.array_min(F.array_except(F.sequence(lowest, lowest + F.size(tokens)), tokens))
    ok = (F.col("s").isNotNull() & F.col("e2").isNotNull() & (n > 0) & (used < n) & inside
          & (free <= n))
    return F.when(ok, free).cast("int")


def dated_with_tokens(c: Clinic, first: dt.date, last: dt.date,
                      specialization: str | None = None) -> DataFrame:
    """Dated sessions with their slot rule, sorted used tokens (or NULL) and their number."""
    dated = expand_sessions(c, first, last, specialization)
    # Only appointments in the searched range: the date filter reaches the Parquet scan.
    taken = used_tokens(c.appointment.where(F.col("appointment_date").between(
        F.lit(first), F.lit(last)))).withColumnRenamed("appointment_date", "slot_date")
    rules = session_rules(c.availability).select("availability_id", "s", "e2", "step",
                                                 "max_patients")
    return (dated.join(rules, "availability_id")
            .join(taken.select("availability_id", "slot_date", "tokens", "used"),
                  ["availability_id", "slot_date"], "left")
            .withColumn("used", F.coalesce("used", F.lit(0)).cast("int")))


def first_free_slot(c: Clinic, first: dt.date | None = None, last: dt.date | None = None,
                    preferred_minutes: int | None = None,
                    specialization: str | None = None) -> DataFrame:
    """For every dated session of the range: the lowest free token (at or after a preferred
    time if given) and its time, or NULL; with the number of used tokens."""
    first, last = _range(first, last)
    pref = None if preferred_minutes is None else F.lit(preferred_minutes)
    d = dated_with_tokens(c, first, last, specialization)
    d = d.withColumn("token_no", first_free(F.col("used"), pref))
    return d.select("slot_date", "availability_id", "token_no",
                    format_24(token_time(F.col("token_no"))).alias("time_24"), "used")


SEARCH_COLUMNS = ["slot_date", "day_name", "time_24", "time_12", "token_no", "availability_id",
                  "doctor_id", "doctor_name", "specialization", "room_no", "session_type",
                  "start_time", "end_time", "max_patients"]


def _offers(c: Clinic, first: dt.date | None = None, last: dt.date | None = None,
            specialization: str | None = None, preferred_minutes: int | None = None,
            single_date: bool = False) -> DataFrame:
    """Bookable slots, one per session and date, not yet in order."""
    if single_date:
        first = first or SEARCH_START
        last = first
    first, last = _range(first, last)
    slots = first_free_slot(c, first, last, preferred_minutes, specialization).where(
        F.col("token_no").isNotNull())
    detail = c.availability.select("availability_id", "specialization", "room_no",
                                   "session_type", "start_time", "end_time", "max_patients",
                                   "day_name", "doctor_id").join(
        c.doctor.select("doctor_id", "doctor_name"), "doctor_id")
    rules = session_rules(c.availability).select("availability_id", "s", "step")
    return (slots.join(rules, "availability_id").join(detail, "availability_id")
            .withColumn("__m", token_time(F.col("token_no")))
            .withColumn("time_12", format_12(F.col("__m")))
            .withColumn("__mod", F.pmod(F.col("__m"), F.lit(1440))))


SEARCH_ORDER = ["slot_date", "__mod", "room_no", "availability_id"]


def search_slots(c: Clinic, first: dt.date | None = None, last: dt.date | None = None,
                 **search) -> DataFrame:
    """Bookable slots, one per session and date, in date, time, room, session order.

    The five desk modes are choices of ``search``: earliest (defaults), by ``specialization``,
    by date (``first`` and ``single_date``), by time (``preferred_minutes``), by date and time.
    """
    return with_position(_offers(c, first, last, **search), SEARCH_ORDER).select(
        "position", *SEARCH_COLUMNS)


def page_slots(c: Clinic, page: int = 2, **search) -> DataFrame:
    """One page of five slots from the ordered search; a page past the end is empty.

    Each task keeps only the slots up to the page's end, so the rest is never sorted or moved.
    """
    before = PAGE_SIZE * (page - 1)
    rows = _offers(c, **search).orderBy(*SEARCH_ORDER).offset(before).limit(PAGE_SIZE)
    place = F.row_number().over(Window.orderBy(*SEARCH_ORDER))  # over the page's rows alone
    return rows.withColumn("position", place.cast("long") + before).select(
        "position", *SEARCH_COLUMNS)


def full_session_dates(c: Clinic) -> DataFrame:
    """Session-dates whose used tokens (any status) reach the session's capacity."""
    return (used_tokens(c.appointment)
            .join(c.availability.select("availability_id", "max_patients"), "availability_id")
            .where(F.col("used") >= F.col("max_patients"))
            .select("availability_id", "appointment_date", "used", "max_patients"))


FULL_SESSION_DATES_SQL = """
SELECT u.availability_id, u.appointment_date, u.used, s.max_patients
FROM (SELECT availability_id, appointment_date, CAST(count(DISTINCT token_no) AS INT) AS used
      FROM appointment GROUP BY 1, 2) u
JOIN availability s ON s.availability_id = u.availability_id
WHERE u.used >= s.max_patients
"""


def token_gap_session_dates(c: Clinic) -> DataFrame:
    """Session-dates where some token from 1 to the highest used token is unused."""
    u = used_tokens(c.appointment).where(F.col("max_token") >= 1)
    return (u.withColumn("missing", F.array_except(F.sequence(F.lit(1), F.col("max_token")),
                                                   F.col("tokens")))
            .where(F.size("missing") > 0)
            .select("availability_id", "appointment_date", "missing", "max_token"))


def session_utilization(c: Clinic) -> DataFrame:
    """How full each session runs over the dates it was used; every session gives a row."""
    per_date = used_tokens(c.appointment).groupBy("availability_id").agg(
        F.count(F.lit(1)).alias("dates"), F.sum("used").alias("used"))
    cancelled = (c.appointment.where(F.col("status") == "Cancelled")
                 .groupBy("availability_id").agg(F.count(F.lit(1)).alias("cancelled")))
    return (c.availability.select("availability_id", "doctor_id", "max_patients")
            .join(per_date, "availability_id", "left").join(cancelled, "availability_id", "left")
            .select("availability_id", "doctor_id",
                    F.coalesce("dates", F.lit(0)).cast("long").alias("dates"),
                    F.coalesce("used", F.lit(0)).cast("long").alias("used"),
                    F.coalesce("cancelled", F.lit(0)).cast("long").alias("cancelled"),
                    F.when(F.coalesce("dates", F.lit(0)) > 0,
                           F.col("used") / (F.col("dates") * F.col("max_patients")))
                    .cast("double").alias("fill")))


SESSION_UTILIZATION_SQL = """
WITH u AS (SELECT availability_id, count(DISTINCT appointment_date) AS dates,
                  count(DISTINCT (appointment_date, token_no)) AS used
           FROM appointment GROUP BY 1),
x AS (SELECT availability_id, count(*) AS cancelled FROM appointment WHERE status = 'Cancelled'
      GROUP BY 1)
SELECT s.availability_id, s.doctor_id, coalesce(u.dates, 0) AS dates, coalesce(u.used, 0) AS used,
       coalesce(x.cancelled, 0) AS cancelled,
       CASE WHEN coalesce(u.dates, 0) > 0 THEN u.used / (u.dates * s.max_patients) END AS fill
FROM availability s LEFT JOIN u ON u.availability_id = s.availability_id
LEFT JOIN x ON x.availability_id = s.availability_id
"""


def _fmt24_sql(m: str) -> str:
    return f"CASE WHEN {m} IS NOT NULL THEN printf('%02d:%02d', ({m} % 1440) // 60, {m} % 60) END"


def _fmt12_sql(m: str) -> str:
    return (f"CASE WHEN {m} IS NOT NULL THEN printf('%02d:%02d %s', ((({m} % 1440) // 60) + 11) % 12 + 1,"
            f" {m} % 60, CASE WHEN {m} % 1440 < 720 THEN 'AM' ELSE 'PM' END) END")


NORMALIZE_SESSION_TIMES_SQL = f"""
WITH t AS (SELECT availability_id, CAST({time_minutes_sql('start_time')} AS INT) AS sm,
                  CAST({time_minutes_sql('end_time')} AS INT) AS em FROM availability)
SELECT availability_id, sm AS start_minutes, em AS end_minutes, {_fmt24_sql('sm')} AS start_24,
       {_fmt24_sql('em')} AS end_24, {_fmt12_sql('sm')} AS start_12, {_fmt12_sql('em')} AS end_12,
       CASE WHEN sm IS NOT NULL AND em IS NOT NULL THEN em <= sm END AS overnight
FROM t
"""

NORMALIZE_APPOINTMENT_TIMES_SQL = f"""
WITH t AS (SELECT appointment_id, appointment_time AS x,
                  CAST({time_minutes_sql('appointment_time')} AS INT) AS m FROM appointment)
SELECT appointment_id, m AS minutes, {_fmt24_sql('m')} AS time_24,
       CASE WHEN m IS NULL THEN 'bad' WHEN x = {_fmt24_sql('m')} THEN '24h'
            WHEN x = {_fmt12_sql('m')} THEN '12h' ELSE 'other' END AS format
FROM t
"""

TOKEN_GRID_SQL = f"""
WITH r AS (
  SELECT availability_id, max_patients, CAST({time_minutes_sql('start_time')} AS INT) AS s,
         CAST({time_minutes_sql('end_time')} AS INT) AS e FROM availability),
r2 AS (SELECT *, CASE WHEN e <= s THEN e + 1440 ELSE e END AS e2 FROM r
       WHERE s IS NOT NULL AND e IS NOT NULL AND max_patients > 0),
g AS (SELECT availability_id, CAST(k AS INT) AS token_no,
             CAST(s + (k - 1) * greatest(1, floor((e2 - s) / max_patients)) AS INT) AS m
      FROM r2, generate_series(1, max_patients) AS gs(k))
SELECT availability_id, token_no, m AS minute_of_session, {_fmt24_sql('m')} AS time_24,
       {_fmt12_sql('m')} AS time_12, m >= 1440 AS next_day
FROM g
"""

USED_TOKENS_SQL = """
SELECT availability_id, appointment_date, list_sort(list(DISTINCT token_no)) AS tokens,
       CAST(count(DISTINCT token_no) AS INT) AS used, CAST(max(token_no) AS INT) AS max_token
FROM appointment GROUP BY 1, 2
"""

TOKEN_GAP_SESSION_DATES_SQL = """
WITH u AS (SELECT availability_id, appointment_date, list(DISTINCT token_no) AS tokens,
                  CAST(max(token_no) AS INT) AS max_token FROM appointment GROUP BY 1, 2),
m AS (SELECT availability_id, appointment_date, max_token,
             list_sort(list_filter(generate_series(1, max_token), lambda x: NOT list_contains(tokens, x)))
               AS missing
      FROM u WHERE max_token >= 1)
SELECT availability_id, appointment_date, CAST(missing AS INT[]) AS missing, max_token FROM m
WHERE len(missing) > 0
"""

SESSIONS_COVERING_TIME_SQL = f"""
WITH r AS (SELECT availability_id, day_name, CAST({time_minutes_sql('start_time')} AS INT) AS s,
                  CAST({time_minutes_sql('end_time')} AS INT) AS e FROM availability),
r2 AS (SELECT *, CASE WHEN e <= s THEN e + 1440 ELSE e END AS e2,
              CASE WHEN 30 < s THEN 30 + 1440 ELSE 30 END AS t FROM r)
SELECT availability_id, day_name, s AS start_minutes, e AS end_minutes FROM r2
WHERE s <= t AND t < e2
"""
