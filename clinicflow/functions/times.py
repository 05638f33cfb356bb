"""Clock-time text of sessions and appointments.

Stored times come in several spellings ('08:00', '08:00 AM', '8:00 am',
'08:00AM'). The clinic's rule: trim, ignore case; 'H:mm' with hour 0-23, or
'h:mm' with hour 1-12 followed by optional spaces and AM/PM; minutes 00-59.
Everything else is unparseable (NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinicflow.functions.text import col_of, trim_text

TIME_RE = r"^([0-9]{1,2}):([0-9]{2})\s*(AM|PM)?\z"


def minutes_of(c: Column | str) -> Column:
    """Minutes since midnight of a time text, NULL when unparseable."""
    t = F.upper(trim_text(col_of(c)))
    ok = t.rlike(TIME_RE)
    h = F.regexp_extract(t, TIME_RE, 1).try_cast("int")
    m = F.regexp_extract(t, TIME_RE, 2).try_cast("int")
    ap = F.regexp_extract(t, TIME_RE, 3)
    h24 = F.when((ap == "") & (h <= 23), h * 60 + m)
    h12 = F.when((ap != "") & (h >= 1) & (h <= 12),
                 (h % 12) * 60 + m + F.when(ap == "PM", 720).otherwise(0))
    return F.when(ok & (m <= 59), F.coalesce(h24, h12)).cast("int")


def format_24(minutes: Column) -> Column:
    """'HH:mm' of a minute value, taken modulo one day."""
    m = F.pmod(minutes, F.lit(1440))
    return F.when(minutes.isNotNull(), F.format_string(
        "%02d:%02d", F.floor(m / 60).cast("int"), (m % 60).cast("int")))


def format_12(minutes: Column) -> Column:
    """'hh:mm AM' of a minute value, taken modulo one day."""
    m = F.pmod(minutes, F.lit(1440))
    hour = F.floor(m / 60).cast("int")
    return F.when(minutes.isNotNull(), F.format_string(
        "%02d:%02d %s", ((hour + 11) % 12) + 1, (m % 60).cast("int"),
        F.when(m < 720, F.lit("AM")).otherwise(F.lit("PM"))))


def session_span(start_minutes: Column, end_minutes: Column) -> Column:
    """End minute of a session after unwrapping midnight: end <= start runs overnight."""
    return F.when(end_minutes <= start_minutes, end_minutes + 1440).otherwise(end_minutes)


def token_step(start_minutes: Column, end_minutes: Column, capacity: Column) -> Column:
    """Minutes between tokens: max(1, floor((end' - start) / capacity))."""
    span = session_span(start_minutes, end_minutes) - start_minutes
    return F.greatest(F.lit(1), F.floor(span / capacity).cast("int"))


def unwrap_time(t: Column, start_minutes: Column) -> Column:
    """A clock time before the session start belongs to the next day of the session."""
    return F.when(t < start_minutes, t + 1440).otherwise(t)
