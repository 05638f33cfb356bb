"""The front-desk form log: an append-only, at-least-once log of typed entries.

Rules every desk job follows:

* rows sharing a ``request_seq`` are copies of one entry;
* a field is found by its name; its value is trimmed of Unicode white space and
  a blank value means missing;
* IDs match stored IDs ignoring case;
* dates read as year-month-day with one- or two-digit month and day;
* entries apply one at a time in ``request_seq`` order, each seeing the stored
  tables plus the effects of earlier accepted entries of the same job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.ordering import running_max_before
from clinicflow.functions.text import DECIMAL_RE, INT_RE, clean_text, parse_date
from clinicflow.functions.times import minutes_of
from clinicflow.schemas import (CONSULTATION_STATUSES, DAYS, GENDERS, PAYMENT_METHODS,
                                PAYMENT_STATUSES, SESSION_TYPES)


def raw_field(name: str, fields: Column | str = "fields") -> Column:
    """The value of the first field called ``name``, as typed (NULL when absent)."""
    f = F.col(fields) if isinstance(fields, str) else fields
    return F.get(F.filter(f, lambda x: x["name"] == F.lit(name)), 0)["value"]


def field(name: str) -> Column:
    """A field's value trimmed, with blank turned into NULL."""
    return clean_text(raw_field(name))


def entries(desk: DataFrame) -> DataFrame:
    """One row per request: copies of an entry (same request_seq) collapse to one."""
    return desk.dropDuplicates(["request_seq"])


def form_entries(desk: DataFrame, form: str, names: list[str]) -> DataFrame:
    """Entries of one form with the named fields as cleaned columns."""
    return (entries(desk.where(F.col("form") == form))
            .select("request_seq", "submitted_at", *[field(n).alias(n) for n in names]))


def dedupe_desk_log(desk: DataFrame) -> DataFrame:
    """One row per request: form, submission time, number of copies delivered, and whether
    it arrived late (an entry with a smaller request_seq was submitted later)."""
    one = desk.groupBy("request_seq").agg(
        F.first("form").alias("form"), F.first("submitted_at").alias("submitted_at"),
        F.count(F.lit(1)).cast("int").alias("copies"))
    scanned = running_max_before(one, "request_seq", "submitted_at", "__prior")
    return scanned.select("request_seq", "form", "submitted_at", "copies",
                          F.coalesce(F.col("__prior") > F.col("submitted_at"),
                                     F.lit(False)).alias("late"))


DEDUPE_DESK_LOG_SQL = """
WITH one AS (SELECT request_seq, any_value(form) AS form, any_value(submitted_at) AS submitted_at,
                    CAST(count(*) AS INT) AS copies FROM desk_entry GROUP BY 1)
SELECT request_seq, form, submitted_at, copies,
       coalesce(max(submitted_at) OVER (ORDER BY request_seq ROWS BETWEEN UNBOUNDED PRECEDING
                                        AND 1 PRECEDING) > submitted_at, false) AS late
FROM one
"""

# Value type of each typed desk field.
DATE_FIELDS = ["date", "start_date", "end_date", "follow_up_date"]
INT_FIELDS = ["token_no", "age", "max_patients", "experience_years"]
DECIMAL_FIELDS = ["medicine_charges", "test_charges", "discount", "consultation_fee"]
TIME_FIELDS = ["start_time", "end_time", "preferred_time"]
LIST_FIELDS = {
    "day_name": DAYS,
    "session_type": SESSION_TYPES,
    "gender": GENDERS,
    "payment_method": PAYMENT_METHODS,
    "consultation_status": CONSULTATION_STATUSES,
    "payment_status": PAYMENT_STATUSES,
}


def _violates(name: Column, value: Column) -> Column:
    """True when a present value breaks the type of its field (by name)."""
    v = clean_text(value)
    rules = (F.when(name.isin(*DATE_FIELDS), parse_date(v).isNull())
             .when(name.isin(*INT_FIELDS), ~v.rlike(INT_RE))
             .when(name.isin(*DECIMAL_FIELDS), ~v.rlike(DECIMAL_RE))
             .when(name.isin(*TIME_FIELDS), minutes_of(v).isNull()))
    for fname, allowed in LIST_FIELDS.items():
        rules = rules.when(name == fname, ~v.isin(*allowed))
    return F.when(v.isNotNull(), F.coalesce(rules.otherwise(F.lit(False)), F.lit(False)))


def validate_desk_entries(desk: DataFrame) -> DataFrame:
    """Entries with at least one field whose value breaks its field's type; update
    entries carry free values and are not typed."""
    e = entries(desk).where(F.col("form") != "update")
    bad = F.array_sort(F.array_distinct(F.array_compact(F.transform(
        "fields", lambda x: F.when(_violates(x["name"], x["value"]), x["name"])))))
    return (e.select("request_seq", "form", bad.alias("violations"))
            .where(F.size("violations") > 0))
