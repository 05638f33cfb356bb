"""Column expressions for cleaning and checking typed text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware trim: Spark's trim() removes only spaces, not tabs or other blanks.
_TRIM = r"(?U)^\s+|\s+$"

PHONE_RE = r"^[6-9][0-9]{9}\z"
EMAIL_RE = r"(?U)^[\w.-]+@[\w.-]+\.\w+\z"
INT_RE = r"^-?[0-9]+\z"
DECIMAL_RE = r"^[+-]?[0-9]+(\.[0-9]*)?\z"
DATE_RE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: Column | str) -> Column:
    """Trim Unicode white space at both ends; NULL stays NULL."""
    return F.regexp_replace(col_of(c), _TRIM, "")


def clean_text(c: Column | str) -> Column:
    """Trimmed text, with blank turned into NULL."""
    return F.nullif(trim_text(c), F.lit(""))


def valid_phone(c: Column | str) -> Column:
    """Ten ASCII digits starting 6-9, after trimming. NULL is not valid."""
    return F.coalesce(trim_text(c).rlike(PHONE_RE), F.lit(False))


def valid_email(c: Column | str) -> Column:
    """Empty or NULL, or a whole-value match of the clinic's e-mail pattern."""
    t = trim_text(c)
    return F.coalesce(t.isNull() | (t == "") | t.rlike(EMAIL_RE), F.lit(False))


def parse_int(c: Column | str) -> Column:
    """Integer written as digits with an optional leading minus, else NULL."""
    t = col_of(c)
    return F.when(t.rlike(INT_RE), t.try_cast("int"))


def parse_decimal(c: Column | str, scale: int = 2) -> Column:
    """Plain decimal numeral rounded half up to ``scale`` places, else NULL."""
    t = col_of(c)
    return F.when(t.rlike(DECIMAL_RE),
                  F.round(t.try_cast("decimal(38,10)"), scale).try_cast(f"decimal(12,{scale})"))


def parse_date(c: Column | str) -> Column:
    """Year-month-day with one- or two-digit month and day; anything else NULL."""
    t = col_of(c)
    return F.when(t.rlike(DATE_RE), F.try_to_date(t, "yyyy-M-d"))


def is_digits(c: Column | str) -> Column:
    return col_of(c).rlike(r"^[0-9]+\z")


def like_contains(c: Column | str, text: str) -> Column:
    """Case-insensitive ``LIKE '%text%'``: '%' and '_' in text stay wildcards,
    a backslash is literal. NULL never matches."""
    pattern = F.concat(F.lit("%"), F.upper(F.lit(text.replace("\\", "\\\\"))), F.lit("%"))
    return F.coalesce(F.like(F.upper(col_of(c)), pattern), F.lit(False))


def sql_like_escape(text: str) -> str:
    """The search text as a SQL string literal body (single quotes doubled)."""
    return text.replace("'", "''")
