"""Registering patients, doctors and weekly sessions from desk forms.

Each job checks every entry's typed values, resolves clashes on unique keys
first-come in request order, numbers the accepted rows after the largest stored
ID and returns them as rows to append.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from clinicflow.functions.ordering import number_rows
from clinicflow.functions.text import (DECIMAL_RE, parse_decimal, parse_int, valid_email,
                                       valid_phone)
from clinicflow.functions.times import format_12, minutes_of
from clinicflow.operators.changes import Change, _first_outcome, _rejects
from clinicflow.operators.desk_lookups import match_id
from clinicflow.schemas import AVAILABILITY, DAYS, DOCTOR, GENDERS, PATIENT, SESSION_TYPES
from clinicflow.session import materialize
from clinicflow.sources import desk as desk_log
from clinicflow.sources.tables import Clinic


def _too_long(limits: dict[str, int]) -> Column:
    out = F.lit(False)
    for col, n in limits.items():
        out = out | F.coalesce(F.length(col) > n, F.lit(False))
    return out


PATIENT_FIELDS = ["patient_name", "age", "gender", "phone", "email", "address", "city",
                  "blood_group", "emergency_contact"]


DOCTOR_FIELDS = ["doctor_name", "doctor_licence_no", "specialization", "phone", "email",
                 "experience_years", "consultation_fee"]


SESSION_FIELDS = ["doctor_id", "day_name", "session_type", "room_no", "start_time", "end_time",
                  "max_patients"]
