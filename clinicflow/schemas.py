"""Declared schemas, keys and rule tables of the six clinic tables.

Everything that describes the clinic data model lives here so that readers,
validators and change jobs agree on one definition.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
MONEY = T.DecimalType(10, 2)
TS = T.TimestampNTZType()
DATE = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DOCTOR = _struct(
    ("doctor_id", S), ("doctor_name", S), ("doctor_licence_no", S), ("specialization", S),
    ("phone", S), ("email", S), ("experience_years", I), ("consultation_fee", MONEY),
    ("status", S), ("created_date", TS),
)
PATIENT = _struct(
    ("patient_id", S), ("patient_name", S), ("age", I), ("gender", S), ("phone", S),
    ("email", S), ("address", S), ("city", S), ("blood_group", S),
    ("emergency_contact", S), ("registration_date", TS),
)
AVAILABILITY = _struct(
    ("availability_id", S), ("day_name", S), ("session_type", S), ("room_no", S),
    ("start_time", S), ("end_time", S), ("doctor_id", S), ("specialization", S),
    ("max_patients", I), ("status", S),
)
APPOINTMENT = _struct(
    ("appointment_id", S), ("patient_id", S), ("doctor_id", S), ("availability_id", S),
    ("appointment_date", DATE), ("appointment_time", S), ("token_no", I),
    ("booking_date", TS), ("reason_for_visit", S), ("status", S),
)
CONSULTATION = _struct(
    ("consultation_id", S), ("appointment_id", S), ("token_no", I),
    ("consultation_date", TS), ("symptoms", S), ("diagnosis", S), ("prescription", S),
    ("follow_up_date", DATE), ("consultation_status", S), ("doctor_notes", S),
)
BILLING = _struct(
    ("bill_id", S), ("appointment_id", S), ("bill_date", TS), ("consultation_fee", MONEY),
    ("medicine_charges", MONEY), ("test_charges", MONEY), ("gross_amount", MONEY),
    ("discount", MONEY), ("final_amount", MONEY), ("payment_status", S),
    ("payment_method", S), ("payment_date", TS),
)
UPLOAD_FILE = _struct(
    ("file_id", L), ("file_name", S), ("entity", S), ("uploaded_at", TS), ("body", S),
)
DESK_ENTRY = _struct(
    ("request_seq", L), ("submitted_at", TS), ("terminal", S), ("form", S),
    ("fields", T.ArrayType(_struct(("name", S), ("value", S)))),
)

SCHEMAS: dict[str, T.StructType] = {
    "doctor": DOCTOR,
    "patient": PATIENT,
    "availability": AVAILABILITY,
    "appointment": APPOINTMENT,
    "consultation": CONSULTATION,
    "billing": BILLING,
    "upload_file": UPLOAD_FILE,
    "desk_entry": DESK_ENTRY,
}

CLINIC_TABLES = ("doctor", "patient", "availability", "appointment", "consultation", "billing")

# Primary key column of each clinic table (always its first column).
KEYS = {name: SCHEMAS[name].fieldNames()[0] for name in SCHEMAS}

# ID prefixes of the six clinic tables.
ID_PREFIX = {
    "doctor": "D",
    "patient": "P",
    "availability": "AV",
    "appointment": "A",
    "consultation": "C",
    "billing": "B",
}

# NOT NULL columns of the clinic schema.
REQUIRED = {
    "doctor": ["doctor_id", "doctor_name", "doctor_licence_no", "specialization", "phone",
               "consultation_fee", "status"],
    "patient": ["patient_id", "patient_name", "phone"],
    "availability": ["availability_id", "day_name", "session_type", "room_no", "start_time",
                     "end_time", "doctor_id", "specialization", "max_patients", "status"],
    "appointment": ["appointment_id", "patient_id", "doctor_id", "availability_id",
                    "appointment_date", "appointment_time", "token_no", "status"],
    "consultation": ["consultation_id", "appointment_id", "token_no", "consultation_status"],
    "billing": ["bill_id", "appointment_id", "consultation_fee", "medicine_charges",
                "test_charges", "gross_amount", "discount", "final_amount", "payment_status"],
}

# Maximum text lengths (characters) checked by the clinic schema's length rules.
LENGTHS = {
    "doctor": {"doctor_name": 100, "doctor_licence_no": 30, "specialization": 50,
               "phone": 15, "email": 100, "status": 20},
    "patient": {"patient_name": 100, "gender": 10, "phone": 15, "email": 100, "address": 250,
                "city": 50, "blood_group": 5, "emergency_contact": 15},
    "availability": {"day_name": 10, "session_type": 20, "room_no": 20, "start_time": 10,
                     "end_time": 10, "specialization": 50},
    "appointment": {"appointment_time": 10, "reason_for_visit": 250},
    "consultation": {"symptoms": 500, "diagnosis": 500, "prescription": 1000,
                     "doctor_notes": 1000},
    "billing": {"payment_method": 30},
}

# Allowed values (case-sensitive) of the enumerated columns.
# The largest amount that the money columns hold.
MOST_MONEY = Decimal("99999999.99")

DAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
DOCTOR_STATUSES = ["Active", "Inactive"]
GENDERS = ["Male", "Female", "Other"]
SESSION_TYPES = ["Morning", "Evening"]
APPOINTMENT_STATUSES = ["Booked", "Completed", "Cancelled"]
CONSULTATION_STATUSES = ["Completed", "Pending"]
PAYMENT_STATUSES = ["Paid", "Unpaid"]
PAYMENT_METHODS = ["Cash", "UPI", "Card", "Online", "Insurance", "Other"]

VALUE_LISTS = {
    "doctor": {"status": DOCTOR_STATUSES},
    "patient": {"gender": GENDERS},
    "availability": {"day_name": DAYS, "session_type": SESSION_TYPES,
                     "status": DOCTOR_STATUSES},
    "appointment": {"status": APPOINTMENT_STATUSES},
    "consultation": {"consultation_status": CONSULTATION_STATUSES},
    "billing": {"payment_status": PAYMENT_STATUSES, "payment_method": PAYMENT_METHODS},
}

# Numeric ranges: (low, high, low_inclusive). None means unbounded on that side.
RANGES = {
    "doctor": {"experience_years": (0, 999, True), "consultation_fee": (0, None, True)},
    "patient": {"age": (0, 120, True)},
    "availability": {"max_patients": (0, 999, False)},
    "appointment": {"token_no": (0, 999, False)},
    "consultation": {"token_no": (0, 999, False)},
    "billing": {c: (0, None, True) for c in (
        "consultation_fee", "medicine_charges", "test_charges", "gross_amount",
        "discount", "final_amount")},
}

# Unique keys besides the primary key: name -> columns.
UNIQUE_KEYS = {
    "doctor": [["doctor_licence_no"], ["phone"]],
    "patient": [["phone"]],
    "availability": [["day_name", "room_no", "start_time", "end_time"],
                     ["day_name", "doctor_id", "start_time", "end_time"]],
    "appointment": [["availability_id", "appointment_date", "token_no"]],
    "consultation": [["appointment_id"]],
    "billing": [["appointment_id"]],
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("availability", "doctor_id", "doctor", "doctor_id"),
    ("appointment", "patient_id", "patient", "patient_id"),
    ("appointment", "doctor_id", "doctor", "doctor_id"),
    ("appointment", "availability_id", "availability", "availability_id"),
    ("consultation", "appointment_id", "appointment", "appointment_id"),
    ("billing", "appointment_id", "appointment", "appointment_id"),
]
