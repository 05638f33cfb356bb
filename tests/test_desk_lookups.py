"""Desk checks (chosen slots, schedule conflicts, typed values) against plain rules."""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

from clinicflow.operators import desk_lookups
from clinicflow.sources import desk as desk_log
from clinicflow.sources.tables import read_clinic


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def clinic(spark, folder):
    return read_clinic(spark, folder)


def rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def entries(folder: str, form: str | None = None) -> list[tuple]:
    """(request_seq, form, first value of each field, all fields) with blank values as None."""
    out = {}
    for e in rows(folder, "desk_entry"):
        if form in (None, e["form"]):
            fields = [(f["name"], (f["value"] or "").strip() or None) for f in e["fields"] or []]
            out[e["request_seq"]] = e["request_seq"], e["form"], dict(reversed(fields)), fields
    return list(out.values())


def date(text: str | None) -> dt.date | None:
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text or "")
    try:
        return m and dt.date(*map(int, m.groups()))
    except ValueError:
        return None


def minutes(text: str | None) -> int | None:
    m = re.fullmatch(r"([0-9]{1,2}):([0-9]{2})(?:\s*(AM|PM))?", (text or "").strip().upper())
    if not m or int(m[2]) > 59:
        return None
    hour = int(m[1])
    if m[3]:
        return (hour % 12 + 12 * (m[3] == "PM")) * 60 + int(m[2]) if 1 <= hour <= 12 else None
    return hour * 60 + int(m[2]) if hour <= 23 else None


def test_rechecked_slots(folder, clinic):
    sessions = {s["availability_id"].upper(): s for s in rows(folder, "availability")}
    doctors = {d["doctor_id"]: d["status"] for d in rows(folder, "doctor")}
    taken = {(a["availability_id"], a["appointment_date"], a["token_no"])
             for a in rows(folder, "appointment")}
    expected = {}
    for seq, _, f, _ in entries(folder, "book"):
        day, token = date(f.get("date")), f.get("token_no") or ""
        if f.get("availability_id") and day and re.fullmatch("[0-9]+", token) and int(token) > 0:
            s = sessions.get(f["availability_id"].upper(), {})
            checks = (s.get("status") == "Active", doctors.get(s.get("doctor_id")) == "Active",
                      (s.get("availability_id"), day, int(token)) not in taken)
            expected[seq] = *checks, all(checks)
    got = desk_lookups.recheck_slots(clinic.desk_entry, clinic).collect()
    assert len(got) == len(expected) and {r[0]: tuple(r[1:]) for r in got} == expected


def test_schedule_conflicts(folder, clinic):
    # The log proposes few sessions at times already held, so stored ones are proposed again.
    spark = clinic.desk_entry.sparkSession
    stored = rows(folder, "availability")
    fields = ["doctor_id", "day_name", "room_no", "start_time", "end_time"]
    proposed = [(e[0], e[2]) for e in entries(folder, "add_session")]
    more = []
    for i, s in enumerate(stored[:30]):
        f = {k: s[k] for k in fields} | [{}, {"doctor_id": s["doctor_id"].lower()}, {"room_no": "elsewhere"},
                                         {"doctor_id": "nobody"}, {"start_time": "25:00"}][i % 5]
        more.append((10**9 + i, dt.datetime(2026, 7, 1), "T1", "add_session", [*f.items()]))
        proposed.append((10**9 + i, f))
    log = clinic.desk_entry.union(spark.createDataFrame(more, clinic.desk_entry.schema))
    expected = {}
    for seq, f in proposed:
        span = minutes(f.get("start_time")), minutes(f.get("end_time"))
        same = [s for s in stored if s["status"] == "Active" and None not in span
                and s["day_name"] == f.get("day_name")
                and (minutes(s["start_time"]), minutes(s["end_time"])) == span]
        room = {s["availability_id"] for s in same if s["room_no"] == f.get("room_no")}
        doctor = {s["availability_id"] for s in same
                  if s["doctor_id"].upper() == (f.get("doctor_id") or "").upper()}
        if room or doctor:
            expected[seq] = bool(room), bool(doctor), sorted(room | doctor)
    got = {r[0]: tuple(r[1:]) for r in desk_lookups.schedule_conflicts(log, clinic).collect()}
    assert got == expected and len(expected) > 10


def test_values_of_the_wrong_type(folder, clinic):
    numeral, whole = r"[+-]?[0-9]+(\.[0-9]*)?", "-?[0-9]+"
    listed = {"day_name": "Mon Tue Wed Thu Fri Sat Sun", "session_type": "Morning Evening",
              "gender": "Male Female Other", "payment_method": "Cash UPI Card Online Insurance Other",
              "consultation_status": "Completed Pending", "payment_status": "Paid Unpaid"}
    good = {k: (lambda v, vs=vs.split(): v in vs) for k, vs in listed.items()}
    good |= dict.fromkeys(["date", "start_date", "end_date", "follow_up_date"], date)
    good |= dict.fromkeys(["token_no", "age", "max_patients", "experience_years"],
                          lambda v: re.fullmatch(whole, v))
    good |= dict.fromkeys(["medicine_charges", "test_charges", "discount", "consultation_fee"],
                          lambda v: re.fullmatch(numeral, v))
    good |= dict.fromkeys(["start_time", "end_time", "preferred_time"],
                          lambda v: minutes(v) is not None)
    expected = {}
    for seq, form, _, fields in entries(folder):
        bad = sorted({k for k, v in fields if v and k in good and not good[k](v)})
        if bad and form != "update":
            expected[seq] = form, bad
    got = {r[0]: tuple(r[1:]) for r in desk_log.validate_desk_entries(clinic.desk_entry).collect()}
    assert got == expected and expected
