"""Desk change jobs against a literal one-entry-at-a-time replay in plain Python."""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from clinicflow.operators import changes
from clinicflow.sources.tables import read_clinic

DAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
METHODS = {"Cash", "UPI", "Card", "Online", "Insurance", "Other"}


def _rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _clean(v):
    if v is None:
        return None
    v = v.strip()
    return v or None


def _entries(folder: str, form: str) -> list[dict]:
    seen, out = set(), []
    for r in sorted(_rows(folder, "desk_entry"), key=lambda r: r["request_seq"]):
        if r["form"] != form or r["request_seq"] in seen:
            continue
        seen.add(r["request_seq"])
        f = {}
        for x in r["fields"]:
            f.setdefault(x["name"], x["value"])
        out.append({"seq": r["request_seq"], "at": r["submitted_at"],
                    **{k: _clean(v) for k, v in f.items()}})
    return out


def _minutes(t):
    m = re.fullmatch(r"([0-9]{1,2}):([0-9]{2})\s*(AM|PM)?", (t or "").strip().upper())
    if not m:
        return None
    h, mm, ap = int(m.group(1)), int(m.group(2)), m.group(3)
    if mm > 59:
        return None
    if ap is None:
        return h * 60 + mm if h <= 23 else None
    if not 1 <= h <= 12:
        return None
    return (h % 12) * 60 + mm + (720 if ap == "PM" else 0)


def _date(v):
    if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", v):
        return None
    y, m, d = map(int, v.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def _num(ids, prefix):
    best = 0
    for i in ids:
        if i and re.fullmatch(prefix + r"[0-9]+", i):
            best = max(best, int(i[len(prefix):]))
    return best


def _fmt(prefix, n):
    return prefix + str(n).zfill(3)


def replay_bookings(folder):
    patients = _rows(folder, "patient")
    by_id = {}
    for p in patients:
        by_id.setdefault(p["patient_id"].upper(), []).append(p["patient_id"])
    by_phone = {}
    for p in patients:
        by_phone.setdefault(p["phone"], []).append(p["patient_id"])
    sessions = {s["availability_id"].upper(): s for s in _rows(folder, "availability")}
    doctors = {d["doctor_id"]: d for d in _rows(folder, "doctor")}
    appts = _rows(folder, "appointment")
    used = {}
    for a in appts:
        used.setdefault((a["availability_id"], a["appointment_date"]), set()).add(a["token_no"])
    nxt = _num([a["appointment_id"] for a in appts], "A")
    out = {}
    for e in _entries(folder, "book"):
        v = e.get("patient")
        pid = None
        if v is not None:
            pid = min(by_id.get(v.upper(), [None]) or [None]) if v.upper() in by_id else None
            if pid is None and v in by_phone:
                pid = min(by_phone[v])
        s = sessions.get((e.get("availability_id") or "").upper()) if e.get("availability_id") else None
        d = _date(e.get("date"))
        tok = e.get("token_no")
        tok = int(tok) if tok is not None and re.fullmatch(r"[0-9]+", tok) else None
        if pid is None:
            res = "unknown_patient"
        elif s is None:
            res = "unknown_session"
        elif d is None:
            res = "bad_date"
        elif tok is None or tok <= 0:
            res = "bad_token"
        elif e.get("reason") is None:
            res = "missing_reason"
        elif s["status"] != "Active" or doctors.get(s["doctor_id"], {}).get("status") != "Active":
            res = "inactive"
        elif DAYS[d.weekday()] != s["day_name"]:
            res = "wrong_day"
        elif _minutes(s["start_time"]) is None or _minutes(s["end_time"]) is None:
            res = "bad_session_time"
        elif tok > s["max_patients"]:
            res = "token_out_of_range"
        else:
            taken = used.setdefault((s["availability_id"], d), set())
            if len(taken) >= s["max_patients"]:
                res = "session_full"
            elif tok in taken:
                res = "token_taken"
            else:
                res = "booked"
                taken.add(tok)
        if res == "booked":
            nxt += 1
            st, en = _minutes(s["start_time"]), _minutes(s["end_time"])
            en2 = en + 1440 if en <= st else en
            step = max(1, (en2 - st) // s["max_patients"])
            m = (st + (tok - 1) * step) % 1440
            out[e["seq"]] = (res, _fmt("A", nxt), f"{m // 60:02d}:{m % 60:02d}")
        else:
            out[e["seq"]] = (res, None, None)
    return out


def replay_bills(folder):
    appts = {a["appointment_id"].upper(): a for a in _rows(folder, "appointment")}
    doctors = {d["doctor_id"]: d for d in _rows(folder, "doctor")}
    bills = _rows(folder, "billing")
    billed = {b["appointment_id"] for b in bills}
    nxt = _num([b["bill_id"] for b in bills], "B")
    out = {}

    def amount(v):
        if v is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?", v):
            return None
        return Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)

    for e in _entries(folder, "bill"):
        a = appts.get((e.get("appointment_id") or "").upper()) if e.get("appointment_id") else None
        amts = [amount(e.get(k)) for k in ("medicine_charges", "test_charges", "discount")]
        paid = (e.get("paid") or "").lower() == "yes"
        if a is None:
            res = "unknown_appointment"
        elif a["status"] != "Completed":
            res = "not_completed"
        elif a["appointment_id"] in billed:
            res = "already_billed"
        elif any(x is None or x < 0 for x in amts):
            res = "bad_amount"
        elif paid and e.get("payment_method") not in METHODS:
            res = "bad_method"
        else:
            res = "billed"
        if res == "billed":
            billed.add(a["appointment_id"])
            nxt += 1
            fee = doctors[a["doctor_id"]]["consultation_fee"]
            gross = fee + amts[0] + amts[1]
            final = max(Decimal(0), gross - amts[2])
            out[e["seq"]] = (res, _fmt("B", nxt), gross, final, "Paid" if paid else "Unpaid")
        else:
            out[e["seq"]] = (res, None, None, None, None)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_bookings_match_one_by_one_replay(spark, folder):
    c = read_clinic(spark, folder)
    got = {r.request_seq: (r.outcome, r.appointment_id, r.appointment_time)
           for r in changes.process_bookings(c.desk_entry, c).outcome.collect()}
    assert got == replay_bookings(folder)


def test_bills_match_one_by_one_replay(spark, folder):
    c = read_clinic(spark, folder)
    got = {r.request_seq: (r.outcome, r.bill_id, r.gross_amount, r.final_amount,
                           r.payment_status)
           for r in changes.process_bills(c.desk_entry, c).outcome.collect()}
    assert got == replay_bills(folder)


def test_booked_rows_keep_keys_unique(spark, folder):
    c = read_clinic(spark, folder)
    new = changes.process_bookings(c.desk_entry, c).appended["appointment"]
    both = c.appointment.unionByName(new)
    assert both.select("appointment_id").distinct().count() == both.count()
    assert (both.select("availability_id", "appointment_date", "token_no").distinct().count()
            == both.count())


def _phone_ok(v):
    return v is not None and re.fullmatch(r"[6-9][0-9]{9}", v) is not None


def _email_ok(v):
    return re.fullmatch(r"[\w.-]+@[\w.-]+\.\w+", v) is not None


def _int(v):
    return int(v) if v is not None and re.fullmatch(r"-?[0-9]+", v) else None


def replay_add_patients(folder):
    patients = _rows(folder, "patient")
    phones = {p["phone"] for p in patients}
    nxt = _num([p["patient_id"] for p in patients], "P")
    limits = {"patient_name": 100, "phone": 15, "email": 100, "address": 250, "city": 50,
              "blood_group": 5, "emergency_contact": 15, "gender": 10}
    out = {}
    for e in _entries(folder, "add_patient"):
        age = _int(e.get("age"))
        if e.get("patient_name") is None:
            res = "missing_name"
        elif not _phone_ok(e.get("phone")):
            res = "bad_phone"
        elif e.get("age") is not None and (age is None or not 0 <= age <= 120):
            res = "bad_age"
        elif e.get("gender") is not None and e["gender"] not in ("Male", "Female", "Other"):
            res = "bad_gender"
        elif e.get("email") is not None and not _email_ok(e["email"]):
            res = "bad_email"
        elif e.get("emergency_contact") is not None and not _phone_ok(e["emergency_contact"]):
            res = "bad_emergency_contact"
        elif any(len(e.get(k) or "") > n for k, n in limits.items()):
            res = "too_long"
        elif e["phone"] in phones:
            res = "duplicate_phone"
        else:
            res = "added"
        if res == "added":
            phones.add(e["phone"])
            nxt += 1
            out[e["seq"]] = (res, _fmt("P", nxt))
        else:
            out[e["seq"]] = (res, None)
    return out


def replay_add_sessions(folder):
    doctors = {d["doctor_id"].upper(): d for d in _rows(folder, "doctor")}
    sessions = _rows(folder, "availability")
    rooms = {(s["day_name"], s["room_no"], s["start_time"], s["end_time"]) for s in sessions}
    docs = {(s["day_name"], s["doctor_id"], s["start_time"], s["end_time"]) for s in sessions}
    nxt = _num([s["availability_id"] for s in sessions], "AV")

    def twelve(m):
        return None if m is None else f"{(m // 60 + 11) % 12 + 1:02d}:{m % 60:02d} {'AM' if m < 720 else 'PM'}"

    out = {}
    for e in _entries(folder, "add_session"):
        d = doctors.get((e.get("doctor_id") or "").upper()) if e.get("doctor_id") else None
        st, en = twelve(_minutes(e.get("start_time"))), twelve(_minutes(e.get("end_time")))
        cap = _int(e.get("max_patients"))
        if d is None:
            res = "unknown_doctor"
        elif d["status"] != "Active":
            res = "inactive_doctor"
        elif e.get("day_name") not in DAYS:
            res = "bad_day"
        elif e.get("session_type") not in ("Morning", "Evening"):
            res = "bad_type"
        elif e.get("room_no") is None:
            res = "missing_room"
        elif st is None or en is None:
            res = "bad_time"
        elif cap is None or not 1 <= cap <= 999:
            res = "bad_capacity"
        elif (e["day_name"], e["room_no"], st, en) in rooms:
            res = "room_clash"
        elif (e["day_name"], d["doctor_id"], st, en) in docs:
            res = "doctor_clash"
        else:
            res = "added"
        if res == "added":
            rooms.add((e["day_name"], e["room_no"], st, en))
            docs.add((e["day_name"], d["doctor_id"], st, en))
            nxt += 1
            out[e["seq"]] = (res, _fmt("AV", nxt))
        else:
            out[e["seq"]] = (res, None)
    return out


def replay_delete_doctors(folder):
    doctors = {d["doctor_id"] for d in _rows(folder, "doctor")}
    sessions = {s["availability_id"]: s["doctor_id"] for s in _rows(folder, "availability")}
    appts = {a["appointment_id"]: a for a in _rows(folder, "appointment")}
    cons = {}
    for x in _rows(folder, "consultation"):
        cons.setdefault(x["appointment_id"], []).append(x["consultation_id"])
    bills = {}
    for x in _rows(folder, "billing"):
        bills.setdefault(x["appointment_id"], []).append(x["bill_id"])
    upper = {d.upper(): d for d in sorted(doctors, reverse=True)}
    out = {}
    for e in _entries(folder, "delete_doctor"):
        d = upper.get((e.get("doctor_id") or "").upper()) if e.get("doctor_id") else None
        if d is None or d not in doctors:
            out[e["seq"]] = (None, "unknown_doctor", 0, 0, 0, 0)
            continue
        doctors.discard(d)
        mine = {s for s, doc in sessions.items() if doc == d}
        gone = [a for a, r in appts.items() if r["doctor_id"] == d or r["availability_id"] in mine]
        nc = sum(len(cons.get(a, [])) for a in gone)
        nb = sum(len(bills.get(a, [])) for a in gone)
        for a in gone:
            del appts[a]
        for s in mine:
            del sessions[s]
        out[e["seq"]] = (d, "deleted", len(mine), len(gone), nc, nb)
    return out


def replay_retire_or_delete(folder):
    doctors = {d["doctor_id"] for d in _rows(folder, "doctor")}
    sessions = {s["availability_id"]: s["doctor_id"] for s in _rows(folder, "availability")}
    appts = _rows(folder, "appointment")
    up_d = {d.upper(): d for d in sorted(doctors, reverse=True)}
    up_s = {s.upper(): s for s in sorted(sessions, reverse=True)}
    es = [(e, "doctor") for e in _entries(folder, "delete_doctor")]
    es += [(e, "session") for e in _entries(folder, "delete_session")]
    out = {}
    for e, kind in sorted(es, key=lambda x: x[0]["seq"]):
        if kind == "doctor":
            t = up_d.get((e.get("doctor_id") or "").upper()) if e.get("doctor_id") else None
            alive = t is not None and t in doctors
            linked = [a for a in appts if a["doctor_id"] == t or sessions_all.get(
                a["availability_id"]) == t] if alive else []
        else:
            t = up_s.get((e.get("availability_id") or "").upper()) if e.get("availability_id") else None
            alive = t is not None and t in sessions
            linked = [a for a in appts if a["availability_id"] == t] if alive else []
        if not alive:
            out[e["seq"]] = (None, "unknown")
            continue
        if any(a["status"] in ("Booked", "Completed") for a in linked):
            res = "deactivated"
        elif linked:
            res = "rejected"
        else:
            res = "deleted"
            if kind == "doctor":
                doctors.discard(t)
                for s in [s for s, d in sessions.items() if d == t]:
                    del sessions[s]
            else:
                del sessions[t]
        out[e["seq"]] = (t, res)
    return out


sessions_all: dict = {}


def replay_update_patients(folder):
    patients = {p["patient_id"]: dict(p) for p in _rows(folder, "patient")}
    upper = {k.upper(): k for k in sorted(patients, reverse=True)}
    limits = {"patient_name": 100, "gender": 10, "phone": 15, "email": 100, "address": 250,
              "city": 50, "blood_group": 5, "emergency_contact": 15}
    counts: dict = {}
    for e in _entries(folder, "update"):
        if (e.get("entity") or "").upper() != "PATIENT":
            continue
        pid = upper.get((e.get("id") or "").upper()) if e.get("id") else None
        f, v = e.get("field"), e.get("value")
        if pid is None or f not in limits and f != "age":
            continue
        if v is None:
            ok = f not in ("patient_name", "age", "phone")
        elif f == "age":
            ok = _int(v) is not None and 0 <= _int(v) <= 120
        elif f == "gender":
            ok = v in ("Male", "Female", "Other")
        elif f in ("phone", "emergency_contact"):
            ok = _phone_ok(v)
        elif f == "email":
            ok = _email_ok(v)
        else:
            ok = True
        if ok and v is not None and f in limits and len(v) > limits[f]:
            ok = False
        if ok and f == "phone":
            ok = not any(q["phone"] == v for k, q in patients.items() if k != pid)
        if ok:
            patients[pid][f] = _int(v) if f == "age" else v
            counts[pid] = counts.get(pid, 0) + 1
    return {k: (patients[k]["patient_name"], patients[k]["age"], patients[k]["gender"],
                patients[k]["phone"], patients[k]["email"], patients[k]["city"], n)
            for k, n in counts.items()}


def replay_consultations(folder):
    appts = {a["appointment_id"]: dict(a) for a in _rows(folder, "appointment")}
    cons = {}
    for x in sorted(_rows(folder, "consultation"), key=lambda r: r["consultation_id"]):
        cons.setdefault(x["appointment_id"], dict(x))
    nxt = _num([x["consultation_id"] for x in _rows(folder, "consultation")], "C")
    out = {}
    for e in _entries(folder, "consult"):
        doc = (e.get("doctor_id") or "").upper()
        v = e.get("appointment")
        live = [a for a in appts.values() if a["doctor_id"].upper() == doc
                and a["status"].upper() != "CANCELLED"]
        target = None
        if v is not None and re.fullmatch(r"[0-9]+", v):
            day = e["at"].date()
            hits = [a for a in live if a["appointment_date"] == day and a["token_no"] == int(v)]
            hits.sort(key=lambda a: (_minutes(a["appointment_time"]) is None,
                                     _minutes(a["appointment_time"]) or 0, a["appointment_id"]))
            target = hits[0]["appointment_id"] if hits else None
        elif v is not None:
            ids = sorted(a["appointment_id"] for a in live if a["appointment_id"].upper() == v.upper())
            target = ids[0] if ids else None
        status = e.get("consultation_status") or "Completed"
        stored = cons.get(target)
        if target is None:
            res = "unknown_appointment"
        elif stored is not None and stored["consultation_status"] == "Completed":
            res = "already_completed"
        elif e.get("symptoms") is None:
            res = "missing_symptoms"
        elif e.get("diagnosis") is None:
            res = "missing_diagnosis"
        elif e.get("follow_up_date") is not None and _date(e["follow_up_date"]) is None:
            res = "bad_follow_up"
        elif status not in ("Completed", "Pending"):
            res = "bad_status"
        else:
            res = "updated" if stored is not None else "inserted"
        if res in ("inserted", "updated"):
            if stored is None:
                nxt += 1
                stored = {"consultation_id": _fmt("C", nxt)}
                cons[target] = stored
            stored["consultation_status"] = status
            new = "Completed" if status == "Completed" else "Booked"
            out[e["seq"]] = (res, target, stored["consultation_id"], new)
        else:
            out[e["seq"]] = (res, None, None, None)
    return out


def test_consultations_match_one_by_one_replay(spark, folder):
    c = read_clinic(spark, folder)
    got = {r.request_seq: (r.outcome, r.appointment_id, r.consultation_id, r.appointment_status)
           for r in changes.process_consultations(c.desk_entry, c).outcome.collect()}
    assert got == replay_consultations(folder)


def test_session_fills_in_request_order(spark):
    from clinicflow.schemas import SCHEMAS
    from clinicflow.sources.tables import Clinic
    day = dt.date(2026, 6, 29)  # a Monday
    doctor = spark.createDataFrame(
        [("D001", "Dr. A", "L1", "GP", "9000000001", None, 1, Decimal("500"), "Active", None)],
        SCHEMAS["doctor"])
    patient = spark.createDataFrame(
        [("P001", "A", 30, "Male", "9100000001", None, None, None, None, None, None)],
        SCHEMAS["patient"])
    sessions = spark.createDataFrame(
        [("AV001", "Mon", "Morning", "R1", "08:00", "10:00", "D001", "GP", 3, "Active")],
        SCHEMAS["availability"])
    stored = spark.createDataFrame(
        [("A001", "P001", "D001", "AV001", day, "08:40", 2, None, None, "Cancelled")],
        SCHEMAS["appointment"])
    at = dt.datetime(2026, 6, 22, 9, 0)

    def book(seq, token):
        # Made-up desk entries for the test.
        return (seq, at, "desk-1", "book", [
            {"name": "patient", "value": "p001"}, {"name": "availability_id", "value": "av001"},
            {"name": "date", "value": "2026-6-29"}, {"name": "token_no", "value": str(token)},
            {"name": "reason", "value": "checkup"}])

    desk = spark.createDataFrame([book(1, 2), book(2, 3), book(3, 3), book(4, 1), book(5, 1)],
                                 SCHEMAS["desk_entry"])
    c = Clinic(doctor=doctor, patient=patient, availability=sessions, appointment=stored)
    got = {r.request_seq: (r.outcome, r.appointment_id, r.appointment_time)
           for r in changes.process_bookings(desk, c).outcome.collect()}
    assert got == {1: ("token_taken", None, None), 2: ("booked", "A002", "09:20"),
                   3: ("token_taken", None, None), 4: ("booked", "A003", "08:00"),
                   5: ("session_full", None, None)}


def replay_cancels(folder):
    appts = {a["appointment_id"]: dict(a) for a in _rows(folder, "appointment")}
    upper = {k.upper(): k for k in sorted(appts, reverse=True)}
    out = {}
    for e in _entries(folder, "cancel"):
        a = upper.get((e.get("appointment_id") or "").upper()) if e.get("appointment_id") else None
        if a is None:
            out[e["seq"]] = (None, "unknown_appointment")
        elif appts[a]["status"] != "Booked":
            out[e["seq"]] = (a, "not_booked")
        else:
            appts[a]["status"] = "Cancelled"
            out[e["seq"]] = (a, "cancelled")
    return out


def replay_payments(folder):
    bills = {b["bill_id"]: b for b in _rows(folder, "billing")}
    upper = {k.upper(): k for k in sorted(bills, reverse=True)}
    final = {}
    for e in _entries(folder, "pay"):
        b = upper.get((e.get("bill_id") or "").upper()) if e.get("bill_id") else None
        st, m = e.get("payment_status"), e.get("payment_method")
        if b is None or st not in ("Paid", "Unpaid") or (st == "Paid" and m not in METHODS):
            continue
        n = final.get(b, (None, None, None, 0))[3] + 1
        final[b] = (st, m if st == "Paid" else None, e["at"] if st == "Paid" else None, n)
    return final


def test_cancels_match_one_by_one_replay(spark, folder):
    c = read_clinic(spark, folder)
    got = {r.request_seq: (r.appointment_id, r.outcome)
           for r in changes.cancel_appointments(c.desk_entry, c).outcome.collect()}
    assert got == replay_cancels(folder)


def test_payments_match_one_by_one_replay(spark, folder):
    c = read_clinic(spark, folder)
    got = {r.bill_id: (r.payment_status, r.payment_method, r.payment_date, r.accepted)
           for r in changes.process_payments(c.desk_entry, c).outcome.collect()}
    assert got == replay_payments(folder)


def replay_delete_patients(folder):
    patients = {p["patient_id"] for p in _rows(folder, "patient")}
    upper = {k.upper(): k for k in sorted(patients, reverse=True)}
    booked = {a["patient_id"] for a in _rows(folder, "appointment")}
    out = {}
    for e in _entries(folder, "delete_patient"):
        p = upper.get((e.get("patient_id") or "").upper()) if e.get("patient_id") else None
        if p is None or p not in patients:
            out[e["seq"]] = (None, "unknown_patient")
        elif p in booked:
            out[e["seq"]] = (p, "has_appointments")
        else:
            patients.discard(p)
            out[e["seq"]] = (p, "deleted")
    return out


def replay_deactivate_sessions(folder):
    sessions = {s["availability_id"]: dict(s) for s in _rows(folder, "availability")}
    upper = {k.upper(): k for k in sorted(sessions, reverse=True)}
    out = {}
    for e in _entries(folder, "deactivate_session"):
        s = upper.get((e.get("availability_id") or "").upper()) if e.get("availability_id") else None
        if s is None:
            out[e["seq"]] = (None, "unknown_session", None)
        else:
            was = sessions[s]["status"] == "Active"
            sessions[s]["status"] = "Inactive"
            out[e["seq"]] = (s, "deactivated", was)
    return out


def replay_delete_sessions(folder):
    sessions = {s["availability_id"] for s in _rows(folder, "availability")}
    upper = {k.upper(): k for k in sorted(sessions, reverse=True)}
    appts = {a["appointment_id"]: a for a in _rows(folder, "appointment")}
    ncons, nbills = {}, {}
    for x in _rows(folder, "consultation"):
        ncons[x["appointment_id"]] = ncons.get(x["appointment_id"], 0) + 1
    for x in _rows(folder, "billing"):
        nbills[x["appointment_id"]] = nbills.get(x["appointment_id"], 0) + 1
    out = {}
    for e in _entries(folder, "delete_session"):
        s = upper.get((e.get("availability_id") or "").upper()) if e.get("availability_id") else None
        if s is None or s not in sessions:
            out[e["seq"]] = (None, "unknown_session", 0, 0, 0)
            continue
        sessions.discard(s)
        gone = [a for a, r in appts.items() if r["availability_id"] == s]
        out[e["seq"]] = (s, "deleted", len(gone), sum(ncons.get(a, 0) for a in gone),
                         sum(nbills.get(a, 0) for a in gone))
        for a in gone:
            del appts[a]
    return out


def replay_deactivate_doctors(folder):
    sessions = [dict(s) for s in _rows(folder, "availability")]
    doctors = {d["doctor_id"] for d in _rows(folder, "doctor")}
    upper = {k.upper(): k for k in sorted(doctors, reverse=True)}
    out = {}
    for e in _entries(folder, "deactivate_doctor"):
        d = upper.get((e.get("doctor_id") or "").upper()) if e.get("doctor_id") else None
        if d is None:
            out[e["seq"]] = (None, "unknown_doctor", 0)
            continue
        changed = 0
        for s in sessions:
            if s["doctor_id"] == d:
                changed += s["status"] == "Active"
                s["status"] = "Inactive"
        out[e["seq"]] = (d, "deactivated", changed)
    return out


def replay_add_doctors(folder):
    doctors = _rows(folder, "doctor")
    phones = {d["phone"] for d in doctors}
    licences = {d["doctor_licence_no"] for d in doctors}
    nxt = _num([d["doctor_id"] for d in doctors], "D")
    limits = {"doctor_name": 100, "doctor_licence_no": 30, "specialization": 50, "phone": 15,
              "email": 100}
    out = {}
    for e in _entries(folder, "add_doctor"):
        exp, fee = _int(e.get("experience_years")), e.get("consultation_fee")
        fee_ok = fee is not None and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?", fee) and float(fee) >= 0
        if e.get("doctor_name") is None:
            res = "missing_name"
        elif e.get("doctor_licence_no") is None:
            res = "missing_licence"
        elif e.get("specialization") is None:
            res = "missing_specialization"
        elif not _phone_ok(e.get("phone")):
            res = "bad_phone"
        elif e.get("email") is not None and not _email_ok(e["email"]):
            res = "bad_email"
        elif e.get("experience_years") is not None and (exp is None or exp < 0):
            res = "bad_experience"
        elif not fee_ok:
            res = "bad_fee"
        elif any(len(e.get(k) or "") > n for k, n in limits.items()):
            res = "too_long"
        elif e["doctor_licence_no"] in licences:
            res = "duplicate_licence"
        elif e["phone"] in phones:
            res = "duplicate_phone"
        else:
            res = "added"
        if res == "added":
            licences.add(e["doctor_licence_no"])
            phones.add(e["phone"])
            nxt += 1
            out[e["seq"]] = (res, _fmt("D", nxt))
        else:
            out[e["seq"]] = (res, None)
    return out


def replay_update_appointments(folder):
    appts = {a["appointment_id"]: dict(a) for a in _rows(folder, "appointment")}
    upper = {k.upper(): k for k in sorted(appts, reverse=True)}
    touched = set()
    for e in _entries(folder, "update"):
        if (e.get("entity") or "").upper() != "APPOINTMENT":
            continue
        a = upper.get((e.get("id") or "").upper()) if e.get("id") else None
        f, v = e.get("field"), e.get("value")
        if a is None:
            continue
        if f == "reason_for_visit" and (v is None or len(v) <= 250):
            appts[a][f] = v
        elif f == "status" and v in ("Booked", "Completed", "Cancelled"):
            appts[a][f] = v
        else:
            continue
        touched.add(a)
    return {a: (appts[a]["reason_for_visit"], appts[a]["status"]) for a in touched}


def replay_update_consultations(folder):
    cons = {x["consultation_id"]: dict(x) for x in _rows(folder, "consultation")}
    appts = {a["appointment_id"]: dict(a) for a in _rows(folder, "appointment")}
    upper = {k.upper(): k for k in sorted(cons, reverse=True)}
    limits = {"symptoms": 500, "diagnosis": 500, "prescription": 1000, "doctor_notes": 1000}
    touched = set()
    for e in _entries(folder, "update"):
        if (e.get("entity") or "").upper() != "CONSULTATION":
            continue
        k = upper.get((e.get("id") or "").upper()) if e.get("id") else None
        f, v = e.get("field"), e.get("value")
        if k is None:
            continue
        if f in limits and (v is None or len(v) <= limits[f]):
            cons[k][f] = v
        elif f == "follow_up_date" and (v is None or _date(v) is not None):
            cons[k][f] = _date(v) if v is not None else None
        elif f == "consultation_status" and v in ("Completed", "Pending"):
            cons[k][f] = v
            a = appts.get(cons[k]["appointment_id"])
            if a is not None and a["status"] != "Cancelled":
                a["status"] = "Completed" if v == "Completed" else "Booked"
        else:
            continue
        touched.add(k)
    return {k: (cons[k]["symptoms"], cons[k]["diagnosis"], cons[k]["follow_up_date"],
                cons[k]["consultation_status"],
                appts.get(cons[k]["appointment_id"], {}).get("status")) for k in touched}


def replay_update_doctors(folder):
    docs = {d["doctor_id"]: dict(d) for d in _rows(folder, "doctor")}
    sessions = [dict(s) for s in _rows(folder, "availability")]
    upper = {k.upper(): k for k in sorted(docs, reverse=True)}
    touched = set()
    for e in _entries(folder, "update"):
        if (e.get("entity") or "").upper() != "DOCTOR":
            continue
        d = upper.get((e.get("id") or "").upper()) if e.get("id") else None
        f, v = e.get("field"), e.get("value")
        if d is None or v is None:
            continue
        if f == "doctor_name":
            ok = len(v) <= 100
        elif f == "specialization":
            ok = len(v) <= 50
        elif f == "doctor_licence_no":
            ok = len(v) <= 30 and not any(x["doctor_licence_no"] == v
                                          for k, x in docs.items() if k != d)
        elif f == "phone":
            ok = _phone_ok(v) and not any(x["phone"] == v for k, x in docs.items() if k != d)
        elif f == "email":
            ok = _email_ok(v) and len(v) <= 100
        elif f == "experience_years":
            ok = _int(v) is not None and _int(v) >= 0
        elif f == "status":
            ok = v in ("Active", "Inactive")
        elif f == "consultation_fee":
            ok = re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?", v) is not None and float(v) >= 0
        else:
            ok = False
        if not ok:
            continue
        docs[d][f] = _int(v) if f == "experience_years" else v
        if f == "status":
            for s in sessions:
                if s["doctor_id"] == d:
                    s["status"] = v
        touched.add(d)
    return {d: (docs[d]["doctor_name"], docs[d]["phone"], docs[d]["status"],
                sum(1 for s in sessions if s["doctor_id"] == d and s["status"] == "Active"))
            for d in touched}
