"""Desk searches and rebooking against a clinic that serves one request at a time."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clinicflow.operators import desk_lookups, rebooking
from clinicflow.schemas import APPOINTMENT, AVAILABILITY, DESK_ENTRY, DOCTOR
from clinicflow.sources.tables import Clinic

DAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
START = dt.date(2026, 6, 22)


class Desk:
    """Searches and books slots one by one."""

    def __init__(self, doctors: list, sessions: list, appointments: list):
        active = {d[0] for d in doctors if d[8] == "Active"}
        self.sessions = [s for s in sessions if s[9] == "Active" and s[6] in active]
        self.used: dict[tuple, set] = {}
        for a in appointments:
            self.used.setdefault((a[3], a[4]), set()).add(a[6])

    def search(self, first: dt.date, last: dt.date, matches, pref: int | None = None) -> list:
        """(date, minute, room, session, token, time) of one slot for each session and date."""
        out = []
        for day in range((last - first).days + 1):
            date = first + dt.timedelta(days=day)
            for s in self.sessions:
                if s[1] != DAYS[date.weekday()] or not matches(s[7]):
                    continue
                start, end = (int(t[:2]) * 60 + int(t[3:]) for t in (s[4], s[5]))
                end += 1440 * (end <= start)
                step = max(1, (end - start) // s[8])
                used = self.used.get((s[0], date), set())
                p = None if pref is None else pref + 1440 * (pref < start)
                if len(used) >= s[8] or p is not None and not start <= p < end:
                    continue
                for k in range(1, s[8] + 1):
                    m = start + (k - 1) * step
                    if k not in used and (p is None or m >= p):
                        out.append((date, m % 1440, s[3], s[0], k,
                                    f"{m % 1440 // 60:02d}:{m % 60:02d}"))
                        break
        return sorted(out)


def made_up_clinic(seed: int, capacity: int):
    """Doctors, sessions and appointments, invented for the test; some sessions run overnight."""
    pick = random.Random(seed)
    specs = ["Cardiology", "CARDIOLOGY", "Skin", "Eye", "Radiology"]
    doctors = [(f"D{i:03}", f"Dr. {i}", f"L{i}", "GP", f"9{i:09}", None, 1, Decimal(5),
                pick.choice(["Active"] * 3 + ["Inactive"]), None) for i in range(12)]
    sessions = [(f"AV{i:03}", pick.choice(DAYS), "Morning", f"R{pick.randint(1, 4)}",
                 *pick.choice([("08:00", "10:00"), ("09:30", "12:00"), ("22:00", "02:00"), ("23:00", "01:00")]),
                 pick.choice(doctors)[0], pick.choice(specs), pick.randint(1, capacity),
                 pick.choice(["Active"] * 3 + ["Inactive"])) for i in range(45)]
    appointments, taken = [], set()
    for i in range(500):
        s = pick.choice(sessions)
        date = START + dt.timedelta(days=pick.randint(-7, 30))
        date += dt.timedelta(days=(DAYS.index(s[1]) - date.weekday()) % 7)
        key = (s[0], date, pick.randint(1, s[8] + 1))
        if key not in taken:
            taken.add(key)
            appointments.append((f"A{i:03}", f"P{i}", s[6], s[0], date, "08:00", key[2], None, None,
                                 pick.choice(["Booked", "Booked", "Completed", "Cancelled"])))
    return doctors, sessions, appointments


def as_tables(spark, doctors, sessions, appointments, **more) -> Clinic:
    return Clinic(doctor=spark.createDataFrame(doctors, DOCTOR),
                  availability=spark.createDataFrame(sessions, AVAILABILITY),
                  appointment=spark.createDataFrame(appointments, APPOINTMENT).repartition(3), **more)


@pytest.mark.parametrize("seed,capacity,days", [(1, 4, 60), (3, 3, 9), (4, 2, 4)])
def test_rebooking_equals_serving_one_by_one(spark, seed, capacity, days):
    doctors, sessions, appointments = made_up_clinic(seed, capacity)
    desk = Desk(doctors, sessions, appointments)
    status = {d[0]: d[8] for d in doctors}
    session = {s[0]: s for s in sessions}
    displaced = [a for a in appointments if a[9] == "Booked" and a[4] >= START and not (
        session[a[3]][9] == status[session[a[3]][6]] == "Active")]
    expected = {}
    for a in sorted(displaced, key=lambda a: (a[4], a[0])):
        old = session[a[3]][7].upper()
        offers = desk.search(a[4], a[4] + dt.timedelta(days=days - 1), lambda s: s.upper() == old)
        expected[a[0]] = (None,) * 4
        if offers:
            date, _, _, new, token, time = offers[0]
            desk.used.setdefault((new, date), set()).add(token)
            expected[a[0]] = date, new, token, time
    change = rebooking.rebook_displaced(as_tables(spark, doctors, sessions, appointments), days=days)
    got = {r[0]: tuple(r[1:]) for r in change.outcome.collect()}
    assert got == expected
    moved = {a for a, new in expected.items() if new[0]}
    table = {r.appointment_id: r.status for r in change.tables["appointment"].collect()}
    assert table == {a[0]: "Cancelled" if a[0] in moved else a[9] for a in appointments}
    rows = change.appended["appointment"].orderBy("appointment_id").collect()
    assert [(r.appointment_date, r.availability_id, r.token_no, r.appointment_time) for r in rows] == [
        e for e in expected.values() if e[0]]
    assert {r.appointment_id for r in change.rejects.collect()} == expected.keys() - moved


def test_nothing_to_rebook(spark):
    doctors, sessions, appointments = made_up_clinic(5, 3)
    c = as_tables(spark, doctors, sessions, [a for a in appointments if a[9] != "Booked"])
    assert rebooking.rebook_displaced(c).outcome.count() == 0


def test_desk_searches_equal_searching_one_by_one(spark):
    doctors, sessions, appointments = made_up_clinic(6, 3)
    desk = Desk(doctors, sessions, appointments)
    pick = random.Random(7)
    entries, expected = [], set()
    for i in range(150):
        first = START + dt.timedelta(days=pick.randint(0, 20))
        last = pick.choice([None, first, first + dt.timedelta(days=pick.randint(1, 90))])
        spec = pick.choice([None, "cardio", "skin", "_ye", "log", "none such", "\\"])
        pref = pick.choice([None, None, "00:30", "08:50", "23:10", "15:00"])
        fields = {"start_date": str(first), "end_date": last and str(last), "specialization": spec,
                  "preferred_time": pref}
        entries.append((i, dt.datetime(2026, 6, 22), "T1", "search", [*fields.items()]))
        text = (spec or "").upper()
        fits = (lambda s: s.upper()[1:] == "YE") if spec == "_ye" else (lambda s: text in s.upper())
        minutes = pref and int(pref[:2]) * 60 + int(pref[3:])
        for rank, (date, _, _, session, token, time) in enumerate(desk.search(
                first, last or first + dt.timedelta(days=59), fits, minutes)[:5]):
            expected.add((i, rank + 1, date, session, token, time))
    # Made-up entries that must give no rows: no start, an end before the start, a bad time.
    for i, fields in enumerate([{"start_date": " "}, {"start_date": "2026-06-22", "end_date": "2026-06-01"},
                                {"start_date": "2026-06-22", "preferred_time": "noon"}]):
        entries.append((900 + i, dt.datetime(2026, 6, 22), "T1", "search", [*fields.items()]))
    log = spark.createDataFrame(entries + entries[:9], DESK_ENTRY)
    c = as_tables(spark, doctors, sessions, appointments)
    got = desk_lookups.batch_slot_search(log, c).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
    assert desk_lookups.batch_slot_search(log.where(F.lit(False)), c).count() == 0
