"""Courses, surges, similar cases and released visits on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from clinicflow.operators.clinical import diagnosis_surges, overlapping_prescriptions
from clinicflow.operators.research import CROWD, deidentified_visits
from clinicflow.schemas import SCHEMAS
from clinicflow.sources.tables import Clinic, read_clinic

DAY = dt.date(2026, 1, 5)  # a Monday


def clinic(spark, **tables) -> Clinic:
    """Tables of which only some columns are given; the others are NULL."""
    made = {}
    for name in ("patient", "appointment", "consultation"):
        schema = SCHEMAS[name]
        made[name] = spark.createDataFrame(
            [tuple(r.get(f) for f in schema.fieldNames()) for r in tables.get(name, [])],
            ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields))
    return Clinic(**made)


def visits(days: list[tuple[str, int]], **fields) -> tuple[list[dict], list[dict]]:
    """An appointment and a consultation for each patient and day."""
    return ([{"appointment_id": f"A{i}", "patient_id": p, "appointment_date": DAY + dt.timedelta(d)}
             for i, (p, d) in enumerate(days)],
            [{"consultation_id": f"C{i}", "appointment_id": f"A{i}", "consultation_status": "Completed"}
             | {k: v[i] for k, v in fields.items()} for i in range(len(days))])


def test_courses_share_days_at_both_ends_and_unread_items_are_listed(spark):
    appointment, consultation = visits(
        [("P1", 0), ("P1", 4), ("P1", 5), ("P2", 0), ("P1", 900), ("P1", 0)],
        prescription=["zinc OD for 5 days, at night; ZINC od FOR 2 days; rest", "Zinc BD for 1 days",
                      "zinc OD for 999 days", "zinc OD for 9 days", "zinc TDS for 1 days; ; zinc OD for 0 days",
                      None])
    got = overlapping_prescriptions(clinic(spark, appointment=appointment, consultation=consultation))
    assert sorted(map(tuple, got.outcome.collect())) == [("P1", "zinc", "C0", "C1", 1),
                                                         ("P1", "zinc", "C2", "C4", 1)]
    assert sorted(r.item for r in got.rejects.collect()) == ["rest", "zinc OD for 0 days"]


def test_a_week_just_as_high_as_the_limit_is_no_surge(spark):
    # Four weeks with two patients and four with none: mean 1, deviation 1, so the limit is 4.
    days = [(f"P{i}", 7 * w) for w in (0, 2, 4, 6) for i in (0, 1)]
    for patients, surges in ((4, []), (5, [(DAY + dt.timedelta(56), "pune", "flu", 5, 1.0)])):
        seen = days + [(f"P{i}", 56 + i) for i in range(patients)] + [("P0", 58)]
        appointment, consultation = visits(seen, diagnosis=[" Flu"] * len(seen))
        people = [{"patient_id": f"P{i}", "city": "PUNE "} for i in range(5)]
        got = diagnosis_surges(clinic(spark, patient=people, appointment=appointment,
                                      consultation=consultation))
        assert list(map(tuple, got.collect())) == surges


def test_released_visits_hide_patients_in_a_crowd(spark, sf001):
    table = lambda n: pq.read_table(f"{sf001}/{n}.parquet").to_pylist()
    people = {p["patient_id"]: p for p in table("patient")}
    history = defaultdict(list)
    for a in table("appointment"):
        if a["patient_id"] in people:
            history[a["patient_id"]].append((a["appointment_date"], a["appointment_id"]))
    got = deidentified_visits(read_clinic(spark, sf001), b"made up for the test").collect()
    by_code = defaultdict(list)
    for r in got:
        by_code[r.patient_code].append(r)
    assert not by_code.keys() & people.keys()
    assert (Counter(tuple((n, (d - min(v)[0]).days) for n, (d, _) in enumerate(sorted(v), 1))
                    for v in history.values())
            == Counter(tuple(sorted((r.visit_no, r.day) for r in v)) for v in by_code.values()))

    def traits(p):
        band = None if p["age"] is None else f"{p['age'] // 10 * 10}-{p['age'] // 10 * 10 + 9}"
        return band, p["gender"], (p["city"] or "").strip().lower() or None

    left, shown = [traits(people[i]) for i in history], Counter()
    for n in (3, 2, 1):
        size = Counter(t[:n] for t in left)
        shown.update(t[:n] + (None,) * (3 - n) for t in left if size[t[:n]] >= CROWD)
        left = [t for t in left if size[t[:n]] < CROWD]
    shown[None, None, None] += len(left)
    assert +shown == Counter((v[0].age_band, v[0].gender, v[0].city) for v in by_code.values())
    patients = defaultdict(set)
    for r in got:
        patients[r.diagnosis].add(r.patient_code)
    assert len(patients) > 1 and all(len(p) >= CROWD for d, p in patients.items() if d)
