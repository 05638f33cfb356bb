"""Demand forecasts, patient records and merged patients against plain computations."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from clinicflow.operators import slots
from clinicflow.operators.demand import forecast_daily_demand
from clinicflow.operators.merges import merge_duplicate_patients, undo_merges
from clinicflow.operators.patient_records import patient_records, write_documents
from clinicflow.session import materialize, new_run_dir
from clinicflow.sources.tables import read_clinic


def rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def test_forecast_beats_the_mean_on_held_out_days(spark, sf001):
    spec = {s["availability_id"]: s["specialization"] for s in rows(sf001, "availability")}
    demand = Counter((spec[a["availability_id"]], a["appointment_date"])
                     for a in rows(sf001, "appointment") if a["availability_id"] in spec)
    start, cut, today = dt.date(2024, 1, 1), dt.date(2026, 5, 25), dt.date(2026, 6, 22)
    mean = Counter()
    for (s, d), n in demand.items():
        if start <= d < cut:
            mean[s] += n / (cut - start).days
    got = forecast_daily_demand(read_clinic(spark, sf001)).collect()
    assert len(got) == len(set(spec.values())) * 56
    held = [r for r in got if r.demand_date < today]
    assert all(r.actual == demand[r.specialization, r.demand_date] for r in held)
    assert all(r.actual is None for r in got if r.demand_date >= today)
    assert (sum((r.actual - r.forecast) ** 2 for r in held)
            < sum((r.actual - mean[r.specialization]) ** 2 for r in held))


def test_patient_records_hold_every_visit_once(spark, sf001):
    c = read_clinic(spark, sf001)
    got = write_documents(patient_records(c), f"{new_run_dir(spark, 'test-records')}/json").collect()
    visits, bills, owner, unpaid = defaultdict(list), defaultdict(list), {}, Counter()
    for a in sorted(rows(sf001, "appointment"),
                    key=lambda a: (a["appointment_date"], a["appointment_id"])):
        visits[a["patient_id"]].append(a["appointment_id"])
        owner[a["appointment_id"]] = (a["patient_id"], a["appointment_date"], a["appointment_id"])
    known = [b for b in rows(sf001, "billing") if b["appointment_id"] in owner]
    for b in sorted(known, key=lambda b: (*owner[b["appointment_id"]], b["bill_id"])):
        who = owner[b["appointment_id"]][0]
        bills[who].append((b["bill_id"], b["final_amount"]))
        unpaid[who] += b["final_amount"] if b["payment_status"] == "Unpaid" else Decimal(0)
    assert {r.patient_id for r in got} == {p["patient_id"] for p in rows(sf001, "patient")}
    for r in got:
        assert [v.appointment_id for v in r.visits] == visits[r.patient_id]
        assert [(b.bill_id, b.final_amount) for b in r.bills] == bills[r.patient_id]
        assert r.unpaid == unpaid[r.patient_id]


def test_merges_can_be_undone(spark, sf001):
    """Every tenth patient is registered again under a new ID, which holds their appointments."""
    c = read_clinic(spark, sf001)
    again = c.patient.where("age is not null and city is not null and crc32(patient_id) % 10 = 0").select(
        F.concat(F.lit("PX"), "patient_id").alias("patient_id"), *c.patient.columns[1:]).withColumn(
        "phone", F.concat(F.lit("98"), F.right("patient_id", F.lit(8))))
    owner = F.concat(F.lit("PX"), "patient_id")
    moved = c.appointment.withColumn("patient_id", F.when(F.crc32("patient_id") % 10 == 0, owner)
                                     .otherwise(F.col("patient_id")))
    c = c.replace(patient=materialize(c.patient.union(again)), appointment=materialize(moved))
    change = merge_duplicate_patients(c)
    log = materialize(change.outcome)
    merged = c.replace(**change.tables)
    gone = {r.patient_id for r in log.collect()}
    assert gone and not gone & {r.patient_id for r in merged.appointment.collect()}
    assert merged.appointment.count() == c.appointment.count()
    before = undo_merges(merged, log)
    for name in ("patient", "appointment"):
        assert before.table(name).exceptAll(c.table(name)).isEmpty()
        assert c.table(name).exceptAll(before.table(name)).isEmpty()


def test_pages_follow_the_search(spark, sf0001):
    c = read_clinic(spark, sf0001)
    day = {"first": dt.date(2026, 6, 23), "single_date": True}
    for search in ({}, day):
        whole = [tuple(r) for r in slots.search_slots(c, **search).orderBy("position").collect()]
        for page in (1, 2, len(whole) // 5 + 1, len(whole) // 5 + 2):
            got = [tuple(r) for r in slots.page_slots(c, page, **search).orderBy("position").collect()]
            assert got == whole[5 * page - 5:5 * page]
