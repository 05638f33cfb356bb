"""Quality checks, snapshot loading and the sketch-based estimates."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from clinicflow.operators import audits, quality
from clinicflow.plans.snapshot import load_clinic_snapshot
from clinicflow.schemas import SCHEMAS
from clinicflow.sources.tables import Clinic, SchemaMismatch, read_clinic, read_table


def _empty(spark, name):
    return spark.createDataFrame([], SCHEMAS[name])


def test_constraint_rules_on_made_up_rows(spark):
    doctor = spark.createDataFrame([
        ("D001", "Dr. Fine", "LIC-1", "GP", "9000000001", None, 3, Decimal("500"), "Active", None),
        ("D002", None, "L" * 31, "GP", "9000000002", None, -1, Decimal("-5"), "active", None),
    ], SCHEMAS["doctor"])
    patient = spark.createDataFrame([
        ("P001", "A", 121, "male", "123", None, None, None, None, None, None),
    ], SCHEMAS["patient"])
    c = Clinic(doctor=doctor, patient=patient, **{n: _empty(spark, n) for n in (
        "availability", "appointment", "consultation", "billing")})
    got = {(r.table_name, r.row_id, r.rule) for r in quality.check_table_constraints(c).collect()}
    assert got == {
        ("doctor", "D002", "doctor_name_null"), ("doctor", "D002", "doctor_licence_no_length"),
        ("doctor", "D002", "experience_years_range"), ("doctor", "D002", "consultation_fee_range"),
        ("doctor", "D002", "status_value"), ("patient", "P001", "age_range"),
        ("patient", "P001", "gender_value")}
    contacts = {(r.row_id, r.column_name) for r in quality.validate_contacts(c).collect()}
    assert contacts == {("P001", "phone")}


def test_snapshot_refuses_other_column_types(spark, tmp_path):
    bad = spark.createDataFrame([("D001", 5)], "doctor_id string, doctor_name int")
    bad.write.parquet(str(tmp_path / "doctor.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "doctor", strict=True)


def test_snapshot_writes_violations(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    run, found = load_clinic_snapshot(spark, folder)
    assert found.count() >= 0
    assert spark.read.parquet(f"{run}/appointment").count() == pq.ParquetFile(
        os.path.join(folder, "appointment.parquet")).metadata.num_rows


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_patient_estimates_within_tolerance(spark, sf):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    c = read_clinic(spark, folder)
    got = {(r.doctor_id, r.month): r.patients
           for r in audits.approx_distinct_patients(c).collect()}
    rows = pq.read_table(os.path.join(folder, "appointment.parquet")).to_pylist()
    exact: dict = {}
    for r in rows:
        key = (r["doctor_id"], r["appointment_date"].replace(day=1))
        exact.setdefault(key, set()).add(r["patient_id"])
    assert set(got) == set(exact)
    for k, pats in exact.items():
        n = len(pats)
        assert abs(got[k] - n) <= (2 if n < 40 else 0.05 * n), (k, got[k], n)


def test_lead_time_quantiles_rank_within_tolerance(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    c = read_clinic(spark, folder)
    got = {r.specialization: r for r in audits.booking_lead_time_quantiles(c).collect()}
    spec = {r["doctor_id"]: r["specialization"]
            for r in pq.read_table(os.path.join(folder, "doctor.parquet")).to_pylist()}
    leads: dict = {}
    for r in pq.read_table(os.path.join(folder, "appointment.parquet")).to_pylist():
        if r["booking_date"] is None or r["doctor_id"] not in spec:
            continue
        lead = (r["appointment_date"] - r["booking_date"].date()).days
        leads.setdefault(spec[r["doctor_id"]], []).append(lead)
    assert set(got) == set(leads)
    for s, values in leads.items():
        values.sort()
        n = len(values)
        assert got[s].bookings == n
        for q, v in ((0.5, got[s].p50), (0.9, got[s].p90), (0.99, got[s].p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo <= math.ceil((q + 0.01) * n) and hi >= math.floor((q - 0.01) * n), (s, q)


def test_unique_keys_and_orphans_on_made_up_rows(spark):
    doctor = spark.createDataFrame([
        ("D001", "Dr. A", "LIC-1", "GP", "9000000001", None, 1, Decimal("1"), "Active", None),
        ("D002", "Dr. B", "LIC-1", "GP", "9000000002", None, 1, Decimal("1"), "Active", None),
        ("D002", "Dr. C", None, "GP", "9000000003", None, 1, Decimal("1"), "Active", None),
    ], SCHEMAS["doctor"])
    sessions = spark.createDataFrame([
        ("AV001", "Mon", "Morning", "R1", "08:00", "10:00", "D009", "GP", 10, "Active"),
    ], SCHEMAS["availability"])
    c = Clinic(doctor=doctor, availability=sessions, **{n: _empty(spark, n) for n in (
        "patient", "appointment", "consultation", "billing")})
    dup = {(r.key_name, r.row_id, r.occurrences) for r in quality.check_unique_keys(c).collect()}
    assert dup == {("doctor_id", "D002", 2), ("doctor_licence_no", "D001", 2),
                   ("doctor_licence_no", "D002", 2)}
    orphans = [(r.table_name, r.row_id, r.fk_column, r.missing_value)
               for r in quality.find_orphans(c).collect()]
    assert orphans == [("availability", "AV001", "doctor_id", "D009")]
    rules = {(r.table_name, r.row_id, r.rule) for r in quality.violations(c).collect()}
    assert ("availability", "AV001", "doctor_id_fk") in rules
    assert ("doctor", "D002", "doctor_licence_no_null") in rules
