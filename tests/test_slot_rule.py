"""The clinic's slot rule on hand-built sessions, including overnight and full cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clinicflow.operators import slots
from clinicflow.schemas import APPOINTMENT, AVAILABILITY, DOCTOR
from clinicflow.sources.tables import Clinic

DAY = dt.date(2026, 6, 29)  # a Monday


def _clinic(spark, start, end, capacity, used):
    doctor = spark.createDataFrame(
        [("D001", "Dr. Test", "LIC-1", "GP", "9000000001", None, 1, Decimal("500"), "Active", None)],
        DOCTOR)
    av = spark.createDataFrame(
        [("AV001", "Mon", "Morning", "Room-1", start, end, "D001", "GP", capacity, "Active")],
        AVAILABILITY)
    appts = spark.createDataFrame(
        [(f"A{t:03d}", "P001", "D001", "AV001", DAY, "08:00", t, None, None, "Booked")
         for t in used], APPOINTMENT)
    return Clinic(doctor=doctor, availability=av, appointment=appts)


CASES = [
    # start, end, capacity, used tokens, preferred minutes, expected (token, time)
    ("08:00", "10:00", 10, [1, 2, 3], None, (4, "08:36")),
    ("08:00 AM", "10:00 AM", 10, [1, 2, 3], 480, (4, "08:36")),
    ("08:00", "10:00", 10, [1, 2, 3], 545, (7, "09:12")),
    ("08:00", "10:00", 10, [1, 2, 3], 590, (None, None)),
    ("08:00", "10:00", 10, [1, 2, 3], 600, (None, None)),
    ("08:00", "10:00", 2, [2, 3], None, (None, None)),
    ("10:00 PM", "02:00 AM", 8, [], 15, (6, "00:30")),
    ("08:00", "08:00", 4, [1, 2, 3], None, (4, "02:00")),
]


@pytest.mark.parametrize("start,end,cap,used,pref,expected", CASES)
def test_first_free_slot(spark, start, end, cap, used, pref, expected):
    c = _clinic(spark, start, end, cap, used)
    row = slots.first_free_slot(c, DAY, DAY, pref).collect()
    assert len(row) == 1
    assert (row[0]["token_no"], row[0]["time_24"]) == expected
    assert row[0]["used"] == len(used)


def test_token_grid_steps(spark):
    c = _clinic(spark, "09:30", "12:00", 7, [])
    grid = slots.token_grid(c.availability).orderBy("token_no").collect()
    assert [r.time_24 for r in grid][-1] == "11:36"
    c = _clinic(spark, "08:00", "08:03", 5, [])
    grid = slots.token_grid(c.availability).orderBy("token_no").collect()
    assert grid[-1].time_24 == "08:04"
    c = _clinic(spark, "08:00", "08:00", 4, [])
    grid = slots.token_grid(c.availability).orderBy("token_no").collect()
    assert [r.time_24 for r in grid] == ["08:00", "14:00", "20:00", "02:00"]
    assert [r.next_day for r in grid] == [False, False, False, True]


def test_search_orders_after_midnight_first(spark):
    c = _clinic(spark, "10:00 PM", "02:00 AM", 8, [1, 2, 3, 4, 5, 6, 7])
    out = slots.search_slots(c, DAY, DAY).collect()
    assert [(r.token_no, r.time_24, r.time_12) for r in out] == [(8, "01:30", "01:30 AM")]
    assert out[0].position == 1


def test_expand_sessions_uses_weekday(spark):
    c = _clinic(spark, "08:00", "10:00", 10, [])
    dates = slots.expand_sessions(c, DAY, DAY + dt.timedelta(days=13)).select("slot_date")
    assert sorted(r.slot_date for r in dates.collect()) == [DAY, DAY + dt.timedelta(days=7)]
    assert slots.expand_sessions(c, DAY, DAY, "p").count() == 1
    assert slots.expand_sessions(c, DAY, DAY, "x").count() == 0
    assert c.availability.where(F.col("status") == "Active").count() == 1
