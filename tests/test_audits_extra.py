"""Session overlaps and appointment time checks against brute force in plain Python."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq

from clinicflow.operators import audits
from clinicflow.sources.tables import read_clinic


def _minutes(t):
    m = re.fullmatch(r"([0-9]{1,2}):([0-9]{2})\s*(AM|PM)?", (t or "").strip().upper())
    if not m or int(m.group(2)) > 59:
        return None
    h, mm, ap = int(m.group(1)), int(m.group(2)), m.group(3)
    if ap is None:
        return h * 60 + mm if h <= 23 else None
    return (h % 12) * 60 + mm + (720 if ap == "PM" else 0) if 1 <= h <= 12 else None


def test_overlaps_match_all_pairs_check(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = pq.read_table(os.path.join(folder, "availability.parquet")).to_pylist()
    spans = []
    for r in rows:
        s, e = _minutes(r["start_time"]), _minutes(r["end_time"])
        if s is not None and e is not None:
            spans.append((r["doctor_id"], r["day_name"], s, e + 1440 if e <= s else e,
                          r["availability_id"]))
    want = set()
    for d, day, s, e, i in spans:
        earlier = [x for x in spans if x[0] == d and x[1] == day and (x[2], x[4]) < (s, i)]
        if earlier and s < max(x[3] for x in earlier):
            want.add(i)
    got = {r.availability_id for r in audits.session_overlaps(
        read_clinic(spark, folder)).collect()}
    assert got == want


def test_time_mismatch_matches_slot_rule(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    sessions = {r["availability_id"]: r for r in pq.read_table(
        os.path.join(folder, "availability.parquet")).to_pylist()}
    want = set()
    for a in pq.read_table(os.path.join(folder, "appointment.parquet")).to_pylist():
        s = sessions.get(a["availability_id"])
        if s is None:
            continue
        st, en = _minutes(s["start_time"]), _minutes(s["end_time"])
        n, k = s["max_patients"], a["token_no"]
        if st is None or en is None or n <= 0 or not 1 <= k <= n:
            continue
        en2 = en + 1440 if en <= st else en
        expected = (st + (k - 1) * max(1, (en2 - st) // n)) % 1440
        if _minutes(a["appointment_time"]) != expected:
            want.add(a["appointment_id"])
    got = {r.appointment_id for r in audits.appointment_time_mismatch(
        read_clinic(spark, folder)).collect()}
    assert got == want
