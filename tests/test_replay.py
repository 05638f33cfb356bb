"""The whole-log replay: resumable, and each form's entries decided as by its own job."""

from __future__ import annotations

import datetime as dt
import os
from clinicflow.plans import replay
from clinicflow.plans.replay import final_tables, replay_desk_log
from clinicflow.schemas import CLINIC_TABLES, SCHEMAS
from clinicflow.session import new_run_dir


def test_replay_writes_changed_rows_only(spark, tmp_path, monkeypatch):
    """Small changes to a large table must not write the whole table between jobs."""
    def row(schema, **values):
        return tuple(values.get(f.name) for f in schema.fields)

    schema, at = SCHEMAS["appointment"], dt.datetime(2026, 1, 5, 9, 0)
    rows = {"appointment": [row(schema, appointment_id=f"A{i:04d}", patient_id="P0001", status="Booked",
                                availability_id="AV001" if i < 5 else "AV002", token_no=i)
                            for i in range(1, 301)],
            "availability": [row(SCHEMAS["availability"], availability_id=s, status="Active")
                             for s in ("AV001", "AV002")]}
    rows["desk_entry"] = [row(
        SCHEMAS["desk_entry"], request_seq=seq, submitted_at=at, form=form,
        fields=[{"name": k, "value": v} for k, v in fields.items()]) for seq, form, fields in [
            (1, "update", {"entity": "appointment", "id": "A0007", "field": "reason_for_visit",
                           "value": "fever"}),
            (2, "cancel", {"appointment_id": "A0007"}),
            (3, "cancel", {"appointment_id": "A0001"}),
            (4, "delete_session", {"availability_id": "AV001"})]]
    for name in [*CLINIC_TABLES, "desk_entry"]:
        (spark.createDataFrame(rows.get(name, []), SCHEMAS[name])
         .write.parquet(f"{tmp_path}/{name}.parquet"))
    written = []

    def counted(df, *args, **kwargs):
        out = materialize(df, *args, **kwargs)
        written.append(out.count())
        return out

    materialize = replay.materialize
    monkeypatch.setattr(replay, "materialize", counted)
    run = new_run_dir(spark, "test-replay-changed-rows")
    outcomes = {tuple(r) for r in replay_desk_log(spark, str(tmp_path), run, segments=1).collect()}
    assert outcomes == {(1, "update", "patched"), (2, "cancel", "cancelled"),
                        (3, "cancel", "cancelled"), (4, "delete_session", "deleted")}
    assert max(written) < 20
    after = {r.appointment_id: (r.status, r.reason_for_visit)
             for r in final_tables(spark, run).appointment.collect()}
    assert after == {f"A{i:04d}": ("Cancelled", "fever") if i == 7 else ("Booked", None)
                     for i in range(5, 301)}
