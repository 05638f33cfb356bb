"""Apply the whole desk log to the six clinic tables as one resumable job.

The log is cut into segments of consecutive request_seq. Within a segment every
form's job runs once, in dependency order (registrations, patches, deactivations,
bookings, cancellations, consultations, bills, payments, deletions), each seeing the
tables as the earlier jobs left them; within one form, entries apply in request order
as in the form's own job. After each segment the six tables and the segment's
outcomes are written to the run folder and a commit marker follows; the next segment
reads the written tables, so lineage never grows. Between the jobs of a segment, only the
rows that a job changed are written, not the whole table. Restarting with the same run
folder resumes after the last committed segment; what a stopped run left of the next one
is written anew.

Smaller segments follow the arrival order across different forms more closely (one
entry per segment would be exact); larger segments run fewer jobs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.operators import changes, patches, registry, removals
from clinicflow.operators.changes import Change
from clinicflow.operators.desk_lookups import search_requests
from clinicflow.schemas import CLINIC_TABLES
from clinicflow.session import materialize, read_if_written
from clinicflow.sources.tables import Clinic, read_clinic, read_table

OUTCOME_SCHEMA = "request_seq long, form string, outcome string"

Step = tuple[str, str | None, Callable[[DataFrame, Clinic], Change]]

# (form, patched entity or None, job), in the order they apply within a segment.
STEPS: list[Step] = [
    ("add_doctor", None, registry.add_doctors),
    ("add_patient", None, registry.add_patients),
    ("add_session", None, registry.add_sessions),
    ("update", "doctor", patches.update_doctors),
    ("update", "patient", patches.update_patients),
    ("update", "availability", patches.update_sessions),
    ("update", "appointment", patches.update_appointments),
    ("update", "consultation", patches.update_consultations),
    ("deactivate_doctor", None, removals.deactivate_doctors),
    ("deactivate_session", None, removals.deactivate_sessions),
    ("book", None, changes.process_bookings),
    ("cancel", None, changes.cancel_appointments),
    ("consult", None, changes.process_consultations),
    ("bill", None, changes.process_bills),
    ("pay", None, changes.process_payments),
    ("delete_patient", None, removals.delete_patients),
    ("delete_session", None, removals.delete_sessions),
    ("delete_doctor", None, removals.delete_doctors),
]


@dataclass(frozen=True)
class Version:
    """A table within a segment: the rows it had when last written whole, but for those with
    an ID in ``gone``, and the ``fresh`` ones. All three are stored data."""

    whole: DataFrame
    gone: DataFrame | None = None
    fresh: DataFrame | None = None

    def rows(self) -> DataFrame:
        return self._and_fresh(self.whole if self.gone is None else _without(self.whole, self.gone))

    def _and_fresh(self, df: DataFrame) -> DataFrame:
        return df if self.fresh is None else df.unionByName(self.fresh)

    def add(self, rows: DataFrame) -> Version:
        return replace(self, fresh=self._and_fresh(materialize(rows.select(*self.whole.columns))))

    def change(self, table: DataFrame, ids: DataFrame) -> Version:
        """The version after ``table`` replaced it, which differs in the rows with ``ids`` only."""
        ids = materialize(ids.distinct())
        fresh = table.join(ids, ids.columns, "left_semi").select(*self.whole.columns)
        if self.fresh is not None:
            fresh = fresh.unionByName(_without(self.fresh, ids))
        return Version(self.whole, ids if self.gone is None else self.gone.union(ids),
                       materialize(fresh))


def _without(df: DataFrame, ids: DataFrame) -> DataFrame:
    return df.join(ids, ids.columns, "left_anti").select(*df.columns)


def _apply(c: Clinic, change: Change, versions: dict[str, Version]) -> Clinic:
    """The tables after ``change``, whose rows are checkpointed so the next step starts from
    data, not from the plans of every earlier step. ``versions`` is brought up to date."""
    changed = {}
    for name in change.tables.keys() | change.appended.keys():
        version = versions.get(name, Version(c.table(name)))
        if name in change.ids:
            version = version.change(change.tables[name], change.ids[name])
        elif name in change.tables:
            version = Version(materialize(change.tables[name]))
        if name in change.appended:
            version = version.add(change.appended[name])
        changed[name] = version
    versions.update(changed)
    return c.replace(**{name: version.rows() for name, version in changed.items()})


def _search_outcomes(seg: DataFrame) -> DataFrame:
    """Searches change no table: each is 'answered' when valid, else 'invalid_search'."""
    valid = search_requests(seg).select("request_seq", F.lit(True).alias("__ok"))
    return (seg.where(F.col("form") == "search").select("request_seq").distinct()
            .join(valid, "request_seq", "left")
            .select("request_seq", F.lit("search").alias("form"),
                    F.when(F.col("__ok"), "answered").otherwise("invalid_search")
                    .alias("outcome")))


def _unknown_updates(seg: DataFrame) -> DataFrame:
    """Update entries naming no patchable entity."""
    known = [e.upper() for f, e, _ in STEPS if f == "update"]
    entity = F.upper(F.trim(F.get(F.filter(
        "fields", lambda x: x["name"] == F.lit("entity")), 0)["value"]))
    return (seg.where((F.col("form") == "update")
                      & ~F.coalesce(entity.isin(*known), F.lit(False)))
            .select("request_seq", F.lit("update").alias("form"),
                    F.lit("unknown_entity").alias("outcome")).distinct())


def _entry_outcomes(step: Step, entries: DataFrame, change: Change) -> DataFrame:
    """One (request_seq, form, outcome) row per entry handled by ``step``."""
    form, entity, _ = step
    cols = change.outcome.columns
    if "request_seq" in cols and "outcome" in cols:
        return change.outcome.select("request_seq", F.lit(form).alias("form"), "outcome")
    mine = entries.select("request_seq")
    refused = change.rejects.select("request_seq", F.col(
        "reason" if "reason" in change.rejects.columns else "request_seq").cast("string")
        .alias("__why"))
    if "reason" not in change.rejects.columns:
        refused = refused.withColumn("__why", F.lit("rejected"))
    return (mine.join(refused, "request_seq", "left")
            .select("request_seq", F.lit(form).alias("form"),
                    F.coalesce("__why", F.lit("accepted" if entity is None else "patched"))
                    .alias("outcome")))


def _segment_entries(desk: DataFrame, step: Step) -> DataFrame:
    form, entity, _ = step
    e = desk.where(F.col("form") == form)
    if entity is not None:
        e = e.where(F.upper(F.trim(F.get(F.filter(
            "fields", lambda x: x["name"] == F.lit("entity")), 0)["value"])) == entity.upper())
    return e.select("request_seq")


def _done(spark: SparkSession, run: str) -> list[int]:
    marks = read_if_written(spark, f"{run}/committed", "id long, segment int")
    return [] if marks is None else sorted(r.segment for r in marks.select("segment").collect())


def replay_desk_log(spark: SparkSession, folder: str, run: str, segments: int = 2,
                    stop_after: int | None = None) -> DataFrame | None:
    """Apply the desk log under ``folder`` to its clinic tables, writing each segment's
    tables and outcomes under ``run``; return every entry's (request_seq, form, outcome).

    ``stop_after`` ends the run after that many newly committed segments (as a stopped
    job would) and returns None; calling again with the same ``run`` resumes.
    """
    desk = read_table(spark, folder, "desk_entry")
    bounds = desk.agg(F.min("request_seq").alias("lo"), F.max("request_seq").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], OUTCOME_SCHEMA)
    lo, hi = bounds["lo"], bounds["hi"]
    width = (hi - lo) // segments + 1
    done = _done(spark, run)
    c = read_clinic(spark, f"{run}/segment_{done[-1]:04d}" if done else folder)
    fresh = 0
    for k in range(segments):
        if k in done:
            continue
        if stop_after is not None and fresh >= stop_after:
            return None
        fresh += 1
        seg = desk.where((F.col("request_seq") >= lo + k * width)
                         & (F.col("request_seq") < lo + (k + 1) * width))
        # Sorted by form, so that each form's job reads little more than its own entries.
        seg = materialize(seg.repartitionByRange("form", "request_seq")
                          .sortWithinPartitions("form", "request_seq"), rebalance=False)
        present = {r.form for r in seg.select("form").distinct().collect()}
        outcomes = []
        versions: dict[str, Version] = {}
        for step in STEPS:
            if step[0] not in present:
                continue
            change = step[2](seg, c)
            outcomes.append(materialize(
                _entry_outcomes(step, _segment_entries(seg, step), change)))
            c = _apply(c, change, versions)
        outcomes.append(_search_outcomes(seg))
        outcomes.append(_unknown_updates(seg))
        path = f"{run}/segment_{k:04d}"
        for name in CLINIC_TABLES:
            c.table(name).write.mode("overwrite").parquet(f"{path}/{name}.parquet")
        out = outcomes[0]
        for o in outcomes[1:]:
            out = out.unionByName(o)
        out.write.mode("overwrite").parquet(f"{path}/outcome")
        spark.range(1).write.mode("overwrite").parquet(f"{run}/committed/segment={k}")
        c = read_clinic(spark, path)
    parts = [spark.read.schema(OUTCOME_SCHEMA).parquet(f"{run}/segment_{k:04d}/outcome")
             for k in range(segments)]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def final_tables(spark: SparkSession, run: str) -> Clinic:
    """The clinic tables after the last committed segment of a replay run."""
    done = _done(spark, run)
    return read_clinic(spark, f"{run}/segment_{done[-1]:04d}")
