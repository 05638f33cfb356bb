"""Writing a change job's results: outcomes, appended rows, changed tables, rejects.

Parquet tables cannot be updated in place, so a change run writes a new folder:

* ``outcome`` - one row per desk entry or upload record;
* ``<table>_appended`` - new rows to append to ``<table>``;
* ``<table>`` - the full replacement of a changed table;
* ``rejects`` - entries that were refused, with their outcome;
* ``counts`` - how many entries or records had each outcome, where outcomes are given.

Publishing the new tables atomically (for example by swapping a folder pointer)
is left to the caller; nothing here removes or overwrites existing data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.operators.changes import Change
from clinicflow.session import new_run_dir


def publish(spark: SparkSession, change: Change, name: str) -> dict[str, str]:
    """Write every part of ``change`` under a new run folder; return the written paths."""
    run = new_run_dir(spark, name)
    # Outcomes feed both the outcome table and the rejects: compute them once.
    outcome = change.outcome.persist()
    parts: dict[str, DataFrame] = {"outcome": outcome}
    parts.update({f"{t}_appended": df for t, df in change.appended.items()})
    parts.update(change.tables)
    if change.rejects is not None:
        parts["rejects"] = change.rejects
    if "outcome" in outcome.columns:
        parts["counts"] = outcome.groupBy("outcome").agg(F.count(F.lit(1)).alias("entries"))
    paths = {}
    for part, df in parts.items():
        path = f"{run}/{part}"
        df.write.mode("errorifexists").parquet(path)
        paths[part] = path
    outcome.unpersist()
    return paths


def run_and_publish(spark: SparkSession, change: Change, name: str) -> DataFrame:
    """Publish ``change`` and return its outcome table as written."""
    paths = publish(spark, change, name)
    return spark.read.parquet(paths["outcome"])
