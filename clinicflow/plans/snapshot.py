"""Load a checked snapshot of the clinic tables.

The six tables are read with their declared schemas (a file whose column types
differ fails the load instead of being coerced), checked for constraint,
unique-key and foreign-key violations, and written as a new snapshot folder
together with its violations table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicflow.operators.quality import violations
from clinicflow.schemas import CLINIC_TABLES
from clinicflow.session import new_run_dir
from clinicflow.sources.tables import read_clinic


def load_clinic_snapshot(spark: SparkSession, folder: str) -> tuple[str, DataFrame]:
    """Write the validated snapshot and its violations; return (snapshot folder, violations)."""
    c = read_clinic(spark, folder, strict=True)
    for t in CLINIC_TABLES:
        c.table(t)  # reading with strict=True checks each file's types now
    run = new_run_dir(spark, "clinic_snapshot")
    for t in CLINIC_TABLES:
        c.table(t).write.parquet(f"{run}/{t}")
    violations(c).write.parquet(f"{run}/violations")
    return run, spark.read.parquet(f"{run}/violations")
