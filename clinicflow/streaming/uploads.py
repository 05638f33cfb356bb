"""Patient upload files imported as they arrive (exactly once across restarts).

Each micro-batch imports its new patient files against the stored patients plus
every patient inserted by earlier committed batches; files arrive in file_id order,
so numbering and duplicate-phone checks equal one import over all files. Files
already imported by a committed batch are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clinicflow.operators.imports import AS_OF, import_patient_files
from clinicflow.schemas import PATIENT, UPLOAD_FILE
from clinicflow.sources.tables import Clinic
from clinicflow.streaming.sinks import read_part, write_batch

OUTCOME_SCHEMA = "file_id long, record_no int, outcome string, patient_id string"


def upload_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None,
                  pattern: str | None = None, recursive: bool = False) -> DataFrame:
    """The upload folder read as a stream of files (in arrival order)."""
    reader = spark.readStream.schema(UPLOAD_FILE).option("recursiveFileLookup", recursive)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(source)


def start(files: DataFrame, c: Clinic, out: str, checkpoint: str, as_of=AS_OF) -> StreamingQuery:
    """Import the patient files of every micro-batch until the input is consumed."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = read_part(spark, out, "files", "file_id long", before=batch_id)
        fresh = (batch.where(F.col("entity") == "patients")
                 .dropDuplicates(["file_id"])
                 .join(seen.select("file_id"), "file_id", "left_anti"))
        inserted = read_part(spark, out, "patient", PATIENT, before=batch_id).drop("batch_id")
        current = c.replace(patient=c.patient.unionByName(inserted))
        change = import_patient_files(fresh, current, as_of)
        write_batch({"outcome": change.outcome, "patient": change.appended["patient"],
                     "files": fresh.select("file_id")}, out, batch_id)

    return (files.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(sink).trigger(availableNow=True).start())


def read_outcomes(spark: SparkSession, out: str) -> DataFrame:
    return read_part(spark, out, "outcome", OUTCOME_SCHEMA).drop("batch_id")
