"""Upload files read straight from a folder (CSV, JSON, delimited text), routed by
extension, in parallel.

Files are loaded with the ``binaryFile`` source - one row per file, spread over tasks -
decoded as UTF-8 and handed to the same per-file reader as uploaded bodies, so folder
files and ``upload_file`` rows follow one set of rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.functions.ordering import with_position
from clinicflow.sources.uploads import detect_upload_format, parse_upload_files


def upload_folder(spark: SparkSession, path: str, entity: str = "patients") -> DataFrame:
    """Files under ``path`` as upload rows: file_id, file_name, entity, uploaded_at, body.
    file_id follows the path order, so records keep a stable (file, position) order."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
             .select("path", "modificationTime", "content"))
    # File numbers come from the path order, ranked without a single-task window.
    ranked = with_position(files, ["path"], "file_id")
    return ranked.select("file_id", F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
                         F.lit(entity).alias("entity"),
                         F.col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
                         F.decode("content", "UTF-8").alias("body"))


def read_upload_folder(spark: SparkSession, path: str) -> DataFrame:
    """Records of every readable file under ``path``: file_id, record_no, header, value."""
    return parse_upload_files(upload_folder(spark, path))


def upload_folder_formats(spark: SparkSession, path: str) -> DataFrame:
    """How each file under ``path`` is read (reader, delimiter, BOM, records)."""
    return detect_upload_format(upload_folder(spark, path))
