"""Reading the clinic tables from Parquet with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicflow.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored file's column types differ from the declared schema."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, strict: bool = False) -> DataFrame:
    """Read one table with its declared schema.

    With ``strict`` the file's own schema is compared first (a footer read on the
    driver, no data) and any column whose type differs raises ``SchemaMismatch``
    instead of being coerced.
    """
    schema = SCHEMAS[name]
    path = table_path(folder, name)
    if strict:
        stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
        bad = [f"{f.name}: {stored.get(f.name)} != {f.dataType}" for f in schema.fields
               if f.name in stored and stored[f.name] != f.dataType]
        missing = [f.name for f in schema.fields if f.name not in stored]
        if bad or missing:
            raise SchemaMismatch(f"{name}: types differ {bad}; missing {missing}")
    return spark.read.schema(schema).parquet(path)


class Clinic:
    """The clinic tables (and the upload and desk logs) as DataFrames.

    Tables are read lazily on first use, so a job that needs two tables never
    lists the files of the other four. ``replace`` returns a new set with some
    tables swapped for changed versions.
    """

    def __init__(self, spark: SparkSession | None = None, folder: str | None = None,
                 strict: bool = False, **tables: DataFrame):
        self._spark, self._folder, self._strict = spark, folder, strict
        self._tables: dict[str, DataFrame] = dict(tables)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self._spark is None:
                raise KeyError(name)
            self._tables[name] = read_table(self._spark, self._folder, name, self._strict)
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def replace(self, **changes: DataFrame) -> "Clinic":
        out = Clinic(self._spark, self._folder, self._strict, **self._tables)
        out._tables.update(changes)
        return out


def read_clinic(spark: SparkSession, folder: str, strict: bool = False) -> Clinic:
    return Clinic(spark, folder, strict)
