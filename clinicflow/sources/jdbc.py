"""Reading the clinic tables from a relational database in parallel ranges.

Each table is read with one JDBC query per partition. The tables' keys are text
(prefix + number), so partitions are predicates on the key's numeric part modulo the
partition count; every row falls in exactly one partition and partitions stay balanced
as IDs grow. The predicate template can be replaced for dialects whose SQL differs.
The caller supplies the URL, driver and credentials (never stored here).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicflow.schemas import CLINIC_TABLES, ID_PREFIX, KEYS, SCHEMAS

# {key}: key column, {start}: first digit position (1-based), {n}: partitions, {k}: partition.
MOD_PREDICATE = "MOD(CAST(SUBSTR({key}, {start}) AS INTEGER), {n}) = {k}"


def partition_predicates(table: str, partitions: int, template: str = MOD_PREDICATE
                         ) -> list[str]:
    key, start = KEYS[table], len(ID_PREFIX[table]) + 1
    return [template.format(key=key, start=start, n=partitions, k=k) for k in range(partitions)]


def read_database_table(spark: SparkSession, url: str, table: str, properties: dict,
                        partitions: int = 8, template: str = MOD_PREDICATE,
                        source_table: str | None = None) -> DataFrame:
    """One clinic table over JDBC, in ``partitions`` parallel reads, cast to its schema."""
    df = spark.read.jdbc(url, source_table or table,
                         predicates=partition_predicates(table, partitions, template),
                         properties=properties)
    df = df.toDF(*[c.lower() for c in df.columns])
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields])


def read_clinic_database(spark: SparkSession, url: str, properties: dict,
                         partitions: int = 8, template: str = MOD_PREDICATE,
                         names: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """The six clinic tables over JDBC. ``names`` maps our table names to the database's."""
    names = names or {}
    return {t: read_database_table(spark, url, t, properties, partitions, template,
                                   names.get(t)) for t in CLINIC_TABLES}
