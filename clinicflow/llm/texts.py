"""Reading text tables and running per-document Python work over them in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Characters of text that a task works on at a time; one longer text is a slice of its own.
SLICE_CHARS = 4_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def slices(batches: Iterator[pa.RecordBatch], column: str,
           chars: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece holds about ``chars`` bytes of ``column``."""
    for batch in batches:
        start = size = 0
        lengths = pa.compute.binary_length(batch.column(column)).fill_null(0).to_pylist()
        for i, n in enumerate(lengths):
            if size and size + n > chars:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n
        if start < batch.num_rows:
            yield batch.slice(start)


def annotate(df: DataFrame, fields: str, start: Callable[[], Callable[[list[str]], list]],
             keep: list[str] | None = None, column: str = "text") -> DataFrame:
    """Add columns computed from each whole text.

    ``fields`` names the new columns (DDL). ``start`` runs once per task and returns the
    function that turns a list of texts into one list or array per new column. ``keep``
    lists the columns carried along (default: all); a kept column that has the name of a
    new one is replaced. A null text counts as an empty one.
    """
    new = T.StructType.fromDDL(fields)
    taken = {f.name.lower() for f in new}
    kept = [f for f in df.schema if f.name.lower() not in taken
            and (keep is None or f.name in keep)]
    names = [f.name for f in kept] + [f.name for f in new]
    text = "__whole_text"
    types = [pa_type(f.dataType) for f in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for part in slices(batches, text):
            texts = [t or "" for t in part.column(text).to_pylist()]
            made = [x.cast(t) if isinstance(x, pa.Array) else pa.array(x, type=t)
                    for x, t in zip(work(texts), types, strict=True)]
            yield pa.RecordBatch.from_arrays(part.columns[:-1] + made, names=names)

    return (df.select(*[F.col(f"`{f.name}`") for f in kept], F.col(column).alias(text))
            .mapInArrow(run, T.StructType([*kept, *new])))


def pa_type(kind: T.DataType) -> pa.DataType:
    """The Arrow type of a Spark type used for new columns."""
    if isinstance(kind, T.ArrayType):
        return pa.list_(pa_type(kind.elementType))
    if isinstance(kind, T.StructType):
        return pa.struct([(f.name, pa_type(f.dataType)) for f in kind])
    return {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(),
            "float": pa.float32(), "boolean": pa.bool_(), "binary": pa.binary()}[kind.simpleString()]



def row_key() -> list[Column]:
    """Columns that tell documents apart: the ID (the smallest number if null) and the digest
    of the text. Rows that agree in both are repeats of one document."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("__id"),
            F.xxhash64("text").alias("__digest")]
