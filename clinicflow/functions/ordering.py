"""Global order positions and gapless numbering without a single-task window.

``row_number().over(Window.orderBy(...))`` moves every row into one task. Here
rows are range-partitioned on the order keys and sorted inside each partition;
each row's position is its partition's offset (a running sum over the per-
partition counts, one small row per partition) plus its index inside the
partition. The work stays spread over all partitions at any scale.

The range-partitioned rows, tagged with their partition and in-partition index, are
written once as a table in the shared ``spark.checkpoint.dir`` before the counts are
taken: counts and rows then come from the very same rows, instead of two evaluations
that could sample different range bounds, and a lost executor cannot change them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.schemas import DAYS

_PID, _MID, _CNT, _OFF = "__pid", "__mid", "__cnt", "__off"


def _range(df: DataFrame, order: list[Column | str], partitions: int | None) -> DataFrame:
    """Range-partition on ``order``. Without an explicit count, adaptive execution sizes
    the shuffle; it only merges adjacent ranges, so the partitions stay in order."""
    if partitions:
        return df.repartitionByRange(partitions, *order)
    return df.repartitionByRange(*order)


def with_position(df: DataFrame, order: list[Column | str], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based rank of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) so the result
    is deterministic and survives task retries.
    """
    from clinicflow.session import materialize

    tagged = materialize(_range(df, order, partitions)
                         .sortWithinPartitions(*order)
                         .withColumn(_PID, F.spark_partition_id())
                         .withColumn(_MID, F.monotonically_increasing_id()), rebalance=False)
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias(_CNT))
    # One row per partition: the offset table is bounded by the partition count.
    offsets = counts.select(
        _PID,
        F.coalesce(F.sum(_CNT).over(Window.orderBy(_PID).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias(_OFF))
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), _PID)
            .withColumn(name, (F.col(_OFF) + local + 1).cast("long"))
            .drop(_PID, _MID, _OFF))


def weekday_index(day: Column | str) -> Column:
    """1 for Mon .. 7 for Sun, NULL for any other text."""
    c = F.col(day) if isinstance(day, str) else day
    return F.nullif(F.array_position(F.array(*[F.lit(d) for d in DAYS]), c), F.lit(0)).cast("int")


def weekday_name(date: Column | str) -> Column:
    """'Mon' .. 'Sun' of a date."""
    c = F.col(date) if isinstance(date, str) else date
    return F.element_at(F.array(*[F.lit(d) for d in DAYS]),
                        ((F.dayofweek(c) + 5) % 7 + 1).cast("int"))


def number_rows(df: DataFrame, order: list[Column | str], base: DataFrame, prefix: str,
                id_column: str) -> DataFrame:
    """Give each row ``prefix`` + (base + its rank in ``order``).

    ``base`` is a one-row, one-column frame (the largest stored number); it is
    evaluated once as a scalar subquery.
    """
    from clinicflow.functions.ids import format_id

    ranked = with_position(df, order, "__rank")
    return (ranked.withColumn(id_column, format_id(prefix, base.scalar() + F.col("__rank")))
            .drop("__rank"))


def running_max_before(df: DataFrame, order: str, value: str, name: str,
                       partitions: int | None = None) -> DataFrame:
    """Add ``name``: the largest ``value`` over all rows that come strictly before each
    row in ``order`` (NULL for the first row).

    Rows are range-partitioned on ``order`` (checkpointed once); each partition's own
    maximum feeds an exclusive running maximum over partitions (one row per
    partition), and a running window inside each partition finishes the scan.
    """
    from clinicflow.session import materialize

    tagged = materialize(_range(df, [order], partitions)
                         .withColumn(_PID, F.spark_partition_id()), rebalance=False)
    per_part = tagged.groupBy(_PID).agg(F.max(value).alias("__pmax"))
    prior = per_part.select(_PID, F.max("__pmax").over(Window.orderBy(_PID).rowsBetween(
        Window.unboundedPreceding, -1)).alias("__prior_parts"))
    inside = F.max(value).over(Window.partitionBy(_PID).orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1))
    return (tagged.join(F.broadcast(prior), _PID)
            .withColumn(name, F.greatest(F.col("__prior_parts"), inside))
            .drop(_PID, "__prior_parts"))
