"""Dense surrogate keys in a global order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted by the order, and the sorted
partitions are checkpointed so that the sampled range boundaries cannot change
on a retry.  Each row's position inside its partition comes from
``monotonically_increasing_id`` (partition index in the upper bits, row index in
the lower 33 bits); the per-partition row counts - one row per partition, so
safe to broadcast - give each partition's offset.  The key is
``after + offset + position + 1``, identical whatever the partitioning, as long
as the order is total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar.session import checkpoint_dir

_ROW_BITS = 33


def dense_keys(df: DataFrame, order: Sequence[str | Column], key: str, after: int = 0,
               partitions: int | None = None) -> DataFrame:
    """Add ``key`` numbering the rows ``after + 1, after + 2, ...`` in ``order`` (ascending, NULLs first)."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    ranged = ranged.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    staged = ranged.withColumn("_part", F.shiftright("_mid", _ROW_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
    sizes = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select("_part", "_offset")
    keyed = staged.join(F.broadcast(offsets), "_part", "inner")
    value = F.lit(after).cast("long") + F.col("_offset") + F.col("_pos") + F.lit(1)
    return keyed.withColumn(key, value.cast("long")).drop("_mid", "_part", "_pos", "_offset")


def max_key(df: DataFrame, key: str) -> int:
    """The largest stored key, 0 for an empty table (one scalar to the driver)."""
    row = df.agg(F.max(key)).first()
    return int(row[0]) if row and row[0] is not None else 0
