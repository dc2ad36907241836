"""Idempotent sinks for ``foreachBatch``: per-batch partitions and versioned snapshots.

A micro-batch may run again after a failure (the checkpoint commits only after
the sink returns), so every write is keyed by the batch id and overwrites
what an earlier attempt of the same batch left:

* ``append_batch`` writes rows under ``<root>/batch_id=<n>``; readers take the
  batches before the current one with ``read_batches(..., before=n)``.
* ``write_version`` writes a whole result snapshot under ``<root>/v=<n>``;
  ``read_latest(..., before=n)`` finds the snapshot an attempt starts from.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def _numbered_children(spark: SparkSession, root: str, prefix: str) -> list[int]:
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        m = re.fullmatch(rf"{prefix}=(\d+)", status.getPath().getName())
        if m and status.isDirectory() and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def append_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None,
                 through: int | None = None, only: int | None = None) -> DataFrame:
    """Rows of the committed batches with id ``< before``, ``<= through`` or ``== only``.

    Folder partitions inside a batch (such as ``day=``) come back as columns.
    """
    ids = _numbered_children(spark, root, "batch_id")
    if before is not None:
        ids = [i for i in ids if i < before]
    if through is not None:
        ids = [i for i in ids if i <= through]
    if only is not None:
        ids = [i for i in ids if i == only]
    if not ids:
        return spark.createDataFrame([], schema)
    paths = [f"{root.rstrip('/')}/batch_id={i}" for i in ids]
    return spark.read.schema(schema).option("basePath", root).parquet(*paths).select(*schema.names)


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/v={batch_id}")


def read_latest(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The newest complete snapshot (older than ``before`` when given), or an empty frame."""
    versions = _numbered_children(spark, root, "v")
    if before is not None:
        versions = [v for v in versions if v < before]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/v={versions[-1]}")
