"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.session import scratch_dir

#: Folders written so far by the step that ``stored_alone`` runs.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Later steps then start from files that every executor reaches, so a lost executor costs a few tasks, and values
    fixed by the write (such as row numbers) stay the same in every later use.
    """
    path = scratch_dir(df.sparkSession, name)
    if (passing := _passing.get()) is not None:
        passing.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(spark: SparkSession, step: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store the result of ``step``, then delete the tables that it stored on the way; only the result may be used later."""
    written: list[str] = []
    outer = _passing.set(written)
    try:
        result = step()
    finally:
        _passing.reset(outer)
    kept = stored(result, name)
    for path in map(spark.sparkContext._jvm.org.apache.hadoop.fs.Path, written):
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return kept


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or a longer name if ``df`` has that column already."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def numbered(docs: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``docs`` stored with a unique number for each row, and that column's name; ids may be null or repeat."""
    row = free_name(docs, "row_number")
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), name), row
