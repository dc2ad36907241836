"""Spreading rows by key over as many tasks as their number asks for.

With a fixed number of shuffle partitions, every task's hash tables and sorts grow with the table.  Here the number of
partitions grows instead, so that a task's memory hardly grows, up to ``MOST_TASKS``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task groups at a time, apart from rows with equal keys, which stay together.
ROWS_PER_TASK = 200_000
#: Spark writes a shuffle of up to so many partitions row by row; with more, a task first holds its whole output to sort it.
MOST_TASKS = 200


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` with equal ``keys`` together, for grouping or joining by them.

    ``rows`` sets the number of partitions, which a frame joined by the same keys follows.  What fits one task is left to
    the session's settings.
    """
    if rows <= ROWS_PER_TASK:
        return df.repartition(*keys)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(usual, min(MOST_TASKS, -(-rows // ROWS_PER_TASK))), *keys)
