"""Pick one row per key by an ordering, as an aggregation rather than a window.

``max(struct(order..., carried...))`` is a declarative aggregate, so Spark
combines it map-side before the shuffle: a key that holds a third of all rows
costs one partial row per input partition instead of one huge window group in a
single task.  Struct comparison ranks NULL fields lowest, which gives "NULL
dates rank last" for free.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(items) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple, with ``carry`` columns.

    Later ``order`` columns break ties of earlier ones; ``carry`` columns ride
    along (and only break ties that the order leaves, deterministically).
    """
    picked = F.max(F.struct(*_cols(list(order) + list(carry)))).alias("_pick")
    out = df.groupBy(*keys).agg(picked)
    return out.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in list(order) + list(carry)])
