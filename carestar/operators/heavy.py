"""Heavy hitters in bounded memory: mergeable Misra-Gries summaries plus an exact recount.

Each partition folds its Arrow batches into a summary of at most ``counters``
keys (exact batch counts merged into the running summary, then every count
lowered by the (k+1)-th largest).  A summary undercounts any key by at most
``rows / (counters + 1)``, and summaries of different partitions add up with the
same bound over all rows.  Keys whose merged estimate can still reach the
requested share are candidates; there are at most
``1 / (share - 1 / (counters + 1))`` of them, so broadcasting them for an exact
recount is safe whatever the data size.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _summaries(key: str, counters: int):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            keys = batch[key].dropna()
            rows += len(keys)
            counts = keys.value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        out = pd.DataFrame({"key": summary.index.astype(str), "estimate": summary.values.astype("int64"),
                            "is_total": False})
        total = pd.DataFrame({"key": [None], "estimate": [rows], "is_total": [True]})
        yield pd.concat([out, total], ignore_index=True)

    return fold


def heavy_hitters(df: DataFrame, key: str, share: float, counters: int = 1000) -> DataFrame:
    """Keys holding at least ``share`` of the rows with a non-NULL key, with their exact counts."""
    if share <= 1.0 / (counters + 1):
        raise ValueError("share must exceed 1 / (counters + 1)")
    schema = T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("estimate", T.LongType()),
        T.StructField("is_total", T.BooleanType()),
    ])
    keyed = df.select(F.col(key).cast("string").alias(key)).where(F.col(key).isNotNull())
    total = keyed.count()
    floor = share * total - total / (counters + 1)
    candidates = (
        keyed.mapInPandas(_summaries(key, counters), schema)
        .where(~F.col("is_total"))
        .groupBy("key").agg(F.sum("estimate").alias("estimate"))
        .where(F.col("estimate") >= F.lit(floor))
        .select(F.col("key").alias(key))
    )
    exact = keyed.join(F.broadcast(candidates), key, "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    return exact.where(F.col("count") >= F.lit(share * total))
