"""Per-key timeline operators that stay balanced when one key is huge.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task.  Both
operators here also cut the timeline into fixed time slices and window over
``(key, slice)``, so a key with a third of all rows is spread over as many
tasks as it has slices, and only a small, time-bounded remainder is stitched
per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, independent of the session time zone.

    Built from the calendar day and the time-of-day fields, which a zone-less
    timestamp carries as written, so a wall-clock time that a zone's daylight
    saving change skips or repeats still maps to one exact instant.
    """
    import datetime as _dt

    t = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(t), F.lit(_dt.date(1970, 1, 1))).cast("long")
    seconds = days * 86_400 + F.hour(t).cast("long") * 3_600 + F.minute(t).cast("long") * 60
    fraction = (F.date_part(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("long")
    return seconds * MICROS_PER_SECOND + fraction


def next_within(df: DataFrame, key: str, ts: str, horizon_seconds: int, out: str = "next_ts",
                among: Column | None = None) -> DataFrame:
    """Rows of ``df`` whose key has a later row at most ``horizon_seconds`` after them.

    ``out`` is the earliest timestamp strictly after the row's own, within the
    horizon; only rows where ``among`` holds count as followers.  Rows tied on the timestamp do not follow each other.  Each row is
    windowed with its own slice and, as a candidate, with the previous slice;
    the slice width equals the horizon, so the answer always lies in the row's
    slice or the next.
    """
    width = horizon_seconds * MICROS_PER_SECOND
    cols = df.columns
    m = epoch_micros(ts)
    staged = (
        df.where(F.col(ts).isNotNull() & F.col(key).isNotNull())
        .withColumn("_m", m)
        .withColumn("_slice", F.floor(F.col("_m") / F.lit(width)).cast("long"))
        .withColumn("_copy", F.explode(F.array(
            F.struct(F.col("_slice").alias("s"), F.lit(True).alias("anchor")),
            F.struct((F.col("_slice") - 1).alias("s"), F.lit(False).alias("anchor")),
        )))
        .select(*cols, "_m", F.col("_copy.s").alias("_s"), F.col("_copy.anchor").alias("_anchor"))
    )
    w = Window.partitionBy(key, "_s").orderBy("_m").rangeBetween(1, width)
    found = staged.withColumn(out, F.min(ts if among is None else F.when(among, F.col(ts))).over(w))
    return found.where(F.col("_anchor") & F.col(out).isNotNull()).select(*cols, out)


def gap_sessions(df: DataFrame, key: str, ts: str, gap_seconds: int, slice_seconds: int = 86_400) -> DataFrame:
    """Sessions of each key's rows: maximal runs where each row follows the previous by at most the gap.

    Returns ``key, session_start, session_end, rows``.  Level one finds runs
    inside each ``(key, time slice)``; a run that neither starts near its
    slice's first row nor ends at its last is final.  Only the first and last
    run of each slice can continue across a slice edge, so level two stitches
    at most two runs per slice and key.
    """
    gap = gap_seconds * MICROS_PER_SECOND
    width = slice_seconds * MICROS_PER_SECOND
    base = (
        df.where(F.col(ts).isNotNull() & F.col(key).isNotNull())
        .select(key, ts)
        .withColumn("_m", epoch_micros(ts))
        .withColumn("_slice", F.floor(F.col("_m") / F.lit(width)).cast("long"))
    )
    w1 = Window.partitionBy(key, "_slice").orderBy("_m")
    runs = (
        base.withColumn("_prev", F.lag("_m").over(w1))
        .withColumn("_new", F.when(F.col("_prev").isNull() | (F.col("_m") - F.col("_prev") > gap), 1).otherwise(0))
        .withColumn("_run", F.sum("_new").over(w1.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy(key, "_slice", "_run")
        .agg(F.min(ts).alias("session_start"), F.max(ts).alias("session_end"),
             F.min("_m").alias("_start_m"), F.max("_m").alias("_end_m"), F.count(F.lit(1)).alias("rows"))
    )
    per_slice = Window.partitionBy(key, "_slice")
    runs = runs.withColumn("_last_run", F.max("_run").over(per_slice))
    edge = (F.col("_run") == 1) | (F.col("_run") == F.col("_last_run"))
    final = runs.where(~edge).select(key, "session_start", "session_end", "rows")
    w2 = Window.partitionBy(key).orderBy("_start_m", "_slice")
    stitched = (
        runs.where(edge)
        .withColumn("_prev_end", F.lag("_end_m").over(w2))
        .withColumn("_new", F.when(F.col("_prev_end").isNull() | (F.col("_start_m") - F.col("_prev_end") > gap), 1)
                    .otherwise(0))
        .withColumn("_sess", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy(key, "_sess")
        .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
             F.sum("rows").alias("rows"))
        .select(key, "session_start", "session_end", F.col("rows").cast("long").alias("rows"))
    )
    return final.unionByName(stitched)


def previous_event(df: DataFrame, key: str, ts: str, tie: str, carry: list[str], slice_seconds: int = 86_400,
                   prefix: str = "prev_") -> DataFrame:
    """Each row with the previous row of its key in ``(ts, tie)`` order: ``prefix + ts`` and ``prefix + c``.

    The lag runs inside ``(key, time slice)`` windows.  A slice's first row
    takes its predecessor from the last row of the key's nearest earlier
    non-empty slice: one aggregated row per slice, lagged per key, so that
    step is bounded by the number of slices a key spans, not by its rows.
    Rows with a NULL key or timestamp are dropped; the first row of a key has
    NULL predecessor columns.
    """
    width = slice_seconds * MICROS_PER_SECOND
    fields = [ts, tie] + list(carry)
    base = (df.where(F.col(ts).isNotNull() & F.col(key).isNotNull())
            .withColumn("_slice", F.floor(epoch_micros(ts) / F.lit(width)).cast("long")))
    w = Window.partitionBy(key, "_slice").orderBy(ts, tie)
    local = base.withColumn("_prev", F.lag(F.struct(*fields)).over(w))
    ends = base.groupBy(key, "_slice").agg(F.max(F.struct(*fields)).alias("_last"))
    ends = ends.withColumn("_before", F.lag("_last").over(Window.partitionBy(key).orderBy("_slice"))).select(
        key, "_slice", "_before")
    joined = local.join(ends, [key, "_slice"], "left").withColumn(
        "_p", F.when(F.col("_prev").isNull(), F.col("_before")).otherwise(F.col("_prev")))
    out = joined.select(*df.columns, *[F.col(f"_p.{c}").alias(f"{prefix}{c}") for c in [ts] + list(carry)])
    return out
