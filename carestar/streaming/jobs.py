"""Structured Streaming jobs over arriving table files.

Each job reads a table folder as a file stream with the declared schema and
keeps its progress in a checkpoint folder, so a restart resumes after the
last committed micro-batch.  Results go to idempotent sinks (``store``): a
micro-batch that runs again after a failure overwrites its own output instead
of adding to it.

* ``hourly_reading_counts`` - readings and patients per hour and type.  Copies
  are dropped against every reading seen before, and hours touched by a batch
  (late rows included, however late) are recounted from the stored readings.
* ``latest_visit_per_patient`` - a per-patient table of the newest visit, kept
  by Spark's streaming aggregation state and upserted per batch.
* ``monitoring_sessions`` - sessions of readings; the sessions around a
  batch's new readings are rebuilt, so late readings may join or merge them.
* ``status_event_ingest`` - raw status events validated and appended to the
  transition log with new change keys; replays append nothing.

``run_to_completion`` drives a job over what is available now (trigger
``availableNow``) and returns the final result as a batch DataFrame.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from carestar.functions.dates import hour_start
from carestar.functions.text import norm_text
from carestar.operators.keys import dense_keys, max_key
from carestar.operators.latest import latest_by
from carestar.operators.timeline import gap_sessions
from carestar.plans.occurrences import resolve_events, status_log_append
from carestar.sources.scan import conform, table_path
from carestar.sources.schema import SPECS
from carestar.streaming import store

HOURLY_SCHEMA = T.StructType([
    T.StructField("hour_start", T.TimestampNTZType()),
    T.StructField("observation_type", T.StringType()),
    T.StructField("readings", T.LongType()),
    T.StructField("patients", T.LongType()),
])
SEEN_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("patient_id", T.StringType()),
    T.StructField("observation_type", T.StringType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("month", T.DateType()),
])
LATEST_SCHEMA = T.StructType([
    T.StructField("patient_id", T.StringType()),
    T.StructField("encounter_date", T.TimestampNTZType()),
    T.StructField("id", T.StringType()),
    T.StructField("status", T.StringType()),
])
SESSION_SCHEMA = T.StructType([
    T.StructField("patient_id", T.StringType()),
    T.StructField("session_start", T.TimestampNTZType()),
    T.StructField("session_end", T.TimestampNTZType()),
    T.StructField("readings", T.LongType()),
])
LOG_ROW_SCHEMA = T.StructType([T.StructField("change_key", T.LongType())] + [
    f for f in SPECS["fact_status_change"].schema.fields if f.name not in ("change_key", "created_on", "updated_on")
] + [T.StructField("event_id", T.LongType())])


def table_stream(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a file stream with its declared schema, conformed.

    ``source`` holds ``<name>.parquet`` (a folder of files or a single file), or
    is itself the folder the table's files arrive in.  A single file is
    addressed by a one-name glob, since the file source watches folders.
    """
    named = table_path(source, name)
    if store.is_dir(spark, named):
        path = named
    elif store.exists(spark, named):
        path = f"{os.path.dirname(named)}/{{{os.path.basename(named)}}}"
    else:
        path = source
    reader = spark.readStream.schema(SPECS[name].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(reader.parquet(path), name)


def _fresh_readings(batch: DataFrame, seen_root: str, batch_id: int) -> DataFrame:
    """Readings of this batch not seen in any earlier batch; written to the seen store.

    The store is partitioned by month.  A redelivered copy has its original's
    timestamp, so only the months this batch touches are compared, and the
    semi-join on the partition column lets Spark prune the other months.
    """
    spark = batch.sparkSession
    rows = batch.dropDuplicates(["id"]).select(
        "id", "patient_id", norm_text("type").alias("observation_type"), "recorded_at",
        F.trunc("recorded_at", "month").alias("month"))
    months = rows.select("month").distinct()
    prior = store.read_batches(spark, seen_root, SEEN_SCHEMA, before=batch_id).join(months, "month", "left_semi")
    fresh = rows.join(prior.select("id", "month"), ["id", "month"], "left_anti")
    store.append_batch(fresh, seen_root, batch_id, partition_by=["month"])
    return store.read_batches(spark, seen_root, SEEN_SCHEMA, only=batch_id)


def hourly_reading_counts(spark: SparkSession, source: str, out_dir: str,
                          max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Start the hourly counts stream; results are snapshots under ``out_dir/result``."""
    seen_root, result_root = f"{out_dir}/readings", f"{out_dir}/result"

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        fresh = _fresh_readings(batch, seen_root, batch_id)
        hour = hour_start("recorded_at")
        touched = fresh.select(hour.alias("hour_start"), "observation_type").distinct()
        seen = store.read_batches(s, seen_root, SEEN_SCHEMA, through=batch_id).withColumn("hour_start", hour)
        recount = seen.join(touched, ["hour_start", "observation_type"], "left_semi").groupBy(
            "hour_start", "observation_type").agg(
            F.count(F.lit(1)).alias("readings"), F.count_distinct("patient_id").alias("patients"))
        previous = store.read_latest(s, result_root, HOURLY_SCHEMA, before=batch_id)
        kept = previous.join(touched, ["hour_start", "observation_type"], "left_anti")
        store.write_version(kept.unionByName(recount), result_root, batch_id)

    stream = table_stream(spark, source, "observation", max_files_per_trigger)
    return _start(stream, process, f"{out_dir}/checkpoint", trigger)


def latest_visit_per_patient(spark: SparkSession, source: str, out_dir: str,
                             max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Start the per-patient newest-visit stream; the table is snapshotted under ``out_dir/result``."""
    result_root = f"{out_dir}/result"
    stream = table_stream(spark, source, "encounter", max_files_per_trigger)
    newest = stream.groupBy("patient_id").agg(F.max(F.struct("encounter_date", "id", "status")).alias("m")).select(
        "patient_id", "m.encounter_date", "m.id", "m.status")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        previous = store.read_latest(s, result_root, LATEST_SCHEMA, before=batch_id)
        merged = latest_by(previous.unionByName(batch), ["patient_id"], ["encounter_date", "id"], ["status"])
        store.write_version(merged.select("patient_id", "encounter_date", "id", "status"), result_root, batch_id)

    writer = newest.writeStream.outputMode("update").foreachBatch(upsert).option(
        "checkpointLocation", f"{out_dir}/checkpoint")
    return _trigger(writer, trigger).start()


def _rebuild_windows(fresh: DataFrame, previous: DataFrame, gap_seconds: int) -> tuple[DataFrame, DataFrame]:
    """Per patient, the disjoint time windows whose sessions a batch's new readings can change.

    A new reading can touch sessions within the gap on either side, so each
    patient and day with new readings gives the window from its first new
    reading minus the gap to its last plus the gap (one aggregate, combined
    map-side).  Each window is widened to the stored sessions it overlaps, and
    windows that then overlap are merged.  Returns the windows and the stored
    sessions they replace.
    """
    gap = F.expr(f"INTERVAL {gap_seconds} SECONDS")
    clusters = fresh.groupBy("patient_id", F.to_date("recorded_at").alias("_day")).agg(
        (F.min("recorded_at") - gap).alias("_lo"), (F.max("recorded_at") + gap).alias("_hi")).drop("_day")
    near = previous.join(clusters, "patient_id", "inner").where(
        (F.col("session_end") >= F.col("_lo")) & (F.col("session_start") <= F.col("_hi"))).select(
        "patient_id", "session_start", "session_end").distinct()
    spans = clusters.unionByName(near.select("patient_id", F.col("session_start").alias("_lo"),
                                             F.col("session_end").alias("_hi")))
    w = Window.partitionBy("patient_id").orderBy("_lo", "_hi")
    reach = F.max("_hi").over(w.rowsBetween(Window.unboundedPreceding, -1))
    grouped = spans.withColumn("_new", F.when(reach.isNull() | (F.col("_lo") > reach), 1).otherwise(0)).withColumn(
        "_win", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    windows = grouped.groupBy("patient_id", "_win").agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
    return windows.select("patient_id", "_lo", "_hi"), near.select("patient_id", "session_start")


def monitoring_sessions(spark: SparkSession, source: str, out_dir: str, gap_minutes: int = 30,
                        max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Start the sessions stream; only sessions near a batch's new readings are rebuilt.

    A new reading at ``t`` can change only sessions that come within the gap
    of ``t``.  The batch's new readings give one window per patient and day,
    widened to the stored sessions it overlaps (``_rebuild_windows``), and
    only readings inside the windows are sessionised again; every other
    stored session is separated from them by more than the gap, so it stays
    as it is.
    """
    seen_root, result_root = f"{out_dir}/readings", f"{out_dir}/result"
    gap_seconds = gap_minutes * 60

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        fresh = _fresh_readings(batch, seen_root, batch_id).select("patient_id", "recorded_at")
        previous = store.read_latest(s, result_root, SESSION_SCHEMA, before=batch_id)
        windows, replaced = _rebuild_windows(fresh, previous, gap_seconds)
        windows = windows.persist()
        span = windows.agg(F.min("_lo").alias("lo"), F.max("_hi").alias("hi")).first()
        if span is None or span.lo is None:
            windows.unpersist()
            return
        seen = (store.read_batches(s, seen_root, SEEN_SCHEMA, through=batch_id)
                .where(F.col("month").between(F.trunc(F.lit(span.lo.date()), "month"), F.lit(span.hi.date())))
                .join(windows.withColumnRenamed("patient_id", "_pid"),
                      (F.col("patient_id") == F.col("_pid")) & F.col("recorded_at").between(F.col("_lo"), F.col("_hi")),
                      "left_semi"))
        rebuilt = gap_sessions(seen, "patient_id", "recorded_at", gap_seconds).select(
            "patient_id", "session_start", "session_end", F.col("rows").alias("readings"))
        kept = previous.join(replaced, ["patient_id", "session_start"], "left_anti")
        store.write_version(kept.unionByName(rebuilt), result_root, batch_id)
        windows.unpersist()

    stream = table_stream(spark, source, "observation", max_files_per_trigger)
    return _start(stream, process, f"{out_dir}/checkpoint", trigger)


def status_event_ingest(spark: SparkSession, source: str, log: DataFrame, occurrence: DataFrame,
                        dim_person: DataFrame, out_dir: str, max_files_per_trigger: int | None = None,
                        trigger: dict | None = None) -> StreamingQuery:
    """Start appending validated transitions from a stream of raw status events.

    ``log`` is the stored transition log; rows appended by earlier batches live
    under ``out_dir/appended`` and count as logged for later batches.
    Unknown codes or occurrences go to ``out_dir/quarantine``.
    """
    appended_root, quarantine_root = f"{out_dir}/appended", f"{out_dir}/quarantine"
    base = log.select(*[f.name for f in LOG_ROW_SCHEMA.fields if f.name != "event_id"])

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        earlier = store.read_batches(s, appended_root, LOG_ROW_SCHEMA, before=batch_id).drop("event_id")
        current = base.unionByName(earlier)
        rows = status_log_append(batch, current, occurrence, dim_person)
        keyed = dense_keys(rows, ["changed_at", "event_id"], "change_key", max_key(current, "change_key"))
        store.append_batch(keyed.select(*[f.name for f in LOG_ROW_SCHEMA.fields]), appended_root, batch_id)
        _, bad = resolve_events(batch, occurrence)
        store.append_batch(bad, quarantine_root, batch_id)

    stream = table_stream(spark, source, "status_event", max_files_per_trigger)
    return _start(stream, process, f"{out_dir}/checkpoint", trigger)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def _start(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
           trigger: dict | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def run_to_completion(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def final_result(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    return store.read_latest(spark, f"{out_dir}/result", schema)


def appended_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return store.read_batches(spark, f"{out_dir}/appended", LOG_ROW_SCHEMA)
