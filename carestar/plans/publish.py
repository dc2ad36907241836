"""Maintenance jobs that publish their results: new snapshots, rejects, quarantine and violation reports.

Each job writes into an output folder it is given (and creates), never over
its inputs, and returns its main result read back from what it wrote, so the
rows returned are the rows stored.  Reruns into a new folder give the same
snapshots, because every key assignment is a dense numbering in a total order.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions.dates import key_to_date, ntz_literal
from carestar.plans import dimensions, integrity, occurrences, quality, records, refresh, workload
from carestar.session import scratch_dir
from carestar.sources.load import status_dimension
from carestar.sources.scan import read_table, table_path
from carestar.sources.snapshot import new_snapshot, publish_snapshot

NOW = _dt.datetime(2026, 2, 1)
AS_OF = _dt.date(2026, 1, 1)


def write_new(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a path that must not exist yet and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def person_dimension_snapshot(spark: SparkSession, data_dir: str, out_dir: str, now: _dt.datetime = NOW
                              ) -> DataFrame:
    """Merge the person-change feed and write the whole new person dimension as a new snapshot."""
    person, changes = read_table(spark, data_dir, "dim_person"), read_table(spark, data_dir, "person_change")
    return write_new(dimensions.person_dimension_refresh(person, changes, now), f"{out_dir}/dim_person")


def task_definition_snapshot(spark: SparkSession, data_dir: str, out_dir: str, now: _dt.datetime = NOW
                             ) -> DataFrame:
    """Upsert the task-change feed; write the new task dimension and the rejected change rows."""
    task, changes = read_table(spark, data_dir, "dim_task_definition"), read_table(spark, data_dir, "task_change")
    write_new(dimensions.task_change_rejects(changes), f"{out_dir}/task_change_rejects")
    return write_new(dimensions.task_definition_refresh(task, changes, now), f"{out_dir}/dim_task_definition")


def schedule_append(spark: SparkSession, data_dir: str, out_dir: str, now: _dt.datetime = NOW) -> DataFrame:
    """Append newly scheduled occurrences to a new snapshot of the occurrence fact.

    New rows get occurrence keys after the stored maximum and the key of their
    task in the refreshed task dimension.  Returns the new occurrences.  The
    schedule leaves out ids already in the fact, so scheduling again from the
    new snapshot adds nothing.
    """
    changes = read_table(spark, data_dir, "task_change")
    fact = read_table(spark, data_dir, "fact_task_occurrence")
    tasks = dimensions.task_definition_refresh(read_table(spark, data_dir, "dim_task_definition"), changes, now)
    planned = occurrences.occurrence_schedule_build(changes, fact)
    rows = refresh.schedule_rows(planned, tasks, fact, now)
    snapshot = write_new(fact.unionByName(rows), f"{out_dir}/fact_task_occurrence")
    added = snapshot.join(planned.select("occurrence_id", "task_code"), "occurrence_id", "inner")
    return added.select("task_code", "occurrence_id", "occurrence_index",
                        key_to_date("due_date_key").alias("due_date"), "status_key")


def status_log_publish(spark: SparkSession, data_dir: str, out_dir: str, now: _dt.datetime = NOW) -> DataFrame:
    """Validate raw status events; write the quarantine and the extended log; return the new transitions."""
    events = read_table(spark, data_dir, "status_event")
    log = read_table(spark, data_dir, "fact_status_change")
    fact = read_table(spark, data_dir, "fact_task_occurrence")
    person = read_table(spark, data_dir, "dim_person")
    _, quarantined = occurrences.resolve_events(events, fact)
    write_new(quarantined, f"{out_dir}/status_event_quarantine")
    transitions = occurrences.status_log_append(events, log, fact, person)
    new_rows = write_new(transitions, f"{out_dir}/new_transitions")
    write_new(log.unionByName(refresh.log_rows(new_rows, log, now)), f"{out_dir}/fact_status_change")
    return new_rows


def occurrence_status_snapshot(spark: SparkSession, data_dir: str, out_dir: str, now: _dt.datetime = NOW,
                               as_of: _dt.date = AS_OF) -> DataFrame:
    """Refresh status, completion date and measures from the log; write the fact as a new snapshot."""
    fact = read_table(spark, data_dir, "fact_task_occurrence")
    log = read_table(spark, data_dir, "fact_status_change")
    refreshed = occurrences.occurrence_status_refresh(fact, log, as_of)
    snapshot = write_new(refresh.apply_refresh(fact, refreshed, None, now), f"{out_dir}/fact_task_occurrence")
    return snapshot.select("occurrence_key", "status_key", "completed_date_key", "days_from_assignment",
                           "days_to_complete", "is_overdue")


def open_work_snapshot(spark: SparkSession, data_dir: str, out_dir: str, now: _dt.datetime) -> DataFrame:
    """Hand out open work that nobody holds, write the occurrence fact with it, and return who got what."""
    fact, person = read_table(spark, data_dir, "fact_task_occurrence"), read_table(spark, data_dir, "dim_person")
    assigned = write_new(workload.open_work_assignment(fact, person), f"{out_dir}/assignments")
    write_new(workload.with_assignments(fact, assigned, now), f"{out_dir}/fact_task_occurrence.parquet")
    return assigned


def merged_records_snapshot(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Merge patients registered twice; write all tables with surviving ids, and the list of replaced ids.

    Returns the merged patients with their numbers of visits, readings and prescriptions.
    """
    patient = read_table(spark, data_dir, "patient")
    ids = write_new(records.surviving_ids(patient), f"{out_dir}/patient_ids")
    write_new(ids.where("old_id != id"), f"{out_dir}/replaced_patient_ids")
    merged = records.merged_patients(patient)
    write_new(merged.drop("merged_records"), f"{out_dir}/patient.parquet")
    moved = [write_new(records.with_surviving_ids(read_table(spark, data_dir, name), ids), f"{out_dir}/{name}.parquet")
             for name in ("encounter", "observation", "medication_request")]
    return records.record_counts(merged, *moved)


def patient_record_export(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write each patient's whole record as one line of JSON, and return the documents read back.

    Visits, readings and prescriptions of unknown patients are written apart, under ``out_dir/unknown_patient``.
    """
    patient = read_table(spark, data_dir, "patient")
    events = {name: read_table(spark, data_dir, name) for name, _ in records.LISTED.values()}
    for name, rows in events.items():
        unknown = rows.distinct().join(patient.select(F.col("id").alias("patient_id")), "patient_id", "left_anti")
        write_new(unknown.select(*rows.columns), table_path(f"{out_dir}/unknown_patient", name))
    documents = records.patient_documents(patient, events)
    path, exact = f"{out_dir}/patient_records", {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    documents.write.options(**exact, ignoreNullFields=False).json(path)
    return spark.read.schema(documents.schema).options(**exact).json(path)


def calendar_publish(dates: DataFrame, statuses: DataFrame, out_dir: str) -> str:
    """Publish the calendar and the statuses together, or raise and publish neither if either breaks a declared rule.

    Returns the published folder.
    """
    spark, folder = dates.sparkSession, new_snapshot(out_dir)
    written = {name: write_new(df, table_path(folder, name)) for name, df in
               (("dim_date", dates), ("dim_occurrence_status", statuses))}
    broken = integrity.violations(write_new(integrity.tagged_rows(written), f"{folder}/tagged_rows"))
    faults = [f"{r.table_name} {r.rule} ({r['count']})" for r in broken.groupBy("table_name", "rule").count().collect()]
    if faults:
        raise QualityFailure(f"not published: {', '.join(sorted(faults))}")
    publish_snapshot(spark, folder)
    return folder


def calendar_dimension_build(spark: SparkSession, data_dir: str, out_dir: str, now: _dt.datetime) -> DataFrame:
    """Publish a calendar of all years that the star's date keys name, and the statuses; return the calendar."""
    years = dimensions.used_years(read_table(spark, data_dir, "fact_task_occurrence"), read_table(spark, data_dir, "fact_status_change"))
    first, last = years or (now.date(), now.date() - _dt.timedelta(1))
    dates = dimensions.date_dimension(spark, first, last)
    for column in ("created_on", "updated_on"):
        dates = dates.withColumn(column, ntz_literal(now))
    folder = calendar_publish(dates, status_dimension(spark, now), out_dir)
    return read_table(spark, folder, "dim_date")


class QualityFailure(RuntimeError):
    """Raised when a quality run is asked to fail on violations and finds some."""


def data_quality_publish(spark: SparkSession, data_dir: str, out_dir: str, fail_on_violation: bool = False
                         ) -> DataFrame:
    """Check every declared rule; write the violation rows and their counts; optionally fail.

    The violation rows are written once and the counts are computed from the
    written rows, so the report and the rows always agree.  Each table is scanned once.
    """
    tables = {n: read_table(spark, data_dir, n) for n in quality.STORED}
    tagged = write_new(integrity.tagged_rows(tables), scratch_dir(spark, "tagged-rows"))
    rows = write_new(integrity.violations(tagged), f"{out_dir}/violations")
    counts = write_new(quality.violation_counts(rows), f"{out_dir}/violation_counts")
    if fail_on_violation:
        total = counts.agg(F.sum("violations")).first()[0] or 0
        if total > 0:
            raise QualityFailure(f"{total} rule violations; see {out_dir}/violations")
    return counts
