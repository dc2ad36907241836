"""Runnable jobs: each takes a session and the folder holding the stored tables.

These are the entry points a scheduler calls; they read the tables they need
with their declared schemas and hand DataFrames to the plan functions, which
stay free of paths.  Parameters keep their documented defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from carestar.plans import clinical, dimensions, occurrences, quality, readings, reporting
from carestar.sources.scan import read_table


def _t(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def _scratch(spark: SparkSession, name: str) -> str:
    from carestar.session import scratch_dir

    return scratch_dir(spark, name)


def most_observed_patient_id(spark: SparkSession, data_dir: str) -> str:
    """The patient id with the most readings, the usual subject of single-patient reports."""
    (obs,) = _t(spark, data_dir, "observation")
    row = clinical.most_observed_patient(obs).first()
    return row["patient_id"] if row else ""


# Clinical ----------------------------------------------------------------------------------------

def active_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return clinical.active_patients(*_t(spark, data_dir, "patient"))


def patient_encounters(spark: SparkSession, data_dir: str, patient_id: str | None = None) -> DataFrame:
    """Visits of ``patient_id``; by default the patient with the most readings."""
    pid = patient_id or most_observed_patient_id(spark, data_dir)
    return clinical.patient_encounters(*_t(spark, data_dir, "encounter"), pid)


def patient_observations(spark: SparkSession, data_dir: str, patient_id: str | None = None) -> DataFrame:
    """Readings of ``patient_id``; by default the patient with the most readings."""
    pid = patient_id or most_observed_patient_id(spark, data_dir)
    return clinical.patient_observations(*_t(spark, data_dir, "observation"), pid)


def latest_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    return clinical.latest_encounter(*_t(spark, data_dir, "encounter"))


def multi_practitioner_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return clinical.multi_practitioner_patients(*_t(spark, data_dir, "encounter"))


def top_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    return clinical.top_medications(*_t(spark, data_dir, "medication_request"))


def non_prescribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return clinical.non_prescribers(*_t(spark, data_dir, "practitioner", "medication_request"))


def avg_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return clinical.avg_encounters(*_t(spark, data_dir, "encounter"))


def avg_encounters_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return clinical.avg_encounters(*_t(spark, data_dir, "encounter"), exact=True)


def prescribed_without_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    return clinical.prescribed_without_encounter(*_t(spark, data_dir, "patient", "medication_request", "encounter"))


def prescribed_without_encounter_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    return clinical.prescribed_without_encounter(*_t(spark, data_dir, "patient", "medication_request", "encounter"),
                                                 per_patient=True)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return clinical.cohort_retention(*_t(spark, data_dir, "encounter"))


def cohort_retention_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return clinical.cohort_retention_rate(*_t(spark, data_dir, "encounter"))


def patient_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return clinical.patient_activity_summary(
        *_t(spark, data_dir, "patient", "encounter", "observation", "medication_request"))


def practitioner_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    return clinical.practitioner_workload(*_t(spark, data_dir, "practitioner", "encounter", "medication_request"))


def monthly_encounter_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return clinical.monthly_encounter_volume(*_t(spark, data_dir, "encounter"))


def medication_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return clinical.medication_usage(*_t(spark, data_dir, "medication_request"))


def return_visits_within_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return clinical.return_visits_within_30_days(*_t(spark, data_dir, "encounter"))


# Readings ----------------------------------------------------------------------------------------

def observation_value_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.observation_value_parse(*_t(spark, data_dir, "observation"))


def latest_observation_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.latest_observation_per_type(*_t(spark, data_dir, "observation"))


def observation_monitoring_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.observation_monitoring_sessions(*_t(spark, data_dir, "observation"))


def approx_monthly_active_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.approx_monthly_active_patients(*_t(spark, data_dir, "encounter"))


def approx_vital_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.approx_vital_quantiles(*_t(spark, data_dir, "observation"))


def approx_heavy_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.approx_heavy_patients(*_t(spark, data_dir, "observation"))


# Task star reporting ----------------------------------------------------------------------------

STAR = ("dim_person", "dim_task_definition", "fact_task_occurrence", "fact_status_change")


def read_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in STAR}


def occurrence_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    o, t, p = _t(spark, data_dir, "fact_task_occurrence", "dim_task_definition", "dim_person")
    return reporting.occurrence_detail(o, t, p)


def occurrence_detail_versioned(spark: SparkSession, data_dir: str) -> DataFrame:
    o, t, p = _t(spark, data_dir, "fact_task_occurrence", "dim_task_definition", "dim_person")
    return reporting.occurrence_detail(o, t, p, current_only=False)


def person_completion_time(spark: SparkSession, data_dir: str) -> DataFrame:
    o, t, p = _t(spark, data_dir, "fact_task_occurrence", "dim_task_definition", "dim_person")
    return reporting.person_completion_time(o, t, p)


def person_completion_time_versioned(spark: SparkSession, data_dir: str) -> DataFrame:
    o, t, p = _t(spark, data_dir, "fact_task_occurrence", "dim_task_definition", "dim_person")
    return reporting.person_completion_time(o, t, p, current_only=False)


def task_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t, o = _t(spark, data_dir, "dim_task_definition", "fact_task_occurrence")
    return reporting.task_summary(t, o)


def status_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    lg, o, t, p = _t(spark, data_dir, "fact_status_change", "fact_task_occurrence", "dim_task_definition",
                     "dim_person")
    return reporting.status_audit_trail(lg, o, t, p)


def status_audit_trail_versioned(spark: SparkSession, data_dir: str) -> DataFrame:
    lg, o, t, p = _t(spark, data_dir, "fact_status_change", "fact_task_occurrence", "dim_task_definition",
                     "dim_person")
    return reporting.status_audit_trail(lg, o, t, p, current_only=False)


def register_reporting_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.register_reporting_views(spark, read_star(spark, data_dir))


def task_completion_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.task_completion_by_month(*_t(spark, data_dir, "fact_task_occurrence", "dim_task_definition"))


def department_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.department_workload(*_t(spark, data_dir, "fact_task_occurrence", "dim_person"))


def overdue_open_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.overdue_open_occurrences(*_t(spark, data_dir, "fact_task_occurrence", "dim_task_definition"))


def assignee_history_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.assignee_history_workload(*_t(spark, data_dir, "fact_task_occurrence", "dim_person"))


def status_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.status_transition_matrix(*_t(spark, data_dir, "fact_status_change"))


def status_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.status_dwell_time(*_t(spark, data_dir, "fact_status_change"))


def person_version_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.person_version_as_of(*_t(spark, data_dir, "dim_person"))


# Star maintenance -------------------------------------------------------------------------------

def occurrence_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return occurrences.occurrence_measures(*_t(spark, data_dir, "fact_task_occurrence"))


def assign_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    return occurrences.assign_occurrences(*_t(spark, data_dir, "fact_task_occurrence", "dim_person"))


def occurrence_schedule_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """New scheduled occurrences, appended to a new snapshot of the fact under ``out_dir``."""
    from carestar.plans import publish

    return publish.schedule_append(spark, data_dir, out_dir or _scratch(spark, "schedule"))


def status_log_append(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """New transitions from the raw events; the quarantine and the extended log are written under ``out_dir``."""
    from carestar.plans import publish

    return publish.status_log_publish(spark, data_dir, out_dir or _scratch(spark, "status-log"))


def occurrence_status_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refreshed status and measures; the whole fact is written as a new snapshot under ``out_dir``."""
    from carestar.plans import publish

    return publish.occurrence_status_snapshot(spark, data_dir, out_dir or _scratch(spark, "occurrence-status"))


def person_dimension_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The merged person dimension, written as a new snapshot under ``out_dir``."""
    from carestar.plans import publish

    return publish.person_dimension_snapshot(spark, data_dir, out_dir or _scratch(spark, "person-dimension"))


def task_definition_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The upserted task dimension, written with its rejects as new snapshots under ``out_dir``."""
    from carestar.plans import publish

    return publish.task_definition_snapshot(spark, data_dir, out_dir or _scratch(spark, "task-definition"))


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.assign_surrogate_keys(*_t(spark, data_dir, "person_change", "dim_person"))


# Data quality -----------------------------------------------------------------------------------

def _stored(spark: SparkSession, data_dir: str, names=None) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in (names or quality.STORED)}


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null(_stored(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(_stored(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_foreign_keys(_stored(spark, data_dir))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_domains(_stored(spark, data_dir, ["dim_person", "dim_task_definition"]))


def check_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_predicates(
        _stored(spark, data_dir, ["dim_task_definition", "fact_task_occurrence", "fact_status_change"]))


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    names = [n for n in quality.STORED if n != "fact_status_change"]
    return quality.check_lengths(_stored(spark, data_dir, names))


def data_quality_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        fail_on_violation: bool = False) -> DataFrame:
    """Violation counts per table and rule; the rows and counts are written under ``out_dir``."""
    from carestar.plans import publish

    return publish.data_quality_publish(spark, data_dir, out_dir or _scratch(spark, "data-quality"),
                                        fail_on_violation)


def person_history_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.person_history_integrity(*_t(spark, data_dir, "dim_person"))


def status_log_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.status_log_integrity(*_t(spark, data_dir, "fact_status_change"))


# Loading ----------------------------------------------------------------------------------------

def typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of every declared table read with its schema."""
    from carestar.sources.scan import typed_scan_report

    return typed_scan_report(spark, data_dir)


def clinical_batch_load(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Validate the clinical tables as one batch and append them to ``store`` (or a fresh one), or report why not."""
    from carestar.sources.load import clinical_batch_load as load

    return load(spark, data_dir, store)


def assign_uuid_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation rows, exactly as stored, with a repeatable content-derived ``row_uuid``."""
    from carestar.plans.readings import OBSERVATION_COLUMNS
    from carestar.sources.scan import read_raw

    from carestar.sources.load import assign_uuid_keys as with_uuid

    obs = read_raw(spark, data_dir, "observation").select(*OBSERVATION_COLUMNS)
    return with_uuid(obs, "row_uuid", natural_key=OBSERVATION_COLUMNS)


# Networks ---------------------------------------------------------------------------------------

def care_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    from carestar.plans import networks

    return networks.care_network_components(*_t(spark, data_dir, "encounter"))


def patient_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    from carestar.plans import networks

    return networks.patient_duplicate_groups(*_t(spark, data_dir, "patient"))


# Streaming --------------------------------------------------------------------------------------

def observation_stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly reading counts maintained by a stream over the observation files."""
    from carestar.streaming import jobs as streams

    out = _scratch(spark, "hourly-counts")
    streams.run_to_completion(streams.hourly_reading_counts(spark, data_dir, out))
    return streams.final_result(spark, out, streams.HOURLY_SCHEMA)


def encounter_stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-patient newest-visit table maintained by a stream over the encounter files."""
    from carestar.streaming import jobs as streams

    out = _scratch(spark, "latest-visit")
    streams.run_to_completion(streams.latest_visit_per_patient(spark, data_dir, out))
    return streams.final_result(spark, out, streams.LATEST_SCHEMA).select("patient_id", "encounter_date", "status")


def observation_monitoring_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitoring sessions maintained by a stream over the observation files."""
    from carestar.streaming import jobs as streams

    out = _scratch(spark, "sessions")
    streams.run_to_completion(streams.monitoring_sessions(spark, data_dir, out))
    return streams.final_result(spark, out, streams.SESSION_SCHEMA)


def status_event_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitions appended to the log by a stream over the raw status-event files."""
    from carestar.streaming import jobs as streams

    log, occ, person = _t(spark, data_dir, "fact_status_change", "fact_task_occurrence", "dim_person")
    out = _scratch(spark, "status-ingest")
    streams.run_to_completion(streams.status_event_ingest(spark, data_dir, log, occ, person, out))
    return streams.appended_rows(spark, out)


# Models -----------------------------------------------------------------------------------------

def overdue_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from carestar.plans import models

    return models.overdue_risk_model(*_t(spark, data_dir, "fact_task_occurrence", "dim_task_definition"))


def visit_cancellation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from carestar.plans import models

    return models.visit_cancellation_model(*_t(spark, data_dir, "encounter", "patient"))


# Generation and the nightly refresh -------------------------------------------------------------

def clinical_seed_generate(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Write clinical tables patterned on and as large as those in ``data_dir`` to ``out_dir``, and check them against the rules.

    Returns ``table_name, rows, violations`` per generated table; generated
    tables are valid, so violations are 0.
    """
    from pyspark.sql import functions as F

    from carestar.sources.generate import generate_clinical, learn_patterns
    from carestar.sources.load import CLINICAL
    from carestar.sources.scan import table_path

    stored = {name: read_table(spark, data_dir, name) for name in CLINICAL}
    sizes = {name: df.count() for name, df in stored.items()}
    out = out_dir or _scratch(spark, "generated")
    for name, df in generate_clinical(spark, sizes, learn_patterns(stored), seed=seed).items():
        df.write.parquet(table_path(out, name))
    tables = {name: read_table(spark, out, name) for name in CLINICAL}
    violations = quality.union_all(
        quality.row_rule_violations(tables, {quality.NOT_NULL, quality.LENGTH})
        + quality.unique_violations(tables) + quality.reference_violations(tables), spark)
    counts = violations.groupBy("table_name").agg(F.count(F.lit(1)).alias("violations"))
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.join(counts, "table_name", "left").select(
        "table_name", "rows", F.coalesce("violations", F.lit(0)).alias("violations"))


def task_star_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the nightly star refresh into new snapshots; returns rows per snapshot."""
    from carestar.plans import refresh
    from carestar.session import scratch_dir

    return refresh.task_star_refresh(spark, data_dir, out_dir or scratch_dir(spark, "star-refresh"))


# Pathways and trends ----------------------------------------------------------------------------

def practitioner_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    from carestar.plans import pathways

    return pathways.practitioner_handovers(*_t(spark, data_dir, "encounter"))


def medication_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    from carestar.plans import pathways

    return pathways.medication_switches(*_t(spark, data_dir, "medication_request"))


def patient_vital_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    from carestar.plans import pathways

    return pathways.patient_vital_trends(*_t(spark, data_dir, "observation"))


def occurrence_reopen_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from carestar.plans import pathways

    return pathways.occurrence_reopen_report(
        *_t(spark, data_dir, "fact_status_change", "fact_task_occurrence", "dim_task_definition"))


def reading_unit_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.reading_unit_mismatch(*_t(spark, data_dir, "observation"))


# Whole records and open work ---------------------------------------------------------------------

def clinical_store_load(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load the sound clinical rows into ``store`` (or a fresh one) and report those set aside."""
    from carestar.sources.store import clinical_store_load as load

    return load(spark, data_dir, store)


def patient_timeline(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every patient's events on one timeline, stored by patient under ``out_dir``."""
    from carestar.plans import records

    timeline = records.patient_timeline(*_t(spark, data_dir, "encounter", "observation", "medication_request"))
    return records.write_timeline(timeline, f"{out_dir or _scratch(spark, 'timeline')}/patient_timeline")


def patient_record_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Patients registered twice merged into one record, with all tables written anew under ``out_dir``."""
    from carestar.plans import publish

    return publish.merged_records_snapshot(spark, data_dir, out_dir or _scratch(spark, "merged-records"))


def patient_record_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each patient's whole record as one document, written as JSON lines under ``out_dir``."""
    from carestar.plans import publish

    return publish.patient_record_export(spark, data_dir, out_dir or _scratch(spark, "patient-records"))


def open_work_assignment(spark: SparkSession, data_dir: str, out_dir: str | None = None, now: dt.datetime | None = None) -> DataFrame:
    """Who gets which open occurrence that nobody holds; the fact with it is written under ``out_dir``.

    The assignment date is that of ``now``, by default the present time.
    """
    from carestar.plans import publish

    moment = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return publish.open_work_snapshot(spark, data_dir, out_dir or _scratch(spark, "open-work"), moment)


def task_flow_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences in each status at the end of every day, per priority."""
    from carestar.plans import workload

    return workload.task_flow_by_day(*_t(spark, data_dir, "fact_status_change", "dim_task_definition"))


def assignee_overdue_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each assignee's longest run of completions after the due date."""
    from carestar.plans import punctuality

    return punctuality.assignee_overdue_streaks(*_t(spark, data_dir, "fact_task_occurrence", "dim_person"))


def readmission_within_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished visits that an unplanned one followed within 30 days, per practitioner and month."""
    from carestar.plans import punctuality

    return punctuality.readmission_within_30_days(*_t(spark, data_dir, "encounter"))


def completion_time_curve(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Share of assigned work still open after each day, per priority, as known on ``as_of`` (by default today)."""
    from carestar.plans import punctuality

    return punctuality.completion_time_curve(*_t(spark, data_dir, "fact_task_occurrence", "dim_task_definition"), as_of or dt.date.today())


# Vital signs, research and retention --------------------------------------------------------------

def deterioration_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each patient's early-warning score turned critical."""
    from carestar.plans import vitals

    return vitals.deterioration_alerts(*_t(spark, data_dir, "observation"))


def medication_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean readings before and after patients start each medication."""
    from carestar.plans import vitals

    return vitals.medication_response(*_t(spark, data_dir, "medication_request", "observation"))


def co_prescribed_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of medications that the same patients got within a month."""
    from carestar.plans import pathways

    return pathways.co_prescribed_medications(*_t(spark, data_dir, "medication_request"))


def deidentified_readings_extract(spark: SparkSession, data_dir: str, secret: str, k: int = 5) -> DataFrame:
    """Numeric readings for research, under codes that only holders of ``secret`` can compute."""
    from carestar.plans import research

    return research.deidentified_readings_extract(*_t(spark, data_dir, "patient", "observation"), secret, k)


def patient_retention_purge(spark: SparkSession, data_dir: str, cutoff: dt.datetime, out_dir: str | None = None) -> DataFrame:
    """Patients not seen since ``cutoff``; they and their records are archived in a new snapshot under ``out_dir``."""
    from carestar.plans import retention

    return retention.patient_retention_purge(spark, data_dir, out_dir or _scratch(spark, "retention"), cutoff)


def calendar_dimension_build(spark: SparkSession, data_dir: str, out_dir: str | None = None, now: dt.datetime | None = None) -> DataFrame:
    """The calendar of all years that the task star uses, published with the statuses under ``out_dir``."""
    from carestar.plans import publish

    moment = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return publish.calendar_dimension_build(spark, data_dir, out_dir or _scratch(spark, "calendar"), moment)
