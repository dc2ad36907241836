"""Physical plans: work stays in the JVM, joins are keyed, scans read only what they need."""

import pytest

from carestar.plans import dimensions, jobs, occurrences, quality
from carestar.sources.scan import read_table


def _t(spark, d, *names):
    return [read_table(spark, d, n) for n in names]


# Jobs that publish their result return it read back from the written files; their plans are checked here.
PLANNED = {
    "status_log_append": lambda spark, d: occurrences.status_log_append(
        *_t(spark, d, "status_event", "fact_status_change", "fact_task_occurrence", "dim_person")),
    "occurrence_schedule_build": lambda spark, d: occurrences.occurrence_schedule_build(
        *_t(spark, d, "task_change", "fact_task_occurrence")),
    "occurrence_status_refresh": lambda spark, d: occurrences.occurrence_status_refresh(
        *_t(spark, d, "fact_task_occurrence", "fact_status_change")),
    "person_dimension_refresh": lambda spark, d: dimensions.person_dimension_refresh(
        *_t(spark, d, "dim_person", "person_change")),
    "data_quality_report": lambda spark, d: quality.data_quality_report(
        {n: read_table(spark, d, n) for n in quality.STORED}),
}


def plan_of(spark, d, name):
    fn = PLANNED.get(name) or getattr(jobs, name)
    return fn(spark, d)

BATCH_JOBS = [
    "active_patients", "patient_encounters", "patient_observations", "latest_encounter",
    "multi_practitioner_patients", "top_medications", "non_prescribers", "avg_encounters", "avg_encounters_exact",
    "prescribed_without_encounter", "prescribed_without_encounter_per_patient", "cohort_retention",
    "cohort_retention_rate", "patient_activity_summary", "practitioner_workload", "monthly_encounter_volume",
    "medication_usage", "observation_value_parse", "latest_observation_per_type", "return_visits_within_30_days",
    "observation_monitoring_sessions", "approx_monthly_active_patients", "approx_vital_quantiles",
    "occurrence_detail", "occurrence_detail_versioned", "person_completion_time", "task_summary",
    "status_audit_trail", "task_completion_by_month", "department_workload", "overdue_open_occurrences",
    "assignee_history_workload", "status_transition_matrix", "status_dwell_time", "person_version_as_of",
    "occurrence_measures", "assign_occurrences", "occurrence_schedule_build", "status_log_append",
    "occurrence_status_refresh", "check_not_null", "check_unique", "check_foreign_keys", "check_domains",
    "check_predicates", "check_lengths", "data_quality_report", "person_history_integrity", "status_log_integrity",
    "practitioner_handovers", "medication_switches", "patient_vital_trends", "occurrence_reopen_report",
    "reading_unit_mismatch", "person_dimension_refresh",
]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_python_and_no_cartesian_product(spark, sf001, name):
    plan = physical(plan_of(spark, sf001, name))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


@pytest.mark.parametrize("name", ["status_log_integrity", "return_visits_within_30_days", "status_dwell_time",
                                  "observation_monitoring_sessions", "status_log_append", "practitioner_handovers"])
def test_no_window_runs_in_a_single_partition(spark, sf001, name):
    plan = physical(plan_of(spark, sf001, name))
    assert "Window" in plan
    assert "SinglePartition" not in plan


def test_scans_read_only_the_needed_columns(spark, sf001):
    plan = physical(jobs.latest_encounter(spark, sf001))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    read = " ".join(schema)
    assert "encounter_date" in read and "reason" not in read and "created_at" not in read


def test_filters_reach_the_scan(spark, sf001):
    plan = physical(jobs.active_patients(spark, sf001))
    assert "PushedFilters: [IsNotNull(active), EqualTo(active,true)]" in plan
    plan = physical(jobs.overdue_open_occurrences(spark, sf001))
    assert "PushedFilters: [In(status_key, [1,2])" in plan or "In(status_key" in plan


def test_overdue_report_pushes_the_due_date_into_the_scan(spark, sf001):
    plan = jobs.overdue_open_occurrences(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "LessThan(due_date_key,20260101)" in plan
