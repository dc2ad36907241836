"""Small hand-built tables whose answers are derived by hand, one odd case per row."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carestar.plans import clinical, dimensions, occurrences, quality, reporting
from carestar.sources.load import apply_defaults
from carestar.sources.scan import conform
from carestar.sources.schema import SPECS


def table(spark, name, rows):
    """A conformed table from dicts; columns not given are NULL."""
    spec = SPECS[name]
    data = [tuple(r.get(c) for c in spec.names) for r in rows]
    return conform(spark.createDataFrame(data, spec.schema), name)


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


@pytest.fixture(scope="module")
def clinic(spark):
    patients = table(spark, "patient", [
        {"id": f"p{i}", "identifier": f"m{i}", "name": f"P {i}", "active": a}
        for i, a in [(1, True), (2, True), (3, False), (4, None), (5, True), (6, True)]])
    practitioners = table(spark, "practitioner", [{"id": f"d{i}", "identifier": f"n{i}", "name": f"D {i}"}
                                                  for i in (1, 2, 3)])
    visits = table(spark, "encounter", [
        {"id": "e1", "patient_id": "p1", "practitioner_id": "d1", "encounter_date": ts("2024-08-31 10:00:00"),
         "status": "finished"},
        {"id": "e2", "patient_id": "p1", "practitioner_id": "d2", "encounter_date": ts("2025-02-28 10:00:00"),
         "status": "finished"},
        {"id": "e3", "patient_id": "p2", "practitioner_id": "d1", "encounter_date": ts("2024-08-31 10:00:00"),
         "status": "finished"},
        {"id": "e4", "patient_id": "p2", "practitioner_id": None, "encounter_date": ts("2025-02-28 10:00:01"),
         "status": "planned"},
        {"id": "e5", "patient_id": "p3", "practitioner_id": "d1", "encounter_date": ts("2024-09-15 09:00:00"),
         "status": "finished"},
        {"id": "e6", "patient_id": "p3", "practitioner_id": "d1", "encounter_date": ts("2024-09-15 09:00:00"),
         "status": "cancelled"},
        {"id": "e7", "patient_id": "p4", "practitioner_id": "d2", "encounter_date": None, "status": "planned"},
    ])
    readings = table(spark, "observation", [
        {"id": "o1", "patient_id": "p1", "encounter_id": "e1", "type": "Heart Rate", "value": "70", "unit": "bpm"},
        {"id": "o2", "patient_id": "p1", "encounter_id": None, "type": "Heart Rate", "value": "71", "unit": None},
        {"id": "o3", "patient_id": "p2", "encounter_id": "e3", "type": "Heart Rate", "value": "72", "unit": "bpm"},
    ])
    scripts = table(spark, "medication_request", [
        {"id": m, "patient_id": p, "practitioner_id": d, "medication_name": n, "status": "active"}
        for m, p, d, n in [("m1", "p1", "d1", "Aspirin"), ("m2", "p5", "d1", "Aspirin"),
                           ("m3", "p5", "d2", "Metformin"), ("m4", "p2", "d2", "Ibuprofen"),
                           ("m5", "p3", "d1", "Lisinopril")]])
    return patients, practitioners, visits, readings, scripts


def ids(df, col="id"):
    return sorted(r[col] for r in df.collect())


def test_clinical_edge_answers(clinic):
    patients, practitioners, visits, readings, scripts = clinic
    assert ids(clinical.active_patients(patients)) == ["p1", "p2", "p5", "p6"]
    assert sorted(r.encounter_date for r in clinical.patient_encounters(visits, "P1").collect()) == [
        ts("2024-08-31 10:00:00"), ts("2025-02-28 10:00:00")]
    assert sorted(r.value for r in clinical.patient_observations(readings, "P1").collect()) == ["70", "71"]
    latest = {r.patient_id: (r.encounter_date, r.status) for r in clinical.latest_encounter(visits).collect()}
    assert latest == {"p1": (ts("2025-02-28 10:00:00"), "finished"), "p2": (ts("2025-02-28 10:00:01"), "planned"),
                      "p3": (ts("2024-09-15 09:00:00"), "cancelled"), "p4": (None, "planned")}
    assert ids(clinical.multi_practitioner_patients(visits), "patient_id") == ["p1"]
    assert ids(clinical.top_medications(scripts), "medication_name") == ["Aspirin", "Ibuprofen", "Lisinopril"]
    assert ids(clinical.non_prescribers(practitioners, scripts)) == ["d3"]
    assert clinical.avg_encounters(visits).first()[0] == 1
    assert clinical.avg_encounters(visits, exact=True).first()[0] == 1.75
    pairs = sorted((r.id, r.rx_id) for r in clinical.prescribed_without_encounter(patients, scripts, visits).collect())
    assert pairs == [("p5", "m2"), ("p5", "m3")]
    assert ids(clinical.prescribed_without_encounter(patients, scripts, visits, per_patient=True)) == ["p5"]
    assert [tuple(r) for r in clinical.cohort_retention(visits).collect()] == [("2024-08", 1)]
    rate = {r.first_encounter_date_month: (r.cohort_size, r.retained, r.retention_pct)
            for r in clinical.cohort_retention_rate(visits).collect()}
    assert rate == {"2024-08": (2, 1, Decimal("50.0")), "2024-09": (1, 0, Decimal("0.0"))}


def test_average_of_no_visits_is_null(spark, clinic):
    visits = clinic[2].where(F.lit(False))
    assert clinical.avg_encounters(visits).collect()[0][0] is None
    assert clinical.avg_encounters(visits, exact=True).collect()[0][0] is None


@pytest.fixture(scope="module")
def star(spark):
    now = ts("2025-06-01 00:00:00")
    people = table(spark, "dim_person", [
        {"person_key": 1, "person_id": "A", "first_name": "Ann", "last_name": "Lee", "department": "Ops",
         "is_current": False},
        {"person_key": 2, "person_id": "A", "first_name": "Ann", "last_name": "Lee", "department": "Finance",
         "is_current": True},
        {"person_key": 3, "person_id": "B", "first_name": "Bo", "last_name": "Kim", "department": "Ops",
         "is_current": True},
        {"person_key": 4, "person_id": "C", "first_name": "Bo", "last_name": "Kim", "department": "Ops",
         "is_current": True},
    ])
    tasks = table(spark, "dim_task_definition", [
        {"task_definition_key": 1, "task_code": "T1", "task_title": "Report", "cadence": "weekly",
         "max_occurrences": 6, "priority": "high", "is_active": True},
        {"task_definition_key": 2, "task_code": "T2", "task_title": "Other", "cadence": "once",
         "max_occurrences": 1, "priority": "low", "is_active": True},
    ])
    occ = table(spark, "fact_task_occurrence", [
        {"occurrence_key": k, "task_definition_key": 1, "assignee_person_key": p, "status_key": s,
         "occurrence_id": f"T1-OCC-{k:02d}", "occurrence_index": k, "days_from_assignment": a,
         "days_to_complete": c, "is_overdue": o, "created_on": now, "updated_on": now}
        for k, p, s, a, c, o in [(1, 1, 3, 5, 2, True), (2, 3, 3, 2, 0, False), (3, 4, 3, 3, 1, True),
                                 (4, None, 1, None, None, False), (5, 2, 2, None, None, True),
                                 (6, 3, 1, None, None, False)]])
    log = table(spark, "fact_status_change", [
        {"change_key": i, "occurrence_key": 2, "task_definition_key": 1, "changed_by_person_key": by,
         "from_status_key": f, "to_status_key": t, "changed_at": ts(f"2025-01-0{i} 09:00:00"), "change_date_key": None}
        for i, by, f, t in [(1, None, None, 1), (2, 1, 1, 2), (3, 3, 2, 3)]])
    return people, tasks, occ, log


def test_view_edge_answers(star):
    people, tasks, occ, log = star
    detail = reporting.occurrence_detail(occ, tasks, people).collect()
    assert len(detail) == 6
    blanks = sorted(r.occurrence_id for r in detail if r.assignee_name == " ")
    assert blanks == ["T1-OCC-01", "T1-OCC-04"]
    assert all(r.department is None for r in detail if r.assignee_name == " ")

    current = [tuple(r) for r in reporting.person_completion_time(occ, tasks, people).collect()]
    assert current == [("Bo Kim", "Ops", "Report", "weekly", 2, 2, Decimal("2.5"), 3, Decimal("0.5"), 1)]
    versioned = sorted(tuple(r) for r in reporting.person_completion_time(occ, tasks, people, False).collect())
    assert versioned == [("Ann Lee", "Ops", "Report", "weekly", 1, 5, Decimal("5.0"), 5, Decimal("2.0"), 1),
                         ("Bo Kim", "Ops", "Report", "weekly", 2, 2, Decimal("2.5"), 3, Decimal("0.5"), 1)]

    summary = {r.task_code: tuple(r)[5:] for r in reporting.task_summary(tasks, occ).collect()}
    assert summary["T1"] == (6, 3, 1, 2, Decimal("50.0"), 3, Decimal("3.3"))
    assert summary["T2"] == (0, 0, 0, 0, None, 0, None)

    trail = sorted(reporting.status_audit_trail(log, occ, tasks, people).collect(), key=lambda r: r.changed_at)
    assert len(trail) == 3
    assert trail[0].from_status is None
    assert [r.changed_by for r in trail] == [" ", " ", "Bo Kim"]


@pytest.mark.parametrize("s,n,want", [(9, 4, "2.3"), (562_499, 250_000, "2.2"), (100, 16, "6.3"),
                                      (-9, 4, "-2.3"), (0, 0, None)])
def test_rounding_is_once_and_half_away_from_zero(spark, s, n, want):
    from carestar.functions.numbers import rounded_mean_tenths

    got = spark.range(1).select(rounded_mean_tenths(F.lit(s), F.lit(n)).alias("x")).first().x
    assert got == (Decimal(want) if want else None)


def test_defaults_fill_only_omitted_columns(spark):
    now = ts("2026-02-01 00:00:00")
    omitted = spark.createDataFrame([("x", "m", "n")], "id string, identifier string, name string")
    explicit = spark.createDataFrame([("x", "m", "n", None)], "id string, identifier string, name string, active boolean")
    assert apply_defaults(omitted, "patient", now).first().active is True
    assert apply_defaults(omitted, "patient", now).first().created_at == now
    assert apply_defaults(explicit, "patient", now).first().active is None


def test_each_planted_fault_is_reported_once(spark):
    now = ts("2025-01-01 00:00:00")
    tables = {
        "patient": table(spark, "patient", [{"id": "p1", "identifier": "m1", "name": None},
                                            {"id": "p2", "identifier": "m2", "name": "n", "gender": "x" * 11}]),
        "practitioner": table(spark, "practitioner", [{"id": "d1", "identifier": "n1", "name": "D"}]),
        "encounter": table(spark, "encounter", [
            {"id": "e1", "patient_id": "zz", "practitioner_id": "d1", "status": "finished"},
            {"id": "e2", "patient_id": "P2", "practitioner_id": None, "status": "finished"}]),
        "dim_task_definition": table(spark, "dim_task_definition", [
            {"task_definition_key": k, "task_code": "T", "task_title": "t", "cadence": c, "max_occurrences": 1,
             "priority": "low", "is_active": True, "created_on": now, "updated_on": now}
            for k, c in [(1, "weekly"), (2, "yearly")]]),
        "fact_task_occurrence": table(spark, "fact_task_occurrence", [
            {"occurrence_key": 1, "task_definition_key": 1, "status_key": 1, "occurrence_id": "T-OCC-01",
             "occurrence_index": 1, "days_to_complete": None, "is_overdue": False, "created_on": now,
             "updated_on": now}]),
        "fact_status_change": table(spark, "fact_status_change", [
            {"change_key": 1, "occurrence_key": 1, "task_definition_key": 1, "from_status_key": 2,
             "to_status_key": 2, "changed_at": now, "created_on": now, "updated_on": now}]),
    }
    got = sorted(tuple(r) for r in quality.all_violations(tables).collect())
    assert got == sorted([
        ("patient", "not_null:name", "p1"),
        ("patient", "length:gender", "p2"),
        ("encounter", "fk:patient_id", "e1"),
        ("dim_task_definition", "unique:task_code", "1"),
        ("dim_task_definition", "unique:task_code", "2"),
        ("dim_task_definition", "domain:cadence", "2"),
        ("fact_status_change", "check:status_differs", "1"),
    ])


def test_calendar_weeks_start_on_sunday(spark):
    cal = {r.full_date: r for r in dimensions.date_dimension(spark, dt.date(2025, 1, 4), dt.date(2025, 1, 5)).collect()}
    sat, sun = cal[dt.date(2025, 1, 4)], cal[dt.date(2025, 1, 5)]
    assert (sat.day_of_week, sat.week_of_year, sat.is_weekend, sat.date_key) == (7, 1, True, 20250104)
    assert (sun.day_of_week, sun.week_of_year, sun.is_weekend, sun.day_name) == (1, 2, True, "Sunday")


def test_person_merge_drops_repeats_and_closes_versions(spark):
    now = ts("2026-02-01 00:00:00")
    empty = table(spark, "dim_person", [])
    changes = table(spark, "person_change", [
        {"person_id": "A", "effective_date": dt.date(2025, m, 1), "first_name": "Ann", "last_name": "Lee",
         "department": d, "person_status": "active"}
        for m, d in [(1, "Ops"), (2, "Ops"), (3, "Finance")]] + [
        {"person_id": "A", "effective_date": dt.date(2025, 3, 1), "first_name": "Ann", "last_name": "Lee",
         "department": "Finance", "person_status": "active"}])
    merged = sorted(dimensions.person_dimension_refresh(empty, changes, now).collect(), key=lambda r: r.effective_date)
    assert [(r.department, r.expiry_date, r.is_current, r.person_key) for r in merged] == [
        ("Ops", dt.date(2025, 2, 28), False, 1), ("Finance", dt.date(9999, 12, 31), True, 2)]
    again = dimensions.person_dimension_refresh(spark.createDataFrame(merged, SPECS["dim_person"].schema), changes, now)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in merged)


def test_schedule_offsets_each_occurrence_from_the_start(spark):
    now = ts("2025-12-01 00:00:00")
    changes = table(spark, "task_change", [
        {"task_code": "M", "task_title": "m", "cadence": "monthly", "max_occurrences": 3,
         "start_date": dt.date(2025, 1, 31), "changed_at": now},
        {"task_code": "D", "task_title": "d", "cadence": "daily", "max_occurrences": 100,
         "start_date": dt.date(2025, 1, 1), "changed_at": now},
        {"task_code": "X", "task_title": "x", "cadence": "yearly", "max_occurrences": 2,
         "start_date": dt.date(2025, 1, 1), "changed_at": now}])
    built = occurrences.occurrence_schedule_build(changes, table(spark, "fact_task_occurrence", [])).collect()
    monthly = sorted(r.due_date for r in built if r.task_code == "M")
    assert monthly == [dt.date(2025, 1, 31), dt.date(2025, 2, 28), dt.date(2025, 3, 31)]
    daily = sorted((r.occurrence_index, r.occurrence_id) for r in built if r.task_code == "D")
    assert len(daily) == 100 and daily[-1][1] == "D-OCC-100" and daily[0][1] == "D-OCC-01"
    assert not [r for r in built if r.task_code == "X"]


def test_measures_clamp_early_completion(spark):
    from carestar.functions.dates import key_to_date

    df = spark.createDataFrame([(20250101, 20250110, 20250108)], "a int, d int, c int")
    plain = occurrences.measures(key_to_date("a"), key_to_date("d"), key_to_date("c"))
    signed = occurrences.measures(key_to_date("a"), key_to_date("d"), key_to_date("c"), signed=True)
    r = df.select(*[v.alias(k) for k, v in plain.items()], signed["days_to_complete"].alias("s")).first()
    assert (r.days_from_assignment, r.days_to_complete, r.s, r.is_overdue) == (7, 0, -2, False)


def test_status_replay_keeps_real_transitions_only(spark):
    now = ts("2026-01-05 00:00:00")
    occ = table(spark, "fact_task_occurrence", [
        {"occurrence_key": 1, "task_definition_key": 1, "status_key": 1, "occurrence_id": "T-OCC-01",
         "occurrence_index": 1, "is_overdue": False, "created_on": now, "updated_on": now}])
    events = table(spark, "status_event", [
        {"event_id": i, "occurrence_id": "T-OCC-01", "status_code": c, "changed_at": ts(f"2026-01-0{i} 08:00:00")}
        for i, c in [(1, "not_started"), (2, " Not_Started"), (3, "in_progress"), (4, "completed"),
                     (5, "in_progress")]] + [
        {"event_id": 6, "occurrence_id": "T-OCC-01", "status_code": "done", "changed_at": ts("2026-01-06 08:00:00")},
        {"event_id": 7, "occurrence_id": "nope", "status_code": "completed", "changed_at": ts("2026-01-06 08:00:00")}])
    rows = sorted(occurrences.status_log_append(events, table(spark, "fact_status_change", []), occ,
                                                table(spark, "dim_person", [])).collect(), key=lambda r: r.event_id)
    assert [(r.from_status_key, r.to_status_key) for r in rows] == [(None, 1), (1, 2), (2, 3)]
    _, bad = occurrences.resolve_events(events, occ)
    assert sorted(r.reason for r in bad.collect()) == ["unknown_occurrence", "unknown_status"]


def test_statuses_and_model_description(spark):
    from carestar.sources.load import status_dimension
    from carestar.sources.schema import describe_model

    statuses = status_dimension(spark, ts("2025-01-01 00:00:00")).collect()
    assert [(r.status_key, r.is_terminal, r.is_active) for r in statuses] == [(1, False, False), (2, False, False),
                                                                               (3, True, False)]
    assert describe_model(spark).where(F.col("table_name") == "dim_person").count() > 3
