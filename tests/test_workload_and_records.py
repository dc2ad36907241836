"""Levelled assignment, daily flow, timelines and merged records.  All rows are made up for the tests."""

import datetime as dt
import random
from collections import Counter

import pytest

from carestar.plans import publish, records, workload
from carestar.sources.scan import read_table

NOW = dt.datetime(2026, 1, 5)
PERSON = "person_key long, person_id string, person_status string, is_current boolean"
OCCURRENCE = "occurrence_key long, status_key long, assignee_person_key long, assigned_date_key int, updated_on timestamp_ntz"


@pytest.mark.parametrize("waiting", [0, 1, 7, 60, 500])
def test_open_work_is_levelled(spark, waiting):
    rng = random.Random(waiting)
    people = [(k, f"P{k // 2}", "active" if k % 7 else "inactive", k % 2 == 1) for k in range(40)]
    # One shared account holds a third of all work.
    held = [(1000 + k, 1 + k % 2, rng.choice([3, 5, 9, 9, 21, 22, 35]), 20260101, NOW) for k in range(60)]
    held += [(2000 + k, 2, 11, 20260101, NOW) for k in range(waiting // 3)] + [(3000 + k, 3, 13, 20260101, NOW) for k in range(50)]
    free = [(k, 1 + k % 2, None, None, NOW) for k in range(waiting)]
    person, fact = spark.createDataFrame(people, PERSON), spark.createDataFrame(held + free, OCCURRENCE)
    given = {r.occurrence_key: r.assignee_person_key for r in workload.open_work_assignment(fact, person).collect()}
    assert set(given) == {r[0] for r in free}
    able = {f"P{k // 2}": k for k, _, status, current in people if current and status == "active"}
    assert set(given.values()) <= set(able.values())
    load = Counter(people[r[2]][1] for r in held if r[1] != 3) + Counter(people[k][1] for k in given.values())
    if given:
        assert max(load[people[k][1]] for k in given.values()) <= 1 + min(load[p] for p in able)
    after = workload.with_assignments(fact, workload.open_work_assignment(fact, person), NOW)
    assert after.where("status_key < 3 and assignee_person_key is null").isEmpty() and after.count() == fact.count()
    assert workload.open_work_assignment(after, person).isEmpty()
    assert after.where(f"occurrence_key < {waiting} and assigned_date_key != 20260105").isEmpty()
    assert workload.open_work_assignment(fact, person.where("person_status = 'inactive'")).isEmpty()


def test_daily_flow_counts_each_occurrence_once_a_day(spark):
    at = lambda day, hour=0: dt.datetime(2025, 1, day, hour)
    log = [(1, 1, 7, 1, at(1)), (2, 1, 7, 2, at(1, 5)), (3, 1, 7, 3, at(3)), (4, 1, 7, 1, at(5)), (5, 2, 8, 1, at(2)), (6, 3, 99, 4, at(2)),
           (7, 2, 8, 2, at(2)), *((100 + k, 4, 7, 1 + k % 2, at(4, k % 24)) for k in range(200))]
    changes = spark.createDataFrame(log, "change_key long, occurrence_key long, task_definition_key long, to_status_key long, changed_at timestamp_ntz")
    tasks = spark.createDataFrame([(7, "high"), (8, "low"), (9, "normal")], "task_definition_key long, priority string")
    found = {(r.day.day, r.priority): tuple(r)[2:] for r in workload.task_flow_by_day(changes, tasks).collect()}
    last_of_hot = max((r[4], r[0], r[3]) for r in log if r[1] == 4)[2]
    hot = (1, 0) if last_of_hot == 1 else (0, 1)
    assert [found[d, "high"] for d in range(1, 6)] == [(0, 1, 0, 1), (0, 1, 0, 1), (0, 0, 1, 1), (*hot, 1, 2), (1 + hot[0], hot[1], 0, 2)]
    assert [found[d, "low"] for d in range(1, 6)] == [(0, 0, 0, 0), *[(0, 1, 0, 1)] * 4]
    assert [found[d, None] for d in range(1, 6)] == [(0, 0, 0, 0), *[(0, 0, 0, 1)] * 4] and len(found) == 15
    assert workload.task_flow_by_day(changes.limit(0), tasks).isEmpty()


def test_one_patients_events_are_read_without_the_others(spark, sf001, tmp_path):
    tables = [read_table(spark, sf001, n) for n in ("encounter", "observation", "medication_request")]
    timeline = records.write_timeline(records.patient_timeline(*tables), f"{tmp_path}/timeline", buckets=8)
    busiest = timeline.groupBy("patient_id").count().orderBy("count", ascending=False).first()
    own = records.read_patient_events(spark, f"{tmp_path}/timeline", busiest.patient_id.upper(), buckets=8)
    assert own.count() == busiest["count"] and own.columns == timeline.columns
    plan = own._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "EqualTo(patient_id" in plan


def test_merged_records_stay_as_they_are_when_merged_again(spark, tmp_path):
    day = dt.datetime(2025, 1, 1)
    rows = [("b", "m1", "Ann", None, day), ("a", "m1", "Anne", "f", day + dt.timedelta(1)), ("c", "m1", "An", "x", day + dt.timedelta(2)),
            ("d", "m2", "Bo", None, day), ("e", None, "Cy", None, day), ("f", None, "Di", None, day)]
    patient = spark.createDataFrame(rows, "id string, identifier string, name string, gender string, created_at timestamp_ntz")
    merged = records.merged_patients(patient)
    assert sorted(map(tuple, merged.collect())) == sorted([("b", "m1", "Ann", "f", day, 3), ("d", "m2", "Bo", None, day, 1),
                                                           ("e", None, "Cy", None, day, 1), ("f", None, "Di", None, day, 1)])
    visits = spark.createDataFrame([(1, "a"), (2, "b"), (3, "zz"), (4, None)], "id long, patient_id string")
    moved = records.with_surviving_ids(visits, records.surviving_ids(patient))
    assert {r.id: r.patient_id for r in moved.collect()} == {1: "b", 2: "b", 3: "zz", 4: None}
    again = records.merged_patients(merged.drop("merged_records"))
    assert again.count() == merged.count()
    assert again.drop("merged_records").exceptAll(merged.drop("merged_records")).isEmpty()
    assert records.surviving_ids(merged).where("old_id != id").isEmpty()


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_exported_records_hold_every_row_of_known_patients(spark, request, tmp_path, folder):
    path = request.getfixturevalue(folder)
    documents = {d.id: d for d in publish.patient_record_export(spark, path, str(tmp_path)).collect()}
    patients = sorted(read_table(spark, path, "patient").collect(), key=lambda p: (p.created_at, p.identifier), reverse=True)
    assert {key: tuple(d)[:9] for key, d in documents.items()} == {p.id: tuple(p) for p in patients}
    for title, (name, fields) in records.LISTED.items():
        rows, unknown = set(read_table(spark, path, name).collect()), 0
        wanted = {key: [] for key in documents}
        for row in rows:
            if row.patient_id in wanted:
                wanted[row.patient_id].append(tuple(row[f] for f in fields))
            else:
                unknown += 1
        in_order = lambda entries: sorted(entries, key=lambda e: [(False,) if v is None else (True, v) for v in e])
        assert {key: [tuple(e) for e in d[title]] for key, d in documents.items()} == {k: in_order(v) for k, v in wanted.items()}
        assert spark.read.parquet(f"{tmp_path}/unknown_patient/{name}.parquet").count() == unknown
