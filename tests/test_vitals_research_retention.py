"""Alerts, medication effects, research extracts, archiving and the published calendar.  All rows are made up for the tests."""

import datetime as dt
import hashlib
import hmac
import random
from collections import Counter, defaultdict

import pytest

from carestar.plans import dimensions, pathways, publish, punctuality, research, retention, vitals
from carestar.plans.readings import observation_value_parse
from carestar.sources.load import status_dimension
from carestar.sources.scan import read_raw, read_table
from carestar.sources.schema import SPECS
from carestar.sources.snapshot import published_snapshot

START = dt.datetime(2025, 3, 1)
HOUR = dt.timedelta(hours=1)


def readings(spark, rows):
    """``rows`` are (patient, type, value, time)."""
    return spark.createDataFrame([(f"r{i:05}", p, None, kind, value, None, at) for i, (p, kind, value, at) in enumerate(rows)],
                                 SPECS["observation"].schema)


def test_alerts_of_a_busy_patient_equal_a_reading_by_reading_pass(spark):
    rng = random.Random(7)
    kinds = {"heart rate": (35, 140), "respiratory rate": (7, 30), "oxygen saturation": (88, 100), "temperature": (34, 41)}
    rows = []
    for patient, count, spread in (("busy", 900, 600), ("calm", 60, 2000), ("rare", 12, 3000)):
        for _ in range(count):
            kind = rng.choice(list(kinds))
            rows.append((patient, kind, str(rng.randint(*kinds[kind])), START + rng.randrange(spread) * HOUR))
    rows += [("busy", "blood pressure", "85/50", START + 5 * HOUR), ("calm", "heart rate", "0", START), ("calm", "body weight", "80", START)]
    points = lambda kind, v: next((p for bound, p in vitals.WARNING_POINTS[kind][0] if v <= bound), vitals.WARNING_POINTS[kind][1])
    expected = []
    for patient in ("busy", "calm", "rare"):
        latest, before = {}, 0
        own = sorted((at, i, kind, int(v.split("/")[0])) for i, (p, kind, v, at) in enumerate(rows)
                     if p == patient and kind in vitals.WARNING_POINTS and v != "0")
        for k, (at, _, kind, value) in enumerate(own):
            latest[kind] = (at, points(kind, value))
            if k + 1 == len(own) or own[k + 1][0] != at:
                score = sum(p for t, p in latest.values() if at - t <= 24 * HOUR)
                if score >= 5 > before:
                    expected.append((patient, at, score))
                before = score
    found = vitals.deterioration_alerts(readings(spark, rows))
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 20
    assert vitals.deterioration_alerts(readings(spark, rows[:0])).isEmpty()


def test_a_reading_counts_until_it_is_a_day_old(spark):
    low = [("a", "oxygen saturation", "90", START), ("b", "oxygen saturation", "90", START)]
    late = [("a", "heart rate", "120", START + 24 * HOUR), ("b", "heart rate", "120", START + 24 * HOUR + dt.timedelta(seconds=1))]
    assert [tuple(r) for r in vitals.deterioration_alerts(readings(spark, low + late)).collect()] == [("a", START + 24 * HOUR, 5)]


def test_medication_windows_include_their_first_moment_only(spark):
    days = lambda n: START + dt.timedelta(days=n)
    second = dt.timedelta(seconds=1)
    rows = [("a", "heart rate", v, at) for v, at in (("60", days(-90)), ("999", days(-90) - second), ("80", days(0) - second), ("100", days(0)),
                                                     ("120", days(90) - second), ("999", days(90)))]
    rows += [("b", "heart rate", "50", days(-1)), ("b", "heart rate", "70", days(1)), ("c", "heart rate", "500", days(-1))]
    rx = [(p, p, "d", name, None, status, at) for p, name, status, at in (
        ("a", "Zorin", "active", days(0)), ("a", " zorin", "active", days(50)), ("a", "zorin", "Cancelled ", days(-50)),
        ("b", "ZORIN", "stopped", days(0)), ("c", "zorin", "active", days(0)))]
    found = vitals.medication_response(spark.createDataFrame(rx, SPECS["medication_request"].schema), readings(spark, rows))
    assert [tuple(r) for r in found.collect()] == [("zorin", "heart rate", 2, 60.0, 90.0)]


def test_medications_given_together_equal_a_comparison_of_all_prescriptions(spark):
    rng = random.Random(3)
    rx = [(rng.choice(["hot"] * 4 + [f"p{i}" for i in range(9)]), rng.choice("ABCDEFGH"), START + rng.randrange(9000) * HOUR) for _ in range(260)]
    rx += [("edge", "Y", START), ("edge", "Z", START + 720 * HOUR), ("past", "Y", START), ("past", "Z", START + 720 * HOUR + dt.timedelta(seconds=1))]
    pairs, takers = defaultdict(set), defaultdict(set)
    for p, m, at in rx:
        takers[m.lower()].add(p)
        for q, n, then in rx:
            if p == q and m < n and abs(at - then) <= 720 * HOUR:
                pairs[m.lower(), n.lower()].add(p)
    expected = {(a, b, len(p), len(p) / len(takers[a]), len(p) / len(takers[b])) for (a, b), p in pairs.items()}
    table = spark.createDataFrame([(str(i), p, "d", m, None, "active", at) for i, (p, m, at) in enumerate(rx)], SPECS["medication_request"].schema)
    assert {tuple(r) for r in pathways.co_prescribed_medications(table).collect()} == expected


def test_unfinished_work_keeps_the_curve_up(spark):
    work = [(1, 3, 20250101, 20250103), (1, 3, 20250101, 20250105), (1, 1, 20250101, None), (1, 2, 20250104, None), (1, 3, 20250101, None),
            (1, 3, 20250105, 20250101), (1, 3, 20250101, 20250201), (9, 3, 20250101, 20250101), (1, 1, None, None), (1, 1, 20250231, None)]
    fact = spark.createDataFrame(work, "task_definition_key long, status_key long, assigned_date_key int, completed_date_key int")
    tasks = spark.createDataFrame([(1, "high")], "task_definition_key long, priority string")
    curve = {(r.priority, r.day_no): r for r in punctuality.completion_time_curve(fact, tasks, dt.date(2025, 1, 7)).collect()}
    assert {key: (r.at_risk, r.completed) for key, r in curve.items()} == {("high", 2): (5, 1), ("high", 4): (3, 1), (None, 0): (1, 1)}
    assert [curve[key].share_open for key in (("high", 2), ("high", 4), (None, 0))] == pytest.approx([0.8, 0.8 * 2 / 3, 0])


def test_research_rows_name_nobody_and_hide_rare_traits(spark, odd_dir):
    patient, observation = (read_table(spark, odd_dir, n) for n in ("patient", "observation"))
    rows = research.deidentified_readings_extract(patient, observation, "s" * 80).collect()
    code = lambda text, secret: hmac.new(secret.encode(), text.encode(), hashlib.sha256).hexdigest()
    ids = {r.id for r in patient.collect()}
    assert rows and {r.patient_code for r in rows} <= {code(i, "s" * 80) for i in ids}
    traits = {r.patient_id: (r.gender, r.birth_decade) for r in research.coarse_traits(patient, 5).collect()}
    assert set(traits) == ids
    assert all(n >= 5 for pair, n in Counter(traits.values()).items() if pair != (None, None))
    first = {r.patient_id: r.first for r in observation.groupBy("patient_id").agg({"recorded_at": "min"}).toDF("patient_id", "first").collect()}
    expected = Counter((code(r.patient_id, "s" * 80), *traits[r.patient_id], r.observation_type, r.systolic, r.diastolic, r.numeric_value,
                        r.recorded_at and (r.recorded_at.date() - first[r.patient_id].date()).days)
                       for r in observation_value_parse(observation).where("parsed").collect() if r.patient_id in ids)
    assert Counter(map(tuple, rows)) == expected
    other = research.deidentified_readings_extract(patient, observation, "other").select("patient_code").distinct().collect()
    assert not {r.patient_code for r in rows} & {r.patient_code for r in other}


def test_archiving_loses_no_row_and_leaves_no_reference(spark, odd_dir, tmp_path, monkeypatch):
    cutoff, out = dt.datetime(2025, 1, 1), f"{tmp_path}/purge"
    with monkeypatch.context() as patch:
        def stop(*_):
            raise RuntimeError("stopped")
        patch.setattr(retention, "publish_snapshot", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            retention.patient_retention_purge(spark, odd_dir, out, cutoff)
    assert published_snapshot(spark, out) is None
    expired = retention.patient_retention_purge(spark, odd_dir, out, cutoff)
    gone = {r.patient_id for r in expired.collect()}
    folder = published_snapshot(spark, out)
    assert gone
    sides = lambda name: [read_raw(spark, f"{folder}/{side}", name) for side in ("archive", "remaining")]
    for name in retention.ACTIVITY:
        archived, kept = sides(name)
        given = read_raw(spark, odd_dir, name)
        both, hidden = archived.unionByName(kept), ["encounter_id"] if name == "observation" else []
        assert both.drop(*hidden).exceptAll(given.drop(*hidden)).isEmpty() and both.count() == given.count()
        owner = "id" if name == "patient" else "patient_id"
        assert {(r[owner] or "").lower() for r in archived.collect()} <= gone
        assert not {(r[owner] or "").lower() for r in kept.collect()} & gone
    visits = {r.id.lower() for r in sides("encounter")[0].collect()}
    left = [r.encounter_id for r in sides("observation")[1].collect()]
    assert visits and not {(v or "").lower() for v in left} & visits
    assert retention.patient_retention_purge(spark, f"{folder}/remaining", f"{tmp_path}/again", cutoff).isEmpty()


def test_readings_of_other_patients_lose_archived_visits(spark):
    rows = spark.createDataFrame([("1", "V1"), ("2", "v2"), ("3", None), (None, "v1")], "id string, encounter_id string")
    visits = spark.createDataFrame([("v1",), ("V1",), (None,)], "id string")
    assert {tuple(r) for r in retention.without_archived_visits(rows, visits).collect()} == {("1", None), ("2", "v2"), ("3", None), (None, None)}


def test_calendar_and_statuses_appear_together_or_not_at_all(spark, odd_dir, tmp_path):
    now, out = dt.datetime(2026, 2, 1), f"{tmp_path}/calendar"
    calendar = publish.calendar_dimension_build(spark, odd_dir, out, now)
    good = published_snapshot(spark, out)
    assert read_table(spark, good, "dim_occurrence_status").count() == 3 and calendar.count() >= 365
    for column, fault in (("quarter", "cast(5 as smallint)"), ("day_name", "cast(null as string)"), ("full_date", "date'2025-01-01'")):
        with pytest.raises(publish.QualityFailure, match=column):
            publish.calendar_publish(calendar.selectExpr("* except (%s)" % column, f"{fault} as {column}"), status_dimension(spark, now), out)
    wrong = status_dimension(spark, now).replace("completed", "finished", "status_code")
    with pytest.raises(publish.QualityFailure, match="status_code"):
        publish.calendar_publish(calendar, wrong, out)
    assert published_snapshot(spark, out) == good


def test_years_come_from_valid_keys_only(spark):
    fact = spark.createDataFrame([(20240230, None, 20250601), (None, None, None)], "assigned_date_key int, due_date_key int, completed_date_key int")
    log = spark.createDataFrame([(20231231,), (7,)], "change_date_key int")
    assert dimensions.used_years(fact, log) == (dt.date(2023, 1, 1), dt.date(2025, 12, 31))
    assert dimensions.used_years(fact.limit(0), log.limit(0)) is None
