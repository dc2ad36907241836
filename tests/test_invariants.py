"""Laws the jobs must keep on the stored tables: error bounds, replays, all-or-nothing loads, partitioning."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carestar.functions.parse import parsed_reading_columns
from carestar.plans import dimensions, occurrences, readings
from carestar.sources import generate, load
from carestar.sources.scan import read_table
from rowsets import spark_rows

NOW = dt.datetime(2026, 2, 1)


@pytest.fixture(scope="module")
def obs(spark, sf001):
    return read_table(spark, sf001, "observation")


def test_monthly_estimates_within_two_percent(spark, sf001):
    enc = read_table(spark, sf001, "encounter")
    exact = {r.m: r.n for r in enc.where(F.col("encounter_date").isNotNull()).groupBy(
        F.date_format("encounter_date", "yyyy-MM").alias("m")).agg(F.count_distinct("patient_id").alias("n")).collect()}
    est = {r.month: r.patients_estimate for r in readings.approx_monthly_active_patients(enc).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - exact[m]) <= 0.02 * exact[m] for m in exact)


def test_quantile_estimates_within_rank_and_value_bounds(spark, obs):
    got = {r.observation_type: r for r in readings.approx_vital_quantiles(obs).collect()}
    parsed = readings.observation_value_parse(obs).where(F.col("parsed"))
    values = parsed.select("observation_type", F.coalesce(F.col("systolic").cast("double"), "numeric_value").alias("v"))
    by_type = {}
    for r in values.collect():
        by_type.setdefault(r.observation_type, []).append(r.v)
    assert got.keys() == by_type.keys()
    for kind, vs in by_type.items():
        vs.sort()
        n = len(vs)
        assert got[kind].n == n
        for q, est in ((0.5, got[kind].p50), (0.95, got[kind].p95)):
            exact_rank = max(1, -(-int(q * n * 1000) // 1000))
            exact = vs[exact_rank - 1]
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1
            assert abs(est - exact) <= 0.02 * abs(exact) or min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


def test_heavy_patients_meet_the_share_bounds(spark, obs):
    n = obs.count()
    exact = {r.patient_id: r.c for r in obs.groupBy("patient_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.patient_id: r.readings_estimate for r in readings.approx_heavy_patients(obs).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= got.keys()
    assert all(exact[p] >= 0.009 * n for p in got)
    assert all(abs(got[p] - exact[p]) <= 0.001 * n for p in got)


def test_parsing_reads_pressure_and_numbers_only(spark):
    rows = [("Blood Pressure", "142/88"), (" blood pressure", "142 / 88"), ("Blood Pressure", "142/"),
            ("Temperature", "37,2"), ("Temperature", " -1.5 "), ("Heart Rate", "n/a"), ("Heart Rate", ""),
            ("Heart Rate", "72"), ("Temperature", "37."), ("Blood Pressure", "99999999999/1")]
    df = spark.createDataFrame(rows, "type string, value string")
    cols = parsed_reading_columns("type", "value")
    got = [tuple(r) for r in df.select(*[v.alias(k) for k, v in cols.items()]).collect()]
    assert got == [
        ("blood pressure", 142, 88, None, True), ("blood pressure", 142, 88, None, True),
        ("blood pressure", None, None, None, False), ("temperature", None, None, None, False),
        ("temperature", None, None, -1.5, True), ("heart rate", None, None, None, False),
        ("heart rate", None, None, None, False), ("heart rate", None, None, 72.0, True),
        ("temperature", None, None, None, False), ("blood pressure", None, None, None, False),
    ]


def test_person_refresh_replay_changes_nothing(spark, sf001):
    person, changes = read_table(spark, sf001, "dim_person"), read_table(spark, sf001, "person_change")
    once = dimensions.person_dimension_refresh(person, changes, NOW).checkpoint()
    twice = dimensions.person_dimension_refresh(once, changes, NOW)
    assert spark_rows(twice) == spark_rows(once)
    current = once.where(F.col("is_current")).groupBy("person_id").count()
    assert current.where(F.col("count") != 1).count() == 0
    assert once.select("person_key").distinct().count() == once.count()


def test_task_refresh_replay_changes_nothing(spark, sf001):
    task, changes = read_table(spark, sf001, "dim_task_definition"), read_table(spark, sf001, "task_change")
    later = dt.datetime(2026, 3, 1)
    once = dimensions.task_definition_refresh(task, changes, NOW).checkpoint()
    twice = dimensions.task_definition_refresh(once, changes, later)
    assert spark_rows(twice) == spark_rows(once)
    rejects = dimensions.task_change_rejects(changes).count()
    valid = dimensions.winning_task_changes(changes).count()
    assert rejects + changes.count() >= valid


def test_schedule_and_status_reruns_add_nothing(spark, sf001):
    changes = read_table(spark, sf001, "task_change")
    occ = read_table(spark, sf001, "fact_task_occurrence")
    planned = occurrences.occurrence_schedule_build(changes, occ)
    extended = occ.unionByName(planned.select(
        F.lit(0).cast("long").alias("occurrence_key"), F.lit(0).cast("long").alias("task_definition_key"),
        F.lit(None).cast("long").alias("assignee_person_key"), "status_key",
        F.lit(None).cast("int").alias("assigned_date_key"), F.lit(None).cast("int").alias("due_date_key"),
        F.lit(None).cast("int").alias("completed_date_key"), "occurrence_id", "occurrence_index",
        F.lit(None).cast("int").alias("days_to_complete"), F.lit(None).cast("int").alias("days_from_assignment"),
        F.lit(False).alias("is_overdue"), F.lit(NOW).cast("timestamp_ntz").alias("created_on"),
        F.lit(NOW).cast("timestamp_ntz").alias("updated_on")))
    assert planned.count() > 0
    assert occurrences.occurrence_schedule_build(changes, extended).count() == 0

    events, log, person = (read_table(spark, sf001, n) for n in ("status_event", "fact_status_change", "dim_person"))
    new = occurrences.status_log_append(events, log, occ, person)
    appended = log.unionByName(new.select(
        F.col("event_id").alias("change_key"), *[c for c in log.columns if c not in
                                                 ("change_key", "created_on", "updated_on")],
        F.lit(NOW).cast("timestamp_ntz").alias("created_on"), F.lit(NOW).cast("timestamp_ntz").alias("updated_on")))
    assert new.count() > 0
    assert occurrences.status_log_append(events, appended, occ, person).count() == 0


@pytest.fixture(scope="module")
def patterns(spark, sf001):
    return generate.learn_patterns({name: read_table(spark, sf001, name) for name in load.CLINICAL})


def test_generated_shares_follow_the_stored_tables(spark, sf001, patterns):
    stored = read_table(spark, sf001, "observation")
    made = generate.generate_clinical(spark, {"patient": 500, "practitioner": 50, "encounter": 900, "observation": 20_000,
                                              "medication_request": 10}, patterns)["observation"]
    share = lambda df: {r[0]: r[1] / df.count() for r in df.groupBy("unit").count().collect()}
    a, b = share(stored), share(made)
    assert all(abs(a[k] - b.get(k, 0)) < 0.05 for k in a)
    top = lambda df: df.groupBy("patient_id").count().agg(F.max("count")).first()[0] / df.count()
    assert abs(top(stored) - top(made)) < 0.05


def test_rare_values_appear_at_their_share(spark, sf001):
    stored = {name: read_table(spark, sf001, name) for name in load.CLINICAL}
    row = F.col("id").cast("long")
    made_up = spark.range(20_000).select(
        F.concat(F.lit("r"), "id").alias("id"), F.when(row % 5_000 == 0, "rare").otherwise("common").alias("type"), F.lit("1").alias("value"),
        F.lit("mg").alias("unit"), F.lit(NOW).cast("timestamp_ntz").alias("recorded_at"), F.lit(None).cast("string").alias("encounter_id"),
        F.when(row % 200 == 0, "busy").otherwise(F.concat(F.lit("p"), "id")).alias("patient_id"))
    patterns = generate.learn_patterns(stored | {"observation": made_up})
    sizes = {"patient": 100_000, "practitioner": 5, "encounter": 5, "observation": 200_000, "medication_request": 5}
    made = generate.generate_clinical(spark, sizes, patterns)["observation"]
    assert 15 <= made.where("type = 'rare'").count() <= 75  # 40 expected
    assert 800 <= made.groupBy("patient_id").count().agg(F.max("count")).first()[0] <= 1_200  # 1,000 expected


def test_a_second_batch_from_one_folder_is_stored_too(spark, tmp_path, patterns):
    folder, store = str(tmp_path / "inbox"), str(tmp_path / "store")
    sizes = {"patient": 20, "practitioner": 3, "encounter": 30, "observation": 30, "medication_request": 10}
    for seed in (1, 2):
        for name, df in generate.generate_clinical(spark, sizes, patterns, seed=seed).items():
            df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
        for _ in range(2):
            assert load.clinical_batch_load(spark, folder, store).count() == 0
        assert load.read_committed(spark, store, "encounter").count() == 30 * seed
    repeated = {"patient": read_table(spark, folder, "patient")}
    found = load.validated_append(spark, repeated, store, "again", NOW)
    assert found.where("rule = 'unique:id'").count() == 20


def test_batch_load_appends_a_clean_batch_once(spark, tmp_path, patterns):
    tables = generate.generate_clinical(spark, {"patient": 40, "practitioner": 5, "encounter": 80, "observation": 90,
                                                "medication_request": 30}, patterns, seed=3)
    store = str(tmp_path / "store")
    assert load.validated_append(spark, tables, store, "b1", NOW).count() == 0
    assert load.read_committed(spark, store, "encounter").count() == 80
    assert load.validated_append(spark, tables, store, "b1", NOW).count() == 0
    assert load.read_committed(spark, store, "encounter").count() == 80


def test_rejected_batch_leaves_the_store_unchanged(spark, tmp_path, patterns):
    good = generate.generate_clinical(spark, {"patient": 20, "practitioner": 3, "encounter": 30, "observation": 30,
                                              "medication_request": 10}, patterns, seed=4)
    store = str(tmp_path / "store")
    load.validated_append(spark, good, store, "b1", NOW)
    bad = generate.generate_clinical(spark, {"patient": 20, "practitioner": 3, "encounter": 30, "observation": 30,
                                             "medication_request": 10}, patterns, seed=5)
    bad["encounter"] = bad["encounter"].withColumn("patient_id", F.lit("no-such-patient"))
    violations = load.validated_append(spark, bad, store, "b2", NOW)
    assert violations.where(F.col("rule") == "fk:patient_id").count() == 30
    assert load.read_committed(spark, store, "encounter").count() == 30
    assert load.read_committed(spark, store, "patient").count() == 20


def test_generated_tables_repeat_and_ignore_partitioning(spark, patterns):
    a = generate.generate_clinical(spark, dict.fromkeys(load.CLINICAL, 500), patterns, seed=9)["encounter"]
    b = generate.generate_clinical(spark, dict.fromkeys(load.CLINICAL, 500), patterns, seed=9)["encounter"].repartition(7)
    assert spark_rows(a) == spark_rows(b)


def test_results_survive_repartitioning(spark, sf001):
    from carestar.plans import clinical

    enc = read_table(spark, sf001, "encounter")
    assert spark_rows(clinical.cohort_retention(enc)) == spark_rows(clinical.cohort_retention(enc.repartition(13)))
    assert spark_rows(clinical.return_visits_within_30_days(enc)) == spark_rows(
        clinical.return_visits_within_30_days(enc.repartition(5, "patient_id")))


@pytest.mark.parametrize("name", ["cohort_retention", "occurrence_measures", "return_visits_within_30_days",
                                  "task_completion_by_month", "status_dwell_time", "person_dimension_refresh",
                                  "observation_monitoring_sessions", "status_log_append"])
def test_results_do_not_depend_on_the_session_time_zone(spark, sf001, name):
    from carestar.plans import jobs

    utc = spark_rows(getattr(jobs, name)(spark, sf001))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        shifted = spark_rows(getattr(jobs, name)(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_person_merge_leaves_a_clean_history(spark, data_root, sf):
    from carestar.plans import quality

    d = str(data_root / sf)
    merged = dimensions.person_dimension_refresh(read_table(spark, d, "dim_person"),
                                                 read_table(spark, d, "person_change"), NOW)
    assert quality.person_history_integrity(merged).count() == 0
