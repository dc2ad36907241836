"""The lasting clinical store over several batches.  All records are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carestar.sources import store
from carestar.sources.load import CLINICAL, read_committed
from carestar.sources.schema import SPECS

NOW = dt.datetime(2026, 3, 1)
DAY = dt.datetime(2025, 1, 1)


def batch_of(spark, **rows):
    """Clinical tables from short tuples: patients and practitioners by id and identifier, the others by id and parents."""
    patient = [(i, n, "Test Person", DAY + dt.timedelta(k)) for k, (i, n) in enumerate(rows.get("patient", []))]
    practitioner = [(i, n, "Test Doctor", DAY) for i, n in rows.get("practitioner", [])]
    visit = [(i, p, d, "finished") for i, p, d in rows.get("encounter", [])]
    reading = [(i, p, e, "heart rate", "70", DAY) for i, p, e in rows.get("observation", [])]
    frame = spark.createDataFrame
    return {
        "patient": frame(patient, "id string, identifier string, name string, created_at timestamp_ntz"),
        "practitioner": frame(practitioner, "id string, identifier string, name string, created_at timestamp_ntz"),
        "encounter": frame(visit, "id string, patient_id string, practitioner_id string, status string"),
        "observation": frame(reading, "id string, patient_id string, encounter_id string, type string, value string, recorded_at timestamp_ntz"),
        "medication_request": frame([], SPECS["medication_request"].schema),
    }


def ids(spark, path, name):
    return sorted(r.id for r in read_committed(spark, path, name).collect())


def rejects(df):
    return {(r.table_name, r.row_key, r.rule) for r in df.collect()}


FIRST = {
    "patient": [("P1", "a"), ("p2", "a"), ("p3", None), ("p4", "d"), ("p1", "a")][:4],
    "practitioner": [("d1", "x")],
    "encounter": [("e1", "p1", "D1"), ("e2", "p2", "d1"), ("e3", "p4", None), ("e3", "p4", "d1"), ("e4", "p4", None), ("e4", "p4", None)],
    "observation": [("o1", "p1", "e1"), ("o2", "p1", "e2"), ("o3", "p3", None), ("o4", "p4", "e4")],
}


def test_rejection_passes_from_parents_to_their_dependants(spark, tmp_path):
    found = store.store_load(spark, batch_of(spark, **FIRST), str(tmp_path), "one", NOW)
    assert rejects(found) == {("patient", "p2", "unique"), ("patient", "p3", "not_null"), ("encounter", "e2", "foreign_key"),
                              ("encounter", "e3", "unique"), ("observation", "o2", "foreign_key"), ("observation", "o3", "foreign_key")}
    assert found.where("row_key = 'e3'").count() == 2
    assert ids(spark, str(tmp_path), "patient") == ["p1", "p4"] and ids(spark, str(tmp_path), "encounter") == ["e1", "e4"]
    assert ids(spark, str(tmp_path), "observation") == ["o1", "o4"]
    kept = read_committed(spark, str(tmp_path), "encounter").first()
    assert kept.encounter_date == NOW and read_committed(spark, str(tmp_path), "patient").first().active is True


def test_later_batches_are_checked_against_the_store(spark, tmp_path):
    path = str(tmp_path)
    first = store.store_load(spark, batch_of(spark, **FIRST), path, "one", NOW)
    again = store.store_load(spark, batch_of(spark, **FIRST), path, "one", NOW)
    assert rejects(again) == rejects(first) and len(ids(spark, path, "patient")) == 2
    second = {"patient": [("p1", "a"), ("p5", "d"), ("p6", "f")], "encounter": [("e5", "p1", "d1"), ("e1", "p4", None), ("e6", "p5", None)]}
    found = store.store_load(spark, batch_of(spark, **second), path, "two", NOW + dt.timedelta(1))
    # The first row is stored already, just as it is; the visit e1 is stored with other values.
    assert rejects(found) == {("patient", "p5", "unique"), ("encounter", "e1", "unique"), ("encounter", "e6", "foreign_key")}
    assert ids(spark, path, "patient") == ["p1", "p4", "p6"] and ids(spark, path, "encounter") == ["e1", "e4", "e5"]


def test_a_stopped_load_leaves_nothing_and_can_be_sent_again(spark, tmp_path, monkeypatch):
    path, checked = str(tmp_path), store.checked_rows

    def stop_at_readings(df, name, *rest):
        if name == "observation":
            raise RuntimeError("stopped")
        return checked(df, name, *rest)

    monkeypatch.setattr(store, "checked_rows", stop_at_readings)
    with pytest.raises(RuntimeError, match="stopped"):
        store.store_load(spark, batch_of(spark, **FIRST), path, "one", NOW)
    assert all(ids(spark, path, name) == [] for name in CLINICAL)
    monkeypatch.undo()
    store.store_load(spark, batch_of(spark, **FIRST), path, "one", NOW)
    assert ids(spark, path, "patient") == ["p1", "p4"] and ids(spark, path, "observation") == ["o1", "o4"]


def test_stored_and_rejected_rows_are_the_distinct_rows_of_the_batch(spark, odd_dir, tmp_path):
    rejected = store.clinical_store_load(spark, odd_dir, str(tmp_path), NOW).groupBy("table_name").count().collect()
    rejected = {r["table_name"]: r["count"] for r in rejected}
    for name in CLINICAL:
        rows = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        lowered = rows.withColumns({c: F.lower(c) for c in SPECS[name].uuid_columns})
        assert lowered.distinct().count() == read_committed(spark, str(tmp_path), name).count() + rejected.get(name, 0)
