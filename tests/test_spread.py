"""Integrity checks and loads spread their rows over more tasks as tables grow.  All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carestar.operators import spread
from carestar.plans import integrity, quality
from carestar.sources import store
from carestar.sources.schema import SPECS


@pytest.fixture
def visits(spark, monkeypatch):
    """900 visits, of which the last 100 have the ids of the first 100, at 20 rows a task."""
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 20)
    filled = {"id": F.format_string("e%d", F.col("n") % 800), "patient_id": F.lit("p1"), "status": F.format_string("s%d", "n")}
    return spark.range(900).withColumnRenamed("id", "n").select(
        *(filled.get(c.name, F.lit(None)).cast(c.dtype).alias(c.name) for c in SPECS["encounter"].columns))


def test_repeated_keys_are_found_over_as_many_tasks_as_the_rows_need(visits):
    found = quality.check_unique({"encounter": visits})
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count(", 45), ") == 2
    assert found.count() == 200 and found.select("row_key").distinct().count() == 100


def test_the_report_groups_its_entries_over_as_many_tasks_as_they_need(spark, visits, tmp_path):
    integrity.tagged_rows({"encounter": visits}).write.parquet(str(tmp_path / "tagged"))
    found = integrity.violations(spark.read.parquet(str(tmp_path / "tagged")))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count(", 45), ") == 2
    assert found.where("rule = 'unique:id'").count() == 200


def test_a_load_moves_whole_rows_once(spark, visits, monkeypatch):
    plans, kept = [], store._kept
    monkeypatch.setattr(store, "_kept", lambda df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or kept(df, name))
    known = {name: spark.createDataFrame([("p1",)], "id string") for name in ("patient", "practitioner")}
    empty = spark.createDataFrame([], SPECS["encounter"].schema)
    rows = store.checked_rows(visits, "encounter", empty, known, dt.datetime(2026, 3, 1))
    assert rows.where("rule = 'unique'").count() == 200 and rows.where("rule is null").count() == 700
    assert len(plans) == 1 and plans[0].count("Exchange hashpartitioning(id") == 2  # the rows, and the ids of orphans
