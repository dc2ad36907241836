"""Readings: parsing values, latest per type, monitoring sessions and approximate statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.functions.dates import month_text
from carestar.functions.parse import parsed_reading_columns
from carestar.functions.text import norm_text
from carestar.operators.heavy import heavy_hitters
from carestar.operators.latest import latest_by
from carestar.operators.timeline import gap_sessions

OBSERVATION_COLUMNS = ["id", "patient_id", "encounter_id", "type", "value", "unit", "recorded_at"]


def distinct_readings(observation: DataFrame) -> DataFrame:
    """Readings with redelivered copies (rows equal in id) collapsed to one."""
    return observation.dropDuplicates(["id"])


def observation_value_parse(observation: DataFrame) -> DataFrame:
    """Reading text as numbers: systolic and diastolic for blood pressure, one number otherwise."""
    parsed = parsed_reading_columns("type", "value")
    return distinct_readings(observation).select(
        "id", "patient_id", *[v.alias(k) for k, v in parsed.items()], "recorded_at")


def latest_observation_per_type(observation: DataFrame) -> DataFrame:
    """Each patient's newest reading of each type (type trimmed and lower-cased); ties to the greatest id."""
    typed = observation.withColumn("observation_type", norm_text("type"))
    picked = latest_by(typed, ["patient_id", "observation_type"], ["recorded_at", "id"], ["value", "unit"])
    return picked.select("patient_id", "observation_type", "id", "value", "unit", "recorded_at")


def observation_monitoring_sessions(observation: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each patient's readings grouped into sessions split by gaps longer than ``gap_minutes``."""
    readings = distinct_readings(observation).select("patient_id", "recorded_at")
    sessions = gap_sessions(readings, "patient_id", "recorded_at", gap_minutes * 60)
    return sessions.select("patient_id", "session_start", "session_end", F.col("rows").alias("readings"))


def approx_monthly_active_patients(encounter: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct patients with a dated visit per month.

    Uses the DataSketches HyperLogLog aggregate: a compact binary sketch per
    month and task, merged after the shuffle.  With ``lg_config_k = 16`` the
    relative standard error is about 0.4%, so the 2% error bound sits at five
    standard errors; small months are counted exactly by the sketch's list
    mode.  Sketches are mergeable, so stored monthly sketches can be unioned
    later without rescanning visits.
    """
    dated = encounter.where(F.col("encounter_date").isNotNull())
    sketch = F.hll_sketch_agg("patient_id", lg_config_k)
    return dated.groupBy(month_text("encounter_date").alias("month")).agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("patients_estimate"))


def approx_vital_quantiles(observation: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per reading type: exact count of parsed values and estimated nearest-rank p50 and p95.

    Blood pressure uses the systolic number.  ``percentile_approx`` returns a
    value from the data whose rank error is at most ``n / accuracy``.
    """
    parsed = observation_value_parse(observation).where(F.col("parsed"))
    values = parsed.select("observation_type", F.coalesce(
        F.col("systolic").cast("double"), F.col("numeric_value")).alias("v"))
    q = F.percentile_approx("v", [0.5, 0.95], accuracy)
    out = values.groupBy("observation_type").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("observation_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def approx_heavy_patients(observation: DataFrame, share: float = 0.01, counters: int = 1000) -> DataFrame:
    """Patients with at least ``share`` of all readings (copies included), with their counts.

    Candidates come from mergeable Misra-Gries summaries of ``counters``
    entries per partition, so no task keeps more than that many counters; the
    few candidates are then recounted exactly.
    """
    return heavy_hitters(observation.select("patient_id"), "patient_id", share, counters).select(
        "patient_id", F.col("count").cast("double").alias("readings_estimate"))


# The standard unit of each reading type.
EXPECTED_UNITS = {
    "blood glucose": "mg/dL",
    "blood pressure": "mmHg",
    "body weight": "kg",
    "heart rate": "bpm",
    "oxygen saturation": "%",
    "respiratory rate": "/min",
    "temperature": "°C",
}


def expected_unit(type_col: str = "type") -> Column:
    """The standard unit of a reading type (trimmed, lower-cased); NULL for a type without one."""
    kind = norm_text(type_col)
    expr = None
    for name, unit in EXPECTED_UNITS.items():
        expr = F.when(kind == name, F.lit(unit)) if expr is None else expr.when(kind == name, F.lit(unit))
    return expr


def reading_unit_mismatch(observation: DataFrame) -> DataFrame:
    """Readings whose unit is not their type's standard unit, per type and unit, to route for correction.

    Copies count once; readings without a unit or of a type without a
    standard unit are left out.
    """
    rows = distinct_readings(observation).select(
        norm_text("type").alias("observation_type"), "unit", "patient_id", expected_unit().alias("expected_unit"))
    wrong = rows.where(F.col("unit").isNotNull() & F.col("expected_unit").isNotNull()
                       & (F.col("unit") != F.col("expected_unit")))
    return wrong.groupBy("observation_type", "unit", "expected_unit").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("patient_id").alias("patients"))
