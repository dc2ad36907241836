"""Care pathways and trends: what follows what for a patient, how vitals drift, which work gets reopened.

Sequence questions use ``operators.timeline.previous_event``, which finds each
row's predecessor within (patient, time slice) windows and stitches slice
edges from one summary row per slice, so the patient with the most rows does
not serialise the job.  Trends are single aggregations (least-squares slope
via ``regr_slope``), combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions.text import norm_text
from carestar.operators.timeline import epoch_micros, previous_event
from carestar.plans.clinical import dedupe_requests
from carestar.plans.readings import observation_value_parse

MICROS_PER_DAY = 86_400_000_000


def practitioner_handovers(encounter: DataFrame) -> DataFrame:
    """Consecutive dated visits of a patient with different practitioners, counted per (from, to) pair.

    Only visits that name a practitioner take part; visits are ordered by date, then id.
    """
    visits = encounter.where(F.col("practitioner_id").isNotNull()).select(
        "id", "patient_id", "encounter_date", "practitioner_id")
    paired = previous_event(visits, "patient_id", "encounter_date", "id", ["practitioner_id"])
    moved = paired.where(F.col("prev_practitioner_id").isNotNull()
                         & (F.col("prev_practitioner_id") != F.col("practitioner_id")))
    return moved.groupBy(F.col("prev_practitioner_id").alias("from_practitioner_id"),
                         F.col("practitioner_id").alias("to_practitioner_id")).agg(
        F.count(F.lit(1)).alias("handovers"), F.count_distinct("patient_id").alias("patients"))


def medication_switches(medication_request: DataFrame) -> DataFrame:
    """Consecutive prescriptions of a patient naming different medications, counted per (from, to) pair.

    Prescriptions are one copy per id, names trimmed and lower-cased, ordered by creation time, then id.
    """
    rx = dedupe_requests(medication_request).where(F.col("created_at").isNotNull()).select(
        "id", "patient_id", "created_at", norm_text("medication_name").alias("medication"))
    paired = previous_event(rx, "patient_id", "created_at", "id", ["medication"])
    switched = paired.where(F.col("prev_medication").isNotNull() & (F.col("prev_medication") != F.col("medication")))
    return switched.groupBy(F.col("prev_medication").alias("from_medication"),
                            F.col("medication").alias("to_medication")).agg(
        F.count(F.lit(1)).alias("switches"), F.count_distinct("patient_id").alias("patients"))


def patient_vital_trends(observation: DataFrame, min_readings: int = 2) -> DataFrame:
    """Per patient and reading type: parsed readings, their span and the least-squares slope per day.

    Blood pressure uses the systolic number; unparsed readings are ignored.
    The slope is NULL when all readings share one timestamp.
    """
    parsed = observation_value_parse(observation).where(F.col("parsed"))
    points = parsed.select(
        "patient_id", "observation_type", "recorded_at",
        F.coalesce(F.col("systolic").cast("double"), F.col("numeric_value")).alias("y"),
        (epoch_micros("recorded_at") / F.lit(float(MICROS_PER_DAY))).alias("x"))
    g = points.groupBy("patient_id", "observation_type").agg(
        F.count(F.lit(1)).alias("readings"), F.min("recorded_at").alias("first_at"),
        F.max("recorded_at").alias("last_at"), F.regr_slope("y", "x").alias("slope_per_day"))
    return g.where(F.col("readings") >= min_readings)


def occurrence_reopen_report(log: DataFrame, occurrence: DataFrame, task: DataFrame) -> DataFrame:
    """Occurrences moved out of completed again, with how often and when."""
    reopened = log.where((F.col("from_status_key") == 3) & F.col("to_status_key").isin(1, 2))
    per = reopened.groupBy("occurrence_key").agg(
        F.count(F.lit(1)).alias("reopens"), F.min("changed_at").alias("first_reopened_at"),
        F.max("changed_at").alias("last_reopened_at"))
    o = occurrence.select("occurrence_key", "occurrence_id", "task_definition_key")
    t = task.select("task_definition_key", "task_code")
    return per.join(o, "occurrence_key", "inner").join(t, "task_definition_key", "left").select(
        "occurrence_key", "occurrence_id", "task_code", "reopens", "first_reopened_at", "last_reopened_at")


def co_prescribed_medications(medication_request: DataFrame, days: int = 30) -> DataFrame:
    """Pairs of medications that patients got at most ``days`` apart, with the share of either one's patients.

    A patient's prescriptions shrink to the first and last of each medication in each period of ``days``.  Those of one
    period are always near enough; those of neighbouring periods are if the last of one and the first of the other are.
    So the work depends on how many medications a patient has, not on how often they are prescribed.
    """
    width = days * MICROS_PER_DAY
    given = (medication_request.where(~norm_text("status").eqNullSafe(F.lit("cancelled")))
             .select("patient_id", norm_text("medication_name").alias("medication"), epoch_micros("created_at").alias("moment")))
    spans = given.where("moment is not null").groupBy(
        "patient_id", "medication", F.floor(F.col("moment") / F.lit(width)).alias("period")).agg(
        F.min("moment").alias("first"), F.max("moment").alias("last"))
    earlier = spans.select("patient_id", "period", F.col("medication").alias("one"), "last")
    later = spans.select("patient_id", F.col("medication").alias("other"), "first", F.explode(F.array(F.lit(0), F.lit(1))).alias("back"),
                         "period").withColumn("period", F.col("period") - F.col("back"))
    near = F.when(F.col("back") == 0, F.col("one") < F.col("other")).otherwise(
        (F.col("one") != F.col("other")) & (F.col("first") - F.col("last") <= width))
    pairs = earlier.join(later, ["patient_id", "period"]).where(near).select(
        "patient_id", F.least("one", "other").alias("medication_a"), F.greatest("one", "other").alias("medication_b")).distinct()
    together = pairs.groupBy("medication_a", "medication_b").agg(F.count(F.lit(1)).alias("patients"))
    takers = given.select("medication", "patient_id").distinct().groupBy("medication").agg(F.count("patient_id").alias("takers"))
    for side in ("a", "b"):
        mine = takers.select(F.col("medication").alias(f"medication_{side}"), F.col("takers").alias(f"takers_{side}"))
        together = together.join(mine, f"medication_{side}")
    return together.select("medication_a", "medication_b", "patients", (F.col("patients") / F.col("takers_a")).alias("share_a"),
                           (F.col("patients") / F.col("takers_b")).alias("share_b"))
