"""What vital signs say: patients who get worse, and readings before and after a medication."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions.text import norm_text
from carestar.operators.timeline import MICROS_PER_SECOND, epoch_micros, previous_event
from carestar.plans.readings import observation_value_parse

DAY = 86_400 * MICROS_PER_SECOND

#: Early-warning points of a reading: those of the first upper bound that it doesn't exceed, else the last number.
WARNING_POINTS = {
    "respiratory rate": ([(8, 3), (11, 1), (20, 0), (24, 2)], 3),
    "oxygen saturation": ([(91, 3), (93, 2), (95, 1)], 0),
    "blood pressure": ([(90, 3), (100, 2), (110, 1), (219, 0)], 3),
    "heart rate": ([(40, 3), (50, 1), (90, 0), (110, 1), (130, 2)], 3),
    "temperature": ([(35, 3), (36, 1), (38, 0), (39, 1)], 2),
}


def vital_values(observation: DataFrame, highest: float = 1000) -> DataFrame:
    """``id, patient_id, observation_type, value, recorded_at`` of readings above 0 and up to ``highest``.

    Blood pressure counts with its systolic number.
    """
    value = F.coalesce(F.col("systolic").cast("double"), F.col("numeric_value"))
    parsed = observation_value_parse(observation).where("parsed and recorded_at is not null")
    return parsed.select("id", "patient_id", "observation_type", value.alias("value"), "recorded_at").where(
        (F.col("value") > 0) & (F.col("value") <= highest))


def _points(kind: str) -> Column:
    bounds, beyond = WARNING_POINTS[kind]
    steps = reduce(lambda when, step: when.when(F.col("value") <= step[0], step[1]), bounds, F)
    return steps.otherwise(beyond)


def deterioration_alerts(observation: DataFrame, alarm: int = 5) -> DataFrame:
    """``patient_id, alert_at, score`` whenever a patient's early-warning score rises to ``alarm`` or more.

    The score adds the points of the latest reading of each vital sign, if it is at most a day old.  So each day of a
    patient needs only the day before it, and a patient who is monitored all the time is spread over as many tasks as
    they have days.
    """
    kinds = list(WARNING_POINTS)
    of_kind = lambda kind: F.when(F.col("observation_type") == kind, F.struct("id", _points(kind).alias("points")))
    moments = (vital_values(observation).where(F.col("observation_type").isin(kinds)).groupBy("patient_id", "recorded_at")
               .agg(*[F.max(of_kind(kind)).getField("points").alias(kind) for kind in kinds])
               .withColumn("moment", epoch_micros("recorded_at")))
    day = F.floor(F.col("moment") / F.lit(DAY))
    seen = moments.withColumn("later", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("day", day + F.col("later"))
    so_far = Window.partitionBy("patient_id", "day").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    latest = lambda kind: F.last(F.when(F.col(kind).isNotNull(), F.struct("moment", F.col(kind).alias("points"))), True).over(so_far)
    dated = seen.select("patient_id", "recorded_at", "moment", "later", *[latest(kind).alias(kind) for kind in kinds])
    fresh = lambda kind: F.when(F.col("moment") - F.col(kind)["moment"] <= DAY, F.col(kind)["points"])
    score = reduce(Column.__add__, [F.coalesce(fresh(kind), F.lit(0)) for kind in kinds])
    scored = dated.where("later = 0").select("patient_id", F.col("recorded_at").alias("alert_at"), score.alias("score"))
    # One row per patient and time, so the order needs no further tie-break.
    followed = previous_event(scored, "patient_id", "alert_at", "patient_id", ["score"])
    return followed.where((F.col("score") >= alarm) & (F.coalesce("prev_score", F.lit(0)) < alarm)).select(
        "patient_id", "alert_at", "score")


def medication_response(medication_request: DataFrame, observation: DataFrame, days: int = 90) -> DataFrame:
    """Mean readings in the ``days`` before and after patients start a medication, per medication and reading type.

    A patient starts a medication with the first prescription that isn't cancelled, and counts with readings on both
    sides.  Every patient weighs the same.  Starts meet readings by patient and period of ``days``, so a patient with very
    many readings is spread over their periods, and only sums leave each task.
    """
    width = days * DAY
    period = lambda moment: F.floor(F.col(moment) / F.lit(width))
    starts = (medication_request.where(~norm_text("status").eqNullSafe(F.lit("cancelled")))
              .groupBy("patient_id", norm_text("medication_name").alias("medication_name"))
              .agg(F.min("created_at").alias("start")).where("start is not null")
              .withColumn("start", epoch_micros("start"))
              .withColumn("near", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
              .withColumn("period", period("start") + F.col("near")).drop("near"))
    values = vital_values(observation).select(
        "patient_id", "observation_type", "value", epoch_micros("recorded_at").alias("moment")).withColumn("period", period("moment"))
    since = F.col("moment") - F.col("start")
    before, after = since.between(-width, -1), since.between(0, width - 1)
    each = (values.join(starts, ["patient_id", "period"]).where(before | after)
            .groupBy("medication_name", "observation_type", "patient_id")
            .agg(F.avg(F.when(before, F.col("value"))).alias("before"), F.avg(F.when(after, F.col("value"))).alias("after")))
    return each.where("before is not null and after is not null").groupBy("medication_name", "observation_type").agg(
        F.count(F.lit(1)).alias("patients"), F.avg("before").alias("mean_before"), F.avg("after").alias("mean_after"))
