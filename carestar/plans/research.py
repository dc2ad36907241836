"""Extracts for research that name no patient."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions.ids import keyed_code
from carestar.functions.text import norm_text
from carestar.operators.latest import latest_by
from carestar.plans.readings import observation_value_parse

TRAITS = ["gender", "birth_decade"]


def coarse_traits(patient: DataFrame, k: int) -> DataFrame:
    """``patient_id, gender, birth_decade``; both traits are NULL where fewer than ``k`` patients share them."""
    decade = (F.floor(F.year("birth_date") / 10) * 10).cast("int")
    known = latest_by(patient.select(F.col("id").alias("patient_id"), "created_at", norm_text("gender").alias("gender"),
                                     decade.alias("birth_decade")), ["patient_id"], ["created_at", *TRAITS])
    shared = known.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k).select(
        F.col("gender").alias("shared_gender"), F.col("birth_decade").alias("shared_decade"), F.lit(True).alias("shared"))
    same = F.col("gender").eqNullSafe(F.col("shared_gender")) & F.col("birth_decade").eqNullSafe(F.col("shared_decade"))
    return known.join(shared, same, "left").select("patient_id", *[F.when(F.col("shared"), F.col(c)).alias(c) for c in TRAITS])


def deidentified_readings_extract(patient: DataFrame, observation: DataFrame, secret: str, k: int = 5) -> DataFrame:
    """Every numeric reading of a known patient, with coarse traits and days since their first reading.

    ``patient_code`` joins a patient's rows.  It is a keyed hash of the id, so nobody can compute it without ``secret``,
    and extracts made with different secrets can't be joined.  Codes, traits and first days are worked out once per
    patient, not per reading.
    """
    first = observation.groupBy("patient_id").agg(F.to_date(F.min("recorded_at")).alias("first_day"))
    people = coarse_traits(patient, k).join(first, "patient_id").withColumn("patient_code", keyed_code("patient_id", secret))
    day = F.datediff(F.to_date("recorded_at"), F.col("first_day")).alias("day_no")
    return observation_value_parse(observation).where("parsed").join(people, "patient_id").select(
        "patient_code", *TRAITS, "observation_type", "systolic", "diastolic", "numeric_value", day)
