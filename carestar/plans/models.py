"""Predictive jobs trained with Spark ML on the stored history.

Both models are logistic regressions over a handful of features computed
with DataFrame expressions.  Rates per assignee, task, patient or
practitioner are target encodings learned from the training rows only and
smoothed toward the overall rate, so a key seen a few times does not get an
extreme score and no held-out label leaks into the features.  Training,
encoding and scoring are distributed; the fitted model is a few dozen
coefficients.  The encoded features are persisted (memory, then disk) while the
indexers and the regression make their passes over them, and released
before scoring.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions.dates import key_to_date
from carestar.functions.text import norm_text

TRAIN_BEFORE = _dt.date(2025, 7, 1)
HOLDOUT_END = _dt.date(2025, 12, 31)
SMOOTHING = 20.0


def encode_rates(df: DataFrame, training: F.Column, keys: list[str], label: str, weight: float = SMOOTHING
                 ) -> tuple[DataFrame, list[str]]:
    """Add each key's mean label over the ``training`` rows, shrunk toward the overall mean by ``weight`` pseudo-rows.

    A training row's own label is left out of its rate, so a key seen once gets the overall mean whatever its label.
    """
    train = df.where(training)
    prior = train.agg(F.avg(label)).first()[0] or 0.0
    names = []
    for key in keys:
        name = f"{key}_rate"
        seen = train.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum(label).alias("_sum"), F.count(F.lit(1)).alias("_n"))
        own = lambda value: F.when(training, value).otherwise(0)
        rate = (F.col("_sum") - own(F.col(label)) + prior * weight) / (F.col("_n") - own(1) + weight)
        df = df.join(seen, key, "left").withColumn(name, F.coalesce(rate, F.lit(prior))).drop("_sum", "_n")
        names.append(name)
    return df, names


def _pipeline(categorical: list[str], numeric: list[str]) -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep", stringOrderType="alphabetAsc")
           for c in categorical]
    ohe = OneHotEncoder(inputCols=[f"{c}_idx" for c in categorical], outputCols=[f"{c}_vec" for c in categorical],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=numeric + [f"{c}_vec" for c in categorical], outputCol="features",
                          handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001)
    return Pipeline(stages=idx + [ohe, vec, lr])


def _probability() -> F.Column:
    """Probability of the positive class from Spark ML's probability vector."""
    return vector_to_array("probability")[1]


# Occurrences completed late -----------------------------------------------------------------------

def occurrence_features(occurrence: DataFrame, task: DataFrame) -> DataFrame:
    """Inputs known when an occurrence is assigned, plus its label once completed.

    The label is whether a completed occurrence finished after its due date;
    the completion date, status, stored measures and overdue flag are never
    inputs.
    """
    t = task.select("task_definition_key", norm_text("cadence").alias("cadence"),
                    norm_text("priority").alias("priority"), "max_occurrences")
    o = occurrence.join(t, "task_definition_key", "left")
    assigned, due, done = key_to_date("assigned_date_key"), key_to_date("due_date_key"), key_to_date(
        "completed_date_key")
    lead = F.datediff(due, assigned)
    return o.select(
        "occurrence_key", "task_definition_key", "assignee_person_key",
        assigned.alias("assigned_date"), due.alias("due_date"),
        F.log1p(F.greatest(lead, F.lit(0))).alias("lead_days"),
        F.round(4 * F.log1p(F.greatest(lead, F.lit(0)))).cast("string").alias("lead_bucket"),
        F.log1p(F.greatest(F.coalesce("max_occurrences", F.lit(1)), F.lit(0))).alias("log_max_occurrences"),
        F.coalesce(F.col("occurrence_index").cast("double"), F.lit(0.0)).alias("occurrence_index"),
        F.coalesce("cadence", F.lit("unknown")).alias("cadence"),
        F.coalesce("priority", F.lit("unknown")).alias("priority"),
        F.when((F.col("status_key") == 3) & done.isNotNull() & due.isNotNull(),
               (done > due).cast("double")).alias("label"),
    )


def overdue_risk_scores(occurrence: DataFrame, task: DataFrame, train_before: _dt.date = TRAIN_BEFORE
                        ) -> DataFrame:
    """Probability that each assigned occurrence completes after its due date.

    Trained on completed occurrences due before ``train_before``; scores every
    occurrence with an assignment and a due date.  Columns: ``occurrence_key,
    late_probability, label, due_date`` (label and due date for evaluation).
    """
    feats = occurrence_features(occurrence, task).where(
        F.col("assigned_date").isNotNull() & F.col("due_date").isNotNull())
    past = F.col("label").isNotNull() & (F.col("due_date") < F.lit(train_before))
    feats, rates = encode_rates(feats, past, ["assignee_person_key", "task_definition_key"], "label")
    feats = feats.persist(StorageLevel.MEMORY_AND_DISK)
    train = feats.where(past)
    model = _pipeline(["lead_bucket", "cadence", "priority"],
                      ["lead_days", "log_max_occurrences", "occurrence_index"] + rates).fit(train)
    feats.unpersist()
    scored = model.transform(feats)
    return scored.select("occurrence_key", _probability().alias("late_probability"), "label", "due_date")


def overdue_risk_model(occurrence: DataFrame, task: DataFrame) -> DataFrame:
    return overdue_risk_scores(occurrence, task).select("occurrence_key", "late_probability")


def holdout_auc(scores: DataFrame, start: _dt.date = TRAIN_BEFORE, end: _dt.date = HOLDOUT_END) -> float:
    """Area under the ROC curve on completed occurrences due in ``[start, end]``."""
    held = scores.where(F.col("label").isNotNull() & F.col("due_date").between(F.lit(start), F.lit(end)))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="late_probability", labelCol="label",
                                              metricName="areaUnderROC")
    return float(evaluator.evaluate(held))


# Visits cancelled -------------------------------------------------------------------------------

def visit_features(encounter: DataFrame, patient: DataFrame) -> DataFrame:
    """Inputs known when a visit is booked, and whether past visits were cancelled."""
    people = patient.select(F.col("id").alias("patient_id"), norm_text("gender").alias("gender"),
                            "birth_date").dropDuplicates(["patient_id"])
    e = encounter.where(F.col("encounter_date").isNotNull()).join(people, "patient_id", "left")
    status = norm_text("status")
    age = F.floor(F.datediff(F.to_date("encounter_date"), F.col("birth_date")) / 365.25)
    return e.select(
        "id", "patient_id", "practitioner_id", "encounter_date", status.alias("status"),
        F.dayofweek("encounter_date").cast("string").alias("weekday"),
        F.hour("encounter_date").cast("double").alias("hour"),
        F.log1p(F.greatest(F.coalesce(F.datediff(F.to_date("encounter_date"), F.to_date("created_at")), F.lit(0)), F.lit(0))
                ).alias("booked_days_ahead"),
        F.coalesce(F.greatest(age, F.lit(0)), F.lit(-1)).cast("double").alias("age"),
        F.coalesce("gender", F.lit("unknown")).alias("gender"),
        F.col("reason").isNull().cast("double").alias("no_reason"),
        F.when(status == "cancelled", 1.0).when(status == "finished", 0.0).alias("label"),
    )


def visit_cancellation_scores(encounter: DataFrame, patient: DataFrame, holdout_from: _dt.date = _dt.date(2025, 7, 1)
                              ) -> DataFrame:
    """Probability that a visit is cancelled, learned from finished and cancelled visits.

    Trained on past visits before ``holdout_from``; every dated visit is
    scored.  Columns: ``id, patient_id, encounter_date, status,
    cancel_probability, label``.
    """
    feats = visit_features(encounter, patient)
    past = (F.col("label").isNotNull()) & (F.col("encounter_date") < F.lit(holdout_from))
    feats, rates = encode_rates(feats, past, ["patient_id", "practitioner_id"], "label")
    feats = feats.persist(StorageLevel.MEMORY_AND_DISK)
    model = _pipeline(["weekday", "gender"], ["hour", "booked_days_ahead", "age", "no_reason"] + rates).fit(
        feats.where(past))
    feats.unpersist()
    scored = model.transform(feats)
    return scored.select("id", "patient_id", "encounter_date", "status",
                         _probability().alias("cancel_probability"), "label")


def visit_cancellation_model(encounter: DataFrame, patient: DataFrame) -> DataFrame:
    """Cancellation probability of every planned visit."""
    scores = visit_cancellation_scores(encounter, patient)
    return scores.where(F.col("status") == "planned").select("id", "patient_id", "encounter_date",
                                                             "cancel_probability")
