"""Model quality on held-out history, and repeatability of scores."""

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from carestar.plans import models
from carestar.sources.scan import read_table


def test_overdue_risk_ranks_held_out_completions(spark, sf001):
    o, t = read_table(spark, sf001, "fact_task_occurrence"), read_table(spark, sf001, "dim_task_definition")
    scores = models.overdue_risk_scores(o, t).cache()
    assert models.holdout_auc(scores) >= 0.65
    probs = scores.agg(F.min("late_probability"), F.max("late_probability")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0
    eligible = o.where(F.col("assigned_date_key").isNotNull() & F.col("due_date_key").isNotNull()).count()
    assert scores.count() == eligible
    again = models.overdue_risk_model(o, t)
    a = {r.occurrence_key: r.late_probability for r in scores.collect()}
    b = {r.occurrence_key: r.late_probability for r in again.collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-9 for k in a)


def test_visit_cancellation_scores_every_planned_visit(spark, sf001):
    e, p = read_table(spark, sf001, "encounter"), read_table(spark, sf001, "patient")
    scores = models.visit_cancellation_scores(e, p).cache()
    planned = models.visit_cancellation_model(e, p)
    want = e.where(F.col("encounter_date").isNotNull() & (F.lower(F.trim("status")) == "planned")).count()
    assert planned.count() == want
    held = scores.where(F.col("label").isNotNull() & (F.col("encounter_date") >= F.lit(dt.date(2025, 7, 1))))
    auc = BinaryClassificationEvaluator(rawPredictionCol="cancel_probability", labelCol="label").evaluate(held)
    train = scores.where(F.col("label").isNotNull() & (F.col("encounter_date") < F.lit(dt.date(2025, 7, 1))))
    own = BinaryClassificationEvaluator(rawPredictionCol="cancel_probability", labelCol="label").evaluate(train)
    assert abs(own - auc) < 0.2  # these visits carry no signal, and training must not pretend otherwise


def test_a_key_seen_once_gets_the_overall_rate(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 0.0), (None, 1.0), ("c", 0.0)], "k string, label double")
    rows = models.encode_rates(df, F.lit(True), ["k"], "label")[0].collect()
    assert [r.k_rate for r in rows] == [0.5] * 4
