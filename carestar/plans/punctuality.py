"""How long work stays open, runs of late work per assignee, and patients who come back unplanned."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions.dates import key_to_date, month_text
from carestar.operators.keys import dense_keys
from carestar.operators.timeline import next_within
from carestar.sources.schema import COMPLETED


def assignee_overdue_streaks(occurrence: DataFrame, dim_person: DataFrame) -> DataFrame:
    """Per assignee, completed work and the longest run of completions after the due date, in order of due dates.

    All completions are numbered in order, and the late ones once more by themselves.  Along an unbroken run both numbers
    rise together, so their difference names the run.  Runs are then plain groups: a shared account that holds much of
    the work is counted by many tasks.
    """
    people = dim_person.select(F.col("person_key").alias("assignee_person_key"), "person_id")
    done = occurrence.where(F.col("status_key") == COMPLETED).select(
        "assignee_person_key", "occurrence_key", key_to_date("due_date_key").alias("due"),
        key_to_date("completed_date_key").alias("completed_on")).where("due is not null and completed_on is not null")
    placed = dense_keys(done.join(people, "assignee_person_key").select("person_id", "due", "occurrence_key",
                                                                        (F.col("completed_on") > F.col("due")).alias("late")),
                        ["person_id", "due", "occurrence_key"], "place")
    late = dense_keys(placed.where("late"), ["place"], "late_place")
    runs = late.groupBy("person_id", (F.col("place") - F.col("late_place")).alias("run")).agg(
        F.count(F.lit(1)).alias("length"), F.min("place").alias("first"), F.min("due").alias("start"), F.max("due").alias("end"))
    longest = runs.groupBy("person_id").agg(
        F.max(F.struct("length", (-F.col("first")).alias("earlier"), "start", "end")).alias("longest"))
    totals = placed.groupBy("person_id").agg(F.count(F.lit(1)).alias("completed"))
    return totals.join(longest, "person_id", "left").select(
        "person_id", "completed", F.coalesce("longest.length", F.lit(0)).alias("longest_streak"),
        F.col("longest.start").alias("streak_start"), F.col("longest.end").alias("streak_end"))


def readmission_within_30_days(encounter: DataFrame, days: int = 30) -> DataFrame:
    """Per practitioner and month, finished visits and those followed by an unplanned visit of the patient within ``days``.

    A visit is unplanned when it took place, or is taking place, and was not entered before its day.
    """
    status = F.lower(F.regexp_replace("status", r"^\s+|\s+$", ""))
    visits = encounter.where(F.col("encounter_date").isNotNull()).select(
        "patient_id", "practitioner_id", "encounter_date", (status == "finished").alias("finished"),
        (status.isin("finished", "in-progress") & (F.to_date("created_at") >= F.to_date("encounter_date"))).alias("unplanned"))
    known = visits.where(F.col("finished") | F.col("unplanned"))
    back = next_within(known, "patient_id", "encounter_date", days * 86_400, among=F.col("unplanned")).where("finished")
    group = ["practitioner_id", month_text("encounter_date").alias("month")]
    tally = visits.where("finished").select(*group, F.lit(1).alias("n"), F.lit(0).alias("r")).unionByName(
        back.select(*group, F.lit(0).alias("n"), F.lit(1).alias("r")))
    out = tally.groupBy("practitioner_id", "month").agg(F.sum("n").alias("finished_visits"), F.sum("r").alias("readmitted"))
    tenths = F.floor((F.col("readmitted") * 2000 + F.col("finished_visits")) / (F.col("finished_visits") * 2))
    return out.withColumn("readmission_pct", (tenths.cast("decimal(6,0)") / 10).cast("decimal(5,1)"))


def completion_time_curve(occurrence: DataFrame, task: DataFrame, as_of: _dt.date) -> DataFrame:
    """Per priority and day after assignment, the share of work that is still open then.

    Work that isn't finished by ``as_of`` counts as open for as long as it has been watched, so slow work isn't left out as
    it is from a mean over finished work.  Occurrences are counted per priority and day before anything is put in order.
    """
    assigned, completed = key_to_date("assigned_date_key"), key_to_date("completed_date_key")
    done = F.coalesce(F.col("status_key") == COMPLETED, F.lit(False))
    finished = done & (completed <= F.lit(as_of))
    watched = (occurrence.where(assigned.isNotNull() & ~(done & completed.isNull()))
               .select("task_definition_key", finished.alias("finished"),
                       F.datediff(F.when(finished, completed).otherwise(F.lit(as_of)), assigned).alias("day_no")))
    counts = (watched.where("day_no >= 0").join(task.select("task_definition_key", "priority"), "task_definition_key", "left")
              .groupBy("priority", "day_no").agg(F.count(F.lit(1)).alias("ended"), F.count_if("finished").alias("completed")))
    days = Window.partitionBy("priority")
    at_risk = counts.withColumn("at_risk", F.sum("ended").over(days.orderBy(F.desc("day_no")))).where("completed > 0")
    still_open = F.product(1 - F.col("completed") / F.col("at_risk")).over(days.orderBy("day_no"))
    return at_risk.select("priority", "day_no", "at_risk", "completed", still_open.alias("share_open"))
