"""Levelling open work over people, and how much work stood in each status day by day."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions.dates import date_key
from carestar.operators.keys import dense_keys
from carestar.operators.latest import latest_by
from carestar.sources.schema import COMPLETED


def open_loads(occurrence: DataFrame, dim_person: DataFrame) -> DataFrame:
    """``person_id, person_key, load`` of everyone who can take work: active in their current version.

    The load counts open occurrences under any version of the person.  A shared account with very many occurrences
    costs little, as they are counted per version before people are looked up.
    """
    current = latest_by(dim_person.where("is_current"), ["person_id"], ["person_key"], ["person_status"])
    able = current.where(F.col("person_status") == "active").select("person_id", "person_key")
    held = (occurrence.where(F.col("status_key").isin(1, 2)).groupBy(F.col("assignee_person_key").alias("version"))
            .agg(F.count(F.lit(1)).alias("n")))
    loads = (dim_person.select(F.col("person_key").alias("version"), "person_id").join(held, "version")
             .groupBy("person_id").agg(F.sum("n").alias("load")))
    return able.join(loads, "person_id", "left").select("person_id", "person_key", F.coalesce("load", F.lit(0)).alias("load"))


def fill_level(loads: DataFrame, items: int) -> tuple[int, int]:
    """The greatest load that still takes work when ``items`` are levelled out, and the level that all below it reach.

    Raising everyone with at most a given load to that load takes a number of items that grows with the load, so one
    running sum over the distinct loads finds the last one that the items suffice for.
    """
    upto = Window.orderBy("load").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = loads.groupBy("load").agg(F.count(F.lit(1)).alias("people")).select(
        "load", F.sum("people").over(upto).alias("people"), F.sum(F.col("people") * F.col("load")).over(upto).alias("held"))
    reached = steps.where(F.col("people") * F.col("load") - F.col("held") <= items)
    last = reached.agg(F.max(F.struct("load", "people", "held")).alias("last")).first()["last"]
    return (last["load"], (items + last["held"]) // last["people"]) if last else (-1, 0)


def open_work_assignment(occurrence: DataFrame, dim_person: DataFrame) -> DataFrame:
    """``occurrence_key, assignee_person_key`` for each open occurrence that nobody holds.

    Work fills up like water: each person offers a place for every load from their own up to the common level, places
    are numbered from the lowest load, and the numbered occurrences take them in order.  Nobody who gets any ends up
    more than one above anybody else who could have had it.  The same tables give the same assignment.
    """
    waiting = occurrence.where(F.col("status_key").isin(1, 2) & F.col("assignee_person_key").isNull()).select("occurrence_key")
    loads = open_loads(occurrence, dim_person)
    highest, level = fill_level(loads, waiting.count())
    places = loads.where(F.col("load") <= highest).select(
        "person_key", F.explode(F.sequence(F.col("load") + 1, F.lit(level + 1).cast("long"))).alias("load"))
    numbered = dense_keys(places, ["load", "person_key"], "place").select("place", F.col("person_key").alias("assignee_person_key"))
    return dense_keys(waiting, ["occurrence_key"], "place").join(numbered, "place").select("occurrence_key", "assignee_person_key")


def with_assignments(occurrence: DataFrame, assigned: DataFrame, now: _dt.datetime) -> DataFrame:
    """The occurrence fact with new assignees and their assignment date; all other rows as they are."""
    given = assigned.select("occurrence_key", F.col("assignee_person_key").alias("_new"))
    moment = F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")
    fresh = {"assignee_person_key": F.col("_new"), "assigned_date_key": date_key(moment), "updated_on": moment}
    return occurrence.join(given, "occurrence_key", "left").select(
        *[F.when(F.col("_new").isNotNull(), fresh[c]).otherwise(F.col(c)).alias(c) if c in fresh else F.col(c)
          for c in occurrence.columns])


def task_flow_by_day(log: DataFrame, task: DataFrame) -> DataFrame:
    """``day, priority, not_started, in_progress, completed, total``: occurrences by where they stood at the end of each day.

    An occurrence's last transition of a day begins a stay, which adds one on that day and takes one away on the day of
    the next stay.  Running sums over these few changes give the counts, so no row is made per occurrence and day.
    """
    day = F.to_date("changed_at")
    priorities = task.select("task_definition_key", "priority")
    ends = latest_by(log.withColumn("day", day), ["occurrence_key", "day"], ["changed_at", "change_key"],
                     ["to_status_key", "task_definition_key"]).join(priorities, "task_definition_key", "left")
    stay = F.struct(F.col("to_status_key").alias("status"), "priority")
    before = F.lag(stay).over(Window.partitionBy("occurrence_key").orderBy("day"))
    moves = ends.select("day", stay.alias("stay"), before.alias("before")).select("day", F.explode(F.array(
        F.struct("stay", F.lit(1).alias("n")), F.struct(F.col("before").alias("stay"), F.lit(-1).alias("n")))).alias("move"))
    count = lambda *when: F.sum(F.when(F.col("move.stay.status").isin(*when), F.col("move.n")).otherwise(0))
    changes = moves.where("move.stay is not null").groupBy("day", F.col("move.stay.priority").alias("priority")).agg(
        count(1).alias("not_started"), count(2).alias("in_progress"), count(COMPLETED).alias("completed"),
        F.sum("move.n").alias("total"))
    # Every day has a row for every priority in the log, changes or not.
    seen = log.groupBy("task_definition_key").agg(F.min(day).alias("first"), F.max(day).alias("last")).join(
        priorities, "task_definition_key", "left")
    grid = (seen.agg(F.min("first").alias("first"), F.max("last").alias("last"), F.collect_set(F.struct("priority")).alias("p"))
            .select(F.explode("p").alias("p"), "first", "last").where("first is not null")
            .select(F.explode(F.sequence("first", "last")).alias("day"), "p.priority"))
    names = ["not_started", "in_progress", "completed", "total"]
    zero = grid.select("day", "priority", *[F.lit(0).cast("long").alias(c) for c in names])
    daily = changes.unionByName(zero).groupBy("day", "priority").agg(*[F.sum(c).alias(c) for c in names])
    running = Window.partitionBy("priority").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("day", "priority", *[F.sum(c).over(running).alias(c) for c in names])
