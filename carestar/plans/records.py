"""Whole patient records: timelines, merging records that were registered twice, and one document per patient."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: What a patient's document lists, and the fields of each entry in the order that the list is sorted by.
LISTED = {
    "visits": ("encounter", ("encounter_date", "id", "practitioner_id", "status", "reason", "created_at")),
    "readings": ("observation", ("recorded_at", "id", "encounter_id", "type", "value", "unit")),
    "prescriptions": ("medication_request", ("created_at", "id", "practitioner_id", "medication_name", "dosage", "status")),
}
#: Folders that a stored timeline is spread over, by patient.
BUCKETS = 64


def patient_timeline(encounter: DataFrame, observation: DataFrame, medication_request: DataFrame) -> DataFrame:
    """Visits, readings and prescriptions in one table, each tied to a visit where there is one.

    A reading keeps the visit that it names, if that is the same patient's.  Everything else belongs to the patient's
    latest visit of the same day up to then.  That visit is carried forward within (patient, day), so a patient with very
    many events is spread over as many tasks as they have days.
    """
    event = lambda df, kind, at, title, detail, named: df.distinct().select(
        "patient_id", F.col(at).alias("event_at"), F.lit(kind).alias("event_type"), F.col("id").alias("source_id"),
        F.col(title).alias("title"), F.col(detail).alias("detail"), named.cast("string").alias("named"))
    visits = event(encounter, "visit", "encounter_date", "status", "reason", F.col("id"))
    readings = event(observation, "reading", "recorded_at", "type", "value", F.col("encounter_id"))
    # Readings that name no visit look up their own id, which spreads them evenly and finds nothing.
    owners = encounter.select(F.col("id").alias("lookup"), F.col("patient_id").alias("owner")).distinct()
    lookup = F.coalesce("named", F.concat(F.lit("reading "), "source_id"))
    known = (readings.withColumn("lookup", lookup).join(owners.withColumnRenamed("owner", "patient_id").withColumn("own", F.lit(True)),
                                                        ["lookup", "patient_id"], "left")
             .withColumn("named", F.when(F.col("own"), F.col("named"))).select(*readings.columns))
    prescriptions = event(medication_request, "prescription", "created_at", "medication_name", "dosage", F.lit(None))
    is_visit = F.col("event_type") == "visit"
    order = Window.partitionBy("patient_id", F.to_date("event_at")).orderBy("event_at", (~is_visit).cast("int"), "source_id")
    latest = F.last(F.when(is_visit & F.col("event_at").isNotNull(), F.col("source_id")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return visits.unionByName(known).unionByName(prescriptions).withColumn("latest", latest).select(
        "patient_id", "event_at", "event_type", "source_id", F.coalesce("named", "latest").alias("visit_id"), "title", "detail")


def _bucket(patient_id: Column, buckets: int) -> Column:
    return F.pmod(F.crc32(patient_id.cast("binary")), F.lit(buckets)).cast("int")


def write_timeline(timeline: DataFrame, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Store a timeline in a new folder so that one patient's events lie together, and return it as stored.

    Patients are spread over ``buckets`` folders.  Within those, files are cut and sorted by patient and time, so that
    their statistics tell which parts hold a patient, and a very long history takes several files.
    """
    placed = timeline.withColumn("bucket", F.coalesce(_bucket(F.col("patient_id"), buckets), F.lit(0)))
    order = ["bucket", "patient_id", "event_at"]
    placed.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("bucket").parquet(path)
    return timeline.sparkSession.read.schema(placed.schema).parquet(path).select(*timeline.columns)


def read_patient_events(spark: SparkSession, path: str, patient_id: str, buckets: int = BUCKETS) -> DataFrame:
    """One patient's events from a stored timeline; reads only their folder, and there only the parts that may hold them."""
    wanted = F.lit(patient_id.lower())
    bucket = spark.range(1).select(_bucket(wanted, buckets)).first()[0]
    return spark.read.parquet(path).where((F.col("bucket") == bucket) & (F.col("patient_id") == wanted)).drop("bucket")


def surviving_ids(patient: DataFrame) -> DataFrame:
    """``old_id, id``: for each patient row, the id of the record that stands for its identifier.

    The record created first survives, and of equally old ones the one with the smallest id.
    """
    key = _identity()
    first = patient.groupBy(key.alias("_key")).agg(F.min(_seniority()).alias("_first"))
    return patient.select(F.col("id").alias("old_id"), key.alias("_key")).join(first, "_key").select("old_id", F.col("_first.id").alias("id"))


def _identity() -> Column:
    """What tells patients apart; a record without an identifier is its own."""
    return F.coalesce(F.concat(F.lit("i"), "identifier"), F.concat(F.lit("r"), "id"))


def _seniority() -> Column:
    return F.struct(F.col("created_at").isNull().alias("undated"), "created_at", "id")


def merged_patients(patient: DataFrame) -> DataFrame:
    """One row per identifier: the surviving record, its gaps filled from the others in order, and ``merged_records``."""
    others = [c for c in patient.columns if c not in ("id", "created_at")]
    first = lambda c: F.min(F.when(F.col(c).isNotNull(), F.struct(_seniority().alias("order"), F.col(c).alias("value")))).alias(c)
    merged = patient.groupBy(_identity().alias("_key")).agg(
        F.min(_seniority()).alias("_first"), *[first(c) for c in others], F.count(F.lit(1)).alias("merged_records"))
    return merged.select(*[F.col(f"{c}.value").alias(c) if c in others else F.col(f"_first.{c}").alias(c) for c in patient.columns],
                         "merged_records")


def with_surviving_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` with the surviving record's id as ``patient_id``; rows of unknown patients stay as they are.

    Only replaced ids are looked up, which are few.
    """
    replaced = ids.where("old_id != id").select(F.col("old_id").alias("patient_id"), F.col("id").alias("_new")).distinct()
    return rows.join(replaced, "patient_id", "left").withColumn("patient_id", F.coalesce("_new", "patient_id")).select(*rows.columns)


def record_counts(merged: DataFrame, encounter: DataFrame, observation: DataFrame, medication_request: DataFrame) -> DataFrame:
    """Merged patients with their numbers of visits, readings and prescriptions; copies of a reading or prescription count once."""
    out = merged
    for rows, name, copies in ((encounter, "encounter_count", False), (observation, "observation_count", True),
                               (medication_request, "prescription_count", True)):
        own = rows.select("patient_id", "id")
        counted = (own.distinct() if copies else own).groupBy(F.col("patient_id").alias("id")).agg(F.count(F.lit(1)).alias(name))
        out = out.join(counted, "id", "left").withColumn(name, F.coalesce(name, F.lit(0)))
    return out


def patient_documents(patient: DataFrame, events: dict[str, DataFrame]) -> DataFrame:
    """One row per patient id with the sorted lists of ``LISTED``; ``events`` holds those tables by name.

    Exact copies of a row count once.  Of different patient rows with one id, the one created first counts, then the one
    with the smallest identifier.  A list without entries is empty.  A document holds all of its patient's entries, so
    these must fit in one row; everything else is spread by patient.
    """
    rest = [c for c in patient.columns if c not in ("id", "created_at", "identifier")]
    first = F.min(F.struct(F.col("created_at").isNull().alias("undated"), "created_at", "identifier", *rest)).alias("first")
    out = patient.groupBy("id").agg(first).select(*[F.col(c) if c == "id" else F.col(f"first.{c}").alias(c) for c in patient.columns])
    for title, (name, fields) in LISTED.items():
        entries = events[name].distinct().groupBy(F.col("patient_id").alias("id")).agg(
            F.sort_array(F.collect_list(F.struct(*fields))).alias(title))
        out = out.join(entries, "id", "left").withColumn(title, F.coalesce(title, F.array().cast(entries.schema[title].dataType)))
    return out
