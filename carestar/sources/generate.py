"""Repeatable synthetic clinical tables of any size, patterned on stored ones.

``learn_patterns`` numbers all valid stored rows of each table and keeps their coded columns.  A generated row draws a
number and takes that row's values, so values, value combinations and NULL shares follow the stored tables down to the
rarest, while names, addresses and ids are made up.  A parent that holds a notable share of the stored rows keeps it.

Every random choice is a hash of ``(seed, table, column, row number)``, so a row's values depend neither on the
partitioning nor on which executor computes it.  A foreign key picks a parent row number by hashing and recomputes
that parent's id from the same id rule, so drawing parents needs no join, sort or lookup table.
"""

from __future__ import annotations

import datetime as _dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions.dates import ntz_literal
from carestar.operators.keys import dense_keys, max_key
from carestar.sources.schema import SPECS

#: Columns whose values are drawn together from stored rows, and the references whose skew is kept.
PATTERNED = {
    "patient": (("gender", "birth_date", "active"), ()),
    "practitioner": (("specialty", "active"), ()),
    "encounter": (("status", "encounter_date"), ("patient_id", "practitioner_id")),
    "observation": (("type", "value", "unit", "recorded_at"), ("patient_id", "encounter_id")),
    "medication_request": (("medication_name", "dosage", "status"), ("patient_id", "practitioner_id")),
}
#: A parent with at least this share of a table's rows keeps it.  There are at most 1,000 such parents.
NOTABLE_SHARE = 0.001


class Pattern(NamedTuple):
    """The patterned columns of a table's stored rows, numbered by ``_slot`` from 1 to ``size``."""

    rows: DataFrame
    size: int


def _notable_only(rows: DataFrame, reference: str, total: int) -> DataFrame:
    """``rows`` with ``reference`` reduced to which notable parent it names, empty for any other and NULL for none."""
    notable = rows.groupBy(F.col(reference).alias("_parent")).agg(F.count(F.lit(1)).alias("_rows")).where(
        F.col("_parent").isNotNull() & (F.col("_rows") >= max(2, NOTABLE_SHARE * total))).select("_parent")
    joined = rows.join(F.broadcast(notable), F.col(reference) == F.col("_parent"), "left")  # at most 1 / NOTABLE_SHARE parents
    return joined.withColumn(reference, F.when(F.col(reference).isNotNull(), F.coalesce("_parent", F.lit("")))).drop("_parent")


def learn_patterns(tables: dict[str, DataFrame]) -> dict[str, Pattern]:
    """Per table, the patterned columns of all stored rows but those that break a width or a required value."""
    out = {}
    for name, (columns, references) in PATTERNED.items():
        t, valid = SPECS[name], F.lit(True)
        for c in (t.col(k) for k in (*columns, *references)):
            valid = valid & (F.col(c.name).isNotNull() if c.required else F.lit(True))
            valid = valid & (F.coalesce(F.length(c.name) <= c.width, F.lit(True)) if c.width else F.lit(True))
        # Rows that tie in this order are equal in all that is kept, so their numbers don't matter.
        rows = dense_keys(tables[name].where(valid).select(t.key, *columns, *references), [t.key, *columns, *references], "_slot")
        size = max_key(rows, "_slot")
        for reference in references:
            rows = _notable_only(rows, reference, size)
        out[name] = Pattern(rows.drop(t.key), size)
    return out


def draw(seed: int, table: str, column: str, row: Column | str = "id") -> Column:
    """A non-negative 63-bit pseudo-random number for one cell."""
    r = F.col(row) if isinstance(row, str) else row
    return F.abs(F.xxhash64(F.lit(seed), F.lit(table), F.lit(column), r) % F.lit(1 << 62))


def row_id(seed: int, table: str, row: Column | str = "id") -> Column:
    """The repeatable UUID-shaped id of row ``row`` of ``table``."""
    r = F.col(row) if isinstance(row, str) else row
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(table), r.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def sample_foreign_key(seed: int, table: str, column: str, parent: str, parent_size: int,
                       row: str = "id") -> Column:
    """A uniformly drawn parent id (with replacement) for each row."""
    index = draw(seed, table, column, row) % F.lit(max(parent_size, 1))
    return row_id(seed, parent, index)


def generate_table(spark: SparkSession, name: str, sizes: dict[str, int], patterns: dict[str, Pattern], *, seed: int,
                   now: _dt.datetime) -> DataFrame:
    """``sizes[name]`` rows of one table; an empty pattern leaves its columns NULL."""
    t, (columns, references), pattern = SPECS[name], PATTERNED[name], patterns[name]
    slot = draw(seed, name, "pattern", "_row") % F.lit(max(1, pattern.size)) + 1
    rows = spark.range(sizes[name]).withColumnRenamed("id", "_row").withColumn("_slot", slot).join(pattern.rows, "_slot", "left")
    made = {t.key: row_id(seed, name, "_row"), "created_at": ntz_literal(now)}
    for column in references:
        parent = next(fk.parent for fk in t.foreign_keys if fk.column == column)
        notable = row_id(seed, parent, F.pmod(F.xxhash64(F.lit(seed), column), F.lit(max(1, sizes[parent]))))
        made[column] = F.when(F.col(column) == "", sample_foreign_key(seed, name, column, parent, sizes[parent], "_row")).when(
            F.col(column).isNotNull(), notable)
    text = lambda c: F.concat(F.lit(f"{name} {c} "), F.col("_row").cast("string"))
    return rows.select(*(
        (made[c.name] if c.name in made else F.col(c.name) if c.name in columns
         else row_id(seed, f"{name}.{c.name}", "_row") if c.name == "identifier" else text(c.name)).cast(c.dtype).alias(c.name)
        for c in t.columns))


def generate_clinical(spark: SparkSession, sizes: dict[str, int], patterns: dict[str, Pattern], *, seed: int = 42,
                      now: _dt.datetime = _dt.datetime(2026, 1, 1)) -> dict[str, DataFrame]:
    """All five clinical tables, referentially consistent, of the given sizes."""
    return {name: generate_table(spark, name, sizes, patterns, seed=seed, now=now) for name in PATTERNED}
