"""Data-quality jobs: the declared integrity rules checked over stored tables.

Each check returns ``(table_name, rule, row_key)``, one row per offending row
and rule; an empty result means the rule holds.  ``row_key`` is the row's first
column as text.  Rules that look at one row at a time are evaluated together
in a single scan per table: every rule contributes a ``when(broken, name)``
element to an array, which is compacted and exploded.  Key uniqueness counts
narrow (key, value) pairs and joins the repeated values back, for all keys of a
table together; a reference check is an anti-join against the parent's distinct
keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.functions.dates import key_to_report_date
from carestar.operators.spread import spread
from carestar.sources.schema import SPECS, STATUS_KEYS, STORED_TABLES, TableSpec

NOT_NULL, DOMAIN, CHECK, LENGTH, REFERENCE = "not_null", "domain", "check", "length", "fk"

VIOLATION_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("row_key", T.StringType()),
])


def _row_key(t: TableSpec) -> Column:
    return F.col(t.key).cast("string")


def _row_rules(t: TableSpec, kinds: set[str]) -> list[Column]:
    rules: list[Column] = []
    if NOT_NULL in kinds:
        rules += [F.when(F.col(c.name).isNull(), F.lit(f"not_null:{c.name}")) for c in t.columns if c.required]
    if REFERENCE in kinds:
        for fk in t.foreign_keys:
            c = F.col(fk.column)
            if fk.parent == "status":
                rules.append(F.when(c.isNotNull() & ~c.isin(*STATUS_KEYS), F.lit(f"fk:{fk.column}")))
            elif fk.parent == "date":
                rules.append(F.when(c.isNotNull() & key_to_report_date(c).isNull(), F.lit(f"fk:{fk.column}")))
    if DOMAIN in kinds:
        rules += [F.when(~F.col(col).isin(*allowed), F.lit(f"domain:{col}")) for col, allowed in t.domains.items()]
    if CHECK in kinds:
        rules += [F.when(~F.expr(pred), F.lit(f"check:{name}")) for name, pred in t.predicates.items()]
    if LENGTH in kinds:
        rules += [F.when(F.length(c.name) > c.width, F.lit(f"length:{c.name}")) for c in t.columns if c.width]
    return rules


def row_rule_violations(tables: dict[str, DataFrame], kinds: set[str]) -> list[DataFrame]:
    """Violations of the per-row rules of ``kinds``, one scan per table."""
    out = []
    for name, df in tables.items():
        t = SPECS[name]
        rules = _row_rules(t, kinds)
        if not rules:
            continue
        failed = F.array_compact(F.array(*rules))
        out.append(df.select(_row_key(t).alias("row_key"), F.explode(failed).alias("rule")).select(
            F.lit(name).alias("table_name"), "rule", "row_key"))
    return out


def unique_violations(tables: dict[str, DataFrame], taken: dict[str, DataFrame] | None = None) -> list[DataFrame]:
    """Every row whose primary or unique key value occurs in two or more rows, those of ``taken`` included.

    Rows of ``taken`` are never reported themselves.

    Each row emits one narrow ``(rule, key value)`` pair per key (keys with a
    NULL part are not checked); pairs are counted per value and the repeated
    ones joined back.  Only the narrow pairs are shuffled, over more tasks the
    more rows there are, and a task holds the different values of its part
    but not their copies.
    """
    out = []
    for name, df in tables.items():
        t = SPECS[name]
        if not t.unique:
            continue
        pairs = []
        for key in t.unique:
            complete = F.lit(True)
            for k in key:
                complete = complete & F.col(k).isNotNull()
            value = F.to_json(F.struct(*[F.col(k) for k in key]))
            pairs.append(F.when(complete, F.struct(F.lit("unique:" + "+".join(key)).alias("rule"),
                                                   value.alias("value"))))
        keyed, others = (rows.select(_row_key(t).alias("row_key"), F.explode(F.array_compact(F.array(*pairs))).alias("_k")).select(
            "row_key", F.col("_k.rule").alias("rule"), F.col("_k.value").alias("value"))
            for rows in (df, taken[name] if taken else df))
        pairs_in_all = (df.count() + (taken[name].count() if taken else 0)) * len(t.unique)
        counted = spread(keyed.unionByName(others) if taken else keyed, pairs_in_all, "rule", "value").groupBy("rule", "value").agg(
            F.count(F.lit(1)).alias("_n"))
        repeated = counted.where(F.col("_n") > 1).drop("_n").hint("shuffle_hash")
        rows = keyed.join(repeated, ["rule", "value"], "left_semi")
        out.append(rows.select(F.lit(name).alias("table_name"), "rule", "row_key"))
    return out


def reference_violations(tables: dict[str, DataFrame], parents: dict[str, DataFrame] | None = None) -> list[DataFrame]:
    """Every non-NULL reference to a parent table's first column that does not exist in ``parents`` (or ``tables``)."""
    parents = parents or tables
    out = []
    for name, df in tables.items():
        t = SPECS[name]
        for fk in t.foreign_keys:
            if fk.parent in ("status", "date") or fk.parent not in parents:
                continue
            parent = SPECS[fk.parent]
            keys = parents[fk.parent].select(F.col(fk.parent_column or parent.key).alias(fk.column)).distinct()
            orphans = df.where(F.col(fk.column).isNotNull()).join(keys, fk.column, "left_anti")
            out.append(orphans.select(F.lit(name).alias("table_name"), F.lit(f"fk:{fk.column}").alias("rule"),
                                      _row_key(t).alias("row_key")))
    return out


def union_all(parts: list[DataFrame], spark) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], VIOLATION_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _spark(tables):
    return next(iter(tables.values())).sparkSession


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all(row_rule_violations(tables, {NOT_NULL}), _spark(tables))


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all(unique_violations(tables), _spark(tables))


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    parts = reference_violations(tables) + row_rule_violations(tables, {REFERENCE})
    return union_all(parts, _spark(tables))


def check_domains(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all(row_rule_violations(tables, {DOMAIN}), _spark(tables))


def check_predicates(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all(row_rule_violations(tables, {CHECK}), _spark(tables))


def check_lengths(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all(row_rule_violations(tables, {LENGTH}), _spark(tables))


def all_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every violation of every declared rule; per-row rules share one scan per table."""
    parts = (row_rule_violations(tables, {NOT_NULL, DOMAIN, CHECK, LENGTH, REFERENCE})
             + unique_violations(tables) + reference_violations(tables))
    return union_all(parts, _spark(tables))


def violation_counts(violations: DataFrame) -> DataFrame:
    return violations.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))


def data_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of all declared rules counted per table and rule; clean rules are absent."""
    return violation_counts(all_violations(tables))


STORED = [t.name for t in STORED_TABLES]


# Versioned-dimension and log integrity --------------------------------------------------------------

def person_history_integrity(dim_person: DataFrame) -> DataFrame:
    """People whose version history breaks the versioned-dimension rules, once per rule."""
    from pyspark.sql import Window

    open_end = F.lit("9999-12-31").cast("date")
    valid = F.col("expiry_date") >= F.col("effective_date")
    w = Window.partitionBy("person_id").orderBy("effective_date", "expiry_date", "person_key")
    prior_end = F.max(F.when(valid, F.col("expiry_date"))).over(w.rowsBetween(Window.unboundedPreceding, -1))
    rows = dim_person.select(
        "person_id", "is_current", "effective_date", "expiry_date",
        (valid & (F.col("effective_date") <= prior_end)).alias("_overlap"),
        (~valid).alias("_bad_range"),
        (((F.col("expiry_date") == open_end) & ~F.col("is_current"))
         | (F.col("is_current") & (F.col("expiry_date") != open_end))).alias("_open_not_current"),
    )
    per = rows.groupBy("person_id").agg(
        F.count_if(F.col("is_current")).alias("_current"),
        F.bool_or(F.coalesce("_overlap", F.lit(False))).alias("overlap"),
        F.bool_or(F.coalesce("_bad_range", F.lit(False))).alias("bad_range"),
        F.bool_or(F.coalesce("_open_not_current", F.lit(False))).alias("open_not_current"),
    )
    rules = F.array_compact(F.array(
        F.when(F.col("_current") > 1, F.lit("multiple_current")),
        F.when(F.col("_current") == 0, F.lit("no_current")),
        F.when(F.col("overlap"), F.lit("overlap")),
        F.when(F.col("bad_range"), F.lit("bad_range")),
        F.when(F.col("open_not_current"), F.lit("open_not_current")),
    ))
    return per.select("person_id", F.explode(rules).alias("rule"))


def status_log_integrity(log: DataFrame) -> DataFrame:
    """Log rows that break the chain rules of their occurrence's transitions."""
    from pyspark.sql import Window

    w = Window.partitionBy("occurrence_key").orderBy("changed_at", "change_key")
    staged = log.select("occurrence_key", "change_key", "changed_at", "from_status_key", "to_status_key").withColumn(
        "_first", F.row_number().over(w) == 1).withColumn(
        "_prev_to", F.lag("to_status_key").over(w)).withColumn(
        "_done_before", F.max(F.when(F.col("to_status_key") == 3, 1).otherwise(0)).over(
            w.rowsBetween(Window.unboundedPreceding, -1)))
    frm, to = F.col("from_status_key"), F.col("to_status_key")
    rules = F.array_compact(F.array(
        F.when(F.col("_first") & frm.isNotNull(), F.lit("first_has_from")),
        F.when(~F.col("_first") & frm.isNull(), F.lit("missing_from")),
        F.when(~F.col("_first") & frm.isNotNull() & (frm != F.col("_prev_to")), F.lit("broken_chain")),
        F.when(frm == to, F.lit("self_transition")),
        F.when(F.coalesce(F.col("_done_before"), F.lit(0)) == 1, F.lit("after_terminal")),
    ))
    return staged.select("occurrence_key", "change_key", F.explode(rules).alias("rule"))
