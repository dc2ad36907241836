"""All declared rules over all stored tables, with one scan of each table.

Each row is reduced to narrow tagged entries: the row rules that it breaks, the values that must be unique, the keys that
other tables may refer to, and its own references.  Once these are stored, one aggregation over the values finds repeated
keys and references to nothing; the tables themselves are not read again.  The entries go to more tasks the more there are,
and a task holds the different values of its part, however many references one of them has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.operators.spread import spread
from carestar.plans import quality
from carestar.sources.schema import SPECS, TableSpec

BROKEN, KEY, PARENT, REFERENCE = "broken", "key", "parent", "reference"
ROW_RULES = {quality.NOT_NULL, quality.DOMAIN, quality.CHECK, quality.LENGTH, quality.REFERENCE}


def _entry(part: str, rule: str | Column | None, space: str | None, value: Column | None) -> Column:
    text = lambda x: F.lit(None).cast("string") if x is None else x if isinstance(x, Column) else F.lit(x)
    return F.struct(F.lit(part).alias("part"), text(rule).alias("rule"), text(space).alias("space"), text(value).alias("value"))


def _entries(spec: TableSpec, tables: dict[str, DataFrame]) -> list[Column]:
    """One entry or NULL for each thing that a row of the table can say."""
    out = [F.when(rule.isNotNull(), _entry(BROKEN, rule, None, None)) for rule in quality._row_rules(spec, ROW_RULES)]
    for key in spec.unique:
        complete = reduce(Column.__and__, [F.col(k).isNotNull() for k in key])
        name = "unique:" + "+".join(key)
        out.append(F.when(complete, _entry(KEY, name, f"{spec.name} {name}", F.to_json(F.struct(*key)))))
    referred = {fk.parent_column or spec.key for t in tables for fk in SPECS[t].foreign_keys if fk.parent == spec.name}
    out += [F.when(F.col(c).isNotNull(), _entry(PARENT, None, f"{spec.name}.{c}", F.col(c).cast("string"))) for c in sorted(referred)]
    for fk in spec.foreign_keys:
        if fk.parent in tables:
            space = f"{fk.parent}.{fk.parent_column or SPECS[fk.parent].key}"
            out.append(F.when(F.col(fk.column).isNotNull(),
                              _entry(REFERENCE, f"fk:{fk.column}", space, F.col(fk.column).cast("string"))))
    return out


def tagged_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_key, part, rule, space, value``: what all rows say about the rules."""
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("table_name"), F.col(SPECS[name].key).cast("string").alias("row_key"),
                  F.explode(F.array_compact(F.array(*_entries(SPECS[name], tables)))).alias("entry"))
        .select("table_name", "row_key", "entry.*") for name, df in tables.items()])


def violations(tagged: DataFrame) -> DataFrame:
    """``table_name, rule, row_key`` of every violation; ``tagged`` should be stored, as it is read twice."""
    is_part = lambda part: F.col("part") == part
    named = tagged.where(~is_part(BROKEN))
    faults = spread(named, named.count(), "space", "value").groupBy("space", "value").agg(
        F.count_if(is_part(KEY)).alias("keys"), F.bool_or(is_part(PARENT)).alias("known"), F.bool_or(is_part(REFERENCE)).alias("asked")
    ).where("keys > 1 or (asked and not known)").select("space", "value").hint("shuffle_hash")
    found = tagged.where(F.col("part").isin(KEY, REFERENCE)).join(faults, ["space", "value"], "left_semi")
    columns = ["table_name", "rule", "row_key"]
    return tagged.where(is_part(BROKEN)).select(*columns).unionByName(found.select(*columns))
