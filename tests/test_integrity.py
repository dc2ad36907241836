"""All rules in one pass: the same violations as the single checks, with one scan of each table."""

from carestar.plans import integrity, quality
from carestar.sources.scan import read_table
from rowsets import spark_rows


def test_one_pass_finds_what_the_single_checks_find(spark, odd_dir):
    tables = {name: read_table(spark, odd_dir, name) for name in quality.STORED}
    found = integrity.violations(integrity.tagged_rows(tables).cache())
    single = [check(tables) for check in (quality.check_not_null, quality.check_unique, quality.check_foreign_keys,
                                          quality.check_domains, quality.check_predicates, quality.check_lengths)]
    assert spark_rows(found) == spark_rows(quality.union_all(single, spark))
    assert found.count() > 50


def test_each_table_is_scanned_once(spark, odd_dir):
    tables = {name: read_table(spark, odd_dir, name) for name in quality.STORED}
    plan = integrity.tagged_rows(tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == len(tables) == 9 and "Exchange" not in plan
