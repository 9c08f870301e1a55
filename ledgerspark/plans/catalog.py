"""Catalog jobs: publish, load, audit and check the rule catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import catalog as C
from ledgerspark.operators.posting import DEFAULT_RULESET
from ledgerspark.sources.tables import (
    new_run_id,
    output_root,
    read_table,
    record_version,
    write_version,
)


def _tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, tables_dir, t) for t in C.CATALOG_TABLES}


def catalog_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the six catalog tables and publish them together as one new version.

    Violations of keys and required columns are written beside the version.
    All six tables land in a fresh version folder; the version is recorded in
    the catalog's log only after every table is complete, so readers keep
    using the previous version until then.
    """
    tables = _tables(spark, tables_dir)
    version = new_run_id()
    base = f"{output_root(spark)}/catalog/version={version}"
    write_version(C.constraint_check(tables), f"{base}/_violations")
    for name, df in tables.items():
        write_version(df, f"{base}/{name}")
    record_version(spark, "catalog", base)
    published = {n: spark.read.parquet(f"{base}/{n}") for n in C.CATALOG_TABLES}
    return C.published_dist_rules(
        published["dist_rules"], published["rulesets"], published["posting_line_types"]
    )


def catalog_scan(spark: SparkSession, tables_dir: str, ruleset_id: str = DEFAULT_RULESET) -> DataFrame:
    """One ruleset version: its rules and the shared amount multipliers."""
    return C.catalog_scan(
        read_table(spark, tables_dir, "dist_rules"),
        read_table(spark, tables_dir, "routing_rules"),
        read_table(spark, tables_dir, "amount_map"),
        ruleset_id,
    )


def constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and not-null violations across the catalog tables."""
    return C.constraint_check(_tables(spark, tables_dir))


def dist_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution rules counted per ruleset, scenario and category."""
    return C.dist_rule_counts(read_table(spark, tables_dir, "dist_rules"))


def routing_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routing rules counted per ruleset and scenario."""
    return C.routing_rule_counts(read_table(spark, tables_dir, "routing_rules"))


def catalog_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution rules that can never produce a priced, routed line."""
    t = _tables(spark, tables_dir)
    return C.catalog_gaps(t["dist_rules"], t["routing_rules"], t["amount_map"], t["posting_line_types"])


def ruleset_diff(
    spark: SparkSession,
    tables_dir: str,
    from_ruleset: str = "ALLOC_2025_V1",
    to_ruleset: str = "ALLOC_2026_V2",
) -> DataFrame:
    """How two ruleset versions differ in the lines and destinations they give."""
    return C.ruleset_diff(
        read_table(spark, tables_dir, "dist_rules"),
        read_table(spark, tables_dir, "routing_rules"),
        from_ruleset,
        to_ruleset,
    )
