"""Catalog checks on damaged catalogs, and versioned publishing."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerspark.operators import catalog as C
from ledgerspark.plans import catalog as catalog_jobs
from ledgerspark.sources.tables import latest_version
from tests.conftest import land
from tests.seeded_policy import RULESET, catalog


def base_tables(spark):
    cat = catalog(spark)
    return {
        "rulesets": spark.createDataFrame(
            [(RULESET, "Commercial", "1", None, None)],
            "ruleset_id string, name string, version string, created_at timestamp, notes string",
        ),
        "posting_line_types": cat["amount_map"].select(
            "posting_line_type_id", F.col("posting_line_type_id").alias("label")
        ),
        "provider_orgs": spark.createDataFrame([("ORG_1",)], "provider_org string"),
        **cat,
    }


def test_clean_seed_has_no_violations(spark):
    assert C.constraint_check(base_tables(spark)).count() == 0


def test_duplicate_key_orphan_and_null(spark):
    t = base_tables(spark)
    dist = t["dist_rules"]
    extra = spark.createDataFrame(
        [
            ("A_BASELINE_DIRECT_ALL", RULESET, "A", "BASELINE", None, None, None, "DIRECT", 10, None, 900),
            ("ODD_TYPE", RULESET, "A", "BASELINE", None, None, None, "NO_SUCH_TYPE", 10, None, 901),
            ("NULL_CAT", RULESET, "A", None, None, None, None, "DIRECT", 10, None, 902),
        ],
        dist.schema,
    )
    t["dist_rules"] = dist.unionByName(extra)
    got = {(r["table_name"], r["column_name"], r["violation"], r["key_value"], r["n"])
           for r in C.constraint_check(t).collect()}
    assert got == {
        ("dist_rules", "dist_rule_id", "duplicate_key", "A_BASELINE_DIRECT_ALL", 2),
        ("dist_rules", "posting_line_type_id", "orphan", "NO_SUCH_TYPE", 1),
        ("dist_rules", "row_category", "null_value", None, 1),
    }


def test_gaps_name_each_problem(spark):
    t = base_tables(spark)
    dist, routes = t["dist_rules"], t["routing_rules"]
    extra = spark.createDataFrame(
        [("GT", RULESET, "A", "BASELINE", "is_medic", ">", "TRUE", "DIRECT", 1, None, 900)], dist.schema
    )
    gaps = C.catalog_gaps(
        dist.unionByName(extra),
        routes.where(F.col("routing_rule_id") != "R_G_DIRECT"),
        t["amount_map"].where(F.col("posting_line_type_id") != "CAPACITY_RD"),
        t["posting_line_types"],
    )
    got = {(r["dist_rule_id"], r["problem"]) for r in gaps.collect()}
    assert ("GT", "never_matches") in got
    assert {d for d, p in got if p == "no_route"} == {
        "G_BASELINE_DIRECT_ALL", "G_INVESTIGATION_DIRECT_ALL", "G_TRAINING_FEE_DIRECT_ALL"
    }
    assert {d for d, p in got if p == "no_amount"} == {
        r["dist_rule_id"] for r in dist.where(F.col("posting_line_type_id") == "CAPACITY_RD").collect()
    }


def test_publish_keeps_earlier_version_readable(spark, tables_dir):
    land(tables_dir, **base_tables(spark))
    first = catalog_jobs.catalog_publish(spark, tables_dir)
    assert first.count() == 114
    v1 = latest_version(spark, "catalog")
    catalog_jobs.catalog_publish(spark, tables_dir)
    v2 = latest_version(spark, "catalog")
    assert v1 != v2
    assert spark.read.parquet(f"{v1}/dist_rules").count() == 114
    assert all(r["ruleset_known"] and r["line_type_known"] for r in first.collect())
