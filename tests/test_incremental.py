"""Incremental jobs take late, old, undated and repeated rows exactly once."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerspark.plans import incremental, posting

RULE_TABLES = ("dist_rules", "amount_map", "routing_rules")


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def folder(spark, sf001, tables_dir):
    for name in RULE_TABLES:
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{tables_dir}/{name}.parquet")
    return tables_dir


def test_later_rows_of_any_time_are_posted_once(spark, sf001, folder):
    source = spark.read.parquet(f"{sf001}/activity_rows.parquet").orderBy("exported_at", "row_id")
    rows = spark.createDataFrame(source.limit(60).collect(), source.schema)
    path = f"{folder}/activity_rows.parquet"

    def moved(part, time):  # the times are made up for this test
        return part.withColumn("exported_at", F.lit(time).cast("timestamp"))

    parts = [
        rows.where("row_id % 5 < 2"),
        moved(rows.where("row_id % 5 = 2"), "2026-06-02"),
        moved(rows.where("row_id % 5 = 3"), "2026-06-03"),  # the day after, in a period already processed
        moved(rows.where("row_id % 5 = 4"), "2019-01-01"),  # older than all others
        moved(rows.where("row_id % 5 = 4"), None),
        rows.where("row_id % 5 < 2"),  # every row again
    ]
    for part in parts:
        part.write.mode("append").parquet(path)
        got = incremental.posting_plan_incremental(spark, folder)
        assert bag(got) == bag(posting.posting_plan(spark, folder))
    assert bag(incremental.posting_plan_incremental(spark, folder)) == bag(posting.posting_plan(spark, folder))


def test_corrected_and_removed_rows_replace_their_lines(spark, sf001, folder):
    source = spark.read.parquet(f"{sf001}/activity_rows.parquet")
    rows = spark.createDataFrame(source.orderBy("row_id").limit(40).collect(), source.schema)
    path, corrected = f"{folder}/activity_rows.parquet", F.col("row_id") % 4 == 0  # the corrections are made up for this test
    versions = [
        rows.unionByName(rows),
        rows,  # each row once less
        rows.withColumn("activity_cost", F.when(corrected, "77").otherwise(F.col("activity_cost"))),
        rows.withColumn("exported_at", F.when(corrected, F.lit("2026-02-02").cast("timestamp")).otherwise(F.col("exported_at"))),
        rows.where(~corrected),
        rows,
    ]
    for version in versions:
        version.write.mode("overwrite").parquet(path)
        assert bag(incremental.posting_plan_incremental(spark, folder)) == bag(posting.posting_plan(spark, folder))


def test_missing_columns_are_named_together_or_added(spark, sf001, folder):
    rows = spark.read.parquet(f"{sf001}/activity_rows.parquet")
    rows.drop("provider_org", "pi_org", "calc_tag").write.parquet(f"{folder}/activity_rows.parquet")
    found = posting.conform_input(spark, folder)
    assert found.where("provider_org is not null or calc_tag is not null").isEmpty() and found.count() == rows.count()
    rows.drop("activity_type", "staff_role").write.mode("overwrite").parquet(f"{folder}/activity_rows.parquet")
    with pytest.raises(Exception, match="(?s)activity_type.*staff_role|staff_role.*activity_type"):
        posting.conform_input(spark, folder)


def test_numeric_costs_keep_their_value(spark, sf001, folder):
    rows = spark.read.parquet(f"{sf001}/activity_rows.parquet").limit(5)
    rows.withColumn("activity_cost", F.lit(-12_500_000.0)).write.parquet(f"{folder}/activity_rows.parquet")
    context = posting.posting_context(posting.activity_table(spark, folder))
    assert {r["cost"] for r in context.select("cost").collect()} == {12_500_000.0}
