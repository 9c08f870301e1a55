"""Changes of plans, costings and cost tables on hand-worked cases, and laws that hold between jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerspark.plans import changes, posting, reports
from tests.conftest import land

UPLOAD_SCHEMA = "upload_id bigint, workbook_id string, uploaded_at timestamp"


def totals(df, keys, amount):
    found = df.groupBy(*keys).agg(F.sum(amount).alias("total")).collect()
    return {tuple(r)[:-1]: r["total"] for r in found if r["total"] is not None and abs(r["total"]) > 1e-6}


def test_adjustments_lead_from_one_plan_to_the_other(spark, sf001):
    got = changes.override_adjustments(spark, sf001)
    before = posting.posting_plan(spark, sf001).select("destination_entity", F.col("posting_amount").alias("amount"))
    after = posting.posting_plan_with_overrides(spark, sf001).select("destination_entity", F.col("posting_amount").alias("amount"))
    adjusted = totals(before.unionByName(got.select("destination_entity", "amount")), ["destination_entity"], "amount")
    assert adjusted == pytest.approx(totals(after, ["destination_entity"], "amount"))
    overridden = spark.read.parquet(f"{sf001}/tag_overrides.parquet")
    assert got.join(overridden, "row_id", "left_anti").isEmpty() and not got.isEmpty()


def test_journal_adds_up_to_the_plan_of_any_day(spark, sf001, tables_dir):
    day = F.lit("2026-01-15").cast("timestamp")
    journal = changes.posting_journal(spark, sf001).where(F.col("entry_at") <= day)
    past = {name: spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("activity_rows", "tag_overrides", "dist_rules", "amount_map", "routing_rules")}
    past["activity_rows"] = past["activity_rows"].where(F.col("exported_at") <= day)
    past["tag_overrides"] = past["tag_overrides"].where(F.col("set_at") <= day)
    plan = posting.posting_plan_with_overrides(spark, land(tables_dir, **past))
    keys = ["row_id", "posting_line_type_id"]
    assert totals(journal, keys, "amount") == pytest.approx(totals(plan, keys, "posting_amount"))


def test_quarters_add_up_to_the_summary_in_any_time_zone(spark, sf001):
    keys = ["study_id", "destination_entity"]
    summary = totals(reports.study_income_summary(spark, sf001), keys, "total_amount")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        quarters = reports.study_income_by_quarter(spark, sf001)
        got = quarters.collect()
        assert totals(quarters, keys, "total_amount") == pytest.approx(summary)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    again = reports.study_income_by_quarter(spark, sf001).select(*keys, "quarter_start", "lines").collect()
    assert {tuple(r[c] for c in (*keys, "quarter_start", "lines")) for r in got} == {tuple(r) for r in again}
