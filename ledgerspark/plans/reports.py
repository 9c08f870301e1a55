"""Ledger reports over posting plans: totals, study summaries, comparisons.

Every report aggregates with ``groupBy``, which combines partially on each
executor before the shuffle, so a study holding a large share of the
activities costs no more than its share of the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import posting as P
from ledgerspark.operators import sheets as W
from ledgerspark.operators.income import income
from ledgerspark.plans.posting import (
    activity_table,
    all_scenario_context,
    posting_context,
    rule_catalog,
)
from ledgerspark.plans.workbooks import build_schedule, grid
from ledgerspark.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    ctx = posting_context(activity_table(spark, tables_dir))
    return P.lines_from_context(ctx, rule_catalog(spark, tables_dir))


def _sum_or_null(c: F.Column) -> F.Column:
    """Sum of the non-null values; null when there are none."""
    return F.sum(c)


def posting_totals_by_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan lines and amounts per ruleset, scenario, bucket and receiving entity."""
    return _lines(spark, tables_dir).groupBy(
        "ruleset_id", "scenario_id", "destination_bucket", "destination_entity"
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("posting_amount").isNull()).alias("null_amount_lines"),
        _sum_or_null(F.col("posting_amount")).alias("total_amount"),
    )


def study_income_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income per study and receiving entity under each ruleset and scenario."""
    ctx = posting_context(activity_table(spark, tables_dir))
    keys = ["study_id", "ruleset_id", "scenario_id"]
    return income(ctx, rule_catalog(spark, tables_dir), keys, ["destination_entity"]).drop("null_amount_lines")


def study_income_by_quarter(
    spark: SparkSession,
    tables_dir: str,
    ruleset_id: str = P.DEFAULT_RULESET,
    scenario_id: str = P.DEFAULT_SCENARIO,
    mff_rate: float = P.DEFAULT_MFF,
) -> DataFrame:
    """Income per study, receiving entity and quarter of export, the quarters being those of UTC."""
    ctx = posting_context(activity_table(spark, tables_dir, "exported_at"), scenario_id, ruleset_id)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("exported_at") / 86400).cast("int"))
    ctx = ctx.withColumn("quarter_start", F.trunc(day, "quarter"))
    found = income(ctx, rule_catalog(spark, tables_dir), ["study_id", "quarter_start"], ["destination_entity"], mff_rate)
    return found.select("study_id", "destination_entity", "quarter_start", "activities", "lines", "total_amount")


def visit_income(
    spark: SparkSession,
    tables_dir: str,
    ruleset_id: str = P.DEFAULT_RULESET,
    scenario_id: str = P.DEFAULT_SCENARIO,
    mff_rate: float = P.DEFAULT_MFF,
) -> DataFrame:
    """What each visit of a costing workbook earns, per destination."""
    g = grid(spark, tables_dir)
    row = F.struct("workbook_id", "sheet_idx", "row_idx", "visit_number").alias("row_id")
    keys = ["workbook_id", "cpms_id", "target_sheet", "visit_number"]
    sched = build_schedule(g, W.layout(g)).select(row, *keys, "activity_type", "staff_role", "activity_cost")
    ctx = posting_context(sched, scenario_id, ruleset_id)
    return income(ctx, rule_catalog(spark, tables_dir), keys, ["destination_bucket"], mff_rate)


def scenario_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of the eight scenarios would pay per study, in total and to the provider."""
    acts = activity_table(spark, tables_dir)
    lines = P.lines_from_context(all_scenario_context(acts), rule_catalog(spark, tables_dir))
    per = lines.groupBy("study_id", "scenario_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("posting_amount").alias("total_amount"),
        F.sum(
            F.when(F.col("destination_bucket") == "DEST_PROVIDER", F.col("posting_amount"))
        ).alias("provider_amount"),
    )
    grid = (
        acts.select("study_id")
        .distinct()
        .withColumn("scenario_id", F.explode(F.array(*[F.lit(s) for s in P.ALL_SCENARIOS])))
    )
    same = F.col("g.study_id").eqNullSafe(F.col("p.study_id")) & (F.col("g.scenario_id") == F.col("p.scenario_id"))
    return grid.alias("g").join(per.alias("p"), same, "left").select(
        "g.study_id",
        "g.scenario_id",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        "total_amount",
        "provider_amount",
    )


def ruleset_impact(
    spark: SparkSession,
    tables_dir: str,
    from_ruleset: str = "ALLOC_2025_V1",
    to_ruleset: str = "ALLOC_2026_V2",
) -> DataFrame:
    """Per study, total income under one ruleset version against another."""
    acts = activity_table(spark, tables_dir)
    both = acts.withColumn("ruleset_id", F.explode(F.array(F.lit(from_ruleset), F.lit(to_ruleset))))
    lines = P.lines_from_context(posting_context(both), rule_catalog(spark, tables_dir))
    totals = lines.groupBy("study_id").agg(
        F.sum(F.when(F.col("ruleset_id") == from_ruleset, F.col("posting_amount"))).alias("f"),
        F.sum(F.when(F.col("ruleset_id") == to_ruleset, F.col("posting_amount"))).alias("t"),
    )
    studies = acts.select("study_id").distinct()
    same = F.col("s.study_id").eqNullSafe(F.col("t.study_id"))
    joined = studies.alias("s").join(totals.alias("t"), same, "left").select(
        "s.study_id",
        F.coalesce(F.col("t.f"), F.lit(0.0)).alias("total_from"),
        F.coalesce(F.col("t.t"), F.lit(0.0)).alias("total_to"),
    )
    return joined.withColumn("delta", F.col("total_to") - F.col("total_from"))


def posting_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each posted activity's lines against its cost after the market forces factor.

    Copies of an activity row are identical, so one copy per row_id is posted.
    """
    acts = activity_table(spark, tables_dir).dropDuplicates(["row_id"])
    lines = P.lines_from_context(posting_context(acts), rule_catalog(spark, tables_dir))
    per = lines.groupBy("row_id").agg(
        F.any_value("row_category").alias("row_category"),
        F.count(F.lit(1)).alias("lines"),
        F.any_value("cost").alias("cost"),
        F.sum("posting_amount").alias("_sum"),
        F.count("posting_amount").alias("_priced"),
    )
    base = F.col("cost") * F.lit(P.DEFAULT_MFF)
    posted = F.when(F.col("_priced") == F.col("lines"), F.col("_sum"))
    return per.select(
        "row_id",
        "row_category",
        F.col("lines").cast("bigint"),
        base.alias("base"),
        posted.alias("posted"),
    ).withColumn(
        "ratio",
        F.when(F.col("base").isNotNull() & (F.col("base") != 0), F.col("posted") / F.col("base")),
    )


def unknown_provider_orgs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider organisations on activities that the provider list does not know."""
    acts = read_table(spark, tables_dir, "activity_rows").where(F.col("provider_org").isNotNull())
    known = read_table(spark, tables_dir, "provider_orgs").select("provider_org").distinct()
    return (
        acts.join(known, "provider_org", "left_anti")
        .groupBy("provider_org")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("study_id").alias("studies"),
        )
    )


def approx_posting_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and high percentiles of line amounts per receiving entity.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    1/10000 of the group's lines) and returns amounts that occur in the group.
    """
    lines = _lines(spark, tables_dir).where(F.col("posting_amount").isNotNull())
    q = F.percentile_approx("posting_amount", [0.5, 0.9, 0.99], 10000)
    return (
        lines.groupBy("ruleset_id", "scenario_id", "destination_entity")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select(
            "ruleset_id",
            "scenario_id",
            "destination_entity",
            F.col("lines").cast("bigint"),
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )
