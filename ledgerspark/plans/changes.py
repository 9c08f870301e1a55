"""What to review or correct: changes between plans, costings, cost tables and the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.functions.text import parse_cost
from ledgerspark.operators import changes as C
from ledgerspark.operators import posting as P
from ledgerspark.operators import sheets as W
from ledgerspark.operators import store as ST
from ledgerspark.operators.overrides import latest_overrides
from ledgerspark.plans.posting import activity_table, posting_context, rule_catalog
from ledgerspark.plans.store import cost_batches
from ledgerspark.plans.workbooks import build_schedule, grid, visit_cost_table
from ledgerspark.sources.tables import read_table, record_version, versioned_path, write_version


def publish(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Write ``rows`` as a new version of ``table`` and return them read back."""
    path = write_version(rows, versioned_path(spark, table))
    record_version(spark, table, path)
    return spark.read.parquet(path)


def override_adjustments(
    spark: SparkSession,
    tables_dir: str,
    ruleset_id: str = P.DEFAULT_RULESET,
    scenario_id: str = P.DEFAULT_SCENARIO,
    mff_rate: float = P.DEFAULT_MFF,
) -> DataFrame:
    """The lines to reverse and to add so that a posted plan reflects the tag overrides.

    Only activities whose category an override changes are posted. Fails before writing
    anything if one of their line types lacks multipliers or a route.
    """
    tags = latest_overrides(read_table(spark, tables_dir, "tag_overrides")).select("row_id", F.col("calc_tag").alias("tag"))
    ctx = posting_context(activity_table(spark, tables_dir), scenario_id, ruleset_id).join(tags, "row_id")
    ctx = ctx.withColumn("new_category", C.category_under(F.col("tag")))
    ctx = ctx.where(~F.col("new_category").eqNullSafe(F.col("row_category")))
    sides = F.array(
        F.struct(F.lit("reverse").alias("adjustment"), F.col("row_category").alias("here"), F.col("new_category").alias("there")),
        F.struct(F.lit("add").alias("adjustment"), F.col("new_category").alias("here"), F.col("row_category").alias("there")),
    )
    due = ctx.withColumn("side", F.explode(sides)).withColumns(
        {"adjustment": F.col("side.adjustment"), "row_category": F.col("side.here"), "other_category": F.col("side.there")}
    )
    catalog = rule_catalog(spark, tables_dir)
    P.validate_catalog_for(due, catalog)
    lines = C.lines_only_here(due, catalog, mff_rate)
    amount = C.signed_amount(F.col("adjustment") == "reverse")
    return publish(spark, lines.select(*C.ADJUSTMENT_COLUMNS, "adjustment", amount.alias("amount")), "override_adjustments")


def posting_journal(
    spark: SparkSession,
    tables_dir: str,
    ruleset_id: str = P.DEFAULT_RULESET,
    scenario_id: str = P.DEFAULT_SCENARIO,
    mff_rate: float = P.DEFAULT_MFF,
) -> DataFrame:
    """Every line posted or reversed, dated, from an activity's export through each new tag.

    The entries up to any time add up to the plan of the activities exported by then,
    under their tags of that time. Fails before writing anything if a line type lacks
    multipliers or a route.
    """
    ctx = posting_context(activity_table(spark, tables_dir, "exported_at"), scenario_id, ruleset_id)
    due = C.journal_events(ctx, C.tag_history(read_table(spark, tables_dir, "tag_overrides")))
    catalog = rule_catalog(spark, tables_dir)
    P.validate_catalog_for(due, catalog)
    lines = C.lines_only_here(due, catalog, mff_rate)
    amount = C.signed_amount(F.col("entry") == "reverse")
    return publish(spark, lines.select(*C.ADJUSTMENT_COLUMNS, "entry_at", "entry", amount.alias("amount")), "posting_journal")


def first_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(workbook_id, first_at) of every workbook that was ever uploaded."""
    return read_table(spark, tables_dir, "workbook_uploads").groupBy("workbook_id").agg(F.min("uploaded_at").alias("first_at"))


def recosting_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed in a study's schedule from one uploaded workbook to the next.

    Each row counts twice: for its own workbook and as the past of the next one. So a
    chain of any length is compared in one aggregation.
    """
    g = grid(spark, tables_dir)
    rows = build_schedule(g, W.layout(g)).where("cpms_id is not null")
    groups = rows.groupBy("cpms_id", "workbook_id", "target_sheet", "visit_number", "activity").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(parse_cost("activity_cost")).alias("cost")
    )
    in_time = Window.partitionBy("cpms_id").orderBy("first_at", "workbook_id")
    versions = rows.select("cpms_id", "workbook_id").distinct().join(first_uploads(spark, tables_dir), "workbook_id").select(
        "cpms_id", "workbook_id", F.lag("workbook_id").over(in_time).alias("before"), F.lead("workbook_id").over(in_time).alias("after")
    )
    sides = F.array(
        F.struct(F.col("workbook_id").alias("new"), F.col("before").alias("old"), F.lit(True).alias("is_new")),
        F.struct(F.col("after").alias("new"), F.col("workbook_id").alias("old"), F.lit(False).alias("is_new")),
    )
    both = groups.join(versions, ["cpms_id", "workbook_id"]).withColumn("side", F.explode(sides))
    both = both.where("side.new is not null and side.old is not null")
    new = F.col("side.is_new")
    compared = both.groupBy(
        "cpms_id", F.col("side.new").alias("workbook_id"), F.col("side.old").alias("prev_workbook_id"),
        "target_sheet", "visit_number", "activity",
    ).agg(
        F.coalesce(F.sum(F.when(new, F.col("row_count"))), F.lit(0)).alias("rows_new"),
        F.coalesce(F.sum(F.when(~new, F.col("row_count"))), F.lit(0)).alias("rows_old"),
        F.sum(F.when(new, F.col("cost"))).alias("total_new"),
        F.sum(F.when(~new, F.col("cost"))).alias("total_old"),
    )
    return compared.where(C.differs()).withColumnsRenamed(
        {"rows_new": "row_count", "rows_old": "prev_row_count", "total_new": "cost", "total_old": "prev_cost"}
    )


def cost_store_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Study visits that would appear, vanish or change in cost if a new visit cost table replaced the stored one."""
    keys = list(ST.STORE_KEY)
    stored = ST.upsert_store(cost_batches(spark, tables_dir)).select(*keys, "ict_cost", F.lit(False).alias("is_new"))
    new = visit_cost_table(spark, tables_dir).select(*keys, "ict_cost", F.lit(True).alias("is_new"))
    compared = C.side_by_side(stored.unionByName(new), keys, "ict_cost").where(C.differs())
    change = F.when(F.col("rows_old") == 0, "added").when(F.col("rows_new") == 0, "removed").otherwise("changed")
    return compared.select(
        *keys, change.alias("change"), F.col("rows_old").alias("stored_rows"), F.col("rows_new").alias("new_rows"),
        F.col("total_old").alias("stored_total"), F.col("total_new").alias("new_total"),
    )


def costing_ledger_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activities that a study's current costing and the ledger don't have alike.

    The current costing is the workbook whose first upload is the latest. Repeated
    ledger rows count once.
    """
    costed = W.activities_wide(grid(spark, tables_dir)).where("cpms_id is not null").select("cpms_id", "workbook_id", "activity", "activity_cost")
    current = costed.select("cpms_id", "workbook_id").distinct().join(first_uploads(spark, tables_dir), "workbook_id")
    current = current.groupBy("cpms_id").agg(F.max(F.struct("first_at", "workbook_id"))["workbook_id"].alias("workbook_id"))
    costed = costed.join(current, ["cpms_id", "workbook_id"], "left_semi")
    ctx = posting_context(activity_table(spark, tables_dir, "activity"))
    cases = rule_catalog(spark, tables_dir).line_cases.select(*P.CASE_KEYS).distinct()
    posted = P.case_join(ctx, cases, ("ruleset_id", "scenario_id", "row_category"), "inner").dropDuplicates(["row_id"])
    sides = costed.select(
        F.col("cpms_id").alias("study_id"), "activity", parse_cost("activity_cost").alias("cost"), F.lit(True).alias("is_new")
    ).unionByName(posted.select("study_id", "activity", "cost", F.lit(False).alias("is_new")))
    return C.side_by_side(sides, ["study_id", "activity"], "cost").where(C.differs()).select(
        "study_id", "activity", F.col("rows_new").alias("costed"), F.col("rows_old").alias("posted"),
        F.col("total_new").alias("costed_cost"), F.col("total_old").alias("posted_cost"),
    )
