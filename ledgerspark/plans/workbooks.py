"""Workbook jobs: from raw sheet grids to activities, visit costs and schedules.

Each job takes a ``SparkSession`` and the folder holding the input tables and
returns a DataFrame. The per-sheet ``layout`` is computed once per job and fed
to every branch that needs it; the grid is joined to it on the sheet key, and
the order-dependent windows reuse that key's partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.text import blank_to_null
from ledgerspark.operators import costs as C
from ledgerspark.operators import posting as P
from ledgerspark.operators import schedule as S
from ledgerspark.operators import sheets as W
from ledgerspark.operators.ordering import dense_index_by_group
from ledgerspark.sources.tables import (
    materialise,
    read_table,
    record_version,
    scratch,
    versioned_path,
    write_version,
)

GRID_COLUMNS = ("workbook_id", "sheet_idx", "sheet_name", "row_idx", "cells")


def grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw cell grid of every workbook sheet."""
    return read_table(spark, tables_dir, "sheet_cells").select(*GRID_COLUMNS)


def grid_and_layout(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The grid and its per-sheet layout, landed for jobs that use it in several branches.

    The layout is one small row per sheet but costs two passes over the grid.
    """
    g = grid(spark, tables_dir)
    return g, materialise(W.layout(g), "layout")


def _acts_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.activities_wide(grid(spark, tables_dir))


# Sheet structure --------------------------------------------------------------


def sheet_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Study name and study id of every sheet, from its first label rows."""
    facts = W.sheet_facts(grid(spark, tables_dir))
    return facts.select(
        *W.SK,
        blank_to_null(F.col("_study.v")).alias("study"),
        blank_to_null(F.col("_cpms.v")).alias("cpms_id"),
    )


def header_detect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity-table header rows, the first of each sheet marked."""
    return W.header_rows(grid(spark, tables_dir))


def section_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows from each sheet's first header on, numbered by section."""
    return W.sections(grid(spark, tables_dir))


def header_promote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sheet's first header row as sanitised, unique column names."""
    lay = W.layout(grid(spark, tables_dir))
    return lay.where(F.col("header_row").isNotNull()).select(*W.SK, "header_row", "names")


def visit_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost anchors, the visit names between them, and an error where that fails."""
    lay = W.layout(grid(spark, tables_dir))
    return lay.where(F.col("header_row").isNotNull()).select(
        *W.SK, "cost_pos", "total_pos", "visit_names", "error"
    )


def visit_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard visit numbers beside the sanitised visit names of sound sheets."""
    lay = W.layout(grid(spark, tables_dir))
    return W.visit_labels(lay)


def sheet_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sheet's structure in one table."""
    g, lay = grid_and_layout(spark, tables_dir)
    return W.sheet_layout(g, lay)


def sheet_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheets with a header that cannot be normalised, and why."""
    lay = W.layout(grid(spark, tables_dir))
    return W.sheet_errors(lay)


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheets read as tables whose first row is the header, as named cells."""
    return W.table_cells(grid(spark, tables_dir))


def study_identity_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Study ids whose sheets name the study in two or more ways."""
    meta = sheet_metadata(spark, tables_dir).where(F.col("cpms_id").isNotNull())
    per_id = meta.groupBy("cpms_id").agg(
        F.array_sort(F.collect_set("study")).alias("names"),
        F.count(F.lit(1)).alias("sheets"),
        F.count_distinct("workbook_id").alias("workbooks"),
    )
    return per_id.where(F.size("names") >= 2).select(
        "cpms_id", "names", F.col("sheets").cast("bigint"), F.col("workbooks").cast("bigint")
    )


# Activities -------------------------------------------------------------------


def flag_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The section flag of every body row."""
    g = grid(spark, tables_dir)
    lay = W.layout(g)
    return W.with_flags(W.body_rows(g, lay)).select(*W.ROW_KEY, "flag")


def clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body rows kept as activities, stamped with flag, sheet and study."""
    return _acts_wide(spark, tables_dir).select(
        *W.ROW_KEY, "flag", "sheet_name", "study_name", "cpms_id"
    )


def visit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each activity's visit cells as numeric counts, one row per visit."""
    acts = _acts_wide(spark, tables_dir)
    return acts.select(*W.ROW_KEY, F.posexplode("visit_counts").alias("_p", "count")).select(
        *W.ROW_KEY, (F.col("_p") + 1).cast("int").alias("visit_idx"), "count"
    )


def publish_activities(spark: SparkSession, acts: DataFrame) -> DataFrame:
    """Write cleaned activities as a new version of the activities table."""
    path = write_version(acts, versioned_path(spark, "activities"))
    record_version(spark, "activities", path)
    return spark.read.parquet(path)


def publish_sheet_errors(spark: SparkSession, lay: DataFrame) -> DataFrame:
    """Write the faulty sheets of a run beside its outputs and return them."""
    path = write_version(W.sheet_errors(lay), versioned_path(spark, "sheet_errors"))
    record_version(spark, "sheet_errors", path)
    return spark.read.parquet(path)


def clean_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned wide activity table of every sound sheet, published.

    Faulty sheets are written to the ``sheet_errors`` table and skipped; the
    rest of the portfolio is processed.
    """
    g = grid(spark, tables_dir)
    with scratch(spark, "clean_workbooks") as land:
        lay = land(W.layout(g), "layout")
        publish_sheet_errors(spark, lay)
        return publish_activities(spark, W.activities(g, lay))


def row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 1-based ids of cleaned activities in portfolio order."""
    acts = _acts_wide(spark, tables_dir).select(*W.ROW_KEY)
    with scratch(spark, "row_ids") as land:
        path = write_version(dense_index_by_group(acts, W.SK, ["row_idx"], land=land), versioned_path(spark, "row_ids"))
    record_version(spark, "row_ids", path)
    return spark.read.parquet(path)


def activity_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activities whose stated total is not unit cost times counted visits."""
    return C.activity_total_mismatch(_acts_wide(spark, tables_dir))


# Visit costs ------------------------------------------------------------------


def mff_visit_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sound sheet's first totals row, one cost row per visit."""
    g, lay = grid_and_layout(spark, tables_dir)
    return C.mff_visit_costs(g, lay)


def cost_per_occurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total activity cost divided by the rounded number of occurrences."""
    priced = C.with_cost_per_occurrence(_acts_wide(spark, tables_dir))
    return priced.select(*W.ROW_KEY, "divisor", "cost_per_occurrence")


def expand_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial-participant and itemised activities, one priced row per occurrence."""
    return C.expand_occurrences(_acts_wide(spark, tables_dir))


def build_visit_costs(g: DataFrame, lay: DataFrame) -> DataFrame:
    """The visit cost table from a grid and its layout."""
    return C.visit_cost_table(g, lay, W.activities_wide(g, lay))


def visit_cost_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-visit costs of every study arm: totals rows plus expanded occurrences."""
    g, lay = grid_and_layout(spark, tables_dir)
    return build_visit_costs(g, lay)


def study_cost_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, rows, null costs and total cost per study and arm."""
    totals = C.study_cost_totals(visit_cost_table(spark, tables_dir))
    return totals.select(
        "cpms_id",
        "study_arm",
        *[F.col(c).cast("bigint").alias(c) for c in ("visits", "row_count", "null_costs")],
        "total_cost",
    )


# Schedule ---------------------------------------------------------------------


def move_unscheduled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target sheet of every activity after the unscheduled move."""
    moved = S.move_unscheduled(_acts_wide(spark, tables_dir))
    return moved.select(*W.ROW_KEY, "target_sheet", F.col("moved_ua").alias("moved"))


def move_pharmacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target sheet of every activity after the pharmacy move."""
    moved = S.move_pharmacy(S.move_unscheduled(_acts_wide(spark, tables_dir)))
    return moved.select(
        *W.ROW_KEY, "sheet_name", "target_sheet", F.col("moved_pharmacy").alias("moved")
    )


def single_occurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit counts after rows on the unscheduled and setup sheets count once."""
    regrouped = S.regroup(_acts_wide(spark, tables_dir))
    return regrouped.select(*W.ROW_KEY, "target_sheet", "visit_counts")


def unpivot_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per activity and visit attended exactly once."""
    long = S.unpivot_visits(S.regroup(_acts_wide(spark, tables_dir)))
    return long.select(*W.ROW_KEY, "visit_number", "target_sheet", "activity")


def build_schedule(g: DataFrame, lay: DataFrame, **options) -> DataFrame:
    """The long schedule from a grid and its layout; ``options`` are those of ``schedule``."""
    return S.schedule(W.activities_wide(g, lay), **options)


def publish_schedule(spark: SparkSession, sched: DataFrame, table: str = "schedule") -> str:
    """Write a schedule as a new table version partitioned by target sheet.

    Rows are rebalanced on the partition first, so each task writes few
    partition folders; adaptive execution splits a partition too large
    for one task and merges small ones, so a dominant sheet is not one file.
    ``sheet_key`` names the partition of a sheet; the sheet's exact name is in the files.
    """
    keyed = sched.withColumn("sheet_key", sheet_key(F.col("target_sheet"))).hint("rebalance", "sheet_key")
    path = write_version(keyed, versioned_path(spark, table), partition_by=["sheet_key"])
    record_version(spark, table, path)
    return path


SHEET_PARTITIONS = 64


def sheet_key(target_sheet: Column) -> Column:
    """The partition of a schedule table that holds a target sheet, by the hash of its name.

    Portfolios have ever more sheet names, most of them with few rows, and a folder for
    each would make the table's files as many.
    """
    return F.concat(F.lit("sheets "), F.pmod(F.xxhash64(target_sheet), F.lit(SHEET_PARTITIONS)))


def read_schedule(spark: SparkSession, path: str, target_sheet: str | None = None, extras: bool = False) -> DataFrame:
    """A landed schedule with its columns in their published order, or one target sheet of it."""
    more = ", extra_names array<string>, extra_values array<string>" if extras else ""
    rows = spark.read.schema(f"{S.SCHEDULE_SCHEMA}{more}, sheet_key string").parquet(path)
    if target_sheet is not None:
        rows = rows.where((F.col("sheet_key") == sheet_key(F.lit(target_sheet))) & (F.col("target_sheet") == target_sheet))
    return rows.drop("sheet_key")


def reshape_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activities regrouped into target sheets and unpivoted to visits, published."""
    g = grid(spark, tables_dir)
    return read_schedule(spark, publish_schedule(spark, build_schedule(g, W.layout(g))))


def schedule_table_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the schedule partitioned by target sheet and report what was written."""
    return reshape_schedule(spark, tables_dir).groupBy("target_sheet").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count_distinct("workbook_id").cast("bigint").alias("workbooks"),
    )


def schedule_visit_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled activities per study, target sheet and visit."""
    g = grid(spark, tables_dir)
    load = S.schedule_visit_load(build_schedule(g, W.layout(g)))
    return load.select(
        "cpms_id",
        "target_sheet",
        "visit_number",
        *[F.col(c).cast("bigint").alias(c) for c in ("activities", "workbooks", "pharmacy")],
    )


def posting_plan_from_workbooks(
    spark: SparkSession,
    tables_dir: str,
    ruleset_id: str = P.DEFAULT_RULESET,
    scenario_id: str = P.DEFAULT_SCENARIO,
    mff_rate: float = P.DEFAULT_MFF,
) -> DataFrame:
    """Post the workbook schedule directly, one job from grids to ledger lines.

    The numbering lands the schedule rows once, so the validation and posting
    passes read that table instead of normalising the workbooks again.
    Schedule rows are numbered densely in (workbook, sheet, row, visit) order
    and carry no organisations, tag, scenario or ruleset, so the parameters
    apply. Visit costs are never posted: they already include the market
    forces factor.
    """
    from ledgerspark.plans.posting import plan_from_context, rule_catalog

    g = grid(spark, tables_dir)
    posted = ["activity_type", "staff_role", "activity_cost"]
    sched = build_schedule(g, W.layout(g)).select(*W.ROW_KEY, "visit_number", *posted)
    with scratch(spark, "posting_plan_from_workbooks") as land:
        numbered = dense_index_by_group(sched, W.SK, ["row_idx", "visit_number"], land=land)
        ctx = P.derive_context(P.conform_input(numbered.select("row_id", *posted), scenario_id, ruleset_id))
        return plan_from_context(
            spark, ctx, rule_catalog(spark, tables_dir), mff_rate, table="posting_plan_from_workbooks"
        )
