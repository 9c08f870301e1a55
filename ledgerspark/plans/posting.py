"""Posting jobs over a portfolio folder of input tables.

Each job takes a ``SparkSession`` and the folder holding the tables, and
returns a DataFrame. Jobs that publish a table write it as a new version under
``output_root`` and return the rows read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions import text as T
from ledgerspark.operators import posting as P
from ledgerspark.operators import rules as R
from ledgerspark.operators.ordering import dense_index
from ledgerspark.operators.overrides import apply_overrides, latest_overrides
from ledgerspark.sources.csv import read_csv_text, write_csv
from ledgerspark.sources.tables import read_table, record_version, scratch, versioned_path, write_version

ACTIVITY_COLUMNS = (
    "row_id",
    "study_id",
    "activity_type",
    "staff_role",
    "activity_cost",
    "calc_tag",
    "provider_org",
    "pi_org",
    "scenario_id",
    "ruleset_id",
)


def activity_table(spark: SparkSession, tables_dir: str, *more: str) -> DataFrame:
    """The posting input columns of every exported activity row, as far as the table has them.

    ``conform_input`` then names the required columns that are missing and adds the
    optional ones.
    """
    rows = read_table(spark, tables_dir, "activity_rows")
    return rows.select(*(c for c in (*ACTIVITY_COLUMNS, *more) if c in rows.columns))


def rule_catalog(spark: SparkSession, tables_dir: str) -> P.RuleCatalog:
    """The distribution rules, multipliers and routing rules of a portfolio folder."""
    return P.RuleCatalog(
        read_table(spark, tables_dir, "dist_rules"),
        read_table(spark, tables_dir, "amount_map"),
        read_table(spark, tables_dir, "routing_rules"),
    )


def posting_context(
    activities: DataFrame,
    scenario_id: str = P.DEFAULT_SCENARIO,
    ruleset_id: str = P.DEFAULT_RULESET,
) -> DataFrame:
    """Activities conformed, stamped and given category, medic flag and cost."""
    return P.derive_context(P.conform_input(activities, scenario_id, ruleset_id))


def publish_plan(spark: SparkSession, lines: DataFrame, table: str = "posting_plan") -> DataFrame:
    """Write plan lines as a new version of ``table`` and return them read back."""
    path = write_version(P.plan_columns(lines), versioned_path(spark, table))
    record_version(spark, table, path)
    return spark.read.parquet(path)


def plan_from_context(
    spark: SparkSession,
    ctx: DataFrame,
    catalog: P.RuleCatalog,
    mff_rate: float = P.DEFAULT_MFF,
    table: str | None = "posting_plan",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Validate the catalog for these activities, then post and publish them.

    ``counts`` are the activities' ``case_counts``, where the caller has a shorter way to them.
    """
    P.validate_cases(P.case_counts(ctx) if counts is None else counts, catalog)
    lines = P.lines_from_context(ctx, catalog, mff_rate)
    if table is None:
        return P.plan_columns(lines)
    return publish_plan(spark, lines, table)


def posting_plan(
    spark: SparkSession,
    tables_dir: str,
    ruleset_id: str = P.DEFAULT_RULESET,
    scenario_id: str = P.DEFAULT_SCENARIO,
    mff_rate: float = P.DEFAULT_MFF,
) -> DataFrame:
    """Every costed activity as priced, routed ledger lines, published as a table.

    Fails before writing anything if the produced lines include line types
    without multipliers or lines without a route.
    """
    ctx = posting_context(activity_table(spark, tables_dir), scenario_id, ruleset_id)
    return plan_from_context(spark, ctx, rule_catalog(spark, tables_dir), mff_rate)


def posting_plan_with_overrides(
    spark: SparkSession,
    tables_dir: str,
    ruleset_id: str = P.DEFAULT_RULESET,
    scenario_id: str = P.DEFAULT_SCENARIO,
    mff_rate: float = P.DEFAULT_MFF,
) -> DataFrame:
    """The posting plan after the latest manual tag override of each row is applied."""
    acts = apply_overrides(
        activity_table(spark, tables_dir), read_table(spark, tables_dir, "tag_overrides")
    ).drop("overridden")
    ctx = posting_context(acts, scenario_id, ruleset_id)
    return plan_from_context(
        spark, ctx, rule_catalog(spark, tables_dir), mff_rate, table="posting_plan_with_overrides"
    )


def under_all_scenarios(rows: DataFrame) -> DataFrame:
    """Every row repeated under each of the eight scenarios, instead of its own."""
    scenarios = F.array(*[F.lit(s) for s in P.ALL_SCENARIOS])
    return rows.withColumn("scenario_id", F.explode(scenarios))


def all_scenario_context(activities: DataFrame) -> DataFrame:
    """Context with every activity repeated under each of the eight scenarios.

    Category, medic flag and cost do not depend on the scenario, so they are
    derived once per activity and the rows are repeated afterwards.
    """
    return under_all_scenarios(posting_context(activities))


def posting_plan_all_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every activity posted under all eight scenarios; scenario is a key column."""
    ctx = posting_context(activity_table(spark, tables_dir))
    return plan_from_context(
        spark,
        under_all_scenarios(ctx),
        rule_catalog(spark, tables_dir),
        table="posting_plan_all_scenarios",
        counts=under_all_scenarios(P.case_counts(ctx)),
    )


# Step-by-step views of the posting chain -------------------------------------


def conform_input(
    spark: SparkSession,
    tables_dir: str,
    ruleset_id: str = P.DEFAULT_RULESET,
    scenario_id: str = P.DEFAULT_SCENARIO,
) -> DataFrame:
    """Posting input checked for required columns and stamped with scenario and ruleset."""
    acts = P.conform_input(activity_table(spark, tables_dir), scenario_id, ruleset_id)
    return acts.select(
        "row_id",
        "activity_type",
        "staff_role",
        "activity_cost",
        "calc_tag",
        "provider_org",
        "pi_org",
        "scenario_id",
        "ruleset_id",
    )


def classify_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Automatic category of each activity from its type text."""
    acts = read_table(spark, tables_dir, "activity_rows")
    return acts.select(
        "row_id", "activity_type", P.row_category_auto(F.col("activity_type")).alias("row_category_auto")
    )


def effective_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category after a manual tag overrides the automatic one."""
    ctx = P.derive_context(P.conform_input(activity_table(spark, tables_dir)))
    return ctx.select("row_id", "calc_tag", "row_category_auto", "row_category")


def medic_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each activity is done by medical staff."""
    acts = read_table(spark, tables_dir, "activity_rows")
    return acts.select("row_id", "staff_role", P.medic_flag(F.col("staff_role")).alias("is_medic"))


def parse_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free-text activity costs read as numbers."""
    acts = read_table(spark, tables_dir, "activity_rows")
    return acts.select("row_id", "activity_cost", T.parse_cost(F.col("activity_cost")).alias("cost"))


def tag_override(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activities with manual overrides applied and their category recomputed."""
    acts = apply_overrides(
        activity_table(spark, tables_dir), read_table(spark, tables_dir, "tag_overrides")
    ).withColumn("calc_tag_raw", F.col("calc_tag"))
    ctx = P.derive_context(P.conform_input(acts))
    return ctx.select(
        "row_id", F.col("calc_tag_raw").alias("calc_tag"), "row_category", "overridden"
    )


def latest_tag_overrides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one current tag per activity row from the override history."""
    return latest_overrides(read_table(spark, tables_dir, "tag_overrides"))


def rule_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each rule's condition passes for each medic flag state."""
    return R.rule_match(
        read_table(spark, tables_dir, "dist_rules"), read_table(spark, tables_dir, "routing_rules")
    )


def posting_fanout(
    spark: SparkSession,
    tables_dir: str,
    ruleset_id: str = P.DEFAULT_RULESET,
    scenario_id: str = P.DEFAULT_SCENARIO,
) -> DataFrame:
    """Each activity expanded into the distinct line types its case calls for."""
    ctx = posting_context(activity_table(spark, tables_dir), scenario_id, ruleset_id)
    lines = P.fan_out(ctx, rule_catalog(spark, tables_dir))
    return lines.select(
        "row_id", "ruleset_id", "scenario_id", "row_category", "is_medic", "posting_line_type_id"
    )


def posting_amounts(
    spark: SparkSession,
    tables_dir: str,
    ruleset_id: str = P.DEFAULT_RULESET,
    scenario_id: str = P.DEFAULT_SCENARIO,
    mff_rate: float = P.DEFAULT_MFF,
) -> DataFrame:
    """Each fanned-out line priced from cost, market forces factor and multipliers."""
    catalog = rule_catalog(spark, tables_dir)
    ctx = posting_context(activity_table(spark, tables_dir), scenario_id, ruleset_id)
    lines = P.price(P.fan_out(ctx, catalog), catalog, mff_rate)
    return lines.select(
        "row_id", "posting_line_type_id", "cost", "base_mult", "split_mult", "posting_amount"
    )


def route_postings(
    spark: SparkSession,
    tables_dir: str,
    ruleset_id: str = P.DEFAULT_RULESET,
    scenario_id: str = P.DEFAULT_SCENARIO,
) -> DataFrame:
    """The destination bucket, and the rule choosing it, of every line."""
    catalog = rule_catalog(spark, tables_dir)
    lines = P.route(P.fan_out(posting_context(activity_table(spark, tables_dir), scenario_id, ruleset_id), catalog), catalog)
    return lines.select(
        "row_id",
        "ruleset_id",
        "scenario_id",
        "posting_line_type_id",
        "is_medic",
        "routing_rule_id",
        "destination_bucket",
    )


def destination_entity(
    spark: SparkSession,
    tables_dir: str,
    ruleset_id: str = P.DEFAULT_RULESET,
    scenario_id: str = P.DEFAULT_SCENARIO,
) -> DataFrame:
    """The receiving entity of every routed line."""
    catalog = rule_catalog(spark, tables_dir)
    lines = P.resolve_entity(
        P.route(P.fan_out(posting_context(activity_table(spark, tables_dir), scenario_id, ruleset_id), catalog), catalog)
    )
    return lines.select(
        "row_id", "posting_line_type_id", "destination_bucket", "destination_entity", "cost_code"
    )


def _case_lines(
    spark: SparkSession, tables_dir: str, ruleset_id: str, scenario_id: str
) -> tuple[DataFrame, P.RuleCatalog]:
    catalog = rule_catalog(spark, tables_dir)
    ctx = posting_context(activity_table(spark, tables_dir), scenario_id, ruleset_id)
    counts = P.case_counts(ctx)
    return P.lines_by_case(counts, catalog), catalog


def missing_amounts(
    spark: SparkSession,
    tables_dir: str,
    ruleset_id: str = P.DEFAULT_RULESET,
    scenario_id: str = P.DEFAULT_SCENARIO,
) -> DataFrame:
    """Produced line types lacking multipliers, which would stop a posting run."""
    case_lines, catalog = _case_lines(spark, tables_dir, ruleset_id, scenario_id)
    return P.missing_amounts(case_lines, catalog)


def missing_routes(
    spark: SparkSession,
    tables_dir: str,
    ruleset_id: str = P.DEFAULT_RULESET,
    scenario_id: str = P.DEFAULT_SCENARIO,
) -> DataFrame:
    """Produced (ruleset, scenario, line type) lines no routing rule places."""
    case_lines, catalog = _case_lines(spark, tables_dir, ruleset_id, scenario_id)
    return P.missing_routes(case_lines, catalog)


def ordered_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plan's published columns numbered in (row_id, line type name) order."""
    ctx = posting_context(activity_table(spark, tables_dir))
    plan = plan_from_context(spark, ctx, rule_catalog(spark, tables_dir), table=None)
    columns = (
        "row_id",
        "scenario_id",
        "row_category",
        "posting_line_type_id",
        "posting_amount",
        "destination_bucket",
        "destination_entity",
    )
    with scratch(spark, "ordered_output") as land:
        numbered = dense_index(plan.select(*columns), ["row_id", "posting_line_type_id"], out_col="seq", land=land)
        path = write_version(numbered.select("seq", *columns), versioned_path(spark, "ordered_output"))
    record_version(spark, "ordered_output", path)
    return spark.read.parquet(path)


def trace_first_row(spark: SparkSession, tables_dir: str, category: str = "BASELINE") -> DataFrame:
    """The posting lines of the first activity of an automatic category."""
    ctx = posting_context(activity_table(spark, tables_dir))
    first = (
        ctx.where(F.col("row_category_auto") == category)
        .agg(F.min("row_id").alias("row_id"))
        .where(F.col("row_id").isNotNull())
    )
    chosen = ctx.join(F.broadcast(first), "row_id", "left_semi")
    lines = P.lines_from_context(chosen, rule_catalog(spark, tables_dir))
    return lines.select(
        "row_id",
        "row_category_auto",
        "row_category",
        "posting_line_type_id",
        "posting_amount",
        "destination_bucket",
        "destination_entity",
    ).orderBy("posting_line_type_id")


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activities in, matched, lines and null-amount lines per ruleset and scenario.

    Computed from the activities aggregated to their distinct cases, so the
    summary costs one pass and never builds the lines themselves.
    """
    catalog = rule_catalog(spark, tables_dir)
    ctx = posting_context(activity_table(spark, tables_dir))
    counts = ctx.groupBy(*P.CASE_KEYS, F.col("cost").isNull().alias("cost_null")).agg(
        F.count(F.lit(1)).alias("activities")
    )
    per_case = P.case_join(
        counts, catalog.line_cases, ("ruleset_id", "scenario_id", "row_category"), "left"
    ).join(catalog.priced_types.withColumn("priced", F.lit(True)), "posting_line_type_id", "left")
    case_totals = per_case.groupBy(*P.CASE_KEYS, "cost_null", "activities").agg(
        F.count("posting_line_type_id").alias("k"),
        F.count_if(F.col("posting_line_type_id").isNotNull() & F.col("priced").isNull()).alias(
            "unpriced"
        ),
    )
    return (
        case_totals.groupBy("ruleset_id", "scenario_id")
        .agg(
            F.sum("activities").alias("activities"),
            F.sum(F.when(F.col("k") > 0, F.col("activities")).otherwise(0)).alias("matched"),
            F.sum(F.col("activities") * F.col("k")).alias("lines"),
            F.sum(
                F.when(F.col("cost_null"), F.col("activities") * F.col("k")).otherwise(
                    F.col("activities") * F.col("unpriced")
                )
            ).alias("null_amount_lines"),
        )
        .select(
            "ruleset_id",
            "scenario_id",
            *[F.col(c).cast("bigint").alias(c) for c in
              ("activities", "matched", "lines", "null_amount_lines")],
        )
    )


def unmatched_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activities that produce no posting line, with the first reason that holds."""
    dist = read_table(spark, tables_dir, "dist_rules")
    catalog = rule_catalog(spark, tables_dir)
    ctx = posting_context(activity_table(spark, tables_dir))
    cases = (
        catalog.line_cases.select("ruleset_id", "scenario_id", "row_category", "is_medic").distinct()
    )
    unmatched = P.case_join(ctx, cases, ("ruleset_id", "scenario_id", "row_category"), "left_anti")
    rulesets = (
        dist.select("ruleset_id").distinct().withColumn("_r", F.lit(True))
    )
    scen = (
        dist.select("ruleset_id", "scenario_id").distinct().withColumn("_s", F.lit(True))
    )
    cats = (
        dist.select("ruleset_id", "scenario_id", "row_category").distinct().withColumn("_c", F.lit(True))
    )
    flagged = (
        unmatched.join(rulesets, "ruleset_id", "left")
        .join(scen, ["ruleset_id", "scenario_id"], "left")
        .join(cats, ["ruleset_id", "scenario_id", "row_category"], "left")
    )
    reason = (
        F.when(F.col("row_category").isNull(), F.lit("no_category"))
        .when(F.col("_r").isNull(), F.lit("unknown_ruleset"))
        .when(F.col("_s").isNull(), F.lit("unknown_scenario"))
        .when(F.col("_c").isNull(), F.lit("unknown_category"))
        .otherwise(F.lit("no_condition_passes"))
    )
    return flagged.select(
        "row_id", "ruleset_id", "scenario_id", "row_category", "is_medic", reason.alias("reason")
    )


def posting_csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the posting plan as CSV with a header and NA for null; read it back as text."""
    plan = posting_plan(spark, tables_dir)
    path = write_csv(plan, versioned_path(spark, "posting_csv"))
    record_version(spark, "posting_csv", path)
    return read_csv_text(spark, path, list(P.PLAN_COLUMNS))
