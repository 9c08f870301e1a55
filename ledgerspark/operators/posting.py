"""Posting: activities into priced, routed ledger lines.

The chain is conform -> derive context (category, medic flag, cost) ->
fan out against the distribution rules -> price with the amount map ->
route with the routing rules -> resolve the receiving entity.

All rule tables are resolved on the small side first (see ``rules``) and
joined to the activities by broadcast hash joins behind a size check, so the
activity table streams through one stage without being shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerspark.functions.text import blank_to_null, parse_cost, unicode_trim
from ledgerspark.operators import rules as R

DEFAULT_RULESET = "ALLOC_2025_V1"
DEFAULT_SCENARIO = "A"
DEFAULT_MFF = 1.08
ALL_SCENARIOS = ("A", "B", "C", "D", "E", "F", "G", "H")

REQUIRED_COLUMNS = ("activity_type", "staff_role", "activity_cost")
OPTIONAL_COLUMNS = ("provider_org", "pi_org", "calc_tag")

# The columns of a published posting plan, in order.
PLAN_COLUMNS = (
    "row_id",
    "ruleset_id",
    "scenario_id",
    "row_category_auto",
    "calc_tag",
    "row_category",
    "is_medic",
    "posting_line_type_id",
    "posting_amount",
    "destination_bucket",
    "destination_entity",
    "cost_code",
)

PLAN_SCHEMA = (
    "row_id bigint, ruleset_id string, scenario_id string, row_category_auto string, "
    "calc_tag string, row_category string, is_medic boolean, posting_line_type_id string, "
    "posting_amount double, destination_bucket string, destination_entity string, "
    "cost_code string"
)

CASE_KEYS = ("ruleset_id", "scenario_id", "row_category", "is_medic")


class PostingValidationError(ValueError):
    """Raised when posting would produce unpriced or unrouted lines."""


class RuleCatalog:
    """The three rule-side tables of one posting run, resolved to cases.

    Spark itself broadcasts them while their size in bytes allows it.
    """

    def __init__(self, dist_rules: DataFrame, amount_map: DataFrame, routing_rules: DataFrame):
        self.dist_rules = dist_rules
        self.amount_map = amount_map
        self.routing_rules = routing_rules

    @property
    def line_cases(self) -> DataFrame:
        return R.line_types_by_case(self.dist_rules)

    @property
    def route_cases(self) -> DataFrame:
        return R.route_by_case(self.routing_rules)

    @property
    def multipliers(self) -> DataFrame:
        return self.amount_map.select("posting_line_type_id", "base_mult", "split_mult")

    @property
    def priced_types(self) -> DataFrame:
        return R.priced_line_types(self.amount_map).select("posting_line_type_id")


def conform_input(
    df: DataFrame,
    scenario_id: str = DEFAULT_SCENARIO,
    ruleset_id: str = DEFAULT_RULESET,
) -> DataFrame:
    """Check required columns, add missing optional ones, stamp scenario and ruleset.

    A row's own non-null scenario or ruleset wins over the parameter and is
    kept exactly as written.
    """
    missing = [c for c in REQUIRED_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"posting input lacks required columns: {', '.join(missing)}")
    out = df
    for c in OPTIONAL_COLUMNS:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("string"))
    stamps = {}
    for c, default in (("scenario_id", scenario_id), ("ruleset_id", ruleset_id)):
        stamps[c] = (
            F.coalesce(F.col(c), F.lit(default)) if c in out.columns else F.lit(default)
        )
    return out.withColumns(stamps)


def row_category_auto(activity_type: Column) -> Column:
    """INVESTIGATION when the trimmed, lower-cased type contains 'investigation'."""
    t = F.lower(unicode_trim(activity_type))
    return F.when(t.contains("investigation"), F.lit("INVESTIGATION")).when(
        t.isNotNull(), F.lit("BASELINE")
    )


def effective_tag(calc_tag: Column) -> Column:
    """The tag trimmed of Unicode white space, null when nothing remains."""
    return blank_to_null(unicode_trim(calc_tag))


def medic_flag(staff_role: Column) -> Column:
    """True when the trimmed role is exactly 'Medical Staff'; null for a null role."""
    return unicode_trim(staff_role) == F.lit("Medical Staff")


def cost_of(df: DataFrame, column: str) -> Column:
    """The cost in ``column``: read from text, or the plain amount of a number."""
    if isinstance(df.schema[column].dataType, NumericType):
        return F.abs(F.col(column)).cast("double")
    return parse_cost(F.col(column).cast("string"))


def derive_context(df: DataFrame) -> DataFrame:
    """Add category, tag, medic flag and parsed cost to conformed activities."""
    return df.withColumns(
        {
            "row_category_auto": row_category_auto(F.col("activity_type")),
            "calc_tag": effective_tag(F.col("calc_tag")),
            "is_medic": medic_flag(F.col("staff_role")),
            "cost": cost_of(df, "activity_cost"),
        }
    ).withColumn("row_category", F.coalesce(F.col("calc_tag"), F.col("row_category_auto")))


def case_join(facts: DataFrame, cases: DataFrame, keys: tuple[str, ...], how: str) -> DataFrame:
    """Join facts to resolved rule cases on exact keys and a null-safe medic flag."""
    f, c = facts.alias("f"), cases.alias("c")
    cond = [F.col(f"f.{k}") == F.col(f"c.{k}") for k in keys]
    cond.append(F.col("f.is_medic").eqNullSafe(F.col("c.is_medic")))
    extra = [F.col(f"c.{x}") for x in cases.columns if x not in keys and x != "is_medic"]
    return f.join(c, cond, how).select("f.*", *extra)


def fan_out(ctx: DataFrame, catalog: RuleCatalog) -> DataFrame:
    """One row per activity and distinct line type its case calls for."""
    return case_join(
        ctx, catalog.line_cases, ("ruleset_id", "scenario_id", "row_category"), "inner"
    )


def price(lines: DataFrame, catalog: RuleCatalog, mff_rate: float = DEFAULT_MFF) -> DataFrame:
    """Add the multipliers and ``posting_amount = cost * mff * base * split``.

    The factors are multiplied as doubles in that order and left unrounded; a
    missing factor gives a null amount.
    """
    priced = lines.join(catalog.multipliers, "posting_line_type_id", "left")
    amount = F.col("cost") * F.lit(float(mff_rate)) * F.col("base_mult") * F.col("split_mult")
    return priced.withColumn("posting_amount", amount)


def route(lines: DataFrame, catalog: RuleCatalog) -> DataFrame:
    """Add the winning routing rule and its destination bucket (null when none)."""
    return case_join(
        lines, catalog.route_cases, ("ruleset_id", "scenario_id", "posting_line_type_id"), "left"
    )


def entity_for(bucket: Column, provider_org: Column, pi_org: Column) -> Column:
    """The receiving entity of a destination bucket."""
    return (
        F.when(bucket == "DEST_PROVIDER", provider_org)
        .when(bucket == "DEST_PI_ORG", pi_org)
        .when(bucket == "DEST_RD", F.lit("R&D"))
        .when(bucket == "DEST_TRUST_OH", F.lit("TRUST_OVERHEAD"))
        .when(bucket == "DEST_SUPPORT", F.lit("SUPPORT_BUCKET"))
        .otherwise(F.lit("UNKNOWN"))
    )


def resolve_entity(lines: DataFrame) -> DataFrame:
    """Add ``destination_entity`` and the always-null ``cost_code``."""
    return lines.withColumns(
        {
            "destination_entity": entity_for(
                F.col("destination_bucket"), F.col("provider_org"), F.col("pi_org")
            ),
            "cost_code": F.lit(None).cast("string"),
        }
    )


def lines_from_context(
    ctx: DataFrame, catalog: RuleCatalog, mff_rate: float = DEFAULT_MFF
) -> DataFrame:
    """Fan out, price, route and resolve activities whose context is derived."""
    return resolve_entity(route(price(fan_out(ctx, catalog), catalog, mff_rate), catalog))


def plan_columns(lines: DataFrame) -> DataFrame:
    """Project lines to the published plan columns."""
    return lines.select(
        F.col("row_id").cast("bigint").alias("row_id"),
        *[c for c in PLAN_COLUMNS if c != "row_id"],
    )


# Validation on distinct cases -------------------------------------------------


def case_counts(ctx: DataFrame) -> DataFrame:
    """Activities per (ruleset, scenario, category, medic state).

    Aggregating first shrinks the fact table to a handful of rows before it
    meets the rules, so validation never touches individual lines.
    """
    return ctx.groupBy(*CASE_KEYS).agg(F.count(F.lit(1)).alias("activities"))


def lines_by_case(counts: DataFrame, catalog: RuleCatalog) -> DataFrame:
    """Line types each counted case produces, with how many lines that makes."""
    return case_join(
        counts, catalog.line_cases, ("ruleset_id", "scenario_id", "row_category"), "inner"
    )


def missing_amounts(case_lines: DataFrame, catalog: RuleCatalog) -> DataFrame:
    """Produced line types without both multipliers, with their line counts."""
    return (
        case_lines.join(catalog.priced_types, "posting_line_type_id", "left_anti")
        .groupBy("posting_line_type_id")
        .agg(F.sum("activities").cast("bigint").alias("lines"))
    )


def missing_routes(case_lines: DataFrame, catalog: RuleCatalog) -> DataFrame:
    """Produced (ruleset, scenario, line type) lines no routing rule places."""
    routed = case_join(
        case_lines, catalog.route_cases, ("ruleset_id", "scenario_id", "posting_line_type_id"), "left"
    )
    return (
        routed.where(F.col("destination_bucket").isNull())
        .groupBy("ruleset_id", "scenario_id", "posting_line_type_id")
        .agg(F.sum("activities").cast("bigint").alias("lines"))
    )


def validate_catalog_for(ctx: DataFrame, catalog: RuleCatalog) -> None:
    """``validate_cases`` of the cases that these activities hold."""
    validate_cases(case_counts(ctx), catalog)


def validate_cases(counts: DataFrame, catalog: RuleCatalog) -> None:
    """Fail, naming them, if posting would produce unpriced or unrouted lines.

    Works on the ``case_counts`` of the input, so the check costs one
    aggregation over the activities and touches no individual line.
    """
    case_lines = lines_by_case(counts, catalog)
    checks = (
        missing_amounts(case_lines, catalog)
        .select(F.lit("amount").alias("kind"), F.lit(None).cast("string").alias("ruleset_id"),
                F.lit(None).cast("string").alias("scenario_id"), "posting_line_type_id")
        .unionByName(
            missing_routes(case_lines, catalog).select(
                F.lit("route").alias("kind"), "ruleset_id", "scenario_id", "posting_line_type_id"
            )
        )
        .collect()
    )
    unpriced = [r for r in checks if r["kind"] == "amount"]
    unrouted = [r for r in checks if r["kind"] == "route"]
    problems = []
    if unpriced:
        names = sorted(r["posting_line_type_id"] for r in unpriced)
        problems.append("line types without multipliers: " + ", ".join(names))
    if unrouted:
        names = sorted(
            f"{r['ruleset_id']}/{r['scenario_id']}/{r['posting_line_type_id']}" for r in unrouted
        )
        problems.append("lines without a route: " + ", ".join(names))
    if problems:
        raise PostingValidationError("; ".join(problems))
