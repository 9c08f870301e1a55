"""The versioned rule catalog: loading, auditing and checking it.

The catalog is six small tables (rulesets, posting line types, provider
organisations, distribution rules, amount multipliers, routing rules). Its
size does not grow with the activities, so every job here works on the
catalog alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators import rules as R

CATALOG_TABLES = (
    "rulesets",
    "posting_line_types",
    "provider_orgs",
    "dist_rules",
    "amount_map",
    "routing_rules",
)

# Primary key of each catalog table.
PRIMARY_KEYS = {
    "rulesets": "ruleset_id",
    "posting_line_types": "posting_line_type_id",
    "provider_orgs": "provider_org",
    "dist_rules": "dist_rule_id",
    "amount_map": "posting_line_type_id",
    "routing_rules": "routing_rule_id",
}

# Foreign keys: (table, column, parent table, parent column).
FOREIGN_KEYS = (
    ("dist_rules", "ruleset_id", "rulesets", "ruleset_id"),
    ("routing_rules", "ruleset_id", "rulesets", "ruleset_id"),
    ("dist_rules", "posting_line_type_id", "posting_line_types", "posting_line_type_id"),
    ("amount_map", "posting_line_type_id", "posting_line_types", "posting_line_type_id"),
    ("routing_rules", "posting_line_type_id", "posting_line_types", "posting_line_type_id"),
)

# Columns declared NOT NULL besides the primary keys.
REQUIRED_COLUMNS = {
    "rulesets": ("name", "version"),
    "posting_line_types": ("label",),
    "provider_orgs": (),
    "dist_rules": ("ruleset_id", "scenario_id", "row_category", "posting_line_type_id", "priority"),
    "amount_map": ("base_mult", "split_mult", "applies_to_row_category"),
    "routing_rules": (
        "ruleset_id",
        "scenario_id",
        "posting_line_type_id",
        "destination_bucket",
        "priority",
    ),
}

SCAN_COLUMNS = (
    "kind",
    "rule_id",
    "scenario_id",
    "row_category",
    "condition_field",
    "condition_op",
    "condition_value",
    "posting_line_type_id",
    "destination_bucket",
    "priority",
    "rule_seq",
    "base_mult",
    "split_mult",
)

_TYPES = {"priority": "int", "rule_seq": "int", "base_mult": "double", "split_mult": "double"}


def _fill(df: DataFrame) -> DataFrame:
    cols = []
    for c in SCAN_COLUMNS:
        kind = _TYPES.get(c, "string")
        cols.append(F.col(c).cast(kind) if c in df.columns else F.lit(None).cast(kind).alias(c))
    return df.select(*cols)


def catalog_scan(
    dist_rules: DataFrame, routing_rules: DataFrame, amount_map: DataFrame, ruleset_id: str
) -> DataFrame:
    """One ruleset's distribution and routing rules plus the shared multipliers."""
    dist = dist_rules.where(F.col("ruleset_id") == ruleset_id).withColumns(
        {"kind": F.lit("dist"), "rule_id": F.col("dist_rule_id")}
    )
    route = routing_rules.where(F.col("ruleset_id") == ruleset_id).withColumns(
        {"kind": F.lit("route"), "rule_id": F.col("routing_rule_id")}
    )
    amount = amount_map.withColumns(
        {"kind": F.lit("amount"), "rule_id": F.col("posting_line_type_id")}
    )
    return _fill(dist).unionByName(_fill(route)).unionByName(_fill(amount))


def _violation(table: str, column: str, kind: str, key: F.Column, n: F.Column) -> list[F.Column]:
    return [
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(kind).alias("violation"),
        key.cast("string").alias("key_value"),
        n.cast("bigint").alias("n"),
    ]


def constraint_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary key, foreign key and not-null violations, one row each."""
    parts = []
    for table, key in PRIMARY_KEYS.items():
        df = tables[table]
        counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            counted.where(F.col(key).isNotNull() & (F.col("_n") > 1)).select(
                *_violation(table, key, "duplicate_key", F.col(key), F.col("_n"))
            )
        )
        parts.append(
            counted.where(F.col(key).isNull()).select(
                *_violation(table, key, "null_key", F.lit(None), F.col("_n"))
            )
        )
    for table, column, parent, parent_col in FOREIGN_KEYS:
        child = tables[table].where(F.col(column).isNotNull())
        known = tables[parent].select(F.col(parent_col).alias(column)).distinct()
        parts.append(
            child.join(known, column, "left_anti")
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias("_n"))
            .select(*_violation(table, column, "orphan", F.col(column), F.col("_n")))
        )
    for table, columns in REQUIRED_COLUMNS.items():
        for column in columns:
            parts.append(
                tables[table]
                .where(F.col(column).isNull())
                .agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 0)
                .select(*_violation(table, column, "null_value", F.lit(None), F.col("_n")))
            )
    return reduce(DataFrame.unionByName, parts)


def dist_rule_counts(dist_rules: DataFrame) -> DataFrame:
    """Distribution rules per ruleset, scenario and category, in key order."""
    return (
        dist_rules.groupBy("ruleset_id", "scenario_id", "row_category")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("ruleset_id", "scenario_id", "row_category")
    )


def routing_rule_counts(routing_rules: DataFrame) -> DataFrame:
    """Routing rules per ruleset and scenario, in key order."""
    return (
        routing_rules.groupBy("ruleset_id", "scenario_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("ruleset_id", "scenario_id")
    )


def catalog_gaps(
    dist_rules: DataFrame,
    routing_rules: DataFrame,
    amount_map: DataFrame,
    posting_line_types: DataFrame,
) -> DataFrame:
    """Distribution rules that can never yield a priced, routed line, per problem."""
    keys = ["dist_rule_id", "ruleset_id", "scenario_id", "posting_line_type_id"]
    rules = dist_rules.select(*keys, "condition_field", "condition_op", "condition_value")
    known = posting_line_types.select("posting_line_type_id").distinct()
    priced = R.priced_line_types(amount_map).select("posting_line_type_id").distinct()
    unknown = rules.join(known, "posting_line_type_id", "left_anti").select(
        *keys, F.lit("unknown_line_type").alias("problem")
    )
    no_amount = rules.join(priced, "posting_line_type_id", "left_anti").select(
        *keys, F.lit("no_amount").alias("problem")
    )
    states = R.with_medic_states(rules)
    never = (
        states.groupBy(*keys)
        .agg(F.max(F.col("passes").cast("int")).alias("_any"))
        .where(F.col("_any") == 0)
        .select(*keys, F.lit("never_matches").alias("problem"))
    )
    routes = (
        R.with_medic_states(routing_rules)
        .where("passes")
        .select("ruleset_id", "scenario_id", "posting_line_type_id", "is_medic")
        .distinct()
    )
    s, r = states.where("passes").alias("s"), routes.alias("r")
    cond = [F.col(f"s.{k}") == F.col(f"r.{k}") for k in ("ruleset_id", "scenario_id", "posting_line_type_id")]
    cond.append(F.col("s.is_medic").eqNullSafe(F.col("r.is_medic")))
    no_route = (
        s.join(r, cond, "left_anti")
        .select(*keys)
        .distinct()
        .select(*keys, F.lit("no_route").alias("problem"))
    )
    return unknown.unionByName(no_amount).unionByName(never).unionByName(no_route)


def published_dist_rules(
    dist_rules: DataFrame, rulesets: DataFrame, posting_line_types: DataFrame
) -> DataFrame:
    """Distribution rules as published, flagged for a known ruleset and line type."""
    rs = rulesets.select("ruleset_id").distinct().withColumn("ruleset_known", F.lit(True))
    lt = posting_line_types.select("posting_line_type_id").distinct().withColumn(
        "line_type_known", F.lit(True)
    )
    return (
        dist_rules.join(rs, "ruleset_id", "left")
        .join(lt, "posting_line_type_id", "left")
        .select(
            *dist_rules.columns,
            F.coalesce("ruleset_known", F.lit(False)).alias("ruleset_known"),
            F.coalesce("line_type_known", F.lit(False)).alias("line_type_known"),
        )
    )


def ruleset_lines(dist_rules: DataFrame, routing_rules: DataFrame, ruleset_id: str) -> DataFrame:
    """Line types and buckets each (scenario, category, medic state) gets under a ruleset."""
    lines = R.line_types_by_case(dist_rules.where(F.col("ruleset_id") == ruleset_id))
    routes = R.route_by_case(routing_rules.where(F.col("ruleset_id") == ruleset_id))
    l, r = lines.alias("l"), routes.alias("r")
    cond = [F.col(f"l.{k}") == F.col(f"r.{k}") for k in ("scenario_id", "posting_line_type_id")]
    cond.append(F.col("l.is_medic").eqNullSafe(F.col("r.is_medic")))
    return l.join(r, cond, "left").select(
        "l.scenario_id", "l.row_category", "l.is_medic", "l.posting_line_type_id",
        F.col("r.destination_bucket").alias("bucket"),
    )


def ruleset_diff(
    dist_rules: DataFrame, routing_rules: DataFrame, from_ruleset: str, to_ruleset: str
) -> DataFrame:
    """Cases where two ruleset versions differ in line presence or destination."""
    keys = ["scenario_id", "row_category", "is_medic", "posting_line_type_id"]
    a = ruleset_lines(dist_rules, routing_rules, from_ruleset).alias("a")
    b = ruleset_lines(dist_rules, routing_rules, to_ruleset).alias("b")
    cond = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    both = a.join(b, cond, "full_outer").select(
        *[F.coalesce(F.col(f"a.{k}"), F.col(f"b.{k}")).alias(k) for k in keys],
        F.col("a.posting_line_type_id").isNotNull().alias("in_from"),
        F.col("b.posting_line_type_id").isNotNull().alias("in_to"),
        F.col("a.bucket").alias("bucket_from"),
        F.col("b.bucket").alias("bucket_to"),
    )
    return both.where(
        (F.col("in_from") != F.col("in_to")) | ~F.col("bucket_from").eqNullSafe(F.col("bucket_to"))
    )
