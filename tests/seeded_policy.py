"""A small rule catalog following the seeded commercial policy, built for tests.

Seven line types with their multipliers (base, split), the buckets they route
to in scenarios A-F and G-H, and the distribution rules per scenario group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators.posting import DEFAULT_RULESET

RULESET = DEFAULT_RULESET

# Line type: (base_mult, split_mult, applies_to_row_category).
MULTIPLIERS = {
    "DIRECT": (1.0, 1.0, "BOTH"),
    "DIRECT_40_PI": (1.0, 0.4, "BASELINE"),
    "DIRECT_60_TEAM": (1.0, 0.6, "BASELINE"),
    "CAPACITY_RD": (0.2, 1.0, "BOTH"),
    "INDIRECT_50_DELIVERY": (0.7, 0.5, "BASELINE"),
    "INDIRECT_25_TRUST": (0.7, 0.25, "BASELINE"),
    "INDIRECT_25_PI": (0.7, 0.25, "BASELINE"),
}

# Buckets in scenarios A-F, then in G-H (None: no route there).
BUCKETS = {
    "DIRECT": ("DEST_PROVIDER", "DEST_PROVIDER"),
    "DIRECT_40_PI": ("DEST_PI_ORG", None),
    "DIRECT_60_TEAM": ("DEST_SUPPORT", None),
    "CAPACITY_RD": ("DEST_RD", "DEST_RD"),
    "INDIRECT_50_DELIVERY": ("DEST_SUPPORT", "DEST_PROVIDER"),
    "INDIRECT_25_TRUST": ("DEST_TRUST_OH", "DEST_PROVIDER"),
    "INDIRECT_25_PI": ("DEST_PI_ORG", "DEST_PROVIDER"),
}

INDIRECT = ("INDIRECT_50_DELIVERY", "INDIRECT_25_TRUST", "INDIRECT_25_PI")
STANDARD = (("DIRECT", 10), ("CAPACITY_RD", 20), *zip(INDIRECT, (30, 40, 50)))
NON_MEDIC = (("DIRECT", 20), ("CAPACITY_RD", 30), *zip(INDIRECT, (40, 50, 60)))
MEDIC = (
    ("DIRECT_40_PI", 5),
    ("DIRECT_60_TEAM", 6),
    ("CAPACITY_RD", 20),
    *zip(INDIRECT, (30, 40, 50)),
)
INVESTIGATION = (("DIRECT", 10), ("CAPACITY_RD", 20))


def dist_rule_rows() -> list[tuple]:
    rows = []

    def add(scenario, category, lines, field=None, value=None):
        for line, priority in lines:
            rid = f"{scenario}_{category}_{line}_{value or 'ALL'}"
            op = "=" if field else None
            rows.append((rid, RULESET, scenario, category, field, op, value, line, priority, None))

    for s in "ABCDEFGH":
        if s in "BDF":
            add(s, "BASELINE", NON_MEDIC, "is_medic", "FALSE")
            add(s, "BASELINE", MEDIC, "is_medic", "TRUE")
        else:
            add(s, "BASELINE", STANDARD)
        add(s, "INVESTIGATION", INVESTIGATION)
        add(s, "TRAINING_FEE", STANDARD)
    return [(*r, i + 1) for i, r in enumerate(rows)]


def routing_rule_rows() -> list[tuple]:
    rows = []
    for s in "ABCDEFGH":
        for line, (a_f, g_h) in BUCKETS.items():
            bucket = g_h if s in "GH" else a_f
            if bucket:
                rows.append((f"R_{s}_{line}", RULESET, s, None, None, None, line, bucket, 10, None))
    return [(*r, i + 1) for i, r in enumerate(rows)]


DIST_SCHEMA = (
    "dist_rule_id string, ruleset_id string, scenario_id string, row_category string, "
    "condition_field string, condition_op string, condition_value string, "
    "posting_line_type_id string, priority int, notes string, rule_seq int"
)
ROUTE_SCHEMA = (
    "routing_rule_id string, ruleset_id string, scenario_id string, condition_field string, "
    "condition_op string, condition_value string, posting_line_type_id string, "
    "destination_bucket string, priority int, notes string, rule_seq int"
)
AMOUNT_SCHEMA = (
    "posting_line_type_id string, base_mult double, split_mult double, "
    "applies_to_row_category string, notes string"
)


def catalog(spark: SparkSession) -> dict[str, DataFrame]:
    """The three rule-side tables of the seeded policy."""
    return {
        "dist_rules": spark.createDataFrame(dist_rule_rows(), DIST_SCHEMA),
        "routing_rules": spark.createDataFrame(routing_rule_rows(), ROUTE_SCHEMA),
        "amount_map": spark.createDataFrame(
            [(k, b, s, a, None) for k, (b, s, a) in MULTIPLIERS.items()], AMOUNT_SCHEMA
        ),
    }
