"""Rule conditions resolved on the small side of every join.

Distribution and routing rules carry an optional condition on the medic flag.
Instead of evaluating it per activity, each rule is crossed with the three
states the flag can take (true, false, null) and evaluated once. Activities
then find their rules with an equi-join on the keys plus a null-safe match on
``is_medic`` - no per-row interpreter and no shuffle of the activities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEDIC_STATES_SQL = "array(true, false, cast(null as boolean))"


def condition_passes(field: Column, op: Column, value: Column, is_medic: Column) -> Column:
    """Whether a rule condition passes for a medic flag; never null.

    A null or empty field always passes. Otherwise only ``is_medic = TRUE`` or
    ``is_medic = FALSE``, spelt exactly so, can pass, and only for a non-null
    flag equal to the value. Anything else fails.
    """
    unconditional = field.isNull() | (field == "")
    medic_rule = (
        (field == "is_medic")
        & (op == "=")
        & value.isin("TRUE", "FALSE")
        & is_medic.isNotNull()
        & (is_medic == (value == "TRUE"))
    )
    return F.coalesce(unconditional | F.coalesce(medic_rule, F.lit(False)), F.lit(False))


def with_medic_states(rules: DataFrame) -> DataFrame:
    """Each rule three times, once per medic flag state, with ``passes``."""
    crossed = rules.withColumn("is_medic", F.explode(F.expr(MEDIC_STATES_SQL)))
    return crossed.withColumn(
        "passes",
        condition_passes(
            F.col("condition_field"),
            F.col("condition_op"),
            F.col("condition_value"),
            F.col("is_medic"),
        ),
    )


def rule_match(dist_rules: DataFrame, routing_rules: DataFrame) -> DataFrame:
    """Every rule of both tables against every medic state: does it pass?"""
    dist = with_medic_states(dist_rules).select(
        F.lit("dist").alias("kind"), F.col("dist_rule_id").alias("rule_id"), "is_medic", "passes"
    )
    route = with_medic_states(routing_rules).select(
        F.lit("route").alias("kind"),
        F.col("routing_rule_id").alias("rule_id"),
        "is_medic",
        "passes",
    )
    return dist.unionByName(route)


def line_types_by_case(dist_rules: DataFrame) -> DataFrame:
    """Distinct line types each (ruleset, scenario, category, medic state) produces.

    All passing rules apply; priority only orders them, so copies of a rule
    still give one line.
    """
    return (
        with_medic_states(dist_rules)
        .where("passes")
        .select("ruleset_id", "scenario_id", "row_category", "is_medic", "posting_line_type_id")
        .distinct()
    )


def route_by_case(routing_rules: DataFrame) -> DataFrame:
    """The winning route per (ruleset, scenario, line type, medic state).

    Of the passing rules the lowest priority wins, then the lowest rule_seq.
    """
    passing = with_medic_states(routing_rules).where("passes")
    return passing.groupBy(
        "ruleset_id", "scenario_id", "posting_line_type_id", "is_medic"
    ).agg(
        F.min_by(
            F.struct("routing_rule_id", "destination_bucket"),
            F.struct("priority", "rule_seq"),
        ).alias("winner")
    ).select(
        "ruleset_id",
        "scenario_id",
        "posting_line_type_id",
        "is_medic",
        F.col("winner.routing_rule_id").alias("routing_rule_id"),
        F.col("winner.destination_bucket").alias("destination_bucket"),
    )


def priced_line_types(amount_map: DataFrame) -> DataFrame:
    """Line types with both multipliers present."""
    return amount_map.where(
        F.col("base_mult").isNotNull() & F.col("split_mult").isNotNull()
    ).select("posting_line_type_id", "base_mult", "split_mult")
