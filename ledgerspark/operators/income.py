"""Income per group of activities, added up before the rules are applied.

All activities of one case, provider and investigator organisation give the same kinds
of lines to the same receivers. Amounts are linear in the cost, so it is enough
to post one row for each such group with the group's total cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators import posting as P

GROUP_COLUMNS = (*P.CASE_KEYS, "provider_org", "pi_org")


def income(
    ctx: DataFrame, catalog: P.RuleCatalog, keys: list[str], receiver: list[str], mff_rate: float = P.DEFAULT_MFF
) -> DataFrame:
    """Per ``keys`` and ``receiver``: activities, lines, lines without an amount, and the total of the others.

    ``ctx`` are activities whose context is derived. Rows with one row_id are copies: they count as
    one activity, but each has its lines. ``receiver`` names columns of posted lines.
    """
    named = [F.col(k).alias(f"by_{k}") for k in keys]  # a key may also be a column that posting adds
    groups = ctx.groupBy(*named, *GROUP_COLUMNS).agg(
        F.count_distinct("row_id").alias("activities"),
        F.count(F.lit(1)).alias("rows"),
        F.count("cost").alias("rows_with_cost"),
        F.sum("cost").alias("cost"),
    ).withColumn("group_id", F.struct(*[f"by_{k}" for k in keys], *GROUP_COLUMNS))
    lines = P.lines_from_context(groups, catalog, mff_rate)
    factor = F.col("base_mult") * F.col("split_mult")
    priced = F.when(factor.isNotNull(), F.col("rows_with_cost")).otherwise(0)
    lines = lines.select("group_id", "activities", "rows", priced.alias("priced"), "posting_amount", *receiver)
    per_group = lines.groupBy("group_id", *receiver).agg(
        F.max("activities").alias("activities"),  # the same in all lines of a group
        F.sum("rows").alias("lines"),
        F.sum(F.col("rows") - F.col("priced")).alias("null_amount_lines"),
        F.sum("posting_amount").alias("total_amount"),
    )
    return per_group.groupBy(*(F.col(f"group_id.by_{k}").alias(k) for k in keys), *receiver).agg(
        *(F.sum(c).alias(c) for c in ("activities", "lines", "null_amount_lines", "total_amount"))
    )
