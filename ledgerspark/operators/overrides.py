"""Manual tag overrides captured after export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_overrides(tag_overrides: DataFrame) -> DataFrame:
    """The current tag per row_id, with how many distinct changes led to it.

    The latest ``set_at`` wins; among equal times the greatest tag in binary
    order, a null tag lowest. Exact repeats count once. The winner is picked
    with a grouped ``max_by`` that aggregates partially before the shuffle, so
    a row with a long override history never gathers in one place.
    """
    distinct = tag_overrides.select("row_id", "calc_tag", "set_at").distinct()
    return distinct.groupBy("row_id").agg(
        F.max_by(
            F.struct("calc_tag", "set_at"),
            F.struct("set_at", F.col("calc_tag").isNotNull(), "calc_tag"),
        ).alias("w"),
        F.count(F.lit(1)).alias("changes"),
    ).select(
        "row_id",
        F.col("w.calc_tag").alias("calc_tag"),
        F.col("w.set_at").alias("set_at"),
        F.col("changes").cast("bigint"),
    )


def apply_overrides(activities: DataFrame, tag_overrides: DataFrame) -> DataFrame:
    """Activities with the winning override's tag, and ``overridden`` set.

    A winning override replaces the row's tag even when it is null or blank.
    Overrides for absent rows are ignored.
    """
    latest = latest_overrides(tag_overrides).select(
        "row_id", F.col("calc_tag").alias("_override_tag"), F.lit(True).alias("overridden")
    )
    joined = activities.join(latest, "row_id", "left")
    tag = (
        F.when(F.col("overridden"), F.col("_override_tag")).otherwise(F.col("calc_tag"))
        if "calc_tag" in activities.columns
        else F.col("_override_tag")
    )
    return joined.withColumns(
        {"calc_tag": tag, "overridden": F.coalesce(F.col("overridden"), F.lit(False))}
    ).drop("_override_tag")
