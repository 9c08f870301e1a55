"""What changed: ledger lines between two categories, and grouped rows between two sides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators import posting as P

SAME_COST = 0.005  # totals no further apart count as equal
ADJUSTMENT_COLUMNS = ("row_id", "ruleset_id", "scenario_id", "posting_line_type_id", "destination_bucket", "destination_entity")


def lines_only_here(ctx: DataFrame, catalog: P.RuleCatalog, mff_rate: float = P.DEFAULT_MFF) -> DataFrame:
    """The lines that each row's ``row_category`` gives and its ``other_category`` doesn't.

    A category without rules, or null, gives none. Both are looked up in the resolved rules,
    so rows are neither posted twice nor shuffled.
    """
    lines, cases = P.fan_out(ctx, catalog).alias("l"), catalog.line_cases.alias("c")
    same = [F.col(f"l.{k}") == F.col(f"c.{k}") for k in ("ruleset_id", "scenario_id", "posting_line_type_id")]
    same += [F.col("l.other_category") == F.col("c.row_category"), F.col("l.is_medic").eqNullSafe(F.col("c.is_medic"))]
    left = lines.join(cases, same, "left_anti")
    return P.resolve_entity(P.route(P.price(left, catalog, mff_rate), catalog))


def category_under(tag: Column) -> Column:
    """The category that an activity has under another tag than its own."""
    return F.coalesce(P.effective_tag(tag), F.col("row_category_auto"))


def signed_amount(reverses: Column) -> Column:
    """A line's amount, negative where the line is taken back."""
    return F.when(reverses, -F.col("posting_amount")).otherwise(F.col("posting_amount"))


def tag_history(tag_overrides: DataFrame) -> DataFrame:
    """(row_id, set_at, tag, next_at, previous_at, previous_tag) of every time that a row was tagged anew.

    Of several tags at one time the greatest counts, a null one being least.
    """
    at_once = tag_overrides.groupBy("row_id", "set_at").agg(F.max("calc_tag").alias("tag"))
    in_time = Window.partitionBy("row_id").orderBy("set_at")
    return at_once.withColumns({
        "next_at": F.lead("set_at").over(in_time),
        "previous_at": F.lag("set_at").over(in_time),
        "previous_tag": F.lag("tag").over(in_time),
    })


def journal_events(ctx: DataFrame, history: DataFrame) -> DataFrame:
    """Every activity once for each time that lines of it may be posted or reversed.

    Adds ``entry_at``, ``entry`` and ``other_category``: the lines of ``row_category`` that the
    other doesn't give are due. On export that is every line of the tag of that time; later,
    what two tags in a row don't share.
    """
    def event(at: Column, entry: str, category: Column, other: Column, when: Column) -> Column:
        found = F.struct(at.alias("at"), F.lit(entry).alias("entry"), category.alias("category"), other.alias("other"))
        return F.when(when, found)

    both = ctx.withColumnRenamed("row_category", "own_category").join(history, "row_id", "left")
    own, exported, set_at = F.col("own_category"), F.col("exported_at"), F.col("set_at")
    new = category_under(F.col("tag"))
    old = F.when(F.col("previous_at").isNull(), own).otherwise(category_under(F.col("previous_tag")))
    none = F.lit(None).cast("string")
    later = F.coalesce(set_at > exported, F.lit(False))
    untagged = set_at.isNull() | (later & F.col("previous_at").isNull())  # no tag was set by then
    tagged = ~later & set_at.isNotNull() & F.coalesce(F.col("next_at") > exported, F.lit(True))
    changed = later & ~new.eqNullSafe(old)
    events = F.array(
        event(exported, "post", own, none, untagged),
        event(exported, "post", new, none, tagged),
        event(set_at, "post", new, old, changed),
        event(set_at, "reverse", old, new, changed),
    )
    due = both.withColumn("event", F.explode(F.filter(events, lambda e: e.isNotNull())))
    return due.withColumns({
        "entry_at": F.col("event.at"), "entry": F.col("event.entry"),
        "row_category": F.col("event.category"), "other_category": F.col("event.other"),
    }).drop("event")


def side_by_side(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Rows and total ``value`` per key on both sides: ``rows_old``, ``rows_new``, ``total_old``, ``total_new``.

    ``is_new`` tells a row's side. Null keys are equal, null values are not summed, and
    a side without any value has a null total.
    """
    new = F.col("is_new")
    return rows.groupBy(*keys).agg(
        F.count_if(~new).alias("rows_old"),
        F.count_if(new).alias("rows_new"),
        F.sum(F.when(~new, F.col(value))).alias("total_old"),
        F.sum(F.when(new, F.col(value))).alias("total_new"),
    )


def differs() -> Column:
    """Whether the two sides of ``side_by_side`` differ in rows or, by more than rounding, in value."""
    old, new = F.col("total_old"), F.col("total_new")
    apart = F.coalesce(F.abs(old - new) > SAME_COST, F.lit(False))
    return (F.col("rows_old") != F.col("rows_new")) | (old.isNull() != new.isNull()) | apart
