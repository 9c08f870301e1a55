"""Regrouping cleaned activities into target sheets and unpivoting visits.

Moves between sheets are relabellings of a ``target_sheet`` column, not
physical moves, so row counts are conserved by construction and no shuffle is
needed: everything here is a projection or an explode over the activities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.text import (
    MARKER_UA,
    PROTECTED_SHEETS,
    SHEET_PHARMACY,
    SHEET_SETUP,
    SHEET_UNSCHEDULED,
    label_trim,
    visit_number,
)

SCHEDULE_COLUMNS = (
    "workbook_id",
    "sheet_idx",
    "row_idx",
    "target_sheet",
    "visit_number",
    "activity",
    "flag",
    "sheet_name",
    "study_name",
    "cpms_id",
    "activity_type",
    "department",
    "staff_role",
    "activity_cost",
    "total_activity_cost",
)

SCHEDULE_SCHEMA = ", ".join(
    f"{c} {'int' if c in ('sheet_idx', 'row_idx') else 'string'}" for c in SCHEDULE_COLUMNS
)
# The further columns of the sheet that a row comes from, as aligned lists.
EXTRA_COLUMNS = ("extra_names", "extra_values")


def move_unscheduled(acts_wide: DataFrame, rows: Column | None = None) -> DataFrame:
    """Send itemised rows of ordinary sheets to 'Unscheduled Activities'.

    Only in workbooks without a sound sheet of that name; ``moved_ua`` marks
    the moved rows. Sheet names are trimmed into ``target_sheet``. ``rows`` is a
    condition on activities that moves others instead.
    """
    trimmed = label_trim(F.col("sheet_name"))
    wanted = F.col("flag") == MARKER_UA if rows is None else rows
    move = ~F.col("has_ua_sheet") & wanted & ~trimmed.isin(*PROTECTED_SHEETS)
    return acts_wide.withColumns(
        {
            "target_sheet": F.when(move, F.lit(SHEET_UNSCHEDULED)).otherwise(trimmed),
            "moved_ua": F.coalesce(move, F.lit(False)),
        }
    )


def move_pharmacy(moved: DataFrame, rows: Column | None = None) -> DataFrame:
    """Send rows of the 'Pharmacy' department from unprotected targets to 'Pharmacy'.

    ``rows`` is a condition on activities that moves others instead.
    """
    wanted = F.col("department") == "Pharmacy" if rows is None else rows
    move = wanted & ~F.col("target_sheet").isin(*PROTECTED_SHEETS)
    move = F.coalesce(move, F.lit(False))
    return moved.withColumns(
        {
            "target_sheet": F.when(move, F.lit(SHEET_PHARMACY)).otherwise(F.col("target_sheet")),
            "moved_pharmacy": move,
        }
    )


def single_occurrence(regrouped: DataFrame, force_first_visit: bool = True) -> DataFrame:
    """Rows targeted at the unscheduled or setup sheet count once, at the first visit.

    Without ``force_first_visit`` they keep the count that their first visit has.
    """
    one = F.array(F.lit(1.0)) if force_first_visit else F.slice("visit_counts", 1, 1)
    return regrouped.withColumn(
        "visit_counts",
        F.when(F.col("target_sheet").isin(SHEET_UNSCHEDULED, SHEET_SETUP), one).otherwise(
            F.col("visit_counts")
        ),
    )


def unpivot_visits(rows: DataFrame) -> DataFrame:
    """One row per activity and visit whose count is exactly 1."""
    exploded = rows.select("*", F.posexplode("visit_counts").alias("_p", "_count"))
    return exploded.where(F.col("_count") == 1.0).withColumn(
        "visit_number", visit_number(F.col("_p") + 1)
    ).drop("_p", "_count")


def regroup(
    acts_wide: DataFrame,
    unscheduled_rows: Column | None = None,
    pharmacy_rows: Column | None = None,
    force_first_visit: bool = True,
) -> DataFrame:
    """Both moves, the unscheduled one first, then single occurrences."""
    moved = move_pharmacy(move_unscheduled(acts_wide, unscheduled_rows), pharmacy_rows)
    return single_occurrence(moved, force_first_visit)


def schedule(acts_wide: DataFrame, extras: bool = False, **regrouping) -> DataFrame:
    """The long activity-by-visit schedule; with ``extras``, the further columns of each sheet too.

    ``regrouping`` are the arguments of ``regroup``.
    """
    columns = (*SCHEDULE_COLUMNS, *EXTRA_COLUMNS) if extras else SCHEDULE_COLUMNS
    return unpivot_visits(regroup(acts_wide, **regrouping)).select(*columns)


def schedule_visit_load(sched: DataFrame) -> DataFrame:
    """Scheduled activities per study, target sheet and visit."""
    return sched.groupBy("cpms_id", "target_sheet", "visit_number").agg(
        F.count(F.lit(1)).alias("activities"),
        F.count_distinct("workbook_id").alias("workbooks"),
        F.count_if(F.col("department") == "Pharmacy").alias("pharmacy"),
    )
