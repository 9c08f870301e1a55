"""Normalising costing workbooks held as cell grids.

Input is the ``grid``: one row per non-empty sheet row, keyed by
``(workbook_id, sheet_idx, row_idx)`` with the row's cells as an array.

The plan has one shuffle that matters. Per-sheet facts (metadata, the first
header, the sanitised column names, the visit block) are computed by a
grouped aggregation, which combines partially before shuffling and yields one
small ``layout`` row per sheet. Every later step needs those facts, so the grid
is joined to the layout once on the sheet key. Order-dependent steps (section
numbers, carrying section markers down) are windows partitioned by that same
sheet key and ordered by ``row_idx``, so they reuse the join's partitioning.
A sheet holds at most 1,048,576 rows by the spreadsheet format's own limit,
which bounds what one window partition can hold; a workbook with hundreds of
sheets spreads over as many keys.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.text import (
    HEADER_SIGNATURE,
    MARKER_ALL,
    SECTION_MARKERS,
    SHEET_SETUP,
    SHEET_UNSCHEDULED,
    blank_to_null,
    cell,
    label_trim,
    sanitise_name,
    unique_names,
    visit_count,
    visit_number,
)

SK = ["workbook_id", "sheet_idx"]
ROW_KEY = ["workbook_id", "sheet_idx", "row_idx"]

# Columns of the cleaned activity table, in order.
ACTIVITY_COLUMNS = (
    "workbook_id",
    "sheet_idx",
    "row_idx",
    "sheet_name",
    "study_name",
    "cpms_id",
    "flag",
    "activity",
    "activity_type",
    "department",
    "staff_role",
    "activity_cost",
    "total_activity_cost",
    "visit_counts",
)

# Header names (after sanitising) of the activity table's fixed columns.
NAMED_COLUMNS = {
    "activity": "Activity",
    "activity_type": "Activity.Type",
    "department": "Department",
    "staff_role": "Staff.Role",
    "activity_cost": "Activity.Cost",
    "total_activity_cost": "Total.Activity.Cost",
}


def _pos(names: Column, name: str) -> Column:
    """1-based position of ``name`` among the sheet's names, null when absent."""
    p = F.array_position(names, name).cast("int")
    return F.when(p > 0, p)


def per_sheet_side(per_sheet: DataFrame) -> DataFrame:
    """Mark a one-row-per-sheet table as the build side of its join with the grid.

    The grid and the table are both hash-partitioned on the sheet key, so the
    windows that follow reuse that partitioning and the grid is shuffled
    once. Without the hint the static planner may broadcast the grid itself,
    whose compressed file size looks smaller than the table's estimate;
    adaptive execution still broadcasts the per-sheet table when its runtime
    size is small.
    """
    return per_sheet.hint("shuffle_hash")


def is_header_row(cells: Column, headers: tuple[str, ...] = HEADER_SIGNATURE) -> Column:
    """The row holds each header signature cell exactly, at any position."""
    return reduce(and_, (F.array_position(cells, h) > 0 for h in headers))


def sheet_facts(grid: DataFrame, headers: tuple[str, ...] = HEADER_SIGNATURE) -> DataFrame:
    """One row per sheet: name, study label values and the first header row.

    For each label ('Study', 'Study Id') only the first row whose trimmed
    first cell matches counts; a blank value there gives null.

    Only label and header rows - a few per sheet - reach the aggregation that
    keeps whole rows, so the full grid is never sorted for it.
    """
    label = label_trim(cell(F.col("cells"), 1))
    value = label_trim(cell(F.col("cells"), 2))
    header = is_header_row(F.col("cells"), headers)
    candidates = grid.where(label.isin("Study", "Study Id") | header).select(
        *SK, "row_idx", "cells", label.alias("_label"), value.alias("_value"), header.alias("_is_header")
    )

    def first(cond: Column, v: Column) -> Column:
        return F.min(F.when(cond, F.struct(F.col("row_idx"), v)))

    found = candidates.groupBy(*SK).agg(
        first(F.col("_label") == "Study", F.col("_value").alias("v")).alias("_study"),
        first(F.col("_label") == "Study Id", F.col("_value").alias("v")).alias("_cpms"),
        first(F.col("_is_header"), F.col("cells").alias("v")).alias("_header"),
    )
    # A sheet's name is fixed by its file; distinct (key, name) pairs
    # aggregate by hash before the shuffle.
    sheets = grid.select(*SK, "sheet_name").distinct()
    return sheets.join(found, SK, "left")


def layout(grid: DataFrame, headers: tuple[str, ...] = HEADER_SIGNATURE) -> DataFrame:
    """Per-sheet structure: metadata, header, sanitised names and visit block.

    ``error`` is null for a sheet whose visit block is sound, 'missing_anchor'
    when either cost column is absent and 'no_visits' when nothing lies
    between them. ``has_ua_sheet`` tells whether the sheet's workbook already
    has a sound 'Unscheduled Activities' sheet. ``extra_pos`` are the positions of
    further columns, neither visits nor named ones. ``headers`` are the cells that make a
    row a header.
    """
    facts = sheet_facts(grid, headers).withColumn(
        "_clean", F.transform(F.col("_header.v"), sanitise_name)
    )
    out = facts.select(
        *SK,
        "sheet_name",
        blank_to_null(F.col("_study.v")).alias("study"),
        blank_to_null(F.col("_cpms.v")).alias("cpms_id"),
        F.col("_header.row_idx").alias("header_row"),
        F.when(F.col("_header").isNotNull(), unique_names(F.col("_clean"))).alias("names"),
    )
    cost, total = _pos(F.col("names"), "Activity.Cost"), _pos(F.col("names"), "Total.Activity.Cost")
    out = out.withColumns({"cost_pos": cost, "total_pos": total})
    n_visits = F.col("total_pos") - F.col("cost_pos") - 1
    anchors = F.col("cost_pos").isNotNull() & F.col("total_pos").isNotNull()
    out = out.withColumns(
        {
            "n_visits": F.when(anchors, F.greatest(n_visits, F.lit(0))),
            "visit_names": F.when(
                anchors,
                F.when(n_visits > 0, F.slice("names", F.col("cost_pos") + 1, n_visits)).otherwise(
                    F.array().cast("array<string>")
                ),
            ),
            "error": F.when(F.col("header_row").isNull(), F.lit(None).cast("string"))
            .when(~anchors, F.lit("missing_anchor"))
            .when(n_visits <= 0, F.lit("no_visits")),
            **{f"{k}_pos": _pos(F.col("names"), v) for k, v in NAMED_COLUMNS.items()
               if k not in ("activity_cost", "total_activity_cost")},
            "first_name": F.element_at("names", 1),
            "extra_pos": F.filter(F.sequence(F.lit(1), F.size("names")), _is_extra),
        }
    )
    sound = F.col("header_row").isNotNull() & F.col("error").isNull()
    is_ua_sheet = sound & (label_trim(F.col("sheet_name")) == SHEET_UNSCHEDULED)
    # One row per sheet by now, so a workbook's rows are few.
    return out.withColumn("has_ua_sheet", F.bool_or(is_ua_sheet).over(Window.partitionBy("workbook_id")))


def _is_extra(pos: Column) -> Column:
    outside = (pos <= F.col("cost_pos")) | (pos >= F.col("total_pos"))
    return outside & ~F.element_at("names", pos).isin(*NAMED_COLUMNS.values())


def body_rows(grid: DataFrame, lay: DataFrame) -> DataFrame:
    """Rows after the first header of every sheet that has one, with its layout."""
    with_header = lay.where(F.col("header_row").isNotNull()).drop("sheet_name")
    joined = grid.join(per_sheet_side(with_header), SK)
    return joined.where(F.col("row_idx") > F.col("header_row"))


def with_flags(body: DataFrame) -> DataFrame:
    """Carry the nearest section marker at or above each body row down its sheet.

    Before any marker the flag is 'Setup & Closedown' on the sheet of that
    exact name, else 'Scheduled / All Participants'.
    """
    c1 = cell(F.col("cells"), 1)
    marker = F.when(c1.isin(*SECTION_MARKERS), c1)
    w = Window.partitionBy(*SK).orderBy("row_idx").rowsBetween(Window.unboundedPreceding, 0)
    default = F.when(F.col("sheet_name") == SHEET_SETUP, F.lit(SHEET_SETUP)).otherwise(
        F.lit(MARKER_ALL)
    )
    return body.withColumn("flag", F.coalesce(F.last(marker, ignorenulls=True).over(w), default))


def keep_activity(cells: Column) -> Column:
    """A body row is an activity unless its Activity cell is null or a marker,
    or its first cell repeats the header's first name."""
    activity = cell(cells, F.col("activity_pos"))
    repeated_header = F.coalesce(cell(cells, 1) == F.col("first_name"), F.lit(False))
    return activity.isNotNull() & ~activity.isin(*SECTION_MARKERS) & ~repeated_header


def activities_wide(grid: DataFrame, lay: DataFrame | None = None) -> DataFrame:
    """Cleaned activities of every sound sheet, with the layout columns kept.

    The working columns (names, positions, ``has_ua_sheet``...) stay for the
    downstream steps and are pruned away by the optimizer where unused.
    """
    lay = layout(grid) if lay is None else lay
    body = with_flags(body_rows(grid, lay)).where(F.col("error").isNull())
    kept = body.where(keep_activity(F.col("cells")))
    cells = F.col("cells")
    named = {k: cell(cells, F.col(f"{k}_pos")) for k in NAMED_COLUMNS
             if k not in ("activity_cost", "total_activity_cost")}
    named["activity_cost"] = cell(cells, F.col("cost_pos"))
    named["total_activity_cost"] = cell(cells, F.col("total_pos"))
    visits = F.transform(F.sequence(F.lit(1), F.col("n_visits")), lambda i: cell(cells, F.col("cost_pos") + i))
    counts = F.transform(visits, visit_count)
    extras = {
        "extra_names": F.transform("extra_pos", lambda i: F.element_at("names", i)),
        "extra_values": F.transform("extra_pos", lambda i: blank_to_null(cell(cells, i))),
    }
    return kept.withColumns(
        {**named, **extras, "visit_counts": counts, "study_name": F.col("study")}
    )


def activities(grid: DataFrame, lay: DataFrame | None = None) -> DataFrame:
    """The cleaned activity table: one row per activity of every sound sheet."""
    return activities_wide(grid, lay).select(*ACTIVITY_COLUMNS)


def header_rows(grid: DataFrame) -> DataFrame:
    """Every header row, marking the first of its sheet."""
    headers = grid.where(is_header_row(F.col("cells"))).select(*ROW_KEY)
    first = F.min("row_idx").over(Window.partitionBy(*SK))
    return headers.withColumn("is_first", F.col("row_idx") == first)


def sections(grid: DataFrame, lay: DataFrame | None = None) -> DataFrame:
    """Rows from each sheet's first header on, numbered by the headers above them."""
    lay = layout(grid) if lay is None else lay
    with_header = lay.where(F.col("header_row").isNotNull()).select(*SK, "header_row")
    rows = grid.join(per_sheet_side(with_header), SK).where(F.col("row_idx") >= F.col("header_row"))
    rows = rows.withColumn("is_header", is_header_row(F.col("cells")))
    running = Window.partitionBy(*SK).orderBy("row_idx").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*SK)
    return (
        rows.withColumns(
            {
                "section": F.sum(F.col("is_header").cast("int")).over(running).cast("int"),
                "_last": F.max("row_idx").over(whole),
            }
        )
        .where(F.col("_last") > F.col("header_row"))
        .select(*ROW_KEY, "section", "is_header")
    )


def visit_labels(lay: DataFrame) -> DataFrame:
    """Standard visit numbers and sanitised names of each sound sheet's visits."""
    sound = lay.where(F.col("header_row").isNotNull() & F.col("error").isNull())
    return sound.select(*SK, F.posexplode("visit_names").alias("_p", "visit_name")).select(
        *SK,
        (F.col("_p") + 1).cast("int").alias("visit_idx"),
        visit_number(F.col("_p") + 1).alias("visit_number"),
        "visit_name",
    )


def sheet_layout(grid: DataFrame, lay: DataFrame | None = None) -> DataFrame:
    """Every sheet's structure in one table, including its body row count."""
    lay = layout(grid) if lay is None else lay
    counts = body_rows(grid, lay).groupBy(*SK).agg(F.count(F.lit(1)).alias("_body"))
    return lay.join(counts, SK, "left").select(
        *SK,
        "sheet_name",
        "study",
        "cpms_id",
        "header_row",
        "names",
        "cost_pos",
        "total_pos",
        "visit_names",
        F.coalesce(F.col("_body"), F.lit(0)).cast("bigint").alias("body_rows"),
    )


def sheet_errors(lay: DataFrame) -> DataFrame:
    """Sheets with a header that cannot be normalised, and why."""
    return lay.where(F.col("header_row").isNotNull() & F.col("error").isNotNull()).select(
        *SK, "sheet_name", "error"
    )


def table_cells(grid: DataFrame) -> DataFrame:
    """Already-tabular sheets as long (row, column, value) cells.

    The lowest row of each sheet names the columns, spaces replaced by '.'.
    One window over the sheet key finds that row, so the grid is shuffled
    once and never aggregated whole.
    """
    sheet = Window.partitionBy(*SK).orderBy("row_idx").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rows = grid.select(
        *ROW_KEY,
        "cells",
        F.first("row_idx").over(sheet).alias("_head_row"),
        F.first("cells").over(sheet).alias("_head"),
    ).where(F.col("row_idx") > F.col("_head_row"))
    named = rows.withColumn(
        "_names", F.transform("_head", lambda x: F.replace(x, F.lit(" "), F.lit(".")))
    )
    exploded = named.select(*ROW_KEY, "_names", F.posexplode("cells").alias("_p", "cell_value"))
    return exploded.where(
        F.col("cell_value").isNotNull() & (F.col("_p") < F.size("_names"))
    ).select(
        *ROW_KEY,
        (F.col("_p") + 1).cast("int").alias("column_pos"),
        F.element_at("_names", F.col("_p") + 1).alias("column_name"),
        "cell_value",
    ).where(F.col("column_name").isNotNull())
