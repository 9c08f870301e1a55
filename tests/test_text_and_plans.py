"""Column rules for text, and the shapes of the physical plans."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerspark.functions import text as T
from ledgerspark.operators.ordering import dense_index, dense_index_by_group
from ledgerspark.plans import posting, workbooks
from ledgerspark.sources.tables import output_root


@pytest.mark.parametrize(
    "raw,expected",
    [("£1,250.00", 1250.0), ("-50", 50.0), ("(50)", 50.0), ("1e+05", 105.0), ("N/A", None),
     ("TBC", None), (".", None), ("1.2.3", None), (None, None), (" 7 ", 7.0)],
)
def test_parse_cost(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "c string").select(T.parse_cost("c")).first()[0]
    assert got == expected


@pytest.mark.parametrize(
    "raw,expected",
    [(None, 0.0), ("N/A", 0.0), ("1", 1.0), (" 1 ", 1.0), ("1.5", 1.5), ("-1", -1.0),
     ("1e2", 100.0), ("x", None), ("", None), ("TBC", None), ("n/a", None), ("1d", None)],
)
def test_visit_count(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "c string").select(T.visit_count(F.col("c"))).first()[0]
    assert got == expected


def test_unicode_trim(spark):
    # A tab, a no-break space and an em space around the value.
    got = spark.createDataFrame([("\t Medical Staff ",)], "c string").select(
        T.unicode_trim("c")
    ).first()[0]
    assert got == "Medical Staff"


def test_visit_numbers(spark):
    got = spark.range(1).select(
        T.visit_number(F.lit(1)), T.visit_number(F.lit(1000))
    ).first()
    assert tuple(got) == ("VISIT - 001", "VISIT - 1000")


def test_visit_numbers_are_made_without_a_format(spark):
    """A format string is read again for each row of a schedule, of which a visit number is made several times."""
    got = spark.createDataFrame([(n,) for n in (9, 10, 99, 100, 999)], "n int").select(T.visit_number(F.col("n")).alias("v"))
    assert [r["v"] for r in got.collect()] == ["VISIT - 009", "VISIT - 010", "VISIT - 099", "VISIT - 100", "VISIT - 999"]
    assert "format_string" not in got._jdf.queryExecution().toString()


def test_dense_index_matches_row_number(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 37).cast("string").alias("a"), (F.col("id") * 7 % 101).alias("b")
    )
    got = dense_index(df, ["a", "b"], out_col="rid").toPandas().sort_values(["a", "b"])
    assert got["rid"].tolist() == list(range(1, 5001))


def ancestors(plan_text: str, marker: str) -> list[str]:
    """Operator lines above the first line containing ``marker`` in a plan tree."""
    lines = plan_text.splitlines()
    i = next(n for n, line in enumerate(lines) if marker in line)
    depth = len(lines[i]) - len(lines[i].lstrip(" :|+-"))
    found = []
    for line in reversed(lines[:i]):
        d = len(line) - len(line.lstrip(" :|+-"))
        if d < depth:
            found.append(line.strip(" :|+-"))
            depth = d
    return found


def test_posting_does_not_shuffle_activities(spark, sf01):
    plan = posting.plan_from_context(
        spark,
        posting.posting_context(posting.activity_table(spark, sf01)),
        posting.rule_catalog(spark, sf01),
        table=None,
    )
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("BroadcastHashJoin") == 3
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text
    above_scan = ancestors(text, "activity_rows.parquet")
    # A tiny input may be spread round-robin over the cores; it is never
    # hash-shuffled or sorted for the rule joins.
    assert not [op for op in above_scan if op.startswith("Exchange hashpartitioning")]
    assert not [op for op in above_scan if op.startswith("Sort")]


def test_scan_prunes_columns(spark, sf01):
    df = posting.classify_activity(spark, sf01)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<row_id:bigint,activity_type:string>" in text


def test_workbook_windows_reuse_the_sheet_partitioning(spark, sf01):
    text = workbooks.flag_fill(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in text
    above_window = ancestors(text, "Window [")
    # The window takes the join's hash partitioning on the sheet key as it is.
    lines = text[text.index("Window ["):].splitlines()
    join = next(i for i, line in enumerate(lines) if "Join" in line)
    assert not [line for line in lines[:join] if "Exchange" in line]
    assert not [op for op in above_window if op.startswith("Exchange")]


def test_totals_rows_are_picked_before_the_shuffle(spark, sf01):
    text = workbooks.mff_visit_costs(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    picked = [line for line in text.splitlines() if "Filter" in line and "Including MFF" in line and "exists(" in line]
    assert picked and "Join" not in text[text.index(picked[0]) + len(picked[0]):].split("Relation", 1)[0]


def test_rows_numbered_by_group_follow_the_whole_order(spark):
    rows = [(g, s, r) for g in "cab" for s in (2, 1) for r in (30, 10, 20)][:-1]
    df = spark.createDataFrame(rows, "g string, s int, r int")
    got = dense_index_by_group(df, ["g", "s"], ["r"]).collect()
    assert [(x["g"], x["s"], x["r"]) for x in sorted(got, key=lambda x: x["row_id"])] == sorted(rows)
    assert sorted(x["row_id"] for x in got) == list(range(1, len(rows) + 1))


def test_numbered_results_leave_no_other_copy(spark, sf001):
    """What numbering stores on the way is gone; only the published table stays."""
    def stored():
        return {str(p) for pattern in ("_materialised/*/*", "_scratch/*") for p in Path(output_root(spark).removeprefix("file:")).glob(pattern)}

    before = stored()
    assert posting.ordered_output(spark, sf001).count() and workbooks.row_ids(spark, sf001).count()
    assert stored() == before


def test_numbering_by_group_never_broadcasts_the_rows(spark):
    """Rows that compress to a small file stay where they are; only the groups' starts are looked up."""
    df = spark.range(20_000).selectExpr("id % 50 AS g", "id AS r")
    got = dense_index_by_group(df, ["g"], ["r"])
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin [g" in plan and "BuildLeft" not in plan
    assert got.where("row_id != g * 400 + (r - g) / 50 + 1").count() == 0
