"""The hand-worked golden workbook: activities, visit costs, schedule and its posting."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from ledgerspark.operators import posting as P
from ledgerspark.operators import schedule as S
from ledgerspark.operators import sheets as W
from tests.seeded_policy import RULESET, catalog

GRID_SCHEMA = "workbook_id string, sheet_idx int, sheet_name string, row_idx int, cells array<string>"
HEAD = ["Activity", "Activity Type", "Department", "Staff Role", "Activity Cost"]
META = [["Study", " Demo Trial "], ["Study Id", "12345"]]
ARM = [
    HEAD + ["Screening", "Day 1", "Day 1", "Total Activity Cost"],
    ["Consent", "Procedure", "Research", "Medical Staff", "100", "1", None, "N/A", "100"],
    ["Bloods", "Investigation", "Pathology", "Nursing", "20", "1", "2", "1", "80"],
    ["Dispense", "Procedure", "Pharmacy", "Pharmacist", "30", None, "1", "1", "60"],
    [None, None, None, None, "Total Including MFF", "129.6", "75.6", "54", "259.2"],
    ["Scheduled / Some Participants"],
    HEAD + ["Screening", "Day 1", "Day 1", "Total Activity Cost"],
    ["MRI", "Investigation", "Imaging", "Radiographer", "300", "0", "2", "1", "900"],
    ["Unscheduled / Itemised Activities"],
    ["Re-consent", "Procedure", None, "Medical Staff", "50", None, None, None, "50"],
    ["Re-dispense", "Procedure", "Pharmacy", "Pharmacist", "30", "1", "0", "1", "60"],
]
SETUP = [
    HEAD + ["Quantity", "Total Activity Cost"],
    ["Site setup", "Setup", "Research", "Manager", "500", "1", "500"],
    ["Pharmacy setup", "Setup", "Pharmacy", "Pharmacist", "200", "2", "400"],
]


def golden_rows(extra_sheets=()):
    rows = []
    sheets = [("Summary", []), ("Arm 1", ARM), ("Setup & Closedown", SETUP), *extra_sheets]
    for idx, (name, body) in enumerate(sheets, start=1):
        for r, cells in enumerate(META + body, start=1):
            rows.append(("wb/golden.xlsx", idx, name, r, cells))
    return rows


@pytest.fixture(scope="module")
def golden(spark):
    g = spark.createDataFrame(golden_rows(), GRID_SCHEMA)
    lay = W.layout(g)
    return g, lay, W.activities_wide(g, lay)


def test_activities(golden):
    _, _, acts = golden
    got = {(r["activity"], r["flag"]) for r in acts.collect()}
    assert len(got) == 8
    assert ("MRI", "Scheduled / Some Participants") in got
    assert ("Re-dispense", "Unscheduled / Itemised Activities") in got
    assert ("Site setup", "Setup & Closedown") in got
    assert ("Consent", "Scheduled / All Participants") in got
    studies = {(r["study_name"], r["cpms_id"]) for r in acts.collect()}
    assert studies == {("Demo Trial", "12345")}


def test_schedule(golden):
    _, _, acts = golden
    got = Counter((r["target_sheet"], r["activity"], r["visit_number"]) for r in S.schedule(acts).collect())
    assert got == Counter({
        ("Arm 1", "Consent", "VISIT - 001"): 1,
        ("Arm 1", "Bloods", "VISIT - 001"): 1,
        ("Arm 1", "Bloods", "VISIT - 003"): 1,
        ("Arm 1", "MRI", "VISIT - 003"): 1,
        ("Pharmacy", "Dispense", "VISIT - 002"): 1,
        ("Pharmacy", "Dispense", "VISIT - 003"): 1,
        ("Unscheduled Activities", "Re-consent", "VISIT - 001"): 1,
        ("Unscheduled Activities", "Re-dispense", "VISIT - 001"): 1,
        ("Setup & Closedown", "Site setup", "VISIT - 001"): 1,
        ("Setup & Closedown", "Pharmacy setup", "VISIT - 001"): 1,
    })
    pharmacy = S.schedule(acts).where(F.col("target_sheet") == "Pharmacy").collect()
    assert {r["sheet_name"] for r in pharmacy} == {"Arm 1"}


@pytest.mark.parametrize("scenario,lines", [("A", 41), ("B", 43)])
def test_posting_the_schedule(spark, golden, scenario, lines):
    _, _, acts = golden
    sched = S.schedule(acts).withColumn("row_id", F.monotonically_increasing_id())
    cat = catalog(spark)
    rc = P.RuleCatalog(cat["dist_rules"], cat["amount_map"], cat["routing_rules"])
    ctx = P.derive_context(P.conform_input(sched, scenario, RULESET))
    plan = P.lines_from_context(ctx, rc).toPandas()
    assert len(plan) == lines
    assert plan["posting_amount"].sum() == pytest.approx(2369.52, abs=1e-6)


def test_existing_unscheduled_sheet_keeps_arm_rows(spark):
    ua = [HEAD + ["V1", "Total Activity Cost"], ["Ad hoc", "Procedure", "Research", "Nurse", "5", "1", "5"]]
    g = spark.createDataFrame(golden_rows([("Unscheduled Activities", ua)]), GRID_SCHEMA)
    acts = W.activities_wide(g, W.layout(g))
    got = Counter((r["target_sheet"], r["activity"], r["visit_number"]) for r in S.schedule(acts).collect())
    assert got[("Pharmacy", "Re-dispense", "VISIT - 001")] == 1
    assert got[("Pharmacy", "Re-dispense", "VISIT - 003")] == 1
    assert not [k for k in got if k[1] == "Re-consent"]


def test_faulty_sheet_is_reported_and_skipped(spark):
    broken = [HEAD + ["V1", "V2"], ["X", "Procedure", "Research", "Nurse", "5", "1", "1"]]
    g = spark.createDataFrame(golden_rows([("Arm 2", broken)]), GRID_SCHEMA)
    lay = W.layout(g)
    errors = [(r["sheet_name"], r["error"]) for r in W.sheet_errors(lay).collect()]
    assert errors == [("Arm 2", "missing_anchor")]
    assert W.activities(g, lay).count() == 8


def test_sanitised_names(spark):
    head = [["Activity", "Activity Type", "Department", "Activity Cost", "1 Month", None, ".5 Year",
             "Day 1", "Day 1", "", "Total Activity Cost"]]
    g = spark.createDataFrame([("w", 1, "S", 1, head[0])], GRID_SCHEMA)
    names = W.layout(g).first()["names"]
    assert names[3:10] == ["Activity.Cost", "X1.Month", "NA.", "X.5.Year", "Day.1", "Day.1.1", "X"]
