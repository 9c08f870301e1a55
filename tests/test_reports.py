"""Reports and checks against values worked out by hand from a few made-up rows.

Under scenario A an investigation gives a direct line (1.0) and a capacity line
(0.2); any other activity adds three indirect ones (0.7 * 0.5, 0.25, 0.25). All are
multiplied by the market forces factor 1.08.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from ledgerspark.plans import catalog as catalog_jobs
from ledgerspark.plans import posting, reports, uploads, workbooks
from tests.conftest import land
from tests.seeded_policy import DIST_SCHEMA, ROUTE_SCHEMA, RULESET, catalog

ACTIVITY_SCHEMA = (
    "row_id bigint, study_id string, activity_type string, staff_role string, activity_cost string, "
    "calc_tag string, provider_org string, pi_org string, scenario_id string, ruleset_id string"
)
ACTIVITIES = [
    (1, "S1", "Investigation", "Nurse", "100", None, "North", "Uni", None, None),
    (2, "S2", "Procedure", "Medical Staff", "10", None, None, "Uni", None, None),
    (3, None, "Investigation", None, "50", None, "West", None, None, None),
    (4, None, "Investigation", None, None, None, "West", None, None, None),
    (5, "S3", None, None, "7", None, None, None, None, None),
    (6, "S3", "Procedure", None, "7", "OTHER", None, None, None, None),
    (7, "S3", "Procedure", None, "7", None, None, None, "Z", None),
    (8, "S3", "Procedure", None, "7", None, None, None, None, "OLD"),
]


@pytest.fixture(scope="module")
def portfolio(spark, tmp_path_factory):
    return land(
        str(tmp_path_factory.mktemp("reports")),
        activity_rows=spark.createDataFrame(ACTIVITIES, ACTIVITY_SCHEMA),
        provider_orgs=spark.createDataFrame([("North",)], "provider_org string"),
        **catalog(spark),
    )


def values(df, *keys):
    """Rows by their keys, numbers rounded."""
    rows = [{k: round(v, 6) if isinstance(v, float) else v for k, v in r.asDict().items()} for r in df.collect()]
    found = {tuple(r.pop(k) for k in keys): tuple(r.values()) for r in rows}
    assert len(found) == len(rows)
    return found


def test_income_per_study_and_entity(spark, portfolio):
    got = values(reports.study_income_summary(spark, portfolio), "study_id", "destination_entity")
    here = (RULESET, "A")
    assert got == {
        ("S1", "North"): (*here, 1, 1, 108.0),
        ("S1", "R&D"): (*here, 1, 1, 21.6),
        ("S2", None): (*here, 1, 1, 10.8),
        ("S2", "R&D"): (*here, 1, 1, 2.16),
        ("S2", "SUPPORT_BUCKET"): (*here, 1, 1, 3.78),
        ("S2", "TRUST_OVERHEAD"): (*here, 1, 1, 1.89),
        ("S2", "Uni"): (*here, 1, 1, 1.89),
        (None, "West"): (*here, 2, 2, 54.0),
        (None, "R&D"): (*here, 2, 2, 10.8),
    }


def test_totals_per_entity_count_lines_without_an_amount(spark, portfolio):
    got = values(reports.posting_totals_by_entity(spark, portfolio), "destination_bucket", "destination_entity")
    assert got[("DEST_PROVIDER", "West")] == (RULESET, "A", 2, 1, 54.0)
    assert got[("DEST_RD", "R&D")] == (RULESET, "A", 4, 1, 34.56)


def test_scenarios_and_rulesets_keep_activities_without_a_study(spark, portfolio):
    by_scenario = values(reports.scenario_comparison(spark, portfolio), "study_id", "scenario_id")
    assert len(by_scenario) == 4 * 8
    assert by_scenario[("S1", "A")] == (2, 129.6, 108.0)
    assert by_scenario[(None, "H")] == (4, 64.8, 54.0)
    impact = reports.ruleset_impact(spark, portfolio, from_ruleset="NONE", to_ruleset=RULESET)
    got = values(impact, "study_id")
    assert got[("S1",)] == (0.0, 129.6, 129.6)
    assert got[(None,)] == (0.0, 64.8, 64.8)


def test_posted_lines_add_up_to_the_priced_cost(spark, portfolio):
    got = values(reports.posting_reconciliation(spark, portfolio), "row_id")
    assert got == {
        (1,): ("INVESTIGATION", 2, 108.0, 129.6, 1.2),
        (2,): ("BASELINE", 5, 10.8, 20.52, 1.9),
        (3,): ("INVESTIGATION", 2, 54.0, 64.8, 1.2),
        (4,): ("INVESTIGATION", 2, None, None, None),
    }


def test_unmatched_activities_tell_why(spark, portfolio):
    got = {r["row_id"]: r["reason"] for r in posting.unmatched_activities(spark, portfolio).collect()}
    assert got == {5: "no_category", 6: "unknown_category", 7: "unknown_scenario", 8: "unknown_ruleset"}


def test_unknown_provider(spark, portfolio):
    assert values(reports.unknown_provider_orgs(spark, portfolio), "provider_org") == {("West",): (2, 0)}


def test_run_parameters_reach_the_step_views(spark, portfolio):
    doubled = posting.posting_amounts(spark, portfolio, mff_rate=2.0)
    assert max(r["posting_amount"] or 0 for r in doubled.collect()) == 200.0
    stamped = posting.conform_input(spark, portfolio, scenario_id="B").collect()
    assert {r["scenario_id"] for r in stamped} == {"B", "Z"}
    nothing = posting.missing_routes(spark, portfolio, ruleset_id="NONE")
    assert nothing.count() == 0


def test_ruleset_versions_differ_by_line_and_by_bucket(spark, tables_dir):
    def rule(ruleset, line, seq, field=None, value=None):
        return (f"D{seq}", ruleset, "A", "BASELINE", field, "=" if field else None, value, line, 1, None, seq)

    def way(ruleset, line, bucket, seq):
        return (f"R{seq}", ruleset, "A", None, None, None, line, bucket, 1, None, seq)

    dist = [rule("V1", "X", 1), rule("V2", "X", 2), rule("V2", "Y", 3, "is_medic", "TRUE")]
    land(
        tables_dir,
        dist_rules=spark.createDataFrame(dist, DIST_SCHEMA),
        routing_rules=spark.createDataFrame(
            [way("V1", "X", "DEST_RD", 1), way("V2", "X", "DEST_PROVIDER", 2)], ROUTE_SCHEMA
        ),
    )
    got = values(catalog_jobs.ruleset_diff(spark, tables_dir, "V1", "V2"), "posting_line_type_id", "is_medic")
    case = ("A", "BASELINE")
    moved = (*case, True, True, "DEST_RD", "DEST_PROVIDER")
    assert got == {("X", m): moved for m in (True, False, None)} | {("Y", True): (*case, False, True, None, None)}


def test_latest_override_and_repeated_uploads(spark, tables_dir):
    day = datetime(2025, 1, 1)
    later = day + timedelta(days=1)
    tags = [(1, "A", day), (1, "B", later), (1, "B", later), (1, None, later), (2, "A", day), (2, None, later)]
    notices = [
        (10, "w1", "a.xlsx", later, 1, "same", "x"),
        (11, "w2", "b.xlsx", day, 1, "same", "x"),
        (11, "w2", "b.xlsx", day, 1, "same", "x"),
        (12, "w3", "c.xlsx", day, 1, "other", "x"),
        (12, "w3", "c.xlsx", day, 1, "other", "x"),
    ]
    land(
        tables_dir,
        tag_overrides=spark.createDataFrame(tags, "row_id bigint, calc_tag string, set_at timestamp"),
        workbook_uploads=spark.createDataFrame(
            notices,
            "upload_id bigint, workbook_id string, base_name string, uploaded_at timestamp, "
            "size_bytes bigint, content_sha256 string, uploaded_from string",
        ),
    )
    assert values(posting.latest_tag_overrides(spark, tables_dir), "row_id") == {(1,): ("B", later, 3), (2,): (None, later, 2)}
    assert values(uploads.duplicate_uploads(spark, tables_dir), "content_sha256") == {("same",): (2, 2, 11, day)}


def test_sections_and_named_cells(spark, tables_dir):
    head = ["Activity", "Activity Type", "Department", "Activity Cost"]
    rows = [
        ("w", 1, "S", 1, ["Study", "T"]),
        ("w", 1, "S", 2, head),
        ("w", 1, "S", 3, ["Consent", None, "R", "1", "beyond the header"]),
        ("w", 1, "S", 5, head),
        ("w", 1, "S", 6, ["MRI"]),
        ("w", 2, "only a header", 1, head),
    ]
    schema = "workbook_id string, sheet_idx int, sheet_name string, row_idx int, cells array<string>"
    land(tables_dir, sheet_cells=spark.createDataFrame(rows, schema))
    assert values(workbooks.section_split(spark, tables_dir), "sheet_idx", "row_idx") == {
        (1, 2): ("w", 1, True), (1, 3): ("w", 1, False), (1, 5): ("w", 2, True), (1, 6): ("w", 2, False),
    }
    land(tables_dir, sheet_cells=spark.createDataFrame(rows[1:3] + rows[5:], schema))
    assert values(workbooks.table_scan(spark, tables_dir), "row_idx", "column_pos") == {
        (3, 1): ("w", 1, "Activity", "Consent"),
        (3, 3): ("w", 1, "Department", "R"),
        (3, 4): ("w", 1, "Activity.Cost", "1"),
    }
