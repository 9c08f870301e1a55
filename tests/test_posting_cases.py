"""Hand-worked posting cases under the seeded policy at a market forces factor of 1.08."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import posting as P
from ledgerspark.operators import rules as R
from tests.seeded_policy import RULESET, catalog, dist_rule_rows, routing_rule_rows

ACT_SCHEMA = (
    "row_id bigint, scenario_id string, activity_type string, staff_role string, "
    "activity_cost string, calc_tag string, provider_org string, pi_org string"
)

# (scenario, type, role, cost, tag) -> (lines, total or None)
CASES = [
    (("A", "Procedure", "Medical Staff", "100", None), (5, 205.2)),
    (("B", "Procedure", " Medical Staff ", "100", " "), (6, 205.2)),
    (("B", "Procedure", "medical staff", "100", None), (5, 205.2)),
    (("B", "Procedure", "Medical Staff", "100", "TRAINING_FEE"), (5, 205.2)),
    (("B", "Non-investigational", "Medical Staff", "100", None), (2, 129.6)),
    (("G", "Procedure", "Nursing", "£1,000.00", None), (5, 2052.0)),
    (("A", "Procedure", "Nursing", "-100", None), (5, 205.2)),
    (("A", "Procedure", "Nursing", "N/A", None), (5, None)),
    (("A", "Procedure", None, "100", None), (5, 205.2)),
    (("B", "Procedure", None, "100", None), (0, None)),
    (("A", None, "Nursing", "100", None), (0, None)),
    (("A", "Procedure", "Nursing", "100", "MONITORING"), (0, None)),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        (i + 1, s, t, r, c, g, "ORG_1", "PI_1") for i, ((s, t, r, c, g), _) in enumerate(CASES)
    ]
    acts = spark.createDataFrame(rows, ACT_SCHEMA)
    cat = catalog(spark)
    rc = P.RuleCatalog(cat["dist_rules"], cat["amount_map"], cat["routing_rules"])
    ctx = P.derive_context(P.conform_input(acts, "A", RULESET))
    return P.lines_from_context(ctx, rc).toPandas()


def test_seed_sizes():
    assert len(dist_rule_rows()) == 114
    assert len(routing_rule_rows()) == 52


@pytest.mark.parametrize("idx", range(len(CASES)))
def test_case_lines_and_total(lines, idx):
    (_, (n, total)) = CASES[idx]
    got = lines[lines["row_id"] == idx + 1]
    assert len(got) == n
    if total is None:
        assert got["posting_amount"].isna().all()
    else:
        assert got["posting_amount"].sum() == pytest.approx(total, abs=1e-9)


def test_single_line_amounts(lines):
    first = lines[lines["row_id"] == 2].set_index("posting_line_type_id")["posting_amount"]
    assert first["DIRECT_40_PI"] == pytest.approx(43.2, abs=1e-9)
    assert first["DIRECT_60_TEAM"] == pytest.approx(64.8, abs=1e-9)
    assert first["CAPACITY_RD"] == pytest.approx(21.6, abs=1e-9)
    assert first["INDIRECT_50_DELIVERY"] == pytest.approx(37.8, abs=1e-9)
    assert first["INDIRECT_25_PI"] == pytest.approx(18.9, abs=1e-9)


def test_routes_follow_scenario(lines):
    g = lines[lines["row_id"] == 6]
    by_entity = g.groupby("destination_entity")["posting_amount"].sum()
    assert by_entity["ORG_1"] == pytest.approx(1836.0, abs=1e-9)
    assert by_entity["R&D"] == pytest.approx(216.0, abs=1e-9)


def test_tag_stays_null_and_blank_tag_is_null(lines):
    assert lines[lines["row_id"] == 1]["calc_tag"].isna().all()
    assert lines[lines["row_id"] == 2]["calc_tag"].isna().all()
    assert set(lines[lines["row_id"] == 2]["is_medic"]) == {True}


def test_rule_variants(spark):
    """Copied rules still give one line; '>' and null operators never match."""
    cat = catalog(spark)
    extra = spark.createDataFrame(
        [
            ("COPY", RULESET, "A", "BASELINE", None, None, None, "DIRECT", 10, None, 900),
            ("GT", RULESET, "A", "INVESTIGATION", "is_medic", ">", "TRUE", "DIRECT_40_PI", 1, None, 901),
            ("NULLOP", RULESET, "A", "INVESTIGATION", "is_medic", None, "TRUE", "DIRECT_60_TEAM", 1, None, 902),
        ],
        cat["dist_rules"].schema,
    )
    rc = P.RuleCatalog(cat["dist_rules"].unionByName(extra), cat["amount_map"], cat["routing_rules"])
    acts = spark.createDataFrame(
        [(1, "A", "Procedure", "Medical Staff", "100", None, "O", "P"),
         (2, "A", "Investigation", "Medical Staff", "100", None, "O", "P")],
        ACT_SCHEMA,
    )
    got = P.lines_from_context(P.derive_context(P.conform_input(acts, "A", RULESET)), rc)
    counts = {r["row_id"]: r["n"] for r in got.groupBy("row_id").agg(F.count("*").alias("n")).collect()}
    assert counts == {1: 5, 2: 2}


def test_medic_route_and_ties(spark):
    """A priority-5 medic-only route wins for medics only; ties go to the earlier rule."""
    cat = catalog(spark)
    extra = spark.createDataFrame(
        [
            ("MEDIC_FIRST", RULESET, "A", "is_medic", "=", "TRUE", "DIRECT", "DEST_PI_ORG", 5, None, 900),
            ("LATER_TIE", RULESET, "A", None, None, None, "DIRECT", "DEST_OTHER", 10, None, 901),
        ],
        cat["routing_rules"].schema,
    )
    routes = R.route_by_case(cat["routing_rules"].unionByName(extra)).where(
        (F.col("scenario_id") == "A") & (F.col("posting_line_type_id") == "DIRECT")
    )
    got = {r["is_medic"]: r["destination_bucket"] for r in routes.collect()}
    assert got == {True: "DEST_PI_ORG", False: "DEST_PROVIDER", None: "DEST_PROVIDER"}


def test_missing_amount_and_route_are_reported(spark):
    cat = catalog(spark)
    amounts = cat["amount_map"].where(F.col("posting_line_type_id") != "CAPACITY_RD")
    routes = cat["routing_rules"].where(F.col("routing_rule_id") != "R_G_DIRECT")
    rc = P.RuleCatalog(cat["dist_rules"], amounts, routes)
    acts = spark.createDataFrame(
        [(1, "G", "Procedure", "Nursing", "100", None, "O", "P")], ACT_SCHEMA
    )
    ctx = P.derive_context(P.conform_input(acts, "A", RULESET))
    case_lines = P.lines_by_case(P.case_counts(ctx), rc)
    assert [r["posting_line_type_id"] for r in P.missing_amounts(case_lines, rc).collect()] == [
        "CAPACITY_RD"
    ]
    assert [
        (r["scenario_id"], r["posting_line_type_id"]) for r in P.missing_routes(case_lines, rc).collect()
    ] == [("G", "DIRECT")]
    with pytest.raises(P.PostingValidationError, match="CAPACITY_RD"):
        P.validate_catalog_for(ctx, rc)


def test_conform_input_names_every_missing_column(spark):
    df = spark.createDataFrame([(1, "x")], "row_id bigint, activity_cost string")
    with pytest.raises(ValueError, match="activity_type, staff_role"):
        P.conform_input(df)
