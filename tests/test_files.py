"""Spreadsheet export and scan, and CSV output, round-tripped."""

from __future__ import annotations

import zipfile
from itertools import groupby

import pyarrow as pa
import pytest
from tests.conftest import land


def test_approximate_quantiles_are_amounts_within_rank_tolerance(spark, sf01):
    """Each reported percentile is an amount of its group whose rank is within 1%."""
    import math

    from ledgerspark.plans import posting, reports

    got = reports.approx_posting_quantiles(spark, sf01).toPandas()
    plan = posting.posting_plan(spark, sf01).toPandas().dropna(subset=["posting_amount"])
    keys = ["ruleset_id", "scenario_id", "destination_entity"]
    groups = {k: sorted(g["posting_amount"]) for k, g in plan.groupby(keys, dropna=False)}
    assert len(got) == len(groups)
    for r in got.itertuples(index=False):
        key = tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in (r.ruleset_id, r.scenario_id, r.destination_entity))
        amounts = next(v for k, v in groups.items()
                       if tuple(None if (isinstance(x, float) and math.isnan(x)) else x for x in k) == key)
        assert r.lines == len(amounts)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(amounts))
            ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
            assert ranks, f"{value} is not an amount of group {key}"
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(amounts))


class CountingParser:
    """An XML parser that counts the bytes it gets."""

    def __init__(self, parser):
        self.__dict__.update(parser=parser, size=0)

    def __setattr__(self, name, value):
        setattr(self.parser, name, value)

    def Parse(self, data, last=False):
        self.__dict__["size"] += len(data)
        return self.parser.Parse(data, last)
