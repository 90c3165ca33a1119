"""Snapshots read off one aggregate equal the requirements table rebuilt for each time."""

from __future__ import annotations

import pytest

from visalytics.plans import requirements as req_plans
from visalytics.plans.pipeline import Pipeline

TIMES = ["1990-01-01 00:00:00", "2019-07-01 00:00:00", "2020-07-01 00:00:00", "2100-01-01 00:00:00"]


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_requirements_as_of_each(spark, data_root, folder):
    p = Pipeline(spark, f"{data_root}/{folder}")
    together = req_plans.requirements_as_of_each(p.classified(), p.members(), TIMES)
    for t, snap in zip(TIMES, together):
        assert _rows(snap) == _rows(req_plans.requirements_as_of(p.classified(), p.members(), t)), t
    assert _rows(together[0]) == []
