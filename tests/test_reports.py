"""Reports equal their reference SQL over the tables that they read."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from tests.compare import assert_same_rows
from visalytics import jobs
from visalytics.plans import report_sql
from visalytics.plans.pipeline import Pipeline

NAMES = sorted(name.removesuffix("_SQL").lower() for name in vars(report_sql) if name.endswith("_SQL"))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    """A database with the input tables and those that the reports read."""
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[: -len('.parquet')]} AS SELECT * FROM read_parquet('{path}')")
    p = Pipeline(spark, folder)
    read = {
        "membership": p.membership(), "rejections": p.rejection_panel(), "requirements": p.requirements(),
        "fees": p.fee_table(), "units": p.map_units(), "centroids": jobs.map_unit_centroids(spark, folder),
    }
    for name, df in read.items():
        con.register(name, df.toArrow())
    return folder, con


@pytest.mark.parametrize("name", NAMES)
def test_report_equals_sql(spark, tables, name):
    folder, con = tables
    actual = getattr(jobs, name)(spark, folder).toPandas()
    expected = con.execute(getattr(report_sql, f"{name.upper()}_SQL")).df()
    assert_same_rows(actual, expected[list(actual.columns)])
