"""Model frames of all years in one plan equal the frames built one year at a time."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from visalytics import constants as C
from visalytics.plans import model as model_plans
from visalytics.plans.pipeline import Pipeline


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_model_frames_equal_per_year_frames(spark, data_root, folder):
    p = Pipeline(spark, f"{data_root}/{folder}")
    inputs = (p.rejection_panel(), p.requirements(), p.regime_iso3(), p.tables.dev_indicators)
    together = model_plans.model_frames(*inputs).toPandas()
    parts = [
        model_plans.model_frame(*inputs, year=y).withColumn("year", F.lit(y)).toPandas()
        for y in range(C.PANEL_FIRST_YEAR, C.PANEL_LAST_YEAR + 1)
    ]

    def rows(frames):
        return sorted(repr(r) for df in frames for r in df[sorted(df.columns)].astype(object).itertuples(index=False))

    assert rows([together]) == rows(parts)
    assert len(together) > 0
