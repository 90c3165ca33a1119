"""Finished map layers: features that a map tool can open."""

from __future__ import annotations

import json

import pytest

from visalytics import jobs
from visalytics.plans.pipeline import Pipeline
from visalytics.session import staging_path


def doubled_area(ring):
    return sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:]))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_layers(spark, data_root, name):
    folder = f"{data_root}/{name}"
    rows = jobs.map_layers(spark, folder).collect()
    areas = {(r["variant"].removesuffix("_map"), r["unit"]): r["area"] for r in jobs.dissolved_map_units(spark, folder).collect()}
    classes = sorted((r["unit"], r["label"]) for r in jobs.rejection_map_classes(spark, folder).collect())
    statuses = sorted((r["unit"], r["status"]) for r in jobs.waiver_map_status(spark, folder).collect())
    assert sorted((r["unit"], r["label"]) for r in rows if r["map_name"] == "rejection") == classes
    assert sorted((r["unit"], r["label"]) for r in rows if r["map_name"] == "waiver") == statuses
    for row in rows:
        feature = json.loads(row["feature"])
        assert feature["type"] == "Feature" and feature["geometry"]["type"] == "MultiPolygon"
        assert feature["properties"] == {"unit": row["unit"], "label": row["label"], "color": row["color"]} and row["color"].startswith("#")
        polygons = feature["geometry"]["coordinates"]
        assert all(ring[0] == ring[-1] and len(ring) >= 4 and (doubled_area(ring) > 0) == (k == 0) for rings in polygons for k, ring in enumerate(rings))
        assert sum(doubled_area(ring) for rings in polygons for ring in rings) / 2 == pytest.approx(areas[(row["map_name"], row["unit"])])
    written = spark.read.text(staging_path(spark, folder, "map_layer_features"))
    assert sorted(map(tuple, written.select("map_name", "value").collect())) == sorted((r["map_name"], r["feature"]) for r in rows)


def test_a_unit_without_outline_has_an_empty_geometry(spark, sf001):
    """Made-up unit that no shape belongs to."""
    from visalytics.plans.maps import map_layers

    classes = spark.createDataFrame([("X", 9, "No data")], "unit string, class int, label string")
    statuses = spark.createDataFrame([], "unit string, status string")
    outlines = jobs.dissolved_map_units(spark, sf001).where("false")
    row = map_layers(classes, statuses, outlines).first()
    assert (row["color"], json.loads(row["feature"])["geometry"]) == ("#1a1a1a", {"type": "MultiPolygon", "coordinates": []})
    assert Pipeline(spark, sf001).map_units().where("unit = 'X'").isEmpty()
