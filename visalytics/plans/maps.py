"""Map units, their dissolved outlines and centroids, and map legends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visalytics import constants as C
from visalytics.functions.text import class_label
from visalytics.operators import relational as R
from visalytics.operators import spatial as S
from visalytics.plans.requirements import bloc_waivers, without_codes


def map_units(shapes: DataFrame, members: DataFrame) -> DataFrame:
    """(variant, name, unit) for each kept feature, in both map variants.

    Members and the bloc's sovereign associates become the bloc unit; Kosovo
    gets the variant's code; other features keep their own code.
    """
    kept = shapes.where(
        F.col("type").isin(list(C.MAP_FEATURE_TYPES)) & R.not_in(F.col("name"), C.MAP_EXCLUDED_NAMES)
    )
    kept = R.flag_members(kept, "iso_a3_eh", members, "__member")
    variants = F.explode(
        F.array(*[F.struct(F.lit(v).alias("variant"), F.lit(k).alias("kosovo")) for v, k in C.MAP_VARIANT_KOSOVO])
    )
    rows = kept.select("name", "sovereignt", "iso_a3_eh", "__member", variants.alias("v"))
    unit = (
        F.when(F.col("__member"), F.lit(C.BLOC))
        .when(F.col("sovereignt").isin(list(C.MAP_BLOC_SOVEREIGNS)), F.lit(C.BLOC))
        .when(F.col("sovereignt") == C.KOSOVO_SOVEREIGN, F.col("v.kosovo"))
        .otherwise(F.col("iso_a3_eh"))
    )
    out = rows.select(F.col("v.variant").alias("variant"), "name", unit.alias("unit"))
    return out.where(F.col("unit").isNotNull())


def unit_shapes(shapes: DataFrame, units: DataFrame) -> DataFrame:
    return units.join(shapes.select("name", "geometry"), "name")


def dissolved_map_units(shapes: DataFrame, units: DataFrame) -> DataFrame:
    """Union of each unit's polygons; the outline without inner borders."""
    return S.dissolve(unit_shapes(shapes, units), ["variant", "unit"])


def map_unit_centroids(shapes: DataFrame, units: DataFrame, variant: str = "waiver_map") -> DataFrame:
    """Area-weighted centroid of each unit of ``variant``: the network's vertex table."""
    rows = unit_shapes(shapes, units.where(F.col("variant") == variant))
    cent = S.area_centroids(rows, ["unit"])
    return cent.select(F.col("unit").alias("name"), "x", "y")


def land_border_rules(shapes: DataFrame, units: DataFrame, requirements: DataFrame) -> DataFrame:
    """Each pair of neighbouring units with the length of their border and the rule on either side."""
    rows = unit_shapes(shapes, units.where(F.col("variant") == "waiver_map"))
    borders = S.shared_borders(rows, "unit").toDF("unit_a", "unit_b", "border_length")
    out = R.lookup(borders, requirements, {"unit_a": "destination_iso3", "unit_b": "nationality_iso3"}, {"waiver": "a_waives_b"})
    return R.lookup(out, requirements, {"unit_b": "destination_iso3", "unit_a": "nationality_iso3"}, {"waiver": "b_waives_a"})


def waiver_map_status(units: DataFrame, requirements: DataFrame) -> DataFrame:
    """Each waiver-map unit labelled by whether its nationals need a visa for the bloc."""
    distinct_units = units.where(F.col("variant") == "waiver_map").select("unit").distinct()
    bloc = bloc_waivers(without_codes(requirements))
    rows = R.lookup(distinct_units, bloc, {"unit": "nationality_iso3"}, ["waiver"])
    status = (
        F.when(F.col("unit") == C.BLOC, F.lit("EU"))
        .when(F.col("waiver") == 1, F.lit("visa not required"))
        .otherwise(F.lit("visa required"))
    )
    return rows.select("unit", "waiver", status.alias("status"))


def map_layers(classes: DataFrame, statuses: DataFrame, outlines: DataFrame) -> DataFrame:
    """Each unit of the rejection map and of the waiver map with label, colour and GeoJSON feature.

    ``outlines`` are the dissolved map units.  A unit without outline has an
    empty geometry.
    """
    rejection = classes.select(
        F.lit("rejection").alias("map_name"), F.lit("rejection_map").alias("variant"), "unit", "label",
        class_label("class", C.MAP_COLORS).alias("color"),
    )
    colors = F.create_map(*[F.lit(v) for pair in C.WAIVER_COLORS for v in pair])
    waiver = statuses.select(
        F.lit("waiver").alias("map_name"), F.lit("waiver_map").alias("variant"), "unit",
        F.col("status").alias("label"), F.try_element_at(colors, F.col("status")).alias("color"),
    )
    rows = rejection.unionByName(waiver).join(outlines.select("variant", "unit", "geometry"), ["variant", "unit"], "left")
    return rows.select("map_name", "unit", "label", "color", S.geojson_feature("geometry", ["unit", "label", "color"]).alias("feature"))


def bloc_waiver_edges(requirements: DataFrame, vertices: DataFrame) -> DataFrame:
    """The bloc's ego network: one located edge per nationality it exempts."""
    edges = (
        without_codes(requirements)
        .where((F.col("destination_iso3") == C.BLOC) & (F.col("waiver") == 1))
        .select(F.lit(C.BLOC).alias("from"), F.col("nationality_iso3").alias("to"))
    )
    v_from = vertices.select(F.col("name").alias("__f"), F.col("x").alias("from_x"), F.col("y").alias("from_y"))
    v_to = vertices.select(F.col("name").alias("__t"), F.col("x").alias("to_x"), F.col("y").alias("to_y"))
    out = edges.join(v_from, F.col("from") == F.col("__f"), "left")
    out = out.join(v_to, F.col("to") == F.col("__t"), "left")
    return out.select("from", "to", "from_x", "from_y", "to_x", "to_y")


def edges_without_vertex(edges: DataFrame) -> DataFrame:
    """Every edge end (role, code) that has no vertex."""
    missing_from = edges.where(F.col("from_x").isNull()).select(F.lit("from").alias("end"), F.col("from").alias("code"))
    missing_to = edges.where(F.col("to_x").isNull()).select(F.lit("to").alias("end"), F.col("to").alias("code"))
    return missing_from.unionByName(missing_to).distinct()
