"""Planar polygon operators on nested coordinate arrays.

Geometry columns are ``array<array<array<struct<x,y>>>>``: polygons, rings
(outer ring first, then holes), closed vertex lists.  Ring orientation of the
input does not matter; every ring is re-oriented (outer counter-clockwise,
holes clockwise) before any sum is taken.

* Centroids and areas use shoelace moments summed per unit.  Borders shared
  by two polygons of a unit cancel in these sums, so no union is needed.
* The dissolve cancels shared edges with a distributed aggregation over all
  edges, then stitches only the remaining boundary edges of one unit into
  rings in a grouped Pandas function.  The per-unit input is the unit's
  outline, not its area.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING = T.ArrayType(POINT)
GEOMETRY = T.ArrayType(T.ArrayType(RING))


def geojson_feature(geometry: str, properties: list[str]) -> Column:
    """Text of one GeoJSON feature: a MultiPolygon with the named columns as its properties."""
    place = lambda point: F.array(point["x"], point["y"])
    coordinates = F.transform(geometry, lambda polygon: F.transform(polygon, lambda ring: F.transform(ring, place)))
    shape = F.struct(F.lit("MultiPolygon").alias("type"), F.coalesce(coordinates, F.array()).alias("coordinates"))
    feature = F.struct(F.lit("Feature").alias("type"), shape.alias("geometry"), F.struct(*properties).alias("properties"))
    return F.to_json(feature, {"ignoreNullFields": "false"})


def _ring_moments(ring: Column) -> Column:
    """struct(s, mx, my): Σc, Σ(x1+x2)c, Σ(y1+y2)c over the ring's edges, c = x1*y2 - x2*y1."""
    n = F.size(ring)
    idx = F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1)))

    def term(i):
        p, q = F.element_at(ring, i), F.element_at(ring, i + 1)
        c = p["x"] * q["y"] - q["x"] * p["y"]
        return F.struct(c.alias("s"), ((p["x"] + q["x"]) * c).alias("mx"), ((p["y"] + q["y"]) * c).alias("my"))

    zero = F.struct(F.lit(0.0).alias("s"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    return F.when(
        n >= 4,
        F.aggregate(
            F.transform(idx, term),
            zero,
            lambda acc, t: F.struct(
                (acc["s"] + t["s"]).alias("s"), (acc["mx"] + t["mx"]).alias("mx"), (acc["my"] + t["my"]).alias("my")
            ),
        ),
    ).otherwise(zero)


def explode_rings(df: DataFrame, keys: list[str], geometry: str = "geometry") -> DataFrame:
    """One row per ring: keys, polygon index, ring index (0 = outer) and its vertices."""
    polys = df.select(*keys, F.posexplode(geometry).alias("poly_ord", "rings"))
    return polys.select(*keys, "poly_ord", F.posexplode("rings").alias("ring_ord", "ring"))


def oriented_rings(rings: DataFrame) -> DataFrame:
    """Rings with vertices re-ordered so outer rings run counter-clockwise, holes clockwise."""
    m = _ring_moments(F.col("ring"))
    want_positive = F.col("ring_ord") == 0
    flip = (m["s"] < 0) == want_positive
    return rings.withColumn("ring", F.when(flip & (m["s"] != 0), F.reverse("ring")).otherwise(F.col("ring")))


def area_centroids(df: DataFrame, keys: list[str], geometry: str = "geometry") -> DataFrame:
    """Area and area-weighted centroid per key over all parts; holes subtract."""
    rings = oriented_rings(explode_rings(df, keys, geometry))
    rings = rings.withColumn("m", _ring_moments(F.col("ring")))
    sums = rings.groupBy(*keys).agg(
        F.sum("m.s").alias("s"), F.sum("m.mx").alias("mx"), F.sum("m.my").alias("my")
    )
    return sums.select(
        *keys,
        (F.col("s") / 2).alias("area"),
        F.when(F.col("s") != 0, F.col("mx") / (3 * F.col("s"))).alias("x"),
        F.when(F.col("s") != 0, F.col("my") / (3 * F.col("s"))).alias("y"),
    )


def boundary_edges(df: DataFrame, keys: list[str], geometry: str = "geometry") -> DataFrame:
    """Directed edges on the outline of each key's union.

    Every oriented ring is exploded into directed edges; an edge shared by two
    polygons of the same key appears once in each direction and cancels.  The
    cancellation is an aggregation keyed by (key, undirected edge).
    """
    rings = oriented_rings(explode_rings(df, keys, geometry))
    edges = rings.select(
        *keys,
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.size("ring") - 1),
                lambda i: F.struct(
                    F.element_at("ring", i)["x"].alias("x1"), F.element_at("ring", i)["y"].alias("y1"),
                    F.element_at("ring", i + 1)["x"].alias("x2"), F.element_at("ring", i + 1)["y"].alias("y2"),
                ),
            )
        ).alias("e"),
    ).select(*keys, "e.*")
    edges = edges.where(~((F.col("x1") == F.col("x2")) & (F.col("y1") == F.col("y2"))))
    forward = (F.col("x1") < F.col("x2")) | ((F.col("x1") == F.col("x2")) & (F.col("y1") < F.col("y2")))
    canon = edges.select(
        *keys,
        F.when(forward, F.col("x1")).otherwise(F.col("x2")).alias("ax"),
        F.when(forward, F.col("y1")).otherwise(F.col("y2")).alias("ay"),
        F.when(forward, F.col("x2")).otherwise(F.col("x1")).alias("bx"),
        F.when(forward, F.col("y2")).otherwise(F.col("y1")).alias("by"),
        F.when(forward, F.lit(1)).otherwise(F.lit(-1)).alias("dir"),
    )
    net = canon.groupBy(*keys, "ax", "ay", "bx", "by").agg(F.sum("dir").alias("net"))
    kept = net.where(F.col("net") != 0)
    return kept.select(
        *keys,
        F.when(F.col("net") > 0, F.col("ax")).otherwise(F.col("bx")).alias("x1"),
        F.when(F.col("net") > 0, F.col("ay")).otherwise(F.col("by")).alias("y1"),
        F.when(F.col("net") > 0, F.col("bx")).otherwise(F.col("ax")).alias("x2"),
        F.when(F.col("net") > 0, F.col("by")).otherwise(F.col("ay")).alias("y2"),
    )


# --- ring stitching (runs per unit inside a Python worker) ---------------------

def shared_borders(df: DataFrame, key: str, geometry: str = "geometry") -> DataFrame:
    """Length of the boundary that two keys share: (a, b, length), a before b.

    Neighbouring shapes have the same vertices along their common border, so a
    shared stretch is an edge that both have, whichever way it runs.
    """
    ring = F.col("ring")
    ends = F.transform(F.slice(ring, 2, F.size(ring)), lambda q, i: F.array_sort(F.array(F.get(ring, i), q)))
    edges = explode_rings(df, [key], geometry).where(F.size("ring") > 1).select(key, F.explode(ends).alias("edge")).where("edge[0] <> edge[1]").distinct()
    pairs = edges.select(F.col(key).alias("a"), "edge").join(edges.select(F.col(key).alias("b"), "edge"), "edge").where("a < b")
    length = F.hypot(F.col("edge")[0]["x"] - F.col("edge")[1]["x"], F.col("edge")[0]["y"] - F.col("edge")[1]["y"])
    return pairs.groupBy("a", "b").agg(F.sum(length).alias("length"))


def _signed_area(ring):
    s = 0.0
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        s += x1 * y2 - x2 * y1
    return s / 2.0


def _inside(pt, ring):
    x, y = pt
    hit = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (y1 > y) != (y2 > y):
            xc = x1 + (y - y1) * (x2 - x1) / (y2 - y1)
            if xc > x:
                hit = not hit
    return hit


def _turn_key(incoming, outgoing):
    """Sort key preferring the sharpest left turn from ``incoming`` to ``outgoing``."""
    import math

    a_in = math.atan2(incoming[1], incoming[0])
    a_out = math.atan2(outgoing[1], outgoing[0])
    # Counter-clockwise angle from the reversed incoming direction to outgoing:
    # smaller means a sharper left turn.
    back = a_in + math.pi
    return (back - a_out) % (2 * math.pi) or 2 * math.pi


def stitch_rings(edges: list[tuple[float, float, float, float]]) -> list[list[tuple[float, float]]]:
    """Closed rings from directed boundary edges (each used once)."""
    out_edges: dict[tuple, list[int]] = {}
    for i, (x1, y1, x2, y2) in enumerate(edges):
        out_edges.setdefault((x1, y1), []).append(i)
    used = [False] * len(edges)
    order = sorted(range(len(edges)), key=lambda i: (edges[i][0], edges[i][1], edges[i][2], edges[i][3]))
    rings = []
    for start in order:
        if used[start]:
            continue
        used[start] = True
        x1, y1, x2, y2 = edges[start]
        ring = [(x1, y1), (x2, y2)]
        cur = start
        while (ring[-1]) != ring[0]:
            cx1, cy1, cx2, cy2 = edges[cur]
            cands = [j for j in out_edges.get((cx2, cy2), []) if not used[j]]
            if not cands:
                raise ValueError(f"an outline does not close at {(cx2, cy2)}")
            incoming = (cx2 - cx1, cy2 - cy1)
            nxt = min(cands, key=lambda j: _turn_key(incoming, (edges[j][2] - edges[j][0], edges[j][3] - edges[j][1])))
            used[nxt] = True
            ring.append((edges[nxt][2], edges[nxt][3]))
            cur = nxt
        rings.extend(split_at_touches(ring))
    return rings


def split_at_touches(ring: list[tuple[float, float]]) -> list[list[tuple[float, float]]]:
    """Cut a closed ring wherever it comes back to a vertex, so that no ring touches itself."""
    rings, path, place = [], [], {}
    for vertex in ring:
        if vertex in place:
            start = place[vertex]
            rings.append([*path[start:], vertex])
            for left in path[start + 1 :]:
                del place[left]
            del path[start + 1 :]
        else:
            place[vertex] = len(path)
            path.append(vertex)
    return [r for r in rings if len(r) >= 4]


def assemble_polygons(rings):
    """Group rings into polygons: outer rings (positive area) with the holes they contain."""
    outers = [r for r in rings if _signed_area(r) > 0]
    holes = [r for r in rings if _signed_area(r) < 0]
    polys = [[r] for r in outers]
    for h in holes:
        (ax, ay), (bx, by) = h[0], h[1]
        probe = ((ax + bx) / 2.0, (ay + by) / 2.0)
        best = None
        for i, r in enumerate(outers):
            if _inside(probe, r) and (best is None or _signed_area(r) < _signed_area(outers[best])):
                best = i
        if best is None:
            raise ValueError(f"a hole at {h[0]} lies in no outline")
        polys[best].append(h)
    return polys


DISSOLVED_SCHEMA = T.StructType(
    [
        T.StructField("geometry", GEOMETRY),
        T.StructField("area", T.DoubleType()),
        T.StructField("n_polygons", T.IntegerType()),
        T.StructField("n_holes", T.IntegerType()),
    ]
)


def dissolve(df: DataFrame, keys: list[str], geometry: str = "geometry") -> DataFrame:
    """Planar union per key: one geometry without inner borders, plus area and counts."""
    edges = boundary_edges(df, keys, geometry)
    out_schema = T.StructType([df.schema[k] for k in keys] + list(DISSOLVED_SCHEMA.fields))
    key_names = list(keys)

    def stitch(pdf: pd.DataFrame) -> pd.DataFrame:
        tuples = list(zip(pdf["x1"], pdf["y1"], pdf["x2"], pdf["y2"]))
        polys = assemble_polygons(stitch_rings(tuples))
        geometry_value = [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in poly] for poly in polys]
        area = sum(_signed_area(r) for poly in polys for r in poly)
        row = {k: pdf[k].iloc[0] for k in key_names}
        row.update(
            geometry=geometry_value, area=float(area), n_polygons=len(polys),
            n_holes=sum(len(p) - 1 for p in polys),
        )
        return pd.DataFrame([row])

    return edges.groupBy(*keys).applyInPandas(stitch, out_schema)
