"""Placing points in zone shapes: the grid-cell join against a brute-force
even-odd test over every zone, at several cell sizes, and listings of the
test tables placed in a grid of zone rectangles."""

import contextlib
import io
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripscope.operators.cleaning import clean_housing
from tripscope.operators.spatial import assign_zones
from tripscope.plans.listing_zones import listings_to_zones, zone_wealth_profile
from tripscope.sources.tables import HOUSING_LISTINGS, read_table

# Made-up shapes: two squares sharing an edge, a square with a hole, a
# two-part zone, an unclosed concave ring, a zone overlapping the first
# two, a triangle at negative coordinates, and two rows without geometry.
SHAPES = [
    (1, "POLYGON ((0 0, 2 0, 2 2, 0 2, 0 0))"),
    (2, "POLYGON ((2 0, 4 0, 4 2, 2 2, 2 0))"),
    (3, "POLYGON ((5 0, 9 0, 9 4, 5 4, 5 0), (6 1, 8 1, 8 3, 6 3, 6 1))"),
    (4, "MULTIPOLYGON (((10 0, 11 0, 11 1, 10 1, 10 0)), ((12 0, 13 0, 13 1.5, 12 1, 12 0)))"),
    (5, "POLYGON ((0 5, 4 5, 4 6, 1 6, 1 9, 0 9))"),
    (6, "POLYGON ((1.5 1.5, 3 1.5, 3 3, 1.5 3, 1.5 1.5))"),
    (7, "POLYGON ((-3 -3, -1 -3, -2 -1.25, -3 -3))"),
    (8, "POLYGON EMPTY"),
    (9, None),
]


def _rings(wkt):
    if wkt is None:
        return []
    rings = []
    for text in re.findall(r"\(([^()]+)\)", wkt):
        ring = [tuple(float(v) for v in p.split()) for p in text.split(",")]
        if len(ring) >= 3:
            rings.append(ring)
    return rings


def _inside(rings, x, y):
    crossings = 0
    for ring in rings:
        n = len(ring)
        for i in range(n):
            (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % n]
            if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
                crossings += 1
    return crossings % 2 == 1


def _brute(shapes, x, y):
    if x is None or y is None:
        return None
    hits = [zid for zid, wkt in shapes if _inside(_rings(wkt), x, y)]
    return min(hits) if hits else None


def _points():
    rng = np.random.default_rng(7)
    xs = rng.uniform(-4, 14, 3000).round(3)
    ys = rng.uniform(-4, 10, 3000).round(3)
    special = [(2.0, 1.0), (0.0, 0.0), (2.0, 2.0), (7.0, 2.0), (5.5, 3.5), (0.5, 8.0),
               (2.5, 7.0), (1.0, 1.0), (1.0, 1.0), (None, 1.0), (3.0, None)]
    return [(i, x, y) for i, (x, y) in
            enumerate([(float(a), float(b)) for a, b in zip(xs, ys)] + special)]


@pytest.mark.parametrize("cell_size", [0.5, 1.0, 3.0, 100.0])
def test_assignment_equals_brute_force(spark, cell_size):
    points = _points()
    df = spark.createDataFrame(points, "id int, x double, y double")
    shapes = spark.createDataFrame(SHAPES, "zone_id bigint, wkt string")
    got = assign_zones(df, shapes, "x", "y", cell_size=cell_size)
    assert got.columns == ["id", "x", "y", "zone_id"]
    rows = got.collect()
    assert sorted(r["id"] for r in rows) == [p[0] for p in points]
    expected = {i: _brute(SHAPES, x, y) for i, x, y in points}
    assert {r["id"]: r["zone_id"] for r in rows} == expected
    counts = {z: sum(1 for v in expected.values() if v == z) for z in range(1, 8)}
    assert all(counts[z] > 0 for z in range(1, 8))


def test_shuffle_join_above_the_cell_cap_gives_the_same_zones(spark):
    points = _points()
    df = spark.createDataFrame(points, "id int, x double, y double")
    shapes = spark.createDataFrame(SHAPES, "zone_id bigint, wkt string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        placed = assign_zones(df, shapes, "x", "y", cell_size=0.5, max_cells=1)
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            placed.explain(mode="formatted")
        assert "BroadcastHashJoin" not in plan.getvalue()
        got = {r["id"]: r["zone_id"] for r in placed.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert got == {i: _brute(SHAPES, x, y) for i, x, y in points}


def test_cell_table_is_broadcast_under_its_cap(spark):
    df = spark.createDataFrame(_points(), "id int, x double, y double")
    shapes = spark.createDataFrame(SHAPES, "zone_id bigint, wkt string")
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        assign_zones(df, shapes, "x", "y").explain(mode="formatted")
    assert "BroadcastHashJoin" in plan.getvalue()


def _grid_shapes(lo_x, hi_x, lo_y, hi_y, step):
    shapes = []
    nx, ny = int((hi_x - lo_x) / step) + 1, int((hi_y - lo_y) / step) + 1
    for i in range(nx):
        for j in range(ny):
            x0, y0 = lo_x + i * step, lo_y + j * step
            x1, y1 = x0 + step, y0 + step
            shapes.append((str(i * 1000 + j),
                           f"MULTIPOLYGON ((({x0} {y0}, {x1} {y0}, {x1} {y1}, {x0} {y1}, {x0} {y0})))"))
    return shapes


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_listings_of_the_tables_are_placed_like_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    housing = read_table(spark, folder, HOUSING_LISTINGS)
    box = housing.select(*[f(F.col(c).try_cast("double")) for c in ("LONGITUDE", "LATITUDE")
                           for f in (F.min, F.max)]).first()
    # Made-up zone map: rectangles of 0.05 degrees over the western half of
    # the listings' extent, so some listings fall outside every zone.
    mid_x = (box[0] + box[1]) / 2
    shapes = _grid_shapes(box[0] - 0.0123, mid_x, box[2] - 0.0123, box[3], 0.05)
    shapes_df = spark.createDataFrame(shapes, "LocationID string, the_geom string")
    placed = listings_to_zones(housing, shapes_df)
    rows = placed.select("longitude", "latitude", "zone_id").collect()
    assert len(rows) == housing.count()
    brute = [(int(z), w) for z, w in shapes]
    expected = Counter((r[0], r[1], _brute(brute, r[0], r[1])) for r in rows)
    assert Counter((r[0], r[1], r[2]) for r in rows) == expected
    assert any(e[2] is None for e in expected) and any(e[2] is not None for e in expected)

    profile = zone_wealth_profile(listings_to_zones(clean_housing(housing), shapes_df))
    cleaned = listings_to_zones(clean_housing(housing), shapes_df).where(F.col("zone_id").isNotNull())
    assert profile.agg(F.sum("listings")).first()[0] == cleaned.count()
    assert profile.columns == ["zone_id", "listings", "dominant_wealth", "median_price"]
