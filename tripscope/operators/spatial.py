"""Points in zone polygons: each point gets the zone whose polygon contains it.

Zone shapes come as WKT text (``POLYGON`` or ``MULTIPOLYGON``, the form in
which open-data exports of zone maps usually carry their geometry).  The
plan is a grid-cell equi-join followed by an exact even-odd (ray casting)
test, all in Spark expressions:

* every zone is spread over the grid cells of its bounding box; a cell that
  no edge reaches is settled once (wholly inside or dropped), and for the
  other cells only the polygon edges that a ray running east from a point
  of that cell can cross are kept, so a cell row holds a narrow band;
* cell rows are grouped into one row per cell with its candidate zones, so
  each point joins at most one cell row and is never duplicated;
* the containment test runs per point over its cell's candidates with
  higher-order array functions, inside the JVM.

The cell table grows with the zone map, not with the points; it is
broadcast after a size check and otherwise joined by shuffle, where
adaptive execution splits a cell that holds very many points.

A point on an edge shared by two zones goes to one of them (the half-open
rule of ray casting); a point inside several overlapping zones goes to the
smallest zone id.  Points outside every zone or without coordinates get a
null zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.operators.joins import ZONE_BROADCAST_ROWS, bounded_broadcast

# Default grid cell side, in the units of the coordinates (about 1 km in
# degrees of latitude).
CELL_SIZE = 0.01
# Cells are widened by this share of their side, so that rounding in
# floor(x / size) never hides an edge from a point near a cell border.
CELL_MARGIN = 1e-6


def wkt_rings(wkt: Column) -> Column:
    """Every ring of a ``POLYGON`` or ``MULTIPOLYGON`` WKT text, as
    ``array<array<struct<x: double, y: double>>>``; rings with fewer than
    three points are dropped."""
    ring_texts = F.regexp_extract_all(wkt, F.lit(r"\(([^()]+)\)"), 1)

    def point(text: Column) -> Column:
        parts = F.split(F.trim(text), r"\s+")
        return F.struct(F.get(parts, 0).try_cast("double").alias("x"),
                        F.get(parts, 1).try_cast("double").alias("y"))

    rings = F.transform(ring_texts, lambda ring: F.transform(F.split(ring, ","), point))
    return F.filter(rings, lambda ring: F.size(ring) >= 3)


def ring_edges(ring: Column) -> Column:
    """Edges (x1, y1, x2, y2) of a ring of at least three points, closing it
    if its last point is not its first (a closing edge of zero length never
    counts as a crossing)."""
    n = F.size(ring)

    def edge(i: Column) -> Column:
        a, b = F.get(ring, i), F.get(ring, F.pmod(i + 1, n))
        return F.struct(a["x"].alias("x1"), a["y"].alias("y1"),
                        b["x"].alias("x2"), b["y"].alias("y2"))

    return F.transform(F.sequence(F.lit(0), n - 1), edge)


def zone_edges(rings: Column) -> Column:
    """All complete edges of all rings of a zone; under the even-odd rule
    holes and separate parts need no special handling."""
    edges = F.flatten(F.transform(rings, ring_edges))
    return F.filter(edges, lambda e: e["x1"].isNotNull() & e["y1"].isNotNull()
                    & e["x2"].isNotNull() & e["y2"].isNotNull())


def contains(edges: Column, x: Column, y: Column) -> Column:
    """Whether (x, y) lies inside the shape of ``edges``: an odd number of
    edges cross the ray running east from the point."""
    def crosses(e: Column) -> Column:
        straddles = (e["y1"] > y) != (e["y2"] > y)
        at_x = (e["x2"] - e["x1"]) * (y - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]
        return straddles & (x < at_x)

    return F.pmod(F.size(F.filter(edges, crosses)), F.lit(2)) == 1


def _cell(value: Column, size: float) -> Column:
    return F.floor(value / F.lit(size)).cast("bigint")


def zone_cells(shapes: DataFrame, id_col: str, wkt_col: str,
               cell_size: float = CELL_SIZE) -> DataFrame:
    """One row per grid cell that may hold points of some zone: ``cell_x``,
    ``cell_y`` and ``candidates``, an array of (zone_id, whole, edges).
    ``whole`` marks a cell lying entirely inside the zone; otherwise
    ``edges`` holds only the edges a point of that cell may need."""
    shaped = shapes.select(F.col(id_col).alias("zone_id"),
                           zone_edges(wkt_rings(F.col(wkt_col))).alias("edges"))
    xs = F.flatten(F.transform("edges", lambda e: F.array(e["x1"], e["x2"])))
    ys = F.flatten(F.transform("edges", lambda e: F.array(e["y1"], e["y2"])))
    boxed = (shaped.where(F.size("edges") > 0)
             .select("zone_id", "edges", F.array_min(xs).alias("min_x"),
                     F.array_max(xs).alias("max_x"), F.array_min(ys).alias("min_y"),
                     F.array_max(ys).alias("max_y")))
    margin = cell_size * CELL_MARGIN
    west = F.col("cell_x") * F.lit(cell_size) - F.lit(margin)
    east = (F.col("cell_x") + 1) * F.lit(cell_size) + F.lit(margin)
    south = F.col("cell_y") * F.lit(cell_size) - F.lit(margin)
    north = (F.col("cell_y") + 1) * F.lit(cell_size) + F.lit(margin)
    # A row of cells needs only the edges at its height, so the outline of a
    # zone is shared out over its rows before these are cut into cells.
    in_row = F.filter("edges", lambda e: (F.greatest(e["y1"], e["y2"]) >= south)
                      & (F.least(e["y1"], e["y2"]) <= north))
    spread = (boxed
              .withColumn("cell_y", F.explode(F.sequence(_cell(F.col("min_y"), cell_size),
                                                        _cell(F.col("max_y"), cell_size))))
              .withColumn("edges", in_row)
              .withColumn("cell_x", F.explode(F.sequence(_cell(F.col("min_x"), cell_size),
                                                        _cell(F.col("max_x"), cell_size)))))
    band = F.filter("edges", lambda e: F.greatest(e["x1"], e["x2"]) >= west)
    # A cell that no edge's bounding box reaches lies wholly inside or
    # wholly outside the zone; its centre decides which, once per cell, and
    # points there need no edge test at all.
    touched = F.exists("edges", lambda e: (F.greatest(e["x1"], e["x2"]) >= west)
                       & (F.least(e["x1"], e["x2"]) <= east))
    centre_x = (F.col("cell_x") + 0.5) * F.lit(cell_size)
    centre_y = (F.col("cell_y") + 0.5) * F.lit(cell_size)
    judged = spread.select("cell_x", "cell_y", "zone_id", "edges", touched.alias("touched"))
    judged = judged.withColumn(
        "whole", ~F.col("touched") & contains(F.col("edges"), centre_x, centre_y))
    kept = F.when(F.col("whole"), F.array().cast(judged.schema["edges"].dataType)).otherwise(band)
    return (judged.where(F.col("touched") | F.col("whole"))
            .select("cell_x", "cell_y", "zone_id", "whole", kept.alias("edges"))
            .groupBy("cell_x", "cell_y")
            .agg(F.collect_list(F.struct("zone_id", "whole", "edges")).alias("candidates")))


def assign_zones(points: DataFrame, shapes: DataFrame, x_col: str, y_col: str,
                 id_col: str = "zone_id", wkt_col: str = "wkt", out_col: str = "zone_id",
                 cell_size: float = CELL_SIZE, max_cells: int = ZONE_BROADCAST_ROWS) -> DataFrame:
    """``points`` with ``out_col``: the id of the zone containing (x, y).

    Every point row is kept exactly once (an existing ``out_col`` is
    replaced).  ``shapes`` holds one row per zone with its id and WKT
    geometry; the cell table is broadcast if it has at most ``max_cells``
    rows (and the byte cap of the joins module).
    """
    cells = bounded_broadcast(zone_cells(shapes, id_col, wkt_col, cell_size), max_cells)
    x, y = F.col(x_col).cast("double"), F.col(y_col).cast("double")
    keyed = points.withColumns({"__cell_x": _cell(x, cell_size), "__cell_y": _cell(y, cell_size)})
    joined = keyed.join(cells.withColumnsRenamed({"cell_x": "__cell_x", "cell_y": "__cell_y"}),
                        ["__cell_x", "__cell_y"], "left")
    inside = F.filter("candidates", lambda z: z["whole"] | contains(z["edges"], x, y))
    zone = F.array_min(F.transform(inside, lambda z: z["zone_id"]))
    kept = [F.col(f"`{c}`") for c in points.columns if c != out_col]
    return joined.select(*kept, zone.alias(out_col))
