"""Housing listings placed in taxi zones by their coordinates, and a wealth
profile per zone: neighbourhood-level wealth, finer than the borough
roll-up that the trip reports use.

The zone lookup carries no geometry, so zone shapes are a separate input:
one row per zone with its id and a WKT polygon or multipolygon, such as the
CSV export of a taxi-zone map (columns ``LocationID`` and ``the_geom``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.functions.parsing import parse_double, parse_whole_number
from tripscope.operators.aggregates import QUANTILE_ACCURACY
from tripscope.operators.spatial import CELL_SIZE, assign_zones
from tripscope.sources.tables import HOUSING_LISTINGS, ZONE_SHAPES, read_table


def listings_to_zones(housing: DataFrame, shapes: DataFrame, id_col: str = "LocationID",
                      wkt_col: str = "the_geom", cell_size: float = CELL_SIZE) -> DataFrame:
    """Every listing with ``longitude`` and ``latitude`` parsed from its text
    columns and ``zone_id``, the zone whose shape contains that point (null
    when none does or a coordinate is missing)."""
    points = housing.withColumns({
        "longitude": parse_double("LONGITUDE"),
        "latitude": parse_double("LATITUDE"),
    })
    zones = shapes.select(parse_whole_number(F.col(id_col).cast("string")).alias("zone_id"),
                          F.col(wkt_col).alias("wkt"))
    return assign_zones(points, zones, "longitude", "latitude", cell_size=cell_size)


def zone_wealth_profile(placed: DataFrame) -> DataFrame:
    """Per zone of cleaned, placed listings: how many, the most common
    wealth bracket (ties to the lowest label) and the approximate median
    price.  Listings outside every zone are left out."""
    return (placed.where(F.col("zone_id").isNotNull())
            .groupBy("zone_id")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.mode("wealth_bracket", deterministic=True).alias("dominant_wealth"),
                 F.percentile_approx("PRICE", 0.5, QUANTILE_ACCURACY).alias("median_price"))
            .orderBy("zone_id"))


def run_listings_to_zones_spatial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listings placed in the zones of the table of zone shapes."""
    return listings_to_zones(read_table(spark, data_dir, HOUSING_LISTINGS), read_table(spark, data_dir, ZONE_SHAPES), wkt_col="geometry")
