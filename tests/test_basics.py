"""Repeatable catalog registration."""

from pyspark.sql import functions as F

from tests.compare import spark_rows
from tripscope.plans import lake
from tripscope.session import work_dir


def test_catalog_registration_is_repeatable(spark, sf_dir):
    base = work_dir(spark, "catalog-twice")
    lake.prepare_lake(spark, *lake.read_raw_inputs(spark, sf_dir), f"{base}/lake")
    database = "tripscope_twice_" + base.rsplit("-", 1)[-1]
    lake.external_lake_catalog(spark, f"{base}/lake", database, f"{base}/warehouse")
    first = spark_rows(lake.catalog_demand_report(spark, database))
    lake.external_lake_catalog(spark, f"{base}/lake", database, f"{base}/warehouse")
    assert spark_rows(lake.catalog_demand_report(spark, database)) == first
    tables = {t.name for t in spark.catalog.listTables(database)}
    assert {"cleaned_trips", "cleaned_weather", "cleaned_housing", "cleaned_zones",
            "housing_by_borough", "integrated_trips"} <= tables
    assert spark.table(f"{database}.cleaned_trips").where(F.col("fare_amount") <= 0).count() == 0
