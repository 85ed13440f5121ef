"""Command-line entry point for the batch and streaming jobs.

    spark-submit --py-files tripscope.zip tripscope/cli.py prepare-lake \
        --data s3://raw --out s3://lake
    python -m tripscope.cli reports --lake s3://lake --out s3://reports
    python -m tripscope.cli ingest-trips --source s3://landing/trips \\
        --table s3://lake/trips_stream --checkpoint s3://chk/trips

Each job prints a small summary (row counts or report cells) when it ends.
"""

from __future__ import annotations

import argparse
import sys

from tripscope.operators.cleaning import clean_housing
from tripscope.plans import data_prep, lake, listing_zones, weather_series
from tripscope.session import build_session
from tripscope.sources.files import scan_csv_strings
from tripscope.sources.sinks import sink_parquet
from tripscope.sources.tables import HOUSING_LISTINGS, TAXI_TRIPS, WEATHER_LINES, read_table
from tripscope.streaming import ride_dedup, trip_ingest, zone_demand


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tripscope", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("prepare-lake", help="clean the raw tables into a Parquet lake")
    s.add_argument("--data", required=True, help="folder of raw <table>.parquet inputs")
    s.add_argument("--out", required=True, help="lake folder (replaced)")

    s = sub.add_parser("reports", help="write the five wealth-and-weather CSV reports")
    s.add_argument("--lake", required=True)
    s.add_argument("--out", required=True)

    s = sub.add_parser("catalog", help="register the lake and its views, run the demand report")
    s.add_argument("--lake", required=True)
    s.add_argument("--database", required=True)
    s.add_argument("--location", required=True, help="database folder")

    s = sub.add_parser("partitioned-trips", help="write cleaned trips partitioned by month")
    s.add_argument("--data", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--files-per-month", type=int, default=None,
                   help="shuffle to at most this many files per month (for input in no time order)")

    s = sub.add_parser("fare-by-payment", help="fare report of a folder of trip files")
    s.add_argument("--trips", required=True)
    s.add_argument("--out", required=True)

    s = sub.add_parser("trip-prep", help="statistically prepared trips, with their reports")
    s.add_argument("--data", required=True)
    s.add_argument("--out", required=True)

    s = sub.add_parser("weather-hours", help="merge weather downloads into the keyed hour table")
    s.add_argument("--data", required=True)
    s.add_argument("--table", required=True)

    s = sub.add_parser("zone-wealth", help="place listings in zone shapes; wealth per zone")
    s.add_argument("--data", required=True)
    s.add_argument("--shapes", required=True,
                   help="CSV of zone shapes with LocationID and the_geom (WKT) columns")
    s.add_argument("--out", required=True, help="Parquet folder of placed listings (replaced)")

    for name, help_text in (("ingest-trips", "stream trip files into the cleaned trip table"),
                            ("zone-demand", "stream running zone-hour trip counts"),
                            ("dedup-rides", "stream bike-ride exports, each ride once")):
        s = sub.add_parser(name, help=help_text)
        s.add_argument("--source", required=True, help="landing folder of files")
        s.add_argument("--table", required=True)
        s.add_argument("--checkpoint", required=True)
        s.add_argument("--glob", default=None, help="file-name filter, such as '*.parquet'")
        s.add_argument("--continuous", action="store_true",
                       help="keep running instead of processing what has landed and stopping")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(f"tripscope-{args.job}")
    if args.job == "prepare-lake":
        lake.prepare_lake(spark, *lake.read_raw_inputs(spark, args.data), args.out).show()
    elif args.job == "reports":
        lake.write_wealth_weather_reports(spark, args.lake, args.out).show(100, truncate=False)
    elif args.job == "catalog":
        lake.external_lake_catalog(spark, args.lake, args.database, args.location)
        lake.catalog_demand_report(spark, args.database).show()
    elif args.job == "partitioned-trips":
        trips = lake.clean_trips(read_table(spark, args.data, TAXI_TRIPS))
        lake.write_partitioned_trips(spark, trips, args.out, args.files_per_month).show(1000)
    elif args.job == "fare-by-payment":
        lake.fare_by_payment_job(spark, args.trips, args.out).show()
    elif args.job == "trip-prep":
        data_prep.write_trip_data_prep(data_prep.trip_data_prep(read_table(spark, args.data, TAXI_TRIPS)), args.out)
        for name in data_prep.REPORTS:
            print(name, [r.asDict() for r in spark.read.parquet(f"{args.out}/{name}").collect()])
    elif args.job == "weather-hours":
        lines = read_table(spark, args.data, WEATHER_LINES)
        print(weather_series.upsert_weather_hours(spark, lines, args.table).count(), "hours")
    elif args.job == "zone-wealth":
        placed = listing_zones.listings_to_zones(
            clean_housing(read_table(spark, args.data, HOUSING_LISTINGS)),
            scan_csv_strings(spark, args.shapes))
        sink_parquet(placed, args.out)
        listing_zones.zone_wealth_profile(spark.read.parquet(args.out)).show(1000)
    else:
        start = {"ingest-trips": trip_ingest.start_trip_ingest,
                 "zone-demand": zone_demand.start_zone_hour_demand,
                 "dedup-rides": ride_dedup.start_ride_dedup}[args.job]
        query = start(spark, args.source, args.table, args.checkpoint, glob=args.glob,
                      available_now=not args.continuous)
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
