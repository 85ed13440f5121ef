"""tripscope: urban trip analytics on Spark.

Cleans metered taxi trips, hourly weather downloads, housing listings and a
zone lookup; joins them; and reports demand, tipping, airport travel, fares
and speed by pick-up area wealth and weather severity.  Also ships reusable
DataFrame operators for ingestion, grouped and top-k reports, statistical
data preparation, word counts, a tip classifier and streaming ingestion.

Layout:
    sources/    readers, writers and catalog registration
    functions/  Column expressions (time slots, parsing, labelling, rounding)
    operators/  DataFrame -> DataFrame building blocks
    plans/      the domain queries and batch jobs, each runnable as
                ``fn(spark, data_dir)`` over a folder of raw tables
    streaming/  Structured Streaming ingestion jobs
"""

__version__ = "0.1.0"
