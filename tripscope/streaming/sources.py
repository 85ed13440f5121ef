"""File streams with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripscope.sources.versions import is_file


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                glob: str | None = None, max_files_per_trigger: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Stream the files that appear under ``path`` (or the single file at
    ``path``), parsed with ``schema``; ``glob`` narrows a folder to matching
    file names."""
    reader = spark.readStream.format(fmt).schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(path)


def table_stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Where to stream a table from: a table stored as one file is streamed
    from its folder, narrowed to that file name; a folder is streamed as is.
    """
    if not is_file(spark, path):
        return path, None
    folder, _, name = path.rstrip("/").rpartition("/")
    return folder or ".", name
