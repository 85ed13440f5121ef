"""Tables kept as numbered versions, each in a folder of its own.

A writer adds a version and never touches an earlier one; readers take the latest that was
written completely. A write that fails part-way therefore changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _file_system(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file rather than a folder."""
    files, path = _file_system(spark, path)
    return files.getFileStatus(path).isFile()


def latest_version(spark: SparkSession, path: str, name: str = "version") -> int | None:
    """The highest N whose folder ``<name>=N`` under ``path`` is complete, or None if there is none."""
    files, folder = _file_system(spark, path)
    if not files.exists(folder):
        return None
    found = []
    for entry in files.listStatus(folder):
        label, _, number = entry.getPath().getName().partition("=")
        if label == name and number.isdigit():
            found.append((int(number), entry.getPath()))
    complete = (number for number, entry in sorted(found, key=lambda f: -f[0])
                if files.exists(spark._jvm.org.apache.hadoop.fs.Path(entry, "_SUCCESS")))
    return next(complete, None)


def read_latest(spark: SparkSession, path: str, name: str = "version") -> DataFrame | None:
    """The latest complete version, or None if there is none."""
    version = latest_version(spark, path, name)
    return None if version is None else spark.read.parquet(f"{path}/{name}={version}")


def write_next(df: DataFrame, path: str, name: str = "version") -> None:
    """Write ``df`` as the version after the latest complete one; what an attempt that failed left there is replaced."""
    version = (latest_version(df.sparkSession, path, name) or 0) + 1
    df.write.mode("overwrite").parquet(f"{path}/{name}={version}")
