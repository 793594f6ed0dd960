"""Streaming reads of Parquet tables stored as a file or as a folder of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .lake import is_folder


def split_path(path: str) -> tuple[str, str]:
    """``/a/b/t.parquet`` -> (``/a/b``, ``t.parquet``)."""
    path = path.rstrip("/")
    folder, _, name = path.rpartition("/")
    return folder or "/", name


def read_parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet table given as a file or a folder of files.

    A single file is streamed from its folder with a name filter, since the
    file source watches folders; new files with the same name pattern (for
    example ``t.parquet`` in a dated sub-folder) are picked up as they land.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not is_folder(spark, path):
        folder, name = split_path(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
