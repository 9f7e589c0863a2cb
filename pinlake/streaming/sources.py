"""File-stream sources over landing folders."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession


def stream_path(path: str) -> str:
    """A path the file-stream source accepts.

    A folder streams every file that lands in it. A single Parquet file is
    turned into a one-file glob, because the stream source lists a folder.
    """
    if os.path.isfile(path):
        head, tail = os.path.split(path)
        return os.path.join(head, re.sub(r"(.)$", r"[\1]", tail))
    return path


def read_landing(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a landing path, oldest file first, with the batch schema."""
    schema = spark.read.parquet(path).schema
    # By default the source skips files a week older than the newest one; late files count here.
    reader = spark.readStream.schema(schema).option("latestFirst", "false").option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))
