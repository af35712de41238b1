"""Streaming file sources for landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CITATION_RECORD_SCHEMA = "source_file STRING, record_no BIGINT, landed_at TIMESTAMP_NTZ, xml STRING"
TRIAL_PAGE_SCHEMA = ("page_from BIGINT, fetched_at TIMESTAMP_NTZ, http_status INT, url STRING, "
                     "body STRING")


def stream_path(path: str) -> str:
    """A path a file stream can watch.

    A file stream watches a folder or a glob.  A single landed ``.parquet``
    file is addressed by a glob that matches only that file name.
    """
    if path.endswith(".parquet") and "*" not in path and "[" not in path:
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_parquet_stream(spark: SparkSession, path: str, schema: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder, a glob or one landed file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))
