"""Streaming jobs run to completion over the landed tables.

Each job starts its query with an available-now trigger (process everything
landed so far, then stop), waits for it, and returns the table it keeps.  Run
with a processing-time trigger instead to keep the tables current as new files
land; the checkpoint folder makes a restart resume where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeframe.session import job_dir
from citeframe.sources.tables import read_table, table_path
from citeframe.streaming import alerts, citations, trials
from citeframe.streaming.sources import (
    CITATION_RECORD_SCHEMA, TRIAL_PAGE_SCHEMA, read_parquet_stream,
)


def citation_stream_to_authors(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Stream the raw records into an author table kept current and restartable."""
    out = out_dir or job_dir(spark, "citation_stream_to_authors", tables_dir)
    stream = read_parquet_stream(spark, table_path(tables_dir, "citation_records"),
                                 CITATION_RECORD_SCHEMA)
    citations.start_author_stream(stream, out).awaitTermination()
    return citations.read_author_stream_output(spark, out)


def records_landed_per_day(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Stream the raw records into per-day counts of first landings of records and files."""
    out = out_dir or job_dir(spark, "records_landed_per_day", tables_dir)
    stream = read_parquet_stream(spark, table_path(tables_dir, "citation_records"),
                                 CITATION_RECORD_SCHEMA)
    citations.start_landing_counts(stream, out).awaitTermination()
    return citations.read_landing_counts(spark, out)


def trial_pages_stream(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Stream fetched trial pages into a trials table, replacing a page on a newer fetch."""
    out = out_dir or job_dir(spark, "trial_pages_stream", tables_dir)
    stream = read_parquet_stream(spark, table_path(tables_dir, "trial_pages"), TRIAL_PAGE_SCHEMA)
    trials.start_trial_stream(stream, out).awaitTermination()
    return trials.read_trial_stream_output(spark, out)


def citation_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the raw records and keep one alert per saved search term and citation."""
    out = out_dir or job_dir(spark, "citation_alerts", tables_dir)
    stream = read_parquet_stream(spark, table_path(tables_dir, "citation_records"),
                                 CITATION_RECORD_SCHEMA)
    alerts.start_alerts(stream, read_table(spark, tables_dir, "search_terms"), out).awaitTermination()
    return alerts.read_alerts(spark, out)
