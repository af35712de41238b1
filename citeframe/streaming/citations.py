"""Streaming ingestion of raw citation records.

Records arrive in landing order; files may land late, and may land twice.
A record ``(source_file, record_no)`` seen before adds nothing, however late it
comes, and no record is ever dropped for being late.  The author stream remembers
every key in the state store, which spills to disk; the landing counts keep landing
times in a table and take the earliest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citeframe.operators.authors import AUTHOR_COLUMNS, author_table
from citeframe.sources import xml_records

RECORD_KEY = ["source_file", "record_no"]


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def start_author_stream(records: DataFrame, out_dir: str, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Keep ``<out_dir>/authors`` (author rows with their record key) and
    ``<out_dir>/quarantine`` current from a stream of raw records.

    Progress and the deduplication state live in ``<out_dir>/_checkpoint``.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = xml_records.parse_records(batch, collapse_copies=False).persist()
        try:
            rows = author_table(xml_records.well_formed(parsed), keep_record_key=True,
                                collapse_copies=False)
            _write_batch(rows, f"{out_dir}/authors", batch_id)
            _write_batch(xml_records.quarantine(parsed), f"{out_dir}/quarantine", batch_id)
        finally:
            parsed.unpersist()

    writer = records.dropDuplicates(RECORD_KEY).writeStream.foreachBatch(process) \
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_author_stream_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """The author table kept by :func:`start_author_stream`."""
    return spark.read.parquet(f"{out_dir}/authors").select(*RECORD_KEY, *AUTHOR_COLUMNS)


def start_landing_counts(records: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``<out_dir>/landings`` current: when each record landed, by micro-batch.

    A micro-batch adds its records' least landing times, and a replay rewrites the
    same folder.  Records that land again or out of order are settled on reading, so
    the query holds no state.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.groupBy(*RECORD_KEY).agg(F.min("landed_at").alias("landed_at")),
                     f"{out_dir}/landings", batch_id)

    writer = records.select(*RECORD_KEY, "landed_at").writeStream.foreachBatch(write) \
        .option("checkpointLocation", f"{out_dir}/_checkpoint_landings")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_landing_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Records and files per day of their earliest landing, from :func:`start_landing_counts`."""
    records = spark.read.parquet(f"{out_dir}/landings").groupBy(*RECORD_KEY) \
        .agg(F.min("landed_at").alias("landed_at"))
    files = records.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"))
    none, one = F.lit(0), F.lit(1)
    return records.select("landed_at", one.alias("record"), none.alias("file")) \
        .unionAll(files.select("landed_at", none.alias("record"), one.alias("file"))) \
        .groupBy(F.to_date("landed_at").alias("day")) \
        .agg(F.sum("record").alias("n_records"), F.sum("file").alias("n_files"))
