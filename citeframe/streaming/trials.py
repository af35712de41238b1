"""Streaming upsert of fetched trial pages into a trials table.

For each page offset the table holds the trials of the latest usable response
seen so far.  Each micro-batch picks, per page, its latest usable response,
compares it with the version already recorded (``<out>/page_versions``), and
for the pages that changed rewrites their ``page_from`` partitions of
``<out>/trials`` with dynamic partition overwrite and records the new version.
Every trial row carries the fetch it came from (time and body hash), and the
reader keeps only rows of each page's current version.  So a newer fetch with
fewer trials, or none at all, hides the older rows without deleting anything.
Unusable responses go to ``<out>/quarantine``.  Replaying a micro-batch makes
the same decisions, so the table stays the same.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citeframe.session import checkpoint_dir
from citeframe.sources import trial_pages

TRIALS_SCHEMA = ("page_from BIGINT, trial_index INT, nct_id STRING, brief_title STRING, "
                 "brief_summary STRING, start_date STRING, completion_date STRING, "
                 "overall_status STRING, intervention_names ARRAY<STRING>")
VERSIONS_SCHEMA = "page_from BIGINT, fetched_at TIMESTAMP_NTZ, body STRING, body_hash STRING"
_TABLE_SCHEMA = f"{TRIALS_SCHEMA}, _fetched_at TIMESTAMP_NTZ, _body_hash STRING"


def _existing_versions(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(VERSIONS_SCHEMA).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], VERSIONS_SCHEMA)


def start_trial_stream(pages: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start the upsert stream; state and progress live under ``out_dir``."""
    checkpoint_dir(pages.sparkSession)
    versions_path, table_path = f"{out_dir}/page_versions", f"{out_dir}/trials"

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            trial_pages.unusable_responses(batch).withColumn("batch_id", F.lit(batch_id)) \
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
                .partitionBy("batch_id").parquet(f"{out_dir}/quarantine")
            latest = trial_pages.latest_usable_pages(batch)
            old = _existing_versions(spark, versions_path).select(
                "page_from", F.struct("fetched_at", "body").alias("_old"))
            newer = latest.join(old, "page_from", "left") \
                .where(F.col("_old").isNull() | (F.struct("fetched_at", "body") > F.col("_old"))) \
                .select("page_from", "fetched_at", "body")
            newer = newer.withColumn("body_hash", F.sha2("body", 256)).checkpoint()
            if newer.isEmpty():
                return
            rows = trial_pages.trials_table(newer.withColumn("http_status", F.lit(200))) \
                .join(newer.select("page_from", F.col("fetched_at").alias("_fetched_at"),
                                   F.col("body_hash").alias("_body_hash")), "page_from")
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
                .partitionBy("page_from").parquet(table_path)
            newer.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
                .partitionBy("page_from").parquet(versions_path)
        finally:
            batch.unpersist()

    writer = pages.writeStream.foreachBatch(process) \
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")
    return writer.start()


def read_trial_stream_output(spark: SparkSession, out_dir: str) -> DataFrame:
    """The trials table kept by :func:`start_trial_stream`: the rows of each
    page's current version."""
    try:
        table = spark.read.schema(_TABLE_SCHEMA).parquet(f"{out_dir}/trials")
    except AnalysisException:
        table = spark.createDataFrame([], _TABLE_SCHEMA)
    current = _existing_versions(spark, f"{out_dir}/page_versions").select(
        "page_from", F.col("fetched_at").alias("_fetched_at"), F.col("body_hash").alias("_body_hash"))
    table = table.join(current, ["page_from", "_fetched_at", "_body_hash"], "left_semi")
    return table.select("page_from", "trial_index", "nct_id", "brief_title", "brief_summary",
                        "start_date", "completion_date", "overall_status", "intervention_names")
