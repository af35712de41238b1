"""Alerts on arriving citations that match saved search terms.

A term and a citation (pmid) have one alert: their first match by landing time, file and
position.  Each micro-batch writes the alerts it raises to a folder of its own.  It leaves
out those already raised, unless an earlier match lands late; that one is written as a
correction and takes the place of the first.  A micro-batch that is repeated after a stop
compares itself with the batches before it only and rewrites the same folder, so a restart
neither repeats nor loses an alert.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citeframe.functions.arrays import strip_markup
from citeframe.operators.records import broadcast_if_small
from citeframe.operators.search import match_keys, normalize_terms
from citeframe.sources import xml_records

_FIRST = ("landed_at", "source_file", "record_no")
ALERT_SCHEMA = ("term STRING, pmid BIGINT, version BIGINT, source_file STRING, record_no BIGINT, "
                "landed_at TIMESTAMP_NTZ, article_title STRING, correction BOOLEAN, batch_id BIGINT")
_COLUMNS = ("term", "pmid", "version", "source_file", "record_no", "landed_at", "article_title")


def matches(parsed: DataFrame, terms: DataFrame) -> DataFrame:
    """The first match of every term and pmid among parsed records.

    ``terms`` has ``term`` in upper case.  A term matches the name or id of a heading,
    ignoring case; copies of a record add nothing.
    """
    keys = broadcast_if_small(terms.select("term", F.lower("term").alias("_key")))
    found = xml_records.well_formed(parsed).where("PMID._VALUE IS NOT NULL").select(
        F.col("PMID._VALUE").alias("pmid"), F.col("PMID._Version").alias("version"), *_FIRST,
        strip_markup(F.col("Article.ArticleTitle")).alias("article_title"), F.explode(match_keys()).alias("_key"))
    first = F.min_by(F.struct("version", *_FIRST, "article_title"), F.struct(*_FIRST))
    return found.join(keys, "_key").groupBy("term", "pmid").agg(first.alias("_first")) \
        .select("term", "pmid", "_first.*").select(*_COLUMNS)


def _raised(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts and corrections written so far, with their ``batch_id``."""
    try:
        return spark.read.schema(ALERT_SCHEMA).parquet(f"{out_dir}/alerts")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], ALERT_SCHEMA)


def start_alerts(records: DataFrame, terms: DataFrame, out_dir: str, available_now: bool = True,
                 processing_time: str = "1 minute") -> StreamingQuery:
    """Keep ``<out_dir>/alerts`` current from a stream of raw records; ill-formed records are
    skipped.  Progress lives in ``<out_dir>/_checkpoint``."""
    watched = normalize_terms(terms, upper=True)

    def raise_alerts(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = xml_records.parse_records(batch, collapse_copies=False).persist()
        try:
            before = _raised(spark, out_dir).where(F.col("batch_id") < batch_id).groupBy("term", "pmid") \
                .agg(F.min(F.struct(*_FIRST)).alias("_known"))
            new = matches(parsed, watched).join(before, ["term", "pmid"], "left") \
                .where(F.col("_known").isNull() | (F.struct(*_FIRST) < F.col("_known"))) \
                .select(*_COLUMNS, F.col("_known").isNotNull().alias("correction"), F.lit(batch_id).alias("batch_id"))
            new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id") \
                .parquet(f"{out_dir}/alerts")
        finally:
            parsed.unpersist()

    writer = records.writeStream.foreachBatch(raise_alerts).option("checkpointLocation", f"{out_dir}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """One alert per term and pmid, with late corrections applied."""
    first = F.min_by(F.struct(*_COLUMNS[2:]), F.struct(*_FIRST))
    return _raised(spark, out_dir).groupBy("term", "pmid").agg(first.alias("_first")) \
        .select("term", "pmid", "_first.*").select(*_COLUMNS)
