"""Jobs that persist tables: the baseline author table, per-shard CSV
conversion with restart, and CSV exports that round-trip exactly."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeframe.functions.dates import publication_year
from citeframe.operators import authors
from citeframe.operators.projections import per_record
from citeframe.operators.records import broadcast_if_small
from citeframe.plans.citation_reports import DEFAULT_START_YEAR
from citeframe.session import discard, job_dir, run_dir
from citeframe.sources import csv_io, xml_records
from citeframe.sources.tables import land, publish, read_table

AUTHOR_TABLE_SCHEMA = ", ".join(f"{c} STRING" for c in authors.AUTHOR_COLUMNS)
SHARD_TABLE_SCHEMA = f"source_file STRING, {AUTHOR_TABLE_SCHEMA}"


def _read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def baseline_since_year(spark: SparkSession, tables_dir: str, start_year: int = DEFAULT_START_YEAR,
                        out_path: str | None = None) -> DataFrame:
    """The author table of the whole baseline corpus from ``start_year`` on,
    persisted as a Parquet table partitioned by ``Year``.

    A rerun offers a new version in place of the earlier one, which results that were
    returned before can still read (see :func:`~citeframe.sources.tables.publish`).
    Partitioning by year lets later jobs that filter on years read only those folders;
    the rebalance hint lets adaptive execution split a heavy year across writers and
    merge light ones, so the table has neither one huge task nor thousands of tiny files.
    """
    folder = out_path or f"{job_dir(spark, 'baseline_since_year', tables_dir)}/authors"
    table = authors.filter_start_year(authors.author_table(read_table(spark, tables_dir, "citations")),
                                      start_year)
    path = publish(table.hint("rebalance", "Year"), folder, ("Year",))
    return spark.read.schema(AUTHOR_TABLE_SCHEMA).parquet(path).select(*authors.AUTHOR_COLUMNS)


def file_contents(records: DataFrame) -> DataFrame:
    """Per file, the number of its records and a checksum over them; a file landed twice
    counts once, and neither order nor landing time matters."""
    once = records.select("source_file", "record_no", F.xxhash64("record_no", "xml").alias("_hash")).distinct()
    return once.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_records"),
                                           F.bit_xor("_hash").alias("checksum"))


def convert_shards(spark: SparkSession, records: DataFrame, out_dir: str) -> DataFrame:
    """Convert every update file to its own CSV folder of author rows, in one job.

    Layout under ``out_dir``: ``data/source_file=<name>/version=<n>/`` (one CSV folder per
    file), ``_quarantine/`` (ill-formed or badly typed records, by file and version) and
    ``_manifest/`` (files already converted, with the number and checksum of their
    records).  A file is converted if the manifest lacks it or lists other contents; its
    rows then form the file's next version.  Folders are moved into place whole at commit,
    so each is complete or absent, and results returned earlier still read the versions
    they were made from.  A file with no author rows is still recorded as converted.
    Returns the author rows of the newest version of all converted files.
    """
    data_path, manifest_path = f"{out_dir}/data", f"{out_dir}/_manifest"
    key = ["source_file", "version"]
    contents = file_contents(records)
    done = _read_if_exists(spark, manifest_path)
    if done is None:
        pending = contents.withColumn("version", F.lit(1))
    else:
        known = done.groupBy("source_file").agg(F.max(F.struct("version", "n_records", "checksum")).alias("_known"))
        same = (F.col("_known.n_records") == F.col("n_records")) & (F.col("_known.checksum") == F.col("checksum"))
        pending = contents.join(known, "source_file", "left").where(~F.coalesce(same, F.lit(False))).select(
            *contents.columns, (F.coalesce("_known.version", F.lit(0)) + 1).alias("version"))
    pending = pending.checkpoint()
    if not pending.isEmpty():
        staged_path = run_dir(spark, "convert_parsed")
        versions = broadcast_if_small(pending.select(*key))
        parsed = land(xml_records.parse_records(records.join(versions, "source_file", "left_semi")), staged_path)
        rows = authors.author_table(xml_records.well_formed(parsed), keep_record_key=True,
                                    collapse_copies=False).drop("record_no").join(versions, "source_file")
        csv_io.write_csv(rows.hint("rebalance", "source_file"), data_path, mode="overwrite", partition_by=key,
                         dynamic=True)
        xml_records.quarantine(parsed).join(versions, "source_file").write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy(*key).parquet(f"{out_dir}/_quarantine")
        pending.write.mode("append").parquet(manifest_path)
        discard(spark, staged_path)
    try:
        out = csv_io.read_csv(spark, data_path, f"{SHARD_TABLE_SCHEMA}, version INT")
    except AnalysisException:
        return spark.createDataFrame([], SHARD_TABLE_SCHEMA)
    # Checkpointed, so that files converted later do not change this result.
    newest = _read_if_exists(spark, manifest_path).groupBy("source_file").agg(F.max("version").alias("version")).checkpoint()
    return out.join(broadcast_if_small(newest), key, "left_semi").select("source_file", *authors.AUTHOR_COLUMNS)


def convert_update_shards(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Convert every update file of the records table to its own CSV folder, resuming after a stop."""
    return convert_shards(spark, read_table(spark, tables_dir, "citation_records"),
                          out_dir or job_dir(spark, "convert_shards", tables_dir))


def csv_export(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the author table as CSV with a header and read it back."""
    path = out_path or f"{run_dir(spark, 'csv_export')}/authors"
    csv_io.write_csv(authors.author_table(read_table(spark, tables_dir, "citations")), path)
    return csv_io.read_csv(spark, path, AUTHOR_TABLE_SCHEMA)


def citation_summary(citations: DataFrame) -> DataFrame:
    """Typed per-record summary: ids, year, landing time and title."""
    return per_record(
        citations, F.col("PMID._VALUE").alias("pmid"), F.col("PMID._Version").alias("version"),
        publication_year(F.col("Article")).alias("year"), F.col("landed_at"),
        F.col("Article.ArticleTitle").alias("article_title"))


def csv_with_schema(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Persist the typed citation summary as CSV with its schema beside it and
    reload it using that schema alone."""
    path = out_path or f"{run_dir(spark, 'csv_with_schema')}/summary"
    csv_io.write_csv_with_schema(citation_summary(read_table(spark, tables_dir, "citations")), path)
    return csv_io.read_csv_with_schema(spark, path)
