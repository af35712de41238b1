"""Citation XML files: a file, a folder or a glob of (gzip) shards as one table.

Spark's XML reader with a pinned schema; the compression codec follows the
file extension.  Each row also carries the name of the file it came from, so a
numbered range of shards can be read in one job and still be told apart.

The whole-file reader drops the rest of a file after an ill-formed record, so
``FAILFAST`` is the default for :func:`read_xml_files`: a damaged file stops the
job instead of silently losing rows.  :func:`read_xml_file_records` instead cuts
files into one row per record, to be parsed by
:mod:`citeframe.sources.xml_records`, which confines a bad record to its own
row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citeframe.operators.records import broadcast_if_small
from citeframe.schemas import CITATION_ROW_TAG, mini_citation_schema


def read_xml_files(spark: SparkSession, paths: str | list[str], schema: T.StructType | None = None,
                   row_tag: str = CITATION_ROW_TAG, mode: str = "FAILFAST") -> DataFrame:
    """Read XML files with a pinned schema, adding ``source_file`` (the file name)."""
    reader = spark.read.format("xml").option("rowTag", row_tag).option("mode", mode) \
        .option("ignoreSurroundingSpaces", "false").schema(schema or mini_citation_schema())
    df = reader.load(paths)
    return df.withColumn("source_file", F.col("_metadata.file_name"))


def infer_xml_files(spark: SparkSession, paths: str | list[str], row_tag: str = CITATION_ROW_TAG,
                    sampling_ratio: float = 1.0) -> T.StructType:
    """Infer a schema from XML files (a full pass over the sampled rows)."""
    return spark.read.format("xml").option("rowTag", row_tag) \
        .option("samplingRatio", str(sampling_ratio)).load(paths).schema


def read_xml_file_records(spark: SparkSession, paths: str | list[str],
                          row_tag: str = CITATION_ROW_TAG) -> DataFrame:
    """Cut XML files into one row per record: ``source_file, record_no,
    landed_at, xml``, the shape :func:`citeframe.sources.xml_records.parse_records`
    takes.

    Files are read as text split at every ``<row_tag`` (Spark's text reader
    with a custom line separator), so each piece holds exactly one record,
    whatever state it is in: a record cut off mid-element stays alone in its
    piece and cannot swallow the record after it.  Pieces that open the root
    element (``<row_tagSet>``) or hold the file header are not records.  A
    plain (uncompressed) file is split across many tasks; a gzip file is one
    task, as gzip cannot be split.

    ``record_no`` is the record's 1-based position in its file: records are
    numbered within each file split (a window bounded by the split size) and
    offset by the counts of the splits before it, so no window ever spans a
    whole file.  ``landed_at`` is the file's modification time.  Assumes no
    element inside a record has a name that starts with ``row_tag``.
    """
    opening = f"<{row_tag}"
    pieces = spark.read.option("lineSep", opening).text(paths).select(
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.monotonically_increasing_id().alias("_seq"),
        F.concat(F.lit(opening), F.col("value")).alias("xml"))
    records = pieces.where(F.col("xml").rlike(rf"^{opening}[\s>/]"))
    in_split = Window.partitionBy("source_file", "_block").orderBy("_seq")
    numbered = records.withColumn("_pos", F.row_number().over(in_split))
    per_split = records.groupBy("source_file", "_block").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_split.select(
        "source_file", "_block",
        F.coalesce(F.sum("_n").over(Window.partitionBy("source_file").orderBy("_block")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    return numbered.join(broadcast_if_small(offsets), ["source_file", "_block"]).select(
        "source_file", (F.col("_offset") + F.col("_pos")).cast("bigint").alias("record_no"),
        "landed_at", "xml")
