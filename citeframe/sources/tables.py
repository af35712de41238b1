"""Landed tables: one Parquet dataset per table name inside a folder."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; column and nested-field pruning
    and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def land(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and read it back.

    Used after expensive parsing: the landed table is computed once, later
    filters and projections are pushed into its Parquet scan, and the
    optimizer cannot push a filter back into the parse (which would evaluate
    the parser again inside the filter).
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def publish(df: DataFrame, folder: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as the newest version of the table in ``folder``; returns its path.

    Every call writes a new folder, so readers of earlier versions are not disturbed,
    and a version counts only once it is complete.  Older versions stay until someone
    who knows that nothing reads them any more removes them.
    """
    path = f"{folder}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.partitionBy(*partition_by).parquet(path)
    return path


def newest_version(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest complete version that :func:`publish` wrote to ``folder``."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/version-*/_SUCCESS")
    files = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(found)
    return max((file.getPath().getParent().toString() for file in files or ()), default=None)
