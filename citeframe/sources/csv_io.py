"""CSV export that reads back to exactly the same rows.

Spark's CSV defaults lose information: edge spaces are trimmed on write, a
null and an empty string can both come back as null, newlines inside values
split rows on read, and quotes are escaped with a backslash that other tools do
not expect.  These options avoid all four: quotes are doubled (RFC 4180), a
null is written as an unquoted empty field while an empty string is written as
``""``, nothing is trimmed, and values may span lines.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}
# A null is written as an unquoted empty field and an empty string as a quoted
# one ("").  On read, the parser turns an unquoted empty field into the null
# marker and a quoted one into ''; the marker is a NUL character, which cannot
# occur in text that came from XML, so no real value is mistaken for null.
NULL_MARKER = "\u0000"
WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": NULL_MARKER, "emptyValue": ""}

SCHEMA_FOLDER = "_schema"


def write_csv(df: DataFrame, path: str, mode: str = "overwrite",
              partition_by: list[str] | None = None, dynamic: bool = False) -> None:
    """Write ``df`` as CSV.  With ``dynamic``, an overwrite replaces only the
    partition folders present in ``df`` and leaves the others alone."""
    writer = df.write.mode(mode).options(**WRITE_OPTIONS)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read CSV written by :func:`write_csv` with an explicit schema (no inference)."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)


def write_csv_with_schema(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV under ``path/data`` and its schema as JSON under
    ``path/_schema``, so that it can be reloaded with its types."""
    write_csv(df, f"{path}/data")
    schema_json = df.schema.json()
    df.sparkSession.createDataFrame([(schema_json,)], "schema string").coalesce(1) \
        .write.mode("overwrite").text(f"{path}/{SCHEMA_FOLDER}")


def read_csv_with_schema(spark: SparkSession, path: str) -> DataFrame:
    """Reload CSV saved by :func:`write_csv_with_schema` using the saved schema alone."""
    schema_json = spark.read.text(f"{path}/{SCHEMA_FOLDER}").first()[0]
    schema = T.StructType.fromJson(json.loads(schema_json))
    return read_csv(spark, f"{path}/data", schema)
