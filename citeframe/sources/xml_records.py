"""Citation XML held as text, one record per row.

Update files arrive as raw XML text, one ``<MedlineCitation>`` element per row
(``source_file``, ``record_no``, ``landed_at``, ``xml``).  Parsing per record
rather than per file has three advantages over pointing Spark's XML file reader
at whole files:

* a bad record is confined to its own row: the file reader, on an ill-formed
  record or a second root element, silently drops the rest of the file;
* a large file is split across many tasks instead of being one partition;
* markup and set-level wrappers can be cleaned with plain string expressions
  before the parser sees them.

Every record is parsed with a pinned schema, never inferred.  Numeric leaves are
parsed as text and cast afterwards, so a value such as ``2004a`` nulls only its
own leaf.  Each parsed row carries ``problem``: null for a clean record,
``'ill_formed'`` when the citation element is not well-formed XML, and
``'bad_value'`` when a numeric leaf holds text that is not an integer.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citeframe.functions.arrays import INLINE_MARKUP_RE
from citeframe.operators.records import drop_landing_copies, needs_spread, spread_for_cpu
from citeframe.schemas import (
    CITATION_ROW_TAG, mini_citation_schema, numeric_leaf_paths, prune_schema, with_text_leaves,
)

RECORD_COLUMNS = ("source_file", "record_no", "landed_at")
ILL_FORMED = "ill_formed"
BAD_VALUE = "bad_value"
_CORRUPT = "_corrupt_record"
# Text is kept exactly: Spark's XML parser trims leading and trailing spaces of
# every value unless told not to, which would change keywords and titles.
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
                  "ignoreSurroundingSpaces": "false"}
_INTEGER_TEXT_RE = r"^\s*[+-]?[0-9]+\s*$"


def element_text(xml: Column, row_tag: str = CITATION_ROW_TAG) -> Column:
    """The row element cut out of its text, without set-level markup.

    Drops an XML declaration, a DOCTYPE and root start or end tags around the
    element (a file may even close and reopen its root between records).  The
    tag must be followed by white space or ``>`` so that the root
    ``<MedlineCitationSet>`` does not match.  Gives '' when no complete element
    is present, as for a record cut off mid-element.
    """
    return F.regexp_extract(xml, rf"(?s)(<{row_tag}[\s>].*</{row_tag}>)", 1)


def _leaf(c: Column, path: str) -> Column:
    for part in path.split("."):
        c = c[part]
    return c


def parse_records(records: DataFrame, schema: T.StructType | None = None,
                  row_tag: str = CITATION_ROW_TAG, collapse_copies: bool = True) -> DataFrame:
    """Parse raw citation records into nested rows with the pinned ``schema``.

    Returns ``source_file, record_no, landed_at, problem`` followed by the
    top-level fields of ``schema``; the fields are null for an ill-formed record.
    Land the result (:func:`citeframe.sources.tables.land`) before filtering
    it: Catalyst would otherwise push the filter into the parse and evaluate
    the parser inside the predicate.
    Landing copies (identical rows) are dropped before parsing without moving
    rows; parsing is then a JVM expression evaluated in the scan tasks.  No
    Python runs per row.
    """
    schema = schema or mini_citation_schema()
    schema = T.StructType([f for f in schema.fields if f.name != _CORRUPT])
    text_schema = with_text_leaves(schema)
    parse_schema = T.StructType(list(text_schema.fields) + [T.StructField(_CORRUPT, T.StringType())])
    spread = needs_spread(records)
    if collapse_copies:
        records = drop_landing_copies(records)
    rows = spread_for_cpu(records.select(*RECORD_COLUMNS, "xml"), spread)
    element = F.regexp_replace(element_text(F.col("xml"), row_tag), INLINE_MARKUP_RE, "")
    parsed = rows.select(
        *RECORD_COLUMNS, element.alias("_element")).select(
        *RECORD_COLUMNS, "_element",
        F.from_xml("_element", parse_schema, _PARSE_OPTIONS).alias("_text"))
    ill_formed = (F.col("_element") == "") | F.col(f"_text.{_CORRUPT}").isNotNull()
    bad_value = F.lit(False)
    for path in numeric_leaf_paths(schema):
        text = _leaf(F.col("_text"), path)
        digits = F.regexp_replace(text, r"\s", "")
        # A leaf that is empty after trimming holds no value, like an empty element.
        bad_value = bad_value | (text.isNotNull() & (digits != "") & (
            ~text.rlike(_INTEGER_TEXT_RE) | digits.try_cast("bigint").isNull()))
    typed = F.col("_text").dropFields(_CORRUPT).try_cast(schema)
    problem = F.when(ill_formed, F.lit(ILL_FORMED)).when(bad_value, F.lit(BAD_VALUE))
    out = parsed.select(*RECORD_COLUMNS, problem.alias("problem"),
                        F.when(~ill_formed, typed).alias("_citation"))
    return out.select(*RECORD_COLUMNS, "problem",
                      *[F.col("_citation")[f.name].alias(f.name) for f in schema.fields])


def well_formed(parsed: DataFrame) -> DataFrame:
    """Parsed records that can be used (a bad numeric leaf is already null)."""
    return parsed.where(F.col("problem").isNull() | (F.col("problem") != ILL_FORMED))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Records set aside, with the reason: ``ill_formed`` or ``bad_value``."""
    return parsed.where(F.col("problem").isNotNull()).select(
        "source_file", "record_no", F.col("problem").alias("reason"))


def parse_pruned(records: DataFrame, leaf_paths: Iterable[str],
                 schema: T.StructType | None = None) -> DataFrame:
    """Parse only the given dotted leaf paths of the pinned schema.

    The parser skips every element outside the pruned schema, so the values of
    the kept paths equal those of a full parse while the work shrinks with the
    number of paths kept.
    """
    return parse_records(records, prune_schema(schema or mini_citation_schema(), leaf_paths))


def file_number(source_file: Column) -> Column:
    """The number formed by the digits just before ``.xml`` in a file name."""
    return F.regexp_extract(source_file, r"(\d+)\.xml", 1).try_cast("int")


def records_in_file_range(records: DataFrame, lo: int | None = None,
                          hi: int | None = None) -> DataFrame:
    """Records of the files numbered ``lo`` to ``hi`` inclusive (open when None)."""
    n = file_number(F.col("source_file"))
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (n >= lo)
    if hi is not None:
        cond = cond & (n <= hi)
    return records.where(cond)


def well_formed_elements(records: DataFrame, row_tag: str = CITATION_ROW_TAG) -> DataFrame:
    """``source_file, record_no, element``: the cleaned element text of every
    well-formed record (landing copies collapsed), ready to be written as XML
    text for schema inference or re-reading."""
    probe_schema = f"_probe STRING, {_CORRUPT} STRING"
    rows = spread_for_cpu(drop_landing_copies(records).select("source_file", "record_no", "xml"),
                          needs_spread(records))
    element = F.regexp_replace(element_text(F.col("xml"), row_tag), INLINE_MARKUP_RE, "")
    checked = rows.select("source_file", "record_no", element.alias("element")).withColumn(
        "_p", F.from_xml("element", probe_schema, _PARSE_OPTIONS))
    return checked.where((F.col("element") != "") & F.col(f"_p.{_CORRUPT}").isNull()) \
        .select("source_file", "record_no", "element")
