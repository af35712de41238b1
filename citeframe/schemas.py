"""Pinned schemas for citation XML and trial JSON, and tools to derive from them.

Citation files are read with a pinned schema rather than inferred: inference costs
a full extra pass and gives different types from file to file.  Attributes appear
as ``_Name`` fields and the text of an element that has attributes as ``_VALUE``,
which is how Spark's XML reader names them.

Two asymmetries are part of the format: ``ArticleDate.Month`` is a number while
``PubDate.Month`` is text, and ``AffiliationInfo`` is a list for authors but a
single struct for investigators.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import types as T

CITATION_ROW_TAG = "MedlineCitation"

# The "mini" citation schema: what flattening to the author table needs, plus the
# abstract and the investigators.
MINI_CITATION_DDL = """
Article STRUCT<
  Abstract: STRUCT<AbstractText: ARRAY<STRUCT<_VALUE: STRING>>>,
  ArticleDate: STRUCT<Day: BIGINT, Month: BIGINT, Year: BIGINT, _DateType: STRING>,
  ArticleTitle: STRING,
  AuthorList: STRUCT<
    Author: ARRAY<STRUCT<
      AffiliationInfo: ARRAY<STRUCT<Affiliation: STRING>>,
      ForeName: STRING,
      Identifier: STRUCT<_Source: STRING, _VALUE: STRING>,
      Initials: STRING, LastName: STRING, Suffix: STRING, _ValidYN: STRING>>,
    _CompleteYN: STRING>,
  Journal: STRUCT<
    ISSN: STRUCT<_IssnType: STRING, _VALUE: STRING>,
    JournalIssue: STRUCT<PubDate: STRUCT<
      Day: BIGINT, MedlineDate: STRING, Month: STRING, Season: STRING, Year: BIGINT>>,
    Title: STRING>>,
InvestigatorList STRUCT<Investigator: ARRAY<STRUCT<
  AffiliationInfo: STRUCT<Affiliation: STRING>,
  ForeName: STRING, Initials: STRING, LastName: STRING, Suffix: STRING, _ValidYN: STRING>>>,
KeywordList ARRAY<STRUCT<
  Keyword: ARRAY<STRUCT<_MajorTopicYN: STRING, _VALUE: STRING>>, _Owner: STRING>>,
MedlineJournalInfo STRUCT<Country: STRING>,
MeshHeadingList STRUCT<MeshHeading: ARRAY<STRUCT<
  DescriptorName: STRUCT<_MajorTopicYN: STRING, _Type: STRING, _UI: STRING, _VALUE: STRING>>>>,
PMID STRUCT<_VALUE: BIGINT, _Version: BIGINT>
"""

# The "simple" citation schema: the mini schema plus abstract labels, collective
# author names, grants, issue details, languages, chemicals and heading qualifiers.
# The baseline citation table is stored in this shape.
SIMPLE_CITATION_DDL = """
Article STRUCT<
  Abstract: STRUCT<
    AbstractText: ARRAY<STRUCT<_Label: STRING, _NlmCategory: STRING, _VALUE: STRING>>,
    CopyrightInformation: STRING>,
  ArticleDate: STRUCT<Day: BIGINT, Month: BIGINT, Year: BIGINT, _DateType: STRING>,
  ArticleTitle: STRING,
  AuthorList: STRUCT<
    Author: ARRAY<STRUCT<
      AffiliationInfo: ARRAY<STRUCT<Affiliation: STRING>>,
      CollectiveName: STRING,
      ForeName: STRING,
      Identifier: STRUCT<_Source: STRING, _VALUE: STRING>,
      Initials: STRING, LastName: STRING, Suffix: STRING, _ValidYN: STRING>>,
    _CompleteYN: STRING>,
  GrantList: STRUCT<
    Grant: ARRAY<STRUCT<Acronym: STRING, Agency: STRING, Country: STRING, GrantID: STRING>>,
    _CompleteYN: STRING>,
  Journal: STRUCT<
    ISOAbbreviation: STRING,
    ISSN: STRUCT<_IssnType: STRING, _VALUE: STRING>,
    JournalIssue: STRUCT<
      Issue: STRING,
      PubDate: STRUCT<Day: BIGINT, MedlineDate: STRING, Month: STRING, Season: STRING, Year: BIGINT>,
      Volume: STRING, _CitedMedium: STRING>,
    Title: STRING>,
  Language: ARRAY<STRING>>,
ChemicalList STRUCT<Chemical: ARRAY<STRUCT<
  NameOfSubstance: STRUCT<_UI: STRING, _VALUE: STRING>, RegistryNumber: STRING>>>,
InvestigatorList STRUCT<Investigator: ARRAY<STRUCT<
  AffiliationInfo: STRUCT<Affiliation: STRING>,
  ForeName: STRING, Initials: STRING, LastName: STRING, Suffix: STRING, _ValidYN: STRING>>>,
KeywordList ARRAY<STRUCT<
  Keyword: ARRAY<STRUCT<_MajorTopicYN: STRING, _VALUE: STRING>>, _Owner: STRING>>,
MedlineJournalInfo STRUCT<Country: STRING>,
MeshHeadingList STRUCT<MeshHeading: ARRAY<STRUCT<
  DescriptorName: STRUCT<_MajorTopicYN: STRING, _Type: STRING, _UI: STRING, _VALUE: STRING>,
  QualifierName: ARRAY<STRUCT<_MajorTopicYN: STRING, _UI: STRING, _VALUE: STRING>>>>>,
PMID STRUCT<_VALUE: BIGINT, _Version: BIGINT>
"""

# One page of trial search results.  Trial fields are kept as text exactly as
# sent; ``interventions`` is kept as raw JSON because the service sends either a
# list of objects or a single object.
TRIAL_FIELDS = ("nct_id", "brief_title", "brief_summary", "start_date",
                "completion_date", "overall_status")
TRIAL_DDL = ", ".join(f"{name} STRING" for name in TRIAL_FIELDS) + ", interventions STRING"
TRIAL_PAGE_DDL = f"trials ARRAY<STRUCT<{TRIAL_DDL.replace(' STRING', ': STRING')}>>"
INTERVENTIONS_DDL = "ARRAY<STRUCT<intervention_name: STRING>>"


def parse_ddl(ddl: str) -> T.StructType:
    """Parse a DDL column list into a StructType (needs an active session)."""
    parsed = T.DataType.fromDDL(" ".join(ddl.split()))
    if not isinstance(parsed, T.StructType):
        raise ValueError("expected a column list")
    return parsed


def mini_citation_schema() -> T.StructType:
    """The pinned mini citation schema as a StructType."""
    return parse_ddl(MINI_CITATION_DDL)


def simple_citation_schema() -> T.StructType:
    """The pinned simple citation schema as a StructType."""
    return parse_ddl(SIMPLE_CITATION_DDL)


def load_schema(spark, path: str) -> T.StructType:
    """Read a schema saved as StructType JSON text (one line, for example by
    the schema-inference job) so that later reads can pin it."""
    return T.StructType.fromJson(json.loads(spark.read.text(path).first()[0]))


def with_text_leaves(dtype: T.DataType) -> T.DataType:
    """The same shape with every numeric leaf read as text.

    Parsing numbers as text and casting afterwards confines a bad value such as
    ``<Year>2004a</Year>`` to its own leaf, instead of voiding the whole record.
    """
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, with_text_leaves(f.dataType), True)
                             for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(with_text_leaves(dtype.elementType), True)
    if isinstance(dtype, (T.IntegralType, T.FractionalType, T.BooleanType)):
        return T.StringType()
    return dtype


def numeric_leaf_paths(schema: T.StructType, prefix: str = "") -> list[str]:
    """Dotted paths of numeric leaves that are not inside an array."""
    out: list[str] = []
    for f in schema.fields:
        path = f"{prefix}{f.name}"
        if isinstance(f.dataType, T.StructType):
            out.extend(numeric_leaf_paths(f.dataType, path + "."))
        elif isinstance(f.dataType, (T.IntegralType, T.FractionalType)):
            out.append(path)
    return out


def leaf_paths(dtype: T.DataType, prefix: str = "") -> list[tuple[str, str]]:
    """(dotted path, type) for every leaf; arrays are crossed transparently.

    An array of scalars is itself a leaf and reports ``array<type>``.
    """
    out: list[tuple[str, str]] = []
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            out.extend(leaf_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name))
    elif isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
        out.extend(leaf_paths(dtype.elementType, prefix))
    else:
        out.append((prefix, dtype.simpleString()))
    return out


def prune_schema(schema: T.StructType, paths: Iterable[str]) -> T.StructType:
    """Cut ``schema`` down to the given dotted leaf paths, at any depth.

    Paths cross arrays transparently (``MeshHeadingList.MeshHeading.DescriptorName._UI``).
    Parsing with the pruned schema skips every other element, which is where most
    of the cost of reading citation XML goes.
    """
    wanted = [p.split(".") for p in paths]

    def keep(dtype: T.DataType, suffixes: list[list[str]]) -> T.DataType:
        if isinstance(dtype, T.ArrayType):
            return T.ArrayType(keep(dtype.elementType, suffixes), dtype.containsNull)
        if not isinstance(dtype, T.StructType):
            return dtype
        fields = []
        for f in dtype.fields:
            below = [s[1:] for s in suffixes if s and s[0] == f.name]
            if not below:
                continue
            if any(not s for s in below):
                fields.append(f)
            else:
                fields.append(T.StructField(f.name, keep(f.dataType, below), f.nullable))
        return T.StructType(fields)

    pruned = keep(schema, wanted)
    missing = [".".join(p) for p in wanted if not _has_path(pruned, p)]
    if missing:
        raise ValueError(f"paths not in schema: {missing}")
    assert isinstance(pruned, T.StructType)
    return pruned


def _has_path(dtype: T.DataType, parts: list[str]) -> bool:
    while isinstance(dtype, T.ArrayType):
        dtype = dtype.elementType
    if not parts:
        return True
    if not isinstance(dtype, T.StructType) or parts[0] not in dtype.fieldNames():
        return False
    return _has_path(dtype[parts[0]].dataType, parts[1:])
