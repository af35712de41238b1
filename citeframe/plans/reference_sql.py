"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant is one SELECT over the landed tables registered as views under
their names (``citations``, ``citation_records``, ``trial_pages``,
``mesh_descriptors``, ``search_terms``).  They are an independent statement of
what each job returns, written without Spark, and the test suite compares every
job with its constant on small tables, odd rows included.

Shared fragments below spell out the date repair and list flattening rules once.
"""

from __future__ import annotations


def _month(x: str) -> str:
    return (f"CASE {x} WHEN 'Jan' THEN '01' WHEN 'Feb' THEN '02' WHEN 'Mar' THEN '03' "
            f"WHEN 'Apr' THEN '04' WHEN 'May' THEN '05' WHEN 'Jun' THEN '06' WHEN 'Jul' THEN '07' "
            f"WHEN 'Aug' THEN '08' WHEN 'Sep' THEN '09' WHEN 'Oct' THEN '10' WHEN 'Nov' THEN '11' "
            f"WHEN 'Dec' THEN '12' END")


def _season(x: str) -> str:
    return (f"CASE {x} WHEN 'Spring' THEN '03' WHEN 'Summer' THEN '06' WHEN 'Autumn' THEN '09' "
            f"WHEN 'Fall' THEN '09' WHEN 'Winter' THEN '12' END")


def _day(x: str) -> str:
    return f"coalesce(lpad(CAST({x} AS VARCHAR), 2, '0'), '01')"


def article_date(ad: str) -> str:
    """SQL for an article date from its struct expression ``ad``."""
    return (f"CASE WHEN {ad}.\"Year\" IS NULL THEN NULL ELSE CAST({ad}.\"Year\" AS VARCHAR) || '-' || "
            f"CASE WHEN {ad}.\"Month\" BETWEEN 1 AND 12 THEN lpad(CAST({ad}.\"Month\" AS VARCHAR), 2, '0') "
            f"ELSE '01' END || '-' || {_day(f'{ad}.\"Day\"')} END")


def pub_date(pd: str) -> str:
    """SQL for an issue date from its struct expression ``pd``."""
    m = f'{pd}."Month"'
    numeric = (f"CASE WHEN regexp_full_match({m}, '[0-9]{{1,2}}') AND TRY_CAST({m} AS INTEGER) BETWEEN 1 AND 12 "
               f"THEN lpad(CAST(TRY_CAST({m} AS INTEGER) AS VARCHAR), 2, '0') END")
    return (f"CASE WHEN {pd}.\"Year\" IS NULL THEN NULL ELSE CAST({pd}.\"Year\" AS VARCHAR) || '-' || "
            f"coalesce({_month(m)}, {numeric}, {_season(f'{pd}.Season')}, '01') || '-' || "
            f"{_day(f'{pd}.\"Day\"')} END")


def medline_date(t: str) -> str:
    """SQL for the start date of a free-text date expression ``t``."""
    y = f"regexp_extract({t}, '(\\d\\d\\d\\d)', 1)"
    w = f"regexp_extract({t}, '.... (\\w+)', 1)"
    d = f"regexp_extract({t}, '.... ... (\\d\\d)', 1)"
    return (f"CASE WHEN {t} IS NULL OR {y} = '' THEN NULL ELSE {y} || '-' || "
            f"coalesce({_month(w)}, {_season(w)}, '01') || '-' || CASE WHEN {d} = '' THEN '01' ELSE {d} END END")


def best_date(a: str) -> str:
    """SQL for the best publication date of an Article expression ``a``."""
    pd = f"{a}.Journal.JournalIssue.PubDate"
    return f"coalesce({article_date(f'{a}.ArticleDate')}, {pub_date(pd)}, {medline_date(f'{pd}.MedlineDate')})"


def pub_year(a: str) -> str:
    """SQL for the publication year of an Article expression ``a``."""
    pd = f"{a}.Journal.JournalIssue.PubDate"
    return (f"coalesce(TRY_CAST({a}.ArticleDate.\"Year\" AS INTEGER), TRY_CAST({pd}.\"Year\" AS INTEGER), "
            f"TRY_CAST(nullif(regexp_extract({pd}.MedlineDate, '(\\d\\d\\d\\d)', 1), '') AS INTEGER))")


def keyword_values(kl: str) -> str:
    """All keyword values in document order; null lists and null elements skipped."""
    return (f"flatten(list_transform(list_filter({kl}, lambda l: l.Keyword IS NOT NULL), "
            f"lambda l: list_transform(list_filter(l.Keyword, lambda k: k IS NOT NULL), lambda k: k._VALUE)))")


def joined(lst: str) -> str:
    """Join with '|' skipping null entries; null list stays null, nothing left is ''."""
    return f"array_to_string(list_filter({lst}, lambda x: x IS NOT NULL), '|')"


def _concat_id(a: str, b: str) -> str:
    return f"CAST({a} AS VARCHAR) || '_' || CAST({b} AS VARCHAR)"


def _ident(i: str) -> str:
    return (f"CASE WHEN {i}._Source IS NULL AND {i}._VALUE IS NULL THEN NULL "
            f"ELSE concat_ws('_', {i}._Source, {i}._VALUE) END")


AUTHOR_COLUMNS_SQL = ("\"Year\", PMID, Journal_ISSN, Article_Title, Journal_Title, Journal_Publish_Date, "
                      "Journal_Country, Mesh_Headings, Keywords, Affiliation, Author_Identifier, LastName, "
                      "ForeName, Suffix, Initials")


def author_table_from(source: str) -> str:
    """The author table over a nested citation relation ``source``."""
    return f"""
WITH rec AS (
  SELECT DISTINCT source_file, record_no,
    CAST({pub_year('Article')} AS VARCHAR) AS "Year",
    {_concat_id('PMID._VALUE', 'PMID._Version')} AS PMID,
    Article.Journal.ISSN._IssnType || '_' || Article.Journal.ISSN._VALUE AS Journal_ISSN,
    Article.ArticleTitle AS Article_Title,
    Article.Journal.Title AS Journal_Title,
    {best_date('Article')} AS Journal_Publish_Date,
    MedlineJournalInfo.Country AS Journal_Country,
    {joined("list_transform(MeshHeadingList.MeshHeading, lambda h: h.DescriptorName._UI)")} AS Mesh_Headings,
    {joined(keyword_values('KeywordList'))} AS Keywords,
    Article.AuthorList.Author AS authors
  FROM {source}
  WHERE Article.AuthorList IS NOT NULL
)
SELECT source_file, record_no, "Year", PMID, Journal_ISSN, Article_Title, Journal_Title,
  Journal_Publish_Date, Journal_Country, Mesh_Headings, Keywords,
  {joined("list_transform(a.AffiliationInfo, lambda x: x.Affiliation)")} AS Affiliation,
  {_ident('a.Identifier')} AS Author_Identifier,
  a.LastName AS LastName, a.ForeName AS ForeName, a.Suffix AS Suffix, a.Initials AS Initials
FROM rec, unnest(rec.authors) AS u(a)
WHERE a IS NOT NULL
"""


NORMALIZE_CITATIONS = f"SELECT {AUTHOR_COLUMNS_SQL} FROM ({author_table_from('citations')})"

FILTER_START_YEAR = (f"SELECT {AUTHOR_COLUMNS_SQL} FROM ({author_table_from('citations')}) "
                     f"WHERE TRY_CAST(\"Year\" AS INTEGER) >= 2000")

BASELINE_SINCE_YEAR = FILTER_START_YEAR

CSV_EXPORT = NORMALIZE_CITATIONS

_ONE_PER_RECORD = "SELECT DISTINCT source_file, record_no"

EXPLODE_AUTHORS = """
SELECT DISTINCT c.source_file, c.record_no, c.PMID._VALUE AS pmid, CAST(u.i AS INTEGER) AS author_index,
  u.a.LastName AS last_name, u.a.ForeName AS fore_name, u.a.Initials AS initials,
  u.a.CollectiveName AS collective_name
FROM citations c, unnest(c.Article.AuthorList.Author) WITH ORDINALITY AS u(a, i)
WHERE u.a IS NOT NULL
"""

STR_CAT = f"""
SELECT DISTINCT c.source_file, c.record_no, CAST(u.i AS INTEGER) AS author_index,
  {_ident('u.a.Identifier')} AS author_identifier
FROM citations c, unnest(c.Article.AuthorList.Author) WITH ORDINALITY AS u(a, i)
WHERE u.a IS NOT NULL
"""

AUTHORS_WITHOUT_NAME = """
SELECT DISTINCT c.source_file, c.record_no, CAST(u.i AS INTEGER) AS author_index, c.PMID._VALUE AS pmid,
  u.a.CollectiveName AS collective_name
FROM citations c, unnest(c.Article.AuthorList.Author) WITH ORDINALITY AS u(a, i)
WHERE u.a IS NOT NULL AND u.a.LastName IS NULL
"""

EXPLODE_INVESTIGATORS = """
SELECT DISTINCT c.source_file, c.record_no, c.PMID._VALUE AS pmid, CAST(u.i AS INTEGER) AS investigator_index,
  u.p.LastName AS last_name, u.p.ForeName AS fore_name, u.p.Initials AS initials, u.p.Suffix AS suffix,
  u.p.AffiliationInfo.Affiliation AS affiliation
FROM citations c, unnest(c.InvestigatorList.Investigator) WITH ORDINALITY AS u(p, i)
WHERE u.p IS NOT NULL
"""

EXPLODE_KEEP_NULL = """
WITH rec AS (SELECT DISTINCT source_file, record_no, KeywordList FROM citations)
SELECT r.source_file, r.record_no, CAST(u.i AS INTEGER) AS list_index, u.l._Owner AS owner,
  CAST(len(u.l.Keyword) AS INTEGER) AS n_keywords
FROM rec r, unnest(r.KeywordList) WITH ORDINALITY AS u(l, i)
UNION ALL
SELECT source_file, record_no, NULL, NULL, NULL FROM rec
WHERE KeywordList IS NULL OR len(KeywordList) = 0
"""

ARRAY_FLATTEN = f"{_ONE_PER_RECORD}, {keyword_values('KeywordList')} AS keywords FROM citations"

ARRAY_JOIN = (f"{_ONE_PER_RECORD}, "
              f"{joined('list_transform(MeshHeadingList.MeshHeading, lambda h: h.DescriptorName._UI)')} "
              f"AS mesh_headings FROM citations")

ABSTRACT_TEXT = (f"{_ONE_PER_RECORD}, PMID._VALUE AS pmid, "
                 f"{joined('list_transform(Article.Abstract.AbstractText, lambda x: x._VALUE)')} AS abstract "
                 f"FROM citations")

GRANTS_AND_CHEMICALS = (f"{_ONE_PER_RECORD}, PMID._VALUE AS pmid, "
                        f"{joined('list_transform(Article.GrantList.\"Grant\", lambda g: g.GrantID)')} AS grant_ids, "
                        f"{joined('list_transform(ChemicalList.Chemical, lambda c: c.NameOfSubstance._UI)')} "
                        f"AS chemicals FROM citations")

NESTED_PROJECT = f"""
{_ONE_PER_RECORD}, PMID._VALUE AS pmid, PMID._Version AS version, Article.ArticleTitle AS article_title,
  Article.Journal.Title AS journal_title, Article.Journal.ISSN._VALUE AS issn,
  MedlineJournalInfo.Country AS country,
  TRY_CAST(Article.Journal.JournalIssue.PubDate."Year" AS INTEGER) AS pub_year,
  TRY_CAST(Article.ArticleDate."Month" AS INTEGER) AS article_month
FROM citations
"""

ARRAY_PATH_PROJECT = f"""
{_ONE_PER_RECORD},
  list_transform(MeshHeadingList.MeshHeading, lambda h: h.DescriptorName._UI) AS descriptor_uis,
  list_transform(MeshHeadingList.MeshHeading, lambda h: h.DescriptorName._VALUE) AS descriptor_names
FROM citations
"""

FILTER_PRESENT = f"""
{_ONE_PER_RECORD}, PMID._VALUE AS pmid,
  CAST(coalesce(len(list_filter(Article.AuthorList.Author, lambda a: a IS NOT NULL)), 0) AS INTEGER) AS n_authors
FROM citations WHERE Article.AuthorList IS NOT NULL
"""

FILTER_HAS_TOPICS = f"""
{_ONE_PER_RECORD}, PMID._VALUE AS pmid, KeywordList IS NOT NULL AS has_keywords,
  MeshHeadingList IS NOT NULL AS has_headings
FROM citations WHERE KeywordList IS NOT NULL OR MeshHeadingList IS NOT NULL
"""

COMPOSITE_ID = f"""
{_ONE_PER_RECORD}, {_concat_id('PMID._VALUE', 'PMID._Version')} AS pmid_id,
  Article.Journal.ISSN._IssnType || '_' || Article.Journal.ISSN._VALUE AS issn_id
FROM citations
"""

LOOKUP_MAP = f"""
SELECT month_text, {_month('month_text')} AS month_code, count(*) AS n_records
FROM (SELECT DISTINCT source_file, record_no, Article.Journal.JournalIssue.PubDate."Month" AS month_text
      FROM citations WHERE Article.Journal.JournalIssue.PubDate."Month" IS NOT NULL)
GROUP BY month_text
"""

TO_ASCII = """
SELECT DISTINCT c.source_file, c.record_no, CAST(l.li AS INTEGER) AS list_index,
  CAST(k.ki AS INTEGER) AS keyword_index, k.kw._VALUE AS keyword,
  regexp_replace(k.kw._VALUE, '[^\\x00-\\x7F]', '', 'g') AS keyword_ascii
FROM citations c, unnest(c.KeywordList) WITH ORDINALITY AS l(lst, li),
  unnest(l.lst.Keyword) WITH ORDINALITY AS k(kw, ki)
WHERE l.lst IS NOT NULL AND l.lst.Keyword IS NOT NULL AND k.kw IS NOT NULL
"""

DATE_ARTICLE = f"{_ONE_PER_RECORD}, {article_date('Article.ArticleDate')} AS article_date FROM citations"

DATE_PUB = f"{_ONE_PER_RECORD}, {pub_date('Article.Journal.JournalIssue.PubDate')} AS pub_date FROM citations"

DATE_MEDLINE = f"""
{_ONE_PER_RECORD}, Article.Journal.JournalIssue.PubDate.MedlineDate AS medline_text,
  {medline_date('Article.Journal.JournalIssue.PubDate.MedlineDate')} AS medline_date
FROM citations WHERE Article.Journal.JournalIssue.PubDate.MedlineDate IS NOT NULL
"""

DATE_BEST = f"{_ONE_PER_RECORD}, PMID._VALUE AS pmid, {best_date('Article')} AS publish_date FROM citations"

PUBLICATION_YEAR = f"{_ONE_PER_RECORD}, PMID._VALUE AS pmid, {pub_year('Article')} AS year FROM citations"

STR_TO_TIMESTAMP = f"""
SELECT source_file, record_no, publish_date,
  CAST(try_strptime(publish_date, '%Y-%m-%d') AS TIMESTAMP) AS publish_ts
FROM ({_ONE_PER_RECORD}, {best_date('Article')} AS publish_date FROM citations)
"""

YEAR_RANGE = f"""
SELECT source_file, min({pub_year('Article')}) AS min_year, max({pub_year('Article')}) AS max_year,
  count(DISTINCT record_no) AS n_records
FROM citations GROUP BY source_file
"""

ROW_COUNT = f"""
SELECT (SELECT count(*) FROM citations) AS n_rows,
  (SELECT count(*) FROM (SELECT DISTINCT source_file, record_no FROM citations)) AS n_records,
  (SELECT count(*) FROM ({author_table_from('citations')})) AS n_author_rows
"""

_PROFILE_ONE = """
SELECT '{c}' AS column_name, count({c}) AS non_null, count(*) - count({c}) AS nulls,
  count(DISTINCT {c}) AS "distinct", min({c}) AS min_value, max({c}) AS max_value,
  CAST(min(length({c})) AS INTEGER) AS min_length, CAST(max(length({c})) AS INTEGER) AS max_length
FROM authors"""

PROFILE_COLUMNS = (f"WITH authors AS ({author_table_from('citations')})\n"
                   + "\nUNION ALL\n".join(_PROFILE_ONE.format(c=c) for c in (
                       '"Year"', "PMID", "Journal_ISSN", "Article_Title", "Journal_Title",
                       "Journal_Publish_Date", "Journal_Country", "Mesh_Headings", "Keywords",
                       "Affiliation", "Author_Identifier", "LastName", "ForeName", "Suffix", "Initials"))
                   ).replace("'\"Year\"'", "'Year'")

_RECORD_KEYWORDS = f"""
SELECT DISTINCT source_file, record_no, PMID._VALUE AS pmid, Article.ArticleTitle AS article_title,
  list_filter({keyword_values('KeywordList')}, lambda v: v IS NOT NULL) AS keywords
FROM citations
"""

FLATTEN_BY_KEY = f"""
WITH rec AS ({_RECORD_KEYWORDS}),
kw AS (
  SELECT pmid, flatten(list(coalesce(keywords, []) ORDER BY source_file, record_no)) AS kws,
    arg_min(article_title, struct_pack(s := source_file, r := record_no)) AS article_title
  FROM rec WHERE pmid IS NOT NULL GROUP BY pmid)
SELECT pmid, article_title, CASE WHEN len(kws) > 0 THEN kws END AS keywords FROM kw
"""

JOIN_BY_KEY = f"""
WITH rec AS ({_RECORD_KEYWORDS}),
kw AS (
  SELECT pmid, flatten(list(coalesce(keywords, []) ORDER BY source_file, record_no)) AS kws
  FROM rec WHERE pmid IS NOT NULL GROUP BY pmid)
SELECT r.source_file, r.record_no, r.pmid, r.article_title,
  CASE WHEN len(k.kws) > 0 THEN array_to_string(k.kws, '|') END AS keywords
FROM rec r LEFT JOIN kw k ON r.pmid = k.pmid
"""

REGROUP_COLLECT = """
WITH ex AS (
  SELECT DISTINCT c.source_file, c.record_no, c.PMID._VALUE AS pmid, c.PMID._Version AS version,
    c.Article.ArticleTitle AS article_title, l.li, k.ki, k.kw._VALUE AS keyword
  FROM citations c, unnest(c.KeywordList) WITH ORDINALITY AS l(lst, li),
    unnest(l.lst.Keyword) WITH ORDINALITY AS k(kw, ki)
  WHERE l.lst IS NOT NULL AND k.kw IS NOT NULL AND k.kw._VALUE IS NOT NULL
    AND c.PMID._VALUE IS NOT NULL AND c.PMID._Version IS NOT NULL)
SELECT pmid, version,
  arg_min(article_title, struct_pack(s := source_file, r := record_no)) AS article_title,
  list(keyword ORDER BY source_file, record_no, li, ki) AS keywords,
  count(DISTINCT (source_file, record_no)) AS n_records
FROM ex GROUP BY pmid, version
"""

JOURNAL_AUTHOR_COUNTS = """
WITH rec AS (
  SELECT DISTINCT source_file, record_no, Article.Journal.ISSN._VALUE AS issn,
    Article.Journal.Title AS title, PMID._VALUE AS pmid, PMID._Version AS version,
    CASE WHEN Article.AuthorList IS NULL THEN 0
         ELSE coalesce(len(list_filter(Article.AuthorList.Author, lambda a: a IS NOT NULL)), 0) END AS n
  FROM citations)
SELECT issn, max(title) AS journal_title, count(DISTINCT (pmid, version)) AS n_citations,
  count(*) AS n_records, sum(n) AS n_author_rows
FROM rec GROUP BY issn
"""

MESH_HEADING_NAMES = """
WITH h AS (
  SELECT DISTINCT c.source_file, c.record_no, CAST(u.i AS INTEGER) AS heading_index,
    u.h.DescriptorName._UI AS descriptor_ui, u.h.DescriptorName._VALUE AS name_in_record
  FROM citations c, unnest(c.MeshHeadingList.MeshHeading) WITH ORDINALITY AS u(h, i)
  WHERE u.h.DescriptorName._UI IS NOT NULL)
SELECT h.*, d.descriptor_name, d.tree_number
FROM h LEFT JOIN mesh_descriptors d ON h.descriptor_ui = d.descriptor_ui
"""

_TERMS_LOWER = ("SELECT DISTINCT lower(regexp_replace(term, '^\\s+|\\s+$', '', 'g')) AS term FROM search_terms "
                "WHERE regexp_replace(term, '^\\s+|\\s+$', '', 'g') <> ''")


def _matched_records(lo: str, hi: str) -> str:
    return f"""
WITH terms AS ({_TERMS_LOWER}),
rec AS (
  SELECT source_file, record_no, PMID._VALUE AS pmid, PMID._Version AS version,
    CAST(try_strptime({best_date('Article')}, '%Y-%m-%d') AS DATE) AS publish_date,
    MeshHeadingList.MeshHeading AS hs
  FROM citations),
keys AS (
  SELECT r.source_file, r.record_no, r.pmid, r.version, r.publish_date,
    unnest([lower(h.DescriptorName._UI), lower(h.DescriptorName._VALUE)]) AS match_key
  FROM rec r, unnest(r.hs) AS u(h)
  WHERE r.publish_date BETWEEN DATE '{lo}' AND DATE '{hi}'),
hits AS (
  SELECT k.source_file, k.record_no, k.pmid, k.version, k.publish_date,
    CAST(count(DISTINCT t.term) AS INTEGER) AS matched_terms
  FROM keys k JOIN terms t ON k.match_key = t.term
  GROUP BY ALL)
"""


MESH_SEARCH = _matched_records("2013-01-01", "2015-12-31") + """
SELECT pmid, version,
  arg_max(publish_date, struct_pack(s := source_file, r := record_no)) AS publish_date,
  arg_max(matched_terms, struct_pack(s := source_file, r := record_no)) AS matched_terms
FROM hits WHERE pmid IS NOT NULL AND version IS NOT NULL GROUP BY pmid, version
"""

MESH_SEARCH_COUNT = f"SELECT count(*) AS n_citations FROM ({MESH_SEARCH})"

SEARCH_RECENT = _matched_records("2023-07-01", "2026-06-30") + """
SELECT pmid, version,
  arg_max(publish_date, struct_pack(s := source_file, r := record_no)) AS publish_date
FROM hits WHERE pmid IS NOT NULL AND version IS NOT NULL GROUP BY pmid, version
"""

SEARCH_TOP_K = f"""
SELECT CAST(row_number() OVER (ORDER BY matched_terms DESC, pmid, version) AS INTEGER) AS rank,
  pmid, version, matched_terms AS score
FROM ({MESH_SEARCH}) ORDER BY matched_terms DESC, pmid, version LIMIT 20
"""

SEARCH_TO_AUTHORS = (_matched_records("2013-01-01", "2015-12-31")
                     + ", hit_records AS (SELECT * FROM citations c WHERE EXISTS (SELECT 1 FROM hits h "
                       "WHERE h.source_file = c.source_file AND h.record_no = c.record_no))\n"
                     + f"SELECT {AUTHOR_COLUMNS_SQL} FROM ({author_table_from('hit_records')})")

CITATIONS_PER_TERM_YEAR = f"""
WITH terms AS (
  SELECT DISTINCT upper(regexp_replace(term, '^\\s+|\\s+$', '', 'g')) AS term FROM search_terms
  WHERE regexp_replace(term, '^\\s+|\\s+$', '', 'g') <> ''),
rec AS (
  SELECT PMID._VALUE AS pmid, PMID._Version AS version, {pub_year('Article')} AS year,
    MeshHeadingList.MeshHeading AS hs
  FROM citations),
keys AS (
  SELECT r.pmid, r.version, r.year,
    unnest([lower(h.DescriptorName._UI), lower(h.DescriptorName._VALUE)]) AS match_key
  FROM rec r, unnest(r.hs) AS u(h) WHERE r.year IS NOT NULL)
SELECT t.term, CAST(k.year AS INTEGER) AS year, count(DISTINCT (k.pmid, k.version)) AS n_citations
FROM keys k JOIN terms t ON k.match_key = lower(t.term)
WHERE k.pmid IS NOT NULL AND k.version IS NOT NULL
GROUP BY t.term, k.year
"""

TOP_HEADINGS = """
WITH pairs AS (
  SELECT DISTINCT c.source_file, c.record_no, u.h.DescriptorName._UI AS descriptor_ui
  FROM citations c, unnest(c.MeshHeadingList.MeshHeading) AS u(h)
  WHERE u.h.DescriptorName._UI IS NOT NULL)
SELECT descriptor_ui, count(*) AS est_records FROM pairs GROUP BY descriptor_ui
ORDER BY est_records DESC, descriptor_ui LIMIT 20
"""


_LATEST_PAGES = """
usable AS (
  SELECT page_from, fetched_at, body FROM trial_pages
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.trials') = 'ARRAY'),
latest AS (
  SELECT page_from, arg_max(body, struct_pack(f := fetched_at, b := body)) AS body
  FROM usable GROUP BY page_from)"""

_TRIAL_FIELDS_SQL = """
  t.j ->> 'nct_id' AS nct_id, t.j ->> 'brief_title' AS brief_title,
  t.j ->> 'brief_summary' AS brief_summary, t.j ->> 'start_date' AS start_date,
  t.j ->> 'completion_date' AS completion_date, t.j ->> 'overall_status' AS overall_status,
  CASE json_type(t.j, '$.interventions')
    WHEN 'ARRAY' THEN CAST(json_extract_string(t.j, '$.interventions[*].intervention_name') AS VARCHAR[])
    WHEN 'OBJECT' THEN [json_extract_string(t.j, '$.interventions.intervention_name')]
  END AS intervention_names"""

TRIALS_TABLE = f"""
WITH {_LATEST_PAGES},
trials AS (
  SELECT l.page_from, CAST(u.i - 1 AS INTEGER) AS trial_index, u.j
  FROM latest l, unnest(CAST(json_extract(l.body, '$.trials') AS JSON[])) WITH ORDINALITY AS u(j, i))
SELECT t.page_from, t.trial_index, {_TRIAL_FIELDS_SQL}
FROM trials t
"""

JSON_PAGE_SCAN = f"""
WITH parsed AS (
  SELECT page_from, fetched_at, body FROM trial_pages
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.trials') = 'ARRAY'),
trials AS (
  SELECT p.page_from, p.fetched_at, CAST(u.i - 1 AS INTEGER) AS trial_index, u.j
  FROM parsed p, unnest(CAST(json_extract(p.body, '$.trials') AS JSON[])) WITH ORDINALITY AS u(j, i))
SELECT t.page_from, t.fetched_at, t.trial_index, {_TRIAL_FIELDS_SQL}
FROM trials t
"""

TRIAL_PAGE_VALIDATION = """
SELECT page_from, fetched_at, http_status,
  CASE WHEN http_status <> 200 THEN 'http_status'
       WHEN NOT json_valid(body) THEN 'bad_json'
       ELSE 'no_trials' END AS reason,
  CAST(octet_length(encode(body)) AS BIGINT) AS n_bytes
FROM trial_pages
WHERE http_status <> 200 OR NOT json_valid(body) OR json_type(body) <> 'OBJECT'
   OR coalesce(json_type(body, '$.trials'), '') <> 'ARRAY'
"""

_TRIALS_ROWS = f"({TRIALS_TABLE})"

TRIAL_INTERVENTION_COUNTS = f"""
WITH t AS (SELECT upper(regexp_replace(nct_id, '^\\s+|\\s+$', '', 'g')) AS trial, intervention_names
           FROM {_TRIALS_ROWS} WHERE nct_id IS NOT NULL),
n AS (SELECT trial, upper(regexp_replace(u.name, '^\\s+|\\s+$', '', 'g')) AS intervention_name
      FROM t, unnest(t.intervention_names) AS u(name) WHERE u.name IS NOT NULL)
SELECT intervention_name, count(DISTINCT trial) AS n_trials, count(*) AS n_mentions
FROM n GROUP BY intervention_name
"""

TRIALS_BY_STATUS = f"""
SELECT lower(regexp_replace(overall_status, '^\\s+|\\s+$', '', 'g')) AS status,
  count(DISTINCT upper(regexp_replace(nct_id, '^\\s+|\\s+$', '', 'g'))) AS n_trials
FROM {_TRIALS_ROWS} WHERE nct_id IS NOT NULL
GROUP BY 1
"""

CSV_WITH_SCHEMA = f"""
{_ONE_PER_RECORD}, PMID._VALUE AS pmid, PMID._Version AS version, {pub_year('Article')} AS year,
  landed_at, Article.ArticleTitle AS article_title
FROM citations
"""

TRIAL_PAGES_STREAM = TRIALS_TABLE

RECORDS_LANDED_PER_DAY = """
WITH r AS (SELECT source_file, record_no, min(landed_at) AS first_landed
           FROM citation_records GROUP BY source_file, record_no),
f AS (SELECT source_file, min(landed_at) AS first_landed FROM citation_records GROUP BY source_file),
rd AS (SELECT CAST(first_landed AS DATE) AS day, count(*) AS n_records FROM r GROUP BY 1),
fd AS (SELECT CAST(first_landed AS DATE) AS day, count(*) AS n_files FROM f GROUP BY 1)
SELECT coalesce(rd.day, fd.day) AS day, coalesce(rd.n_records, 0) AS n_records,
  coalesce(fd.n_files, 0) AS n_files
FROM rd FULL JOIN fd ON rd.day = fd.day
"""


TRIAL_DATES = f"""
WITH t AS ({TRIALS_TABLE}),
d AS (
  SELECT page_from, trial_index, nct_id, start_date AS start_text, completion_date AS completion_text,
    CAST(coalesce(try_strptime(trim(start_date), '%Y-%m-%d'), try_strptime(trim(start_date), '%Y-%m'),
                  try_strptime(trim(start_date), '%B %-d, %Y')) AS DATE) AS start_day,
    CAST(coalesce(try_strptime(trim(completion_date), '%Y-%m-%d'), try_strptime(trim(completion_date), '%Y-%m'),
                  try_strptime(trim(completion_date), '%B %-d, %Y')) AS DATE) AS completion_day
  FROM t)
SELECT page_from, trial_index, nct_id, start_text, start_day, completion_text, completion_day,
  CAST(date_diff('day', start_day, completion_day) AS INTEGER) AS duration_days
FROM d
"""

AUTHOR_CITATION_COUNTS = f"""
WITH a AS (
  SELECT DISTINCT c.source_file, c.record_no, c.PMID._VALUE AS pmid, c.PMID._Version AS version,
    {pub_year('c.Article')} AS year,
    u.a.LastName || ' ' || coalesce(u.a.Initials, '') AS author_name
  FROM citations c, unnest(c.Article.AuthorList.Author) AS u(a)
  WHERE u.a IS NOT NULL AND u.a.LastName IS NOT NULL)
SELECT author_name, count(DISTINCT (pmid, version)) AS n_citations,
  count(DISTINCT (source_file, record_no)) AS n_records, min(year) AS first_year, max(year) AS last_year
FROM a GROUP BY author_name
"""


HEADING_TRENDS = f"""
WITH pairs AS (
  SELECT DISTINCT c.PMID._VALUE AS pmid, c.PMID._Version AS version, {pub_year('c.Article')} AS year,
    u.h.DescriptorName._UI AS descriptor_ui
  FROM citations c, unnest(c.MeshHeadingList.MeshHeading) AS u(h)
  WHERE u.h.DescriptorName._UI IS NOT NULL)
SELECT p.descriptor_ui, d.descriptor_name, CAST(p.year AS INTEGER) AS year,
  count(DISTINCT (p.pmid, p.version)) AS n_citations
FROM pairs p LEFT JOIN mesh_descriptors d ON p.descriptor_ui = d.descriptor_ui
WHERE p.year IS NOT NULL
GROUP BY p.descriptor_ui, d.descriptor_name, p.year
"""

AFFILIATION_COUNTRIES = """
WITH rec AS (SELECT DISTINCT source_file, record_no, PMID, Article FROM citations),
e AS (
  SELECT r.PMID._VALUE AS pmid, r.PMID._Version AS version,
    nullif(regexp_replace(regexp_replace(string_split(i.info.Affiliation, ',')[-1], '\\..*$', ''),
                          '^\\s+|\\s+$', '', 'g'), '') AS country
  FROM rec r, unnest(r.Article.AuthorList.Author) AS a(au), unnest(a.au.AffiliationInfo) AS i(info)
  WHERE a.au IS NOT NULL)
SELECT country, count(*) AS n_affiliations, count(DISTINCT (pmid, version)) AS n_citations
FROM e WHERE country IS NOT NULL GROUP BY country
"""


TERM_EVIDENCE = f"""
WITH listed AS (
  SELECT upper(regexp_replace(term, '^\\s+|\\s+$', '', 'g')) AS term, term_kind FROM search_terms),
kinds AS (SELECT term, list_sort(list(DISTINCT term_kind)) AS term_kinds FROM listed WHERE term <> '' GROUP BY term),
keys AS (
  SELECT PMID._VALUE AS pmid, PMID._Version AS version,
    unnest([lower(h.DescriptorName._UI), lower(h.DescriptorName._VALUE)]) AS match_key
  FROM citations, unnest(MeshHeadingList.MeshHeading) AS u(h)
  WHERE PMID._VALUE IS NOT NULL AND PMID._Version IS NOT NULL),
cit AS (
  SELECT k.term, count(DISTINCT (keys.pmid, keys.version)) AS n_citations
  FROM keys JOIN kinds k ON keys.match_key = lower(k.term) GROUP BY k.term),
t AS ({TRIALS_TABLE}),
names AS (
  SELECT upper(regexp_replace(nct_id, '^\\s+|\\s+$', '', 'g')) AS trial,
    lower(regexp_replace(u.name, '^\\s+|\\s+$', '', 'g')) AS match_key
  FROM t, unnest(t.intervention_names) AS u(name) WHERE t.nct_id IS NOT NULL),
tri AS (
  SELECT k.term, count(DISTINCT names.trial) AS n_trials
  FROM names JOIN kinds k ON names.match_key = lower(k.term) GROUP BY k.term)
SELECT kinds.term, kinds.term_kinds, coalesce(cit.n_citations, 0) AS n_citations,
  coalesce(tri.n_trials, 0) AS n_trials
FROM kinds LEFT JOIN cit ON kinds.term = cit.term LEFT JOIN tri ON kinds.term = tri.term
"""
