"""Run one job from the command line and write its result.

    python -m citeframe mesh_search /data/landed /data/out/hits --format csv
    spark-submit --py-files citeframe.zip citeframe/__main__.py \
        normalize_citations /data/landed /data/out/authors --conf spark.checkpoint.dir=/shared/ckpt
    python -m citeframe authors_from_xml_files '/data/xml/*.xml.gz' /data/out/authors \
        --first-file 1 --last-file 200 --start-year 2000 --work-dir /data/work

The tables folder holds one Parquet dataset per table.  The result is written
as Parquet (default) or CSV with the exact round-trip options.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from citeframe.plans import analytics, citation_reports, exports, streams, trial_reports, xml_reports
from citeframe.session import build_session
from citeframe.sources import csv_io

# Jobs that take only (spark, tables_dir).
JOBS = {
    name: getattr(module, name)
    for module, names in (
        (citation_reports, (
            "normalize_citations", "filter_start_year", "explode_authors", "str_cat",
            "authors_without_name", "explode_investigators", "explode_keep_null", "array_flatten",
            "array_join", "flatten_by_key", "regroup_collect", "join_by_key", "to_ascii",
            "abstract_text", "grants_and_chemicals", "nested_project", "array_path_project",
            "filter_present", "filter_has_topics", "composite_id", "date_article", "date_pub",
            "date_medline", "date_best", "publication_year", "str_to_timestamp")),
        (analytics, (
            "year_range", "row_count", "profile_columns", "lookup_map", "journal_author_counts",
            "author_citation_counts", "heading_trends", "affiliation_countries",
            "approx_distinct_authors_by_journal", "approx_top_headings", "approx_year_quantiles",
            "coauthor_components", "mesh_indexing_model", "mesh_search", "mesh_search_count",
            "search_recent", "search_top_k", "search_to_authors", "citations_per_term_year",
            "mesh_heading_names", "term_evidence", "vocabulary_mentions",
            "trial_prior_literature", "heading_cooccurrence", "hidden_heading_links", "related_citations",
            "central_authors", "author_identities")),
        (xml_reports, (
            "xml_scan", "citations_from_xml", "xml_record_quarantine", "xml_scan_shards",
            "xml_scan_pruned", "xml_infer_schema", "keywords_by_article", "union_by_name",
            "merge_citation_updates", "citation_revision_history", "current_author_table")),
        (trial_reports, (
            "trials_table", "trial_page_validation", "json_page_scan", "trial_intervention_counts",
            "trials_by_status", "trial_dates")),
        (exports, ("baseline_since_year", "csv_export", "csv_with_schema")),
        (streams, ("citation_stream_to_authors", "records_landed_per_day", "trial_pages_stream",
                   "citation_alerts")),
    )
    for name in names
}
JOBS["convert_shards"] = exports.convert_update_shards
# Takes XML files (a file, folder or glob) in place of the tables folder.
JOBS["authors_from_xml_files"] = xml_reports.authors_from_xml_files

# Job parameters that the command line can set.
OPTIONS = {"start_year": "--start-year", "lo": "--first-file", "hi": "--last-file", "out_dir": "--work-dir"}


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and write its result; returns the exit code."""
    parser = argparse.ArgumentParser(prog="citeframe", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder with one Parquet dataset per table")
    parser.add_argument("out", help="where to write the result")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE",
                        help="extra Spark setting, for example spark.checkpoint.dir=/shared/ckpt")
    parser.add_argument("--start-year", type=int, help="keep rows published from this year on")
    parser.add_argument("--first-file", dest="lo", type=int, help="least file number to read")
    parser.add_argument("--last-file", dest="hi", type=int, help="greatest file number to read")
    parser.add_argument("--work-dir", dest="out_dir",
                        help="folder for the job's own tables, quarantine and progress")
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    given = {name: value for name in ("start_year", "lo", "hi", "out_dir")
             if (value := getattr(args, name)) is not None}
    unknown = given.keys() - inspect.signature(job).parameters.keys()
    if unknown:
        parser.error(f"{args.job} does not take {', '.join(OPTIONS[name] for name in sorted(unknown))}")
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(f"citeframe-{args.job}", conf=conf)
    result = job(spark, args.tables_dir, **given)
    if args.format == "csv":
        csv_io.write_csv(result, args.out)
    else:
        result.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
