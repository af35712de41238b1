"""Streaming jobs: a stop and restart gives the same final tables as one run,
repeated landings add nothing, and later fetches replace a page."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from citeframe.sources import xml_records
from citeframe.sources.tables import read_table
from citeframe.streaming import alerts, citations, trials
from citeframe.streaming.sources import CITATION_RECORD_SCHEMA, TRIAL_PAGE_SCHEMA
from tests.conftest import assert_same_rows


def _land_files(df, folder, key):
    """Write each distinct ``key`` value's rows as its own Parquet file."""
    for value in sorted(r[0] for r in df.select(key).distinct().collect()):
        df.where(F.col(key) == value).coalesce(1).write.mode("append").parquet(folder)


def test_landing_counts_restart(spark, small_dir, tmp_path):
    records = read_table(spark, small_dir, "citation_records")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    files = sorted(r.source_file for r in records.select("source_file").distinct().collect())
    half = len(files) // 2
    _land_files(records.where(F.col("source_file").isin(files[:half])), landing, "source_file")

    def run():
        stream = spark.readStream.schema(CITATION_RECORD_SCHEMA).option("maxFilesPerTrigger", 3).parquet(landing)
        citations.start_landing_counts(stream, out).awaitTermination()

    run()
    _land_files(records.where(F.col("source_file").isin(files[half:])), landing, "source_file")
    # Made up for the test: one file's first landing reaches the stream last.
    early = records.where(F.col("source_file") == files[0]).withColumn("landed_at", F.expr("landed_at - INTERVAL 9 DAYS"))
    _land_files(early, landing, "source_file")
    run()
    records = records.unionByName(early)
    got = citations.read_landing_counts(spark, out)
    firsts = records.groupBy("source_file", "record_no").agg(F.min("landed_at").alias("t"))
    want_records = {r.d: r.n for r in firsts.groupBy(F.to_date("t").alias("d")).count()
                    .withColumnRenamed("count", "n").collect()}
    assert {r.day: r.n_records for r in got.collect()} == want_records
    assert sum(r.n_files for r in got.collect()) == len(files)


def _page(offset, seconds, ncts, status=200):
    body = json.dumps({"total": 9, "trials": [{"nct_id": n, "overall_status": "Active"} for n in ncts]})
    return (offset, dt.datetime(2026, 1, 5) + dt.timedelta(seconds=seconds), status, "u", body)


def test_trial_stream_replaces_pages(spark, small_dir, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")

    def land(rows):
        spark.createDataFrame(rows, TRIAL_PAGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    def run():
        stream = spark.readStream.schema(TRIAL_PAGE_SCHEMA).parquet(landing)
        trials.start_trial_stream(stream, out).awaitTermination()

    land([_page(0, 1, ["A", "B"]), _page(50, 2, ["C"]), _page(100, 2, ["E", "F"])])
    run()
    land([_page(0, 3, ["D"]), _page(50, 1, ["OLD"]), _page(50, 9, ["X"], status=429), _page(100, 5, [])])
    run()
    got = sorted((r.page_from, r.trial_index, r.nct_id) for r in trials.read_trial_stream_output(spark, out).collect())
    assert got == [(0, 0, "D"), (50, 0, "C")]


def _first_matches(spark, tables, records):
    """Term and pmid to the first matching record, found record by record."""
    parsed = xml_records.parse_records(records).checkpoint().collect()
    terms = {r.term.strip().upper() for r in read_table(spark, tables, "search_terms").collect()}
    found = {}
    for row in sorted(parsed, key=lambda r: (r.landed_at, r.source_file, r.record_no)):
        if row.problem == "ill_formed" or row.PMID is None or row.PMID._VALUE is None:
            continue
        headings = [h.DescriptorName for h in (row.MeshHeadingList and row.MeshHeadingList.MeshHeading) or [] if h and h.DescriptorName]
        for term in {(value or "").upper() for name in headings for value in (name._UI, name._VALUE)} & terms:
            found.setdefault((term, row.PMID._VALUE), (
                term, row.PMID._VALUE, row.PMID._Version, row.source_file, row.record_no, row.landed_at, row.Article.ArticleTitle))
    return found


def test_alerts_survive_restarts_and_late_files(spark, small_dir, tmp_path):
    records = read_table(spark, small_dir, "citation_records")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    files = sorted(r.source_file for r in records.select("source_file").distinct().collect())

    def run():
        stream = spark.readStream.schema(CITATION_RECORD_SCHEMA).option("maxFilesPerTrigger", 2).parquet(landing)
        alerts.start_alerts(stream, read_table(spark, small_dir, "search_terms"), out).awaitTermination()

    # The later files reach the stream first, so that earlier matches land late.
    _land_files(records.where(F.col("source_file") > files[len(files) // 2]), landing, "source_file")
    run()
    early = alerts.read_alerts(spark, out).collect()
    _land_files(records, landing, "source_file")
    run()
    expected = _first_matches(spark, small_dir, records)
    assert_same_rows(alerts.read_alerts(spark, out).collect(), expected.values())
    written = spark.read.parquet(f"{out}/alerts")
    assert len(early) < written.where("NOT correction").count() == len(expected)

    # A stop just before the last batch is marked as done makes the stream repeat it.
    before = written.drop("batch_id").collect()
    last = max((name for name in os.listdir(f"{out}/_checkpoint/commits") if name.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.remove(f"{out}/_checkpoint/commits/{name}")
    run()
    assert_same_rows(spark.read.parquet(f"{out}/alerts").drop("batch_id").collect(), before)
