"""Persisted outputs: exact CSV round trips, per-file conversion with restart,
and a baseline table that a rerun replaces."""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from citeframe.plans import exports, streams
from citeframe.session import job_dir
from citeframe.sources import csv_io
from citeframe.sources.tables import newest_version, read_table
from tests.conftest import assert_same_rows


def test_csv_round_trip_keeps_nulls_and_odd_text(spark, tmp_path):
    rows = [("a", None, 1, dt.datetime(2026, 1, 2, 3, 4, 5, 123456)), ("", "x,y", None, None),
            (" edge ", 'q"uo"te\nnew\r\nline', 3, None), ("\\N", "ü ß 😀", 4, None), ("|", "\\", 5, None),
            ("null", "NULL", 6, None)]
    df = spark.createDataFrame(rows, "a string, b string, n int, t timestamp_ntz")
    csv_io.write_csv_with_schema(df, str(tmp_path / "x"))
    back = csv_io.read_csv_with_schema(spark, str(tmp_path / "x"))
    assert back.schema == df.schema
    assert_same_rows(back.collect(), rows)
    header = [ln for f in sorted(os.listdir(tmp_path / "x" / "data")) if f.endswith(".csv")
              for ln in open(tmp_path / "x" / "data" / f, encoding="utf-8")][:1]
    assert header and header[0].startswith("a,b,n,t")


def test_baseline_table_rerun_replaces(spark, small_dir, tmp_path):
    folder = str(tmp_path / "authors")
    first = exports.baseline_since_year(spark, small_dir, 2000, folder)
    before = first.collect()
    later = exports.baseline_since_year(spark, small_dir, 2010, folder)
    assert_same_rows(first.collect(), before)
    assert_same_rows(later.collect(), [row for row in before if int(row.Year) >= 2010])
    offered = spark.read.parquet(newest_version(spark, folder))
    assert offered.count() == later.count() < len(before)


def test_convert_shards_takes_records_added_to_a_known_file(spark, small_dir, tmp_path):
    records = read_table(spark, small_dir, "citation_records")
    out = str(tmp_path / "shards")
    half = exports.convert_shards(spark, records.where("record_no % 2 = 0"), out)
    before = half.collect()
    full = exports.convert_shards(spark, records, out)
    straight = exports.convert_shards(spark, records, str(tmp_path / "straight"))
    assert_same_rows(full.collect(), straight.collect())
    assert_same_rows(half.collect(), before)
    assert len(before) < full.count()


text_values = st.one_of(
    st.none(), st.just(""), st.sampled_from([" ", "\\N", "null", "NULL", '""', ",", "\r\n"]),
    st.text(alphabet=st.characters(blacklist_characters="\x00", blacklist_categories=("Cs",)), max_size=12))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(text_values, text_values), min_size=1, max_size=40))
def test_csv_round_trip_property(spark, tmp_path_factory, rows):
    folder = str(tmp_path_factory.mktemp("csv"))
    df = spark.createDataFrame(rows, "a string, b string")
    csv_io.write_csv(df, folder)
    back = csv_io.read_csv(spark, folder, "a string, b string").collect()
    assert_same_rows(back, rows)


def test_later_calls_resume_or_replace(spark, small_dir):
    def stamps(folder):
        return {os.path.join(at, name): os.path.getmtime(os.path.join(at, name))
                for at, _, names in os.walk(folder) for name in names}

    for job, name in ((exports.convert_update_shards, "convert_shards"),
                      (streams.citation_stream_to_authors, "citation_stream_to_authors"),
                      (streams.trial_pages_stream, "trial_pages_stream")):
        first = job(spark, small_dir).collect()
        folder = job_dir(spark, name, small_dir)
        tables = {path: at for path, at in stamps(folder).items() if "_checkpoint" not in path}
        assert tables
        assert_same_rows(job(spark, small_dir).collect(), first)
        assert {path: at for path, at in stamps(folder).items() if "_checkpoint" not in path} == tables
    exports.baseline_since_year(spark, small_dir)
    exports.baseline_since_year(spark, small_dir)
    assert os.listdir(job_dir(spark, "baseline_since_year", small_dir)) == ["authors"]
