"""Dropping landing copies: exact, skew-safe and without moving wide rows."""

from __future__ import annotations

import collections

from citeframe.operators.records import broadcast_if_small, drop_landing_copies, spread_for_cpu
from citeframe.sources.tables import read_table


def test_one_row_per_record_key(spark, odd_dir):
    cit = read_table(spark, odd_dir, "citations")
    assert cit.count() > cit.select("source_file", "record_no").distinct().count()
    kept = drop_landing_copies(cit)
    keys = collections.Counter((r.source_file, r.record_no) for r in kept.select("source_file", "record_no").collect())
    assert max(keys.values()) == 1
    assert len(keys) == cit.select("source_file", "record_no").distinct().count()


def test_only_files_with_copies_shuffle(spark):
    rows = [("f", 1, "a"), ("f", 1, "a"), ("g", 1, "c"), (None, 1, "d"), (None, 1, "d")]
    df = spark.createDataFrame(rows, "source_file string, record_no bigint, v string")
    plan = drop_landing_copies(df)._jdf.queryExecution().optimizedPlan().toString()
    untouched, copied = plan.split("\n+- ")[0], plan
    assert "Union" in untouched and copied.count("Aggregate") == 1 and "Join" not in copied
    assert sorted(map(str, drop_landing_copies(df).collect())) == sorted(
        map(str, df.distinct().collect()))


def test_each_copied_record_stays_once(spark):
    rows = [("f", 1, "a"), ("f", 1, "a"), ("f", 2, "b"), ("g", 1, "c"), ("g", 1, "c"), ("g", 1, "c")]
    df = spark.createDataFrame(rows, "source_file string, record_no bigint, v string")
    got = sorted(map(tuple, drop_landing_copies(df).collect()))
    assert got == [("f", 1, "a"), ("f", 2, "b"), ("g", 1, "c")]


def test_large_copy_groups(spark, odd_dir, tmp_path):
    cit = read_table(spark, odd_dir, "citations").select("source_file", "record_no", "PMID")
    copies = cit.unionByName(cit).unionByName(cit)
    copies.write.parquet(str(tmp_path / "copies"))
    landed = spark.read.parquet(str(tmp_path / "copies"))
    exact = landed.distinct().count()
    assert drop_landing_copies(landed).count() == exact


def test_broadcast_only_when_small(spark):
    small = spark.range(10)
    assert "ResolvedHint" in small.hint("broadcast")._jdf.queryExecution().analyzed().toString()
    checked = broadcast_if_small(small, row_limit=5)
    assert "broadcast" not in checked._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" in broadcast_if_small(small, row_limit=50)._jdf.queryExecution().analyzed().toString().lower()


def test_spread_only_when_partitions_are_few(spark):
    one = spark.range(100).coalesce(1)
    assert spread_for_cpu(one).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    many = spark.range(0, 100, numPartitions=64)
    assert spread_for_cpu(many).rdd.getNumPartitions() == 64
    assert sorted(r.id for r in spread_for_cpu(one).collect()) == list(range(100))

