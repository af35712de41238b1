"""Shared fixtures: one local Spark session, the test-table folders, and a
multiset comparison of result rows."""

from __future__ import annotations

import collections
import decimal
import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (SparkSession.builder.master("local[4]").appName("citeframe-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", str(checkpoints))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(checkpoints))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (environment TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return f"{data_root}/odd"


def normalize(value):
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return normalize(value.asDict())
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return int(value) if value == int(value) else float(value)
    return value


def as_bag(rows) -> collections.Counter:
    return collections.Counter(normalize(tuple(r)) for r in rows)


def assert_same_rows(actual_rows, expected_rows):
    got, want = as_bag(actual_rows), as_bag(expected_rows)
    if got != want:
        extra = list((got - want).elements())[:3]
        missing = list((want - got).elements())[:3]
        raise AssertionError(f"{sum(got.values())} rows vs {sum(want.values())} expected; "
                             f"unexpected {extra}; missing {missing}")


def shuffled(df, metric="shuffleRecordsWritten"):
    """Sum of ``metric`` (rows by default, or ``dataSize`` in bytes) over the shuffles that collecting ``df``
    needs, joining as for tables too large to send to every task."""
    df.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df.collect()
    finally:
        df.sparkSession.conf.unset("spark.sql.autoBroadcastJoinThreshold")

    def below(node):
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return below(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return below(node.plan())
        own = node.metrics().apply(metric).value() if kind == "ShuffleExchangeExec" else 0
        return own + sum(below(node.children().apply(at)) for at in range(node.children().size()))
    return below(df._jdf.queryExecution().executedPlan())
