"""The command-line entry runs a job and writes its result."""

from __future__ import annotations

from citeframe.__main__ import JOBS, main


def test_cli_writes_parquet(spark, small_dir, tmp_path):
    assert "normalize_citations" in JOBS and "convert_shards" in JOBS
    out = tmp_path / "authors"
    assert main(["normalize_citations", small_dir, str(out)]) == 0
    assert spark.read.parquet(str(out)).count() > 0
