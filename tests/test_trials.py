"""Trial pages: validation reasons, schema drift, page selection, paged URLs.

All trial content here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from citeframe.sources.paged_urls import read_paged_urls

PAGE_DDL = "page_from bigint, fetched_at timestamp_ntz, http_status int, url string, body string"
T0 = dt.datetime(2026, 1, 5, 0, 0, 0)


def page(offset, seconds, body, status=200):
    return (offset, T0 + dt.timedelta(seconds=seconds), status, f"https://trials.example.org/v1?from={offset}",
            body if isinstance(body, str) else json.dumps(body, ensure_ascii=False))


def trial(nct, status="Active", **extra):
    t = {"nct_id": nct, "brief_title": f"T {nct}", "brief_summary": "s", "start_date": "2020-01-02",
         "overall_status": status}
    t.update(extra)
    return t


def pages_df(spark):
    rows = [
        page(0, 1, {"error": "rate limited"}, status=429),
        page(0, 2, {"total": 3, "trials": [
            trial("NCT1", interventions=[{"intervention_name": "Alpha"}, {"intervention_name": "BETA "}],
                  completion_date=None),
            trial("nct1 ", status=" ACTIVE", interventions={"intervention_name": "alpha"}),
        ]}),
        page(50, 3, '{"total": 3, "trials": [{"nct_id": "NCT9"'),
        page(50, 4, {"total": 3, "trials": [trial("NCT2", status="Withdrawn", interventions=[])]}),
        page(50, 5, {"total": 3, "trials": [trial("NCT3", completion_date="2021-05")]}),
        page(100, 6, {"error": "no trials here"}),
        page(100, 7, "[1, 2]"),
    ]
    return spark.createDataFrame(rows, PAGE_DDL)


def test_paged_urls_fetch_each_page_once(spark, tmp_path):
    pages = tmp_path / "pages"
    pages.mkdir()
    bodies = {0: '{"a": "é"}', 50: '{"b": 2}', 100: "raw text\nwith lines"}
    for offset, body in bodies.items():
        (pages / f"p-{offset}.json").write_bytes(body.encode("utf-8"))
    template = f"file://{pages}/p-{{offset}}.json"
    got = read_paged_urls(spark, template, [0, 50, 100, 150, 50], str(tmp_path / "landed"), 2).collect()
    assert sorted((r.page_from, r.body, r.n_bytes) for r in got) == [
        (o, b, len(b.encode("utf-8"))) for o, b in sorted(bodies.items())]
    # The landed table is read back, so using it again fetches nothing.
    assert spark.read.parquet(str(tmp_path / "landed")).count() == 3
