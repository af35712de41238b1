"""Spans of years in which a heading took up far more of the literature than usual."""

from __future__ import annotations

from math import log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeframe.functions.dates import publication_year
from citeframe.operators.heading_network import citation_headings
from citeframe.operators.records import broadcast_if_small
from citeframe.session import checkpoint_dir


def best_spans(gains: list[float], cost: float) -> list[tuple[int, int]]:
    """First and last places of the separate spans with the greatest sum of ``gains`` less
    ``cost`` a span; on a tie, those that cover the fewest places."""
    outside = (0.0, 0, ())
    inside = None
    for at, gain in enumerate(gains):
        opened = (outside[0] - cost, outside[1], (*outside[2], (at, at)))
        if inside:
            total, unused, spans = inside
            outside = max(outside, inside, key=lambda way: way[:2])
            opened = max(opened, (total, unused, (*spans[:-1], (spans[-1][0], at))), key=lambda way: way[:2])
        inside = (opened[0] + gain, opened[1] - 1, opened[2])
    return list(max(outside, inside or outside, key=lambda way: way[:2])[2])


def heading_bursts(citations: DataFrame, descriptors: DataFrame) -> DataFrame:
    """``descriptor_ui, descriptor_name, start_year, end_year, n_citations, strength`` of
    every burst.

    Within a burst a heading is taken to be twice as frequent as over all years; a span's
    strength is the log likelihood of that against the usual share.  Citations are counted
    per heading and year before the spans are sought, so a task sees one row a year.
    """
    checkpoint_dir(citations.sparkSession)
    years = citations.select(F.col("PMID._VALUE").alias("pmid"), F.col("PMID._Version").alias("version"),
                             publication_year(F.col("Article")).cast("int").alias("year")).dropna().distinct()
    dated = citation_headings(citations).join(years, ["pmid", "version"]).select("year", "headings").checkpoint()
    totals = dict(sorted(tuple(row) for row in dated.groupBy("year").count().collect()))  # one row a year
    everything = sum(totals.values())

    def spans(counts: pd.DataFrame) -> pd.DataFrame:
        carrying = dict(zip(counts["year"], counts["n"]))
        share = sum(carrying.values()) / everything
        found = []
        if share < 0.5:
            other = log((1 - 2 * share) / (1 - share))
            seen = [int(carrying.get(year, 0)) for year in totals]
            gains = [n * log(2) + (total - n) * other for n, total in zip(seen, totals.values())]
            at_year = list(totals)
            found = [(counts["heading"].iloc[0], at_year[a], at_year[b], sum(seen[a:b + 1]), sum(gains[a:b + 1]))
                     for a, b in best_spans(gains, log(len(totals)))]
        return pd.DataFrame(found, columns=["descriptor_ui", "start_year", "end_year", "n_citations", "strength"])

    bursts = dated.select("year", F.explode("headings").alias("heading")).groupBy("heading", "year") \
        .agg(F.count(F.lit(1)).alias("n")).groupBy("heading").applyInPandas(
            spans, "descriptor_ui string, start_year int, end_year int, n_citations bigint, strength double")
    names = broadcast_if_small(descriptors.select("descriptor_ui", "descriptor_name"))
    return bursts.join(names, "descriptor_ui", "left").select(
        "descriptor_ui", "descriptor_name", "start_year", "end_year", "n_citations", "strength")
