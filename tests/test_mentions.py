"""Names found in texts, and what trials could build on, against plain Python searches."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
import regex
from citeframe.plans import analytics
from citeframe.sources.tables import read_table
from tests.conftest import assert_same_rows


def split(text):
    return tuple(word.lower() for word in regex.findall(r"[\p{L}\p{Nd}]+", text or ""))


def starts(words, name):
    return [at for at in range(len(words) - len(name) + 1) if words[at:at + len(name)] == name]


def texts_of(row, everything=False):
    article = row.Article
    found = [article.ArticleTitle, *(s._VALUE for s in ((article.Abstract and article.Abstract.AbstractText) or []) if s)]
    if everything:
        found += [k._VALUE for group in row.KeywordList or [] if group for k in group.Keyword or [] if k]
        found += [h.DescriptorName._VALUE for h in headings(row)]
    return [split(text) for text in found]


def headings(row):
    return [h for h in (row.MeshHeadingList and row.MeshHeadingList.MeshHeading) or [] if h and h.DescriptorName]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_vocabulary_mentions_equal_a_plain_search(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    owners = defaultdict(set)
    for row in read_table(spark, tables, "mesh_descriptors").collect():
        for name in (row.descriptor_name, *row.entry_terms):
            owners[split(name)].add(row.descriptor_ui)
    by_first = defaultdict(list)
    for name, uis in owners.items():
        if name and len(uis) == 1:
            by_first[name[0]].append((name, *uis))
    expected = {}
    for row in read_table(spark, tables, "citations").collect():
        places = defaultdict(set)
        for number, text in enumerate(texts_of(row)):
            for at, word in enumerate(text):
                for name, ui in by_first[word]:
                    if text[at:at + len(name)] == name:
                        places[ui].add((number, at))
        carried = {h.DescriptorName._UI for h in headings(row)}
        for ui, found in places.items():
            expected[row.source_file, row.record_no, ui] = (
                row.source_file, row.record_no, row.PMID._VALUE, ui, len(found), ui in carried)
    assert expected
    assert_same_rows(analytics.vocabulary_mentions(spark, tables).collect(), expected.values())
