"""Person ids on authors made up for the test, whose identity is known, and on the tables."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from citeframe.operators.identities import author_evidence, author_identities, plain_name
from citeframe.plans import analytics
from citeframe.sources.tables import read_table
from tests.conftest import shuffled

SHAPE = ("source_file string, record_no bigint, PMID struct<_VALUE: bigint>, Article struct<AuthorList: struct<Author: array<"
         "struct<LastName: string, ForeName: string, Initials: string, CollectiveName: string, Identifier: struct<_Source: "
         "string, _VALUE: string>, AffiliationInfo: array<struct<Affiliation: string>>>>>>")


def planted(draw):
    """Records of invented persons; a fifth of them share one surname, and spellings vary."""
    surnames = ["Müller"] + [f"Sur{chr(97 + n // 26)}{chr(97 + n % 26)}" for n in range(60)]
    leaders = [("Lead" + chr(97 + n), "Ada", f"Institute {n}") for n in range(20)]
    persons = []
    for n in range(150):
        lead = draw.randrange(20)
        given = "".join(draw.choice("abdeiklmnorstu") for _ in range(6)).title()
        persons.append((surnames[0] if n % 5 == 0 else draw.choice(surnames), given, lead, f"X-{n}" if n % 3 == 0 else None))
    records, truth = [], {}
    for number in range(900):
        who = draw.randrange(150)
        surname, given, lead, identifier = persons[who]
        if draw.random() < 0.3:
            surname = surname.replace("ü", "u").upper()
        fore = given[0] if draw.random() < 0.2 else given
        shown = ("ID", identifier) if identifier and draw.random() < 0.5 else None
        place = None if draw.random() < 0.2 else [(leaders[lead][2],)]
        records.append(("f", number, (number,), (([(surname, fore, given[0], None, shown, place),
                                                   (leaders[lead][0], "Ada", "A", None, None, [(leaders[lead][2],)])],),)))
        truth[number] = who
    return records, truth


def test_planted_persons_are_found(spark):
    records, truth = planted(random.Random(3))
    rows = author_identities(spark.createDataFrame(records, SHAPE)).where("author_index = 1").collect()
    assert len(rows) == len(records)
    found = Counter((row.person_id, truth[row.record_no]) for row in rows)

    def pairs(counts):
        return sum(n * (n - 1) // 2 for n in counts)
    both = pairs(found.values())
    precision = both / pairs(Counter(row.person_id for row in rows).values())
    recall = both / pairs(Counter(truth.values()).values())
    assert precision > 0.97 and recall > 0.8, (precision, recall)


def test_every_entry_has_one_person_and_identifiers_stay_apart(spark, odd_dir):
    citations = read_table(spark, odd_dir, "citations")
    found = analytics.author_identities(spark, odd_dir).checkpoint()
    people = citations.dropDuplicates(["source_file", "record_no"]).select(
        "source_file", "record_no", F.posexplode("Article.AuthorList.Author").alias("at", "a")).where("a IS NOT NULL") \
        .select("source_file", "record_no", (F.col("at") + 1).alias("author_index"), "a.Identifier").checkpoint()
    assert found.where("person_id IS NULL").count() == 0
    both = people.join(found, ["source_file", "record_no", "author_index"])
    assert both.count() == people.count() == found.count()
    named = both.where("Identifier._VALUE IS NOT NULL").groupBy("person_id").agg(F.count_distinct("Identifier").alias("n"))
    assert named.where("n > 1").count() == 0


def test_long_addresses_are_not_shuffled(spark):
    """Two copies of each record, with an invented address of 20,000 letters."""
    author = ("Sur", "Given", "G", None, None, [("Institute " * 2000,)])
    records = [("f", number, (number,), (([author, author],),)) for number in (1, 2, 1, 2)]
    citations = spark.createDataFrame(records, SHAPE)
    evidence = author_evidence(citations)
    assert shuffled(evidence.select("entry", F.explode("keys").alias("key")).groupBy("key").count(), "dataSize") < 20_000
    assert evidence.count() == 4
    assert len({row.person_id for row in author_identities(citations).collect()}) == 1


def test_names_without_marks(spark):
    row = spark.createDataFrame([("O'Brien-Łøžek É",)], "name string").select(plain_name(F.col("name"))).first()
    assert row[0] == "obrienlozek e"
