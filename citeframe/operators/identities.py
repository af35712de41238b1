"""Tell authors who share a name apart, and bring one person's spellings together.

Two author entries are taken for one person when two pieces of evidence agree: the
surname with the full given name, the institution, and the senior (last) author of the
record.  An identifier or an e-mail address settles the matter alone, and entries with
different identifiers are never one person.  An entry with initials only joins a full
name if no other full name there fits.

No two entries are compared.  Each entry writes down its evidence as keys, entries meet
on equal keys, and a key always holds more than a name, so a very common surname is
spread over as many keys as it has persons and places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeframe.operators.components import connected_components
from citeframe.operators.records import RECORD_KEY
from citeframe.session import checkpoint_dir

# Latin letters with marks and the plain letters they are also written with.
MARKED = "àáâãäåāçćčèéêëēęěìíîïīłñńňòóôõöøōřśšșťùúûüūůýÿźžż"
PLAIN = "aaaaaaaccceeeeeeeiiiiilnnnooooooorssstuuuuuuyyzzz"

_EMAIL = r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+"


def plain_name(name: Column) -> Column:
    """``name`` in lower case, without marks on letters, hyphens and other signs."""
    return F.regexp_replace(F.translate(F.lower(name), MARKED, PLAIN), r"[^\p{L}\p{N} ]", "")


def author_evidence(citations: DataFrame) -> DataFrame:
    """Every author entry with its position, name, ``identifier``, full ``given`` name and
    evidence ``keys``.

    A key is the kind of evidence and 128 bits of hashes for its text, which may hold a whole
    address.  Copies of a record are dropped last, when their rows are short."""
    people = F.col("Article.AuthorList.Author")
    senior = F.try_element_at(F.filter(people, lambda a: a["LastName"].isNotNull()), F.lit(-1))
    a = F.col("_author")
    rows = citations.select(
        "source_file", "record_no", F.col("PMID._VALUE").alias("pmid"), senior.alias("_senior"),
        F.posexplode(people).alias("_at", "_author")).where(a.isNotNull())
    given = F.split(F.trim(plain_name(a["ForeName"])), " +")[0]
    address = F.array_join(a["AffiliationInfo"]["Affiliation"], " ")
    email = F.lower(F.nullif(F.regexp_extract(address, _EMAIL, 0), F.lit("")))
    place = F.nullif(F.trim(plain_name(F.regexp_replace(address, rf"(?i)electronic address:|{_EMAIL}", ""))), F.lit(""))
    leader = F.when(F.col("_senior") != a, F.concat_ws(" ", plain_name(F.col("_senior.LastName")), F.left(
        F.col("_senior.Initials"), F.lit(1))))
    parts = rows.select(
        "source_file", "record_no", "pmid", (F.col("_at") + 1).cast("int").alias("author_index"),
        F.coalesce(F.concat_ws(" ", a["LastName"], a["Initials"]), F.lit("")).alias("author_name"),
        F.concat_ws(":", "source_file", "record_no", "_at").alias("entry"),
        F.when(a["Identifier"]["_VALUE"].isNotNull(), F.concat_ws(":", a["Identifier"]["_Source"], a["Identifier"]["_VALUE"]))
        .alias("identifier"),
        plain_name(a["LastName"]).alias("surname"), plain_name(a["CollectiveName"]).alias("group"),
        F.when(F.length(given) > 1, given).alias("given"), F.left(plain_name(a["Initials"]), F.lit(1)).alias("initial"),
        email.alias("email"), place.alias("place"), leader.alias("leader"))

    def key(kind: str, *columns: str) -> Column:
        # Null as soon as a part is missing.
        return F.concat(F.lit(kind), *(F.concat(F.lit("|"), F.col(c)) for c in columns))

    keys = F.array(key("mail", "surname", "email"), key("name and place", "surname", "given", "place"),
                   key("name and leader", "surname", "given", "leader"),
                   key("place and leader", "surname", "initial", "place", "leader"),
                   F.when(F.col("surname").isNull(), key("group", "group")))
    return parts.select("source_file", "record_no", "author_index", "pmid", "author_name", "entry", "identifier", "given",
                        F.transform(F.filter(keys, lambda k: k.isNotNull()), lambda k: F.struct(
                            k.startswith("mail").alias("mail"), F.xxhash64(k).alias("one"), F.xxhash64(F.lit(1), k).alias("two")))
                        .alias("keys")).dropDuplicates([*RECORD_KEY, "author_index"])


def author_identities(citations: DataFrame) -> DataFrame:
    """``source_file, record_no, author_index, pmid, author_name, person_id`` for every
    author entry.

    Entries with an identifier are the person it names.  An entry without one joins them
    if all its evidence points to a single identifier; otherwise it is grouped with the
    other such entries it shares evidence with.  ``person_id`` is the identifier or the
    least entry of the group, so it stays the same when the job runs again.
    """
    checkpoint_dir(citations.sparkSession)
    entries = author_evidence(citations).checkpoint()
    evidence = entries.select("entry", "identifier", "given", F.explode("keys").alias("key"))
    known = evidence.where("identifier IS NOT NULL").groupBy("key").agg(
        F.min("identifier").alias("least"), F.max("identifier").alias("greatest"),
        F.min("given").alias("_given"), F.max("given").alias("_last"))
    # Place and leader alone do not join two different full names.
    fits = F.coalesce((F.col("given") == F.col("_given")) & (F.col("given") == F.col("_last")), F.lit(True))
    open_entries = evidence.where("identifier IS NULL").drop("identifier")
    joined = open_entries.join(known, "key").where(fits | F.col("key.mail")).groupBy("entry").agg(
        F.min("least").alias("person"), F.max("greatest").alias("_other")).where("person = _other").drop("_other").checkpoint()
    rest = open_entries.join(joined, "entry", "left_anti").checkpoint()
    one_name = F.coalesce(F.min("given") == F.max("given"), F.lit(True)) | F.col("key.mail")
    hubs = rest.groupBy("key").agg(
        F.when(one_name, F.min("entry")).otherwise(F.min(F.when(F.col("given").isNull(), F.col("entry")))).alias("b"),
        one_name.alias("one_name"), F.count(F.lit(1)).alias("n")).where("n > 1 AND b IS NOT NULL")
    meeting = rest.join(hubs, "key").where("one_name OR given IS NULL")
    grouped = connected_components(meeting.select(F.col("entry").alias("a"), "b"))
    persons = joined.unionByName(grouped.select(F.col("node").alias("entry"), F.col("component").alias("person")))
    return entries.join(persons, "entry", "left").select(
        "source_file", "record_no", "author_index", "pmid", "author_name",
        F.coalesce("identifier", "person", "entry").alias("person_id"))
