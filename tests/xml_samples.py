"""Small invented citation records for the XML tests.

All names, titles and identifiers here are made up for the tests.
"""

from __future__ import annotations

HEADER = ('<?xml version="1.0" encoding="UTF-8"?>\n'
          '<!DOCTYPE MedlineCitationSet PUBLIC "-//TEST//DTD Citation Set//EN" "set.dtd">\n'
          '<MedlineCitationSet>\n')
FOOTER = "</MedlineCitationSet>\n"

# A made-up citation that is dated by its article, has a keyword, and whose
# authors are a person with an identifier and a group.
FULL_CITATION = """<MedlineCitation Status="In-Process" Owner="TEST">
<PMID Version="3">880017</PMID>
<Article PubModel="Electronic">
<Journal>
<ISSN IssnType="Electronic">9911-0042</ISSN>
<JournalIssue CitedMedium="Internet"><PubDate><MedlineDate>2018 Nov-Dec</MedlineDate></PubDate></JournalIssue>
<Title>Tidal Glass Letters</Title>
</Journal>
<ArticleTitle>Slow cooling of harbour glass</ArticleTitle>
<AuthorList CompleteYN="N">
<Author ValidYN="Y"><LastName>Quillfeather</LastName><ForeName>Ottoline</ForeName><Initials>O</Initials>
<Suffix>Jr</Suffix><Identifier Source="REG">77-x</Identifier></Author>
<Author ValidYN="Y"><CollectiveName>Harbour Glass Group</CollectiveName></Author>
</AuthorList>
<ArticleDate DateType="Electronic"><Year>2019</Year><Month>02</Month><Day>7</Day></ArticleDate>
</Article>
<MedlineJournalInfo><Country>Norway</Country></MedlineJournalInfo>
<MeshHeadingList>
<MeshHeading><DescriptorName UI="D900002" MajorTopicYN="Y">Glass</DescriptorName></MeshHeading>
<MeshHeading><DescriptorName UI="D900001" MajorTopicYN="N">Tides</DescriptorName></MeshHeading>
</MeshHeadingList>
<KeywordList Owner="NOTNLM"><Keyword MajorTopicYN="N">annealing</Keyword></KeywordList>
</MedlineCitation>
"""

FULL_CITATION_SHARED = {
    "Year": "2019", "PMID": "880017_3", "Journal_ISSN": "Electronic_9911-0042",
    "Article_Title": "Slow cooling of harbour glass", "Journal_Title": "Tidal Glass Letters",
    "Journal_Publish_Date": "2019-02-07", "Journal_Country": "Norway",
    "Mesh_Headings": "D900002|D900001", "Keywords": "annealing",
}
FULL_CITATION_AUTHORS = [
    {"LastName": None, "ForeName": None, "Suffix": None, "Author_Identifier": None},
    {"LastName": "Quillfeather", "ForeName": "Ottoline", "Suffix": "Jr", "Author_Identifier": "REG_77-x"},
]


def citation(pmid: int, *, title: str = "A title", year: str = "2001", version: str = "1",
             extra: str = "", authors: str | None = None, keywords: str = "") -> str:
    authors = authors if authors is not None else (
        '<AuthorList><Author><LastName>Doe</LastName><Initials>J</Initials></Author></AuthorList>')
    return (f'<MedlineCitation Status="MEDLINE" Owner="TEST">\n<PMID Version="{version}">{pmid}</PMID>\n'
            f'<Article><Journal><JournalIssue><PubDate><Year>{year}</Year></PubDate></JournalIssue>'
            f'<Title>J</Title></Journal><ArticleTitle>{title}</ArticleTitle>{authors}{extra}</Article>\n'
            f'{keywords}</MedlineCitation>\n')
