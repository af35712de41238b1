"""citeframe: turn nested bibliographic citation records and paged clinical-trial
search results into analysis-ready tables with Spark's DataFrame API.

Layout:

* ``sources``   -- readers and writers: citation XML (files or record text), trial
  JSON pages, paged URLs, CSV with and without a saved schema.
* ``functions`` -- Column-to-Column helpers: array flattening and joining, lookups,
  identifier building, ASCII stripping, publication-date repair.
* ``operators`` -- DataFrame-to-DataFrame steps: the author table, explodes and
  regroups, search by subject heading, profiling, revision history, co-author
  components, heading suggestion.
* ``plans``     -- end-to-end jobs over a folder of tables, one function per job.
* ``streaming`` -- incremental versions of the ingestion jobs.
"""

__version__ = "0.1.0"
