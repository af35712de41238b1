"""End-to-end jobs.  Each function takes a session and the folder holding the
landed tables (``citations.parquet``, ``citation_records.parquet``...) and
returns the job's result as a DataFrame; jobs that persist output write it
under the session's shared checkpoint folder."""
