"""Readers and writers: the landed tables, citation XML, trial JSON pages, paged
URLs and CSV."""
