"""DataFrame-to-DataFrame steps over nested citations, trial rows and their
derived tables."""
