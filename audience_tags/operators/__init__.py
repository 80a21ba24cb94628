"""DataFrame-to-DataFrame steps of the tagging, profile and export jobs."""
