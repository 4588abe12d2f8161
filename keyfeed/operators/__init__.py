"""Operators: DataFrame-to-DataFrame transforms of the ingest and the load."""
