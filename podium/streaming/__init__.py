"""Structured Streaming versions of the curation and running tallies."""
