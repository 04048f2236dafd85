"""Ingest planning: what to fetch next, what is missing and what to re-extract, all
computed as queries over the archive, the listing responses and the landed zips."""
