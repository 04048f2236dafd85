"""DataFrame operators: parsing and validation, per-match views, aggregates, rankings,
lookups, search and incremental merges."""
