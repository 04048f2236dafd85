"""Incremental maintenance: a small committed table store and the Structured Streaming
jobs that keep the archive, its statistics and the text-log layout up to date."""
