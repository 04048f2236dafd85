"""fragledger: match-log archive and statistics for a two-team, nine-class game, on Spark.

The library ingests fetched match documents and zipped text logs, validates and types
each document once, and derives per-player charge statistics, name usage, per-map
totals, leaderboards, lookups and name search, in batch or incrementally.
Every operator takes and returns DataFrames.
"""

__version__ = "0.1.0"
