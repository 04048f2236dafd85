"""Vanity profile URL history and profile URL requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fragledger.sources.tables import read_table


def read_vanity_urls(spark: SparkSession, folder: str) -> DataFrame:
    """(steam_id, url, time) claims of custom profile URLs."""
    return read_table(spark, folder, "vanity_urls").select("steam_id", "url", "time")


def read_profile_requests(spark: SparkSession, folder: str) -> DataFrame:
    """(request_id, url, requested_at) profile URLs to resolve."""
    return read_table(spark, folder, "profile_requests").select("request_id", "url", "requested_at")
