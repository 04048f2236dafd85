"""Corrections of the archive: matches uploaded under several ids, and failed documents that a
later fetch can replace."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragledger.functions.text import json_object
from fragledger.operators.parse import accepted, type_documents
from fragledger.session import cut_lineage
from fragledger.sources.match_logs import first_fetches

# A JSON text's strings, its numbers, and what stands between them.
JSON_TOKENS = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][0-9.eE+-]*+|[^"0-9-]++'


def same_json(value: Column) -> Column:
    """Text of a VARIANT that is equal for equal JSON values: keys are sorted, and numbers are
    written alike however the document wrote them."""
    def plain(token: Column) -> Column:
        number = token.try_cast("double")
        whole = (number == F.floor(number)) & (F.abs(number) < 1e18)
        return F.when(token.rlike(r"^-?[0-9].*[.eE]"), F.when(whole, number.cast("bigint").cast("string"))
                      .otherwise(number.cast("string"))).otherwise(token)

    tokens = F.regexp_extract_all(F.to_json(value), F.lit(JSON_TOKENS), F.lit(0))
    return F.array_join(F.transform(tokens, plain), "")


def reuploaded_matches(typed: DataFrame, logs: DataFrame) -> DataFrame:
    """(id, original_id, uploads) of each accepted log with players: the smallest id among the
    logs whose players objects are equal, and the number of these logs.

    Only logs whose typed players are equal have their JSON, from the fetches ``logs``, compared.
    """
    played = accepted(typed).where("n_players > 0").select("id", F.xxhash64("players").alias("typed"))
    repeated = played.groupBy("typed").count().where("count > 1")
    alike = played.join(repeated, "typed", "left_semi").select("id")
    players = F.try_variant_get(json_object(F.col("json"), ("players",)), "$.players", "variant")
    digests = cut_lineage(first_fetches(logs.join(alike, "id", "left_semi"))
                          .select("id", F.sha2(same_json(players), 256).alias("digest")), "players")
    matches = digests.groupBy("digest").agg(F.min("id").alias("original_id"),
                                            F.count(F.lit(1)).alias("uploads"))
    return (played.join(digests.join(matches, "digest"), "id", "left")
            .select("id", F.coalesce("original_id", "id").alias("original_id"),
                    F.coalesce("uploads", F.lit(1)).cast("bigint").alias("uploads")))


def unusable(typed: DataFrame) -> DataFrame:
    """(id, reason) of documents that are refused, or that only report a failure."""
    reason = F.coalesce("reason", F.when(F.col("success") == "false", "failure"))
    return typed.select("id", reason.alias("reason")).where("reason IS NOT NULL")


def first_usable(fetches: DataFrame) -> DataFrame:
    """(id, json, time) of each id's first usable document among ``fetches``; ids without one are left out.

    A filter on typed columns would be moved below the typing step and repeat its work for every use
    of a value, so unusable documents are passed over while the first one is chosen.
    """
    usable = F.when(F.expr("reason IS NULL AND NOT success <=> 'false'"), F.struct("time", "json"))
    return (type_documents(fetches).groupBy("id").agg(F.min(usable).alias("f")).where("f IS NOT NULL")
            .select("id", "f.json", "f.time"))


def repairs(typed: DataFrame, logs: DataFrame) -> DataFrame:
    """Typed documents, with their JSON, that can replace unusable ones of the archive: each
    one's first usable fetch among ``logs``."""
    return cut_lineage(type_documents(first_usable(logs.join(unusable(typed), "id", "left_semi"))), "repairs")
