"""From raw documents to token ids: drop bad texts and copies, then encode what is left.

Each stage takes the documents that the stage before kept and returns those that it keeps, in
the same columns; the last returns token ids. ``run`` applies all stages, with a Parquet table
between any two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fragledger.llm import decontaminate, jobs, language, neardup, quality, tokens
from fragledger.llm.runtime import bounded_batches, stored
from fragledger.sources.tables import read_table

# A document stays if at least this share of its words is in its main language, and this many
# times the share that an even mix of all learned languages would have.
LEAST_LANGUAGE_SHARE = 0.5
OVER_EVEN_MIX = 1.25


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier, learned from the labelled ones, predicts to be bad."""
    bounded_batches(spark)
    model = jobs.quality_model(docs, read_table(spark, folder, "labels"))
    return docs.where(quality.quality_score(F.col("text"), model) >= jobs.LEAST_QUALITY)


def keep_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, and those with no main language. If no document names its
    language, all that have letters stay."""
    bounded_batches(spark)
    field = language.train(docs.where(~jobs.held_out()))
    if not field.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.language_of(F.col("text"), field)
    n = len(field.languages)
    least = max(LEAST_LANGUAGE_SHARE, OVER_EVEN_MIX / n) if n > 1 else 0.0
    return docs.where(F.when(found["lang_pred"] != language.UNDETERMINED, found["score"]) >= least)


def with_row_key(docs: DataFrame) -> DataFrame:
    """The documents with a ``row`` key of id and text, which is never null."""
    return docs.withColumn("row", F.xxhash64("doc_id", "text"))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each class of near-duplicates, that with the smallest id. Different texts
    under one id are judged each for itself."""
    rows = with_row_key(docs)
    classes = neardup.near_duplicates(rows, "row").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row")
    chosen = stored(classes.join(rows.select("row", "doc_id").distinct(), "row")
                    .groupBy("class_id").agg(first).select("row"), "chosen")
    repeated = stored(rows.groupBy("row").count().where("count > 1").select("row"), "repeated")
    kept = rows.join(chosen, "row", "left_semi")
    return (kept.join(repeated, "row", "left_anti")
            .unionByName(kept.join(repeated, "row", "left_semi").dropDuplicates(["row"]))
            .select(docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item."""
    rows = with_row_key(docs)
    found = decontaminate.contamination(rows, read_table(spark, folder, "benchmark"), "row")
    leaked = stored(found.where("n_hit > 0").select("row").distinct(), "contaminated")
    return rows.join(leaked, "row", "left_anti").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, ids, n_tokens): the byte-level BPE token ids of every document."""
    return tokens.encode(docs, jobs.byte_bpe_file()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_language),
    ("near_duplicates", keep_one_of_each_class),
    ("benchmark_overlap", drop_contaminated),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"stage-{name}")
    return docs
