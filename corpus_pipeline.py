"""From crawled documents to packed training sequences.

``STAGES`` are functions of (spark, docs, tables_dir).  Each takes all documents that its
predecessor kept, and all but the last return the columns they were given.  Every stage's
result is written to shared storage and read again, so a lost executor or a stopped run
costs one stage at most.  Null and empty texts carry no language and go in the first
stage; an empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm import decontamination, language, packing, simhash, toxicity
from adfunnel.llm.texts import staged

BROADCAST_IDS = 4_000_000  # the most doc_ids (8 bytes each) sent to every executor


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts in which no language can be told, as those without a letter.

    If no document names its language there is nothing to learn from, and every text with a letter stays.
    """
    model = language.fit_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.with_language(docs, model, language="_language", score="_certainty")
    return found.where(F.col("_language") != language.UNDETERMINED).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that are more likely toxic than not."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = toxicity.fit_toxicity(docs, labels)
    found = toxicity.with_toxicity(docs, model, score="_toxicity", predicted="_toxic")
    return found.where(F.col("_toxic") == 0).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates.

    Rows that share a doc_id are one document, of which one row stays; a row without a
    doc_id stays.
    """
    prints = staged(simhash.with_fingerprint(docs.select("doc_id", "text")).drop("text"), "simhash")
    first = F.max(F.col("component_id") == F.col("doc_id"))
    found = staged(simhash.with_component(prints).groupBy("doc_id").agg(
        first.alias("first"), F.count("*").alias("rows")).where("doc_id IS NOT NULL"), "groups")
    others = found.where(~F.col("first")).select("doc_id")
    if others.count() <= BROADCAST_IDS:  # else the texts are shuffled to meet the ids
        others = F.broadcast(others)
    kept = docs.join(others, "doc_id", "left_anti")
    repeated = found.where("first AND rows > 1").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that repeat a passage of the benchmark."""
    benchmark = decontamination.prepare_benchmark(spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    found = decontamination.with_contamination(docs, benchmark, words="_words", hits="_hits", items="_items")
    return found.where(F.col("_hits") == 0).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining texts into sequences of 1024 tokens, a row per piece."""
    return packing.pack(docs)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
