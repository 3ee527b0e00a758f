"""The operators applied to whole tables, as functions of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm import (
    archives, decontamination, html, language, packing, pieces, scoring, search, simhash, toxicity,
)
from adfunnel.llm.texts import fold, staged


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them are held out of training."""
    docs = _table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = language.fit_languages(docs.where(~held_out))
    return language.with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth of the labels are held out of training."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    return toxicity.with_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash of every document and the first document of its near-duplicate group."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    prints = staged(simhash.with_fingerprint(docs).drop("text"), "simhash")
    return simhash.with_component(prints).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark passages that each document repeats."""
    benchmark = decontamination.prepare_benchmark(_table(spark, tables_dir, "benchmark"))
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return decontamination.with_contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens in sequences of 1024, with a checksum of each piece."""
    return packing.pack(_table(spark, tables_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable a language model finds each document; a fifth are held out of training."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 1
    model = scoring.fit_scores(docs.where(~held_out))
    return scoring.with_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to archives and read back, with its payload's length and digest."""
    index = archives.write_archives(_table(spark, tables_dir, "pages"))
    return archives.read_records(index).select(
        F.col("record").cast("long").alias("page_id"), "payload_bytes",
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"), "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return html.with_page_text(_table(spark, tables_dir, "pages")).select("page_id", "text")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return search.search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded in pieces and decoded again, as digests of the ids and the text."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = pieces.encode_texts(docs).select("doc_id", "tokens")
    return pieces.decode_tokens(encoded).select(
        "doc_id", pieces.token_count("tokens").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
