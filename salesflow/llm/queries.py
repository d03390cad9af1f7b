"""Corpus jobs over a folder of tables: each applies one operator to the whole table it is meant for."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import bpe, decontamination, exact_dedup, language, licenses, paragraphs, personal_data, quality, sharding, simhash, stretches

RANK_FILE = "byte_bpe_50k.tiktoken"
#: A document is kept if its quality score is at least this.
GOOD_ENOUGH = 0.3
SHARDS = 40


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that no model learns from; ids that are null are held out too."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def rank_file(tokenizer_dir: str | None = None) -> bytes:
    return bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of its group of equal texts."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents")).drop("key")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with their places."""
    docs, benchmark = table(spark, folder, "documents"), table(spark, folder, "benchmark")
    return decontamination.benchmark_overlaps(docs, benchmark).drop("key")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by models fitted on the ids that are not held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    models = language_models(docs)
    return language.predict_language(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), models).drop("text")


def language_models(docs: DataFrame) -> language.PieceModels | None:
    """Models of the languages that label the documents whose ids are not held out."""
    return language.fit_models(
        docs.filter(~held_out(F.col("doc_id"))), "text", "lang", "doc_id", language.vocabulary_pieces()
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to."""
    return encoded_digests(table(spark, folder, "documents"))


def encoded_digests(docs: DataFrame) -> DataFrame:
    encoded = bpe.with_token_ids(docs.select("doc_id", "text"), rank_file()).select("doc_id", "tokens.*")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a network fitted on the labels of ids that are not held out."""
    docs, labels = table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels")
    learned = ~held_out(F.col("doc_id"))
    network = quality.fit_network(docs.filter(learned), labels.filter(learned))
    return quality.score_quality(docs, network).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_ENOUGH).cast("int").alias("predicted")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that occur in several places of the corpus, and which of them to remove.

    Rows with a ``paragraph`` are whole paragraphs that repeat in the same or similar words; rows with a
    ``first_word`` are runs of words that documents share whatever paragraphs they stand in.
    """
    docs = table(spark, folder, "documents")
    return paragraphs.repeated_paragraphs(docs).unionByName(stretches.repeated_stretches(docs), allowMissingColumns=True)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in documents."""
    return licenses.find_licenses(table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the plain cases, and all spans as text."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    plain = F.filter("spans", lambda s: s["plain"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(listed(plain), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in a uniform shuffle with even row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return sharding.assign_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
