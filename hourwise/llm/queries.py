"""Jobs over the text tables of one folder, each `(spark, folder) -> DataFrame`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.llm import (
    mixing,
    neighbours,
    packing,
    repeats,
    resampling,
    similar,
    source_audit,
    token_counts,
    token_files,
    toxicity,
)
from hourwise.llm.storage import new_folder, table

WORD_END = 1
TEXT_END = 0
CONTEXT_TOKENS = 1024


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes when documents are packed into sequences of 1024 tokens."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return packing.pack_documents(documents, tokenizer("byte_bpe_50k.json"), TEXT_END).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "sequence_tokens"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix by source weights takes each document, and the words that makes."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(documents).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as read back from flat token files: where each starts, its length and checksum."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    out = new_folder(spark, "token-files")
    token_files.write_token_files(documents, out, tokenizer("word_bpe_49k.json"), WORD_END)
    return token_files.read_token_files(spark, out).select("doc_id", "start", "n_tokens", "ids_crc32")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 or more words that occur elsewhere."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    kept = repeats.remove_repeats(documents)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, by a model that has seen none of the held-out third's labels."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(documents, table(spark, folder, "labels"))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding by id, among all others."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters or more of their five-word shingles."""
    return similar.group_similar(table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1024 tokens."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(documents, tokenizer("byte_bpe_50k.json"), CONTEXT_TOKENS)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's likeness to the benchmark texts, and the twentieth drawn by it."""
    return resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language diverge in their words, and each one's marked terms."""
    return source_audit.audit_sources(table(spark, folder, "documents"))
