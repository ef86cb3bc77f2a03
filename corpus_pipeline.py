"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. All but the last return
documents with the columns they came with.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/packed")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.llm import mixing, packing, repeats, similar, toxicity
from hourwise.llm.queries import TEXT_END, tokenizer
from hourwise.llm.storage import stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on those with labels, doesn't reject."""
    model = toxicity.train(docs, table(spark, sf_dir, "labels"))
    rows = docs.select("text", F.struct("*").alias("row"))
    return toxicity.score_toxicity(rows, model).where("predicted = 0").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are three quarters alike."""
    return similar.drop_similar(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that also stand elsewhere; the others' texts stay as they are.

    What is left of a text keeps its line breaks. Null and empty texts stay."""
    rows = docs.select("text", F.struct("*").alias("row"))
    kept = repeats.remove_repeats(rows, own_space=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    new = {"text": text, "n_chars": F.when(F.col("n_removed") > 0, F.char_length("kept")).otherwise(F.col("row.n_chars")).cast("long")}
    return kept.select(*[new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns])


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_copies(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 1024 tokens: the ids of each piece of each document, and where they go."""
    return packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), TEXT_END, keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_by_source),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` of a folder; each result is written before the next stage reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
