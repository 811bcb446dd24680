"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, as a table reread
from Parquet.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltag.llm import decontamination, language_id, sequence_packing, simhash_dedup, span_dedup
from reeltag.llm.tokenization import tokenizer_path
from reeltag.session import saved
from reeltag.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be recognised: null texts and those without letters.

    Languages are learned from the labelled rows.  Without any, letters alone decide.
    """
    model = language_id.train(language_id.training_runs(docs))
    if not model.labels:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return (language_id.predict(docs, model).where(F.col("lang_pred") != language_id.UNKNOWN)
            .drop("lang_pred", "score"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = simhash_dedup.near_duplicate_groups(docs, shingle=3, max_bits=3)
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut repeated passages from all documents but the first, and drop texts of which nothing is left."""
    cut = span_dedup.remove_repeated_passages(docs)
    left = cut.where((F.col("removed_chars") == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    leaks = decontamination.find_items(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(saved(leaks, "benchmark_leaks"), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 2048 tokens."""
    return sequence_packing.pack_pieces(sequence_packing.token_pieces(docs, tokenizer_path()))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
