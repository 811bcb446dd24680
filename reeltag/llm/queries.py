"""The corpus operators applied to the tables of one data folder.

Each function reads whole tables and returns its operator's result, with texts
and token lists replaced by their lengths and checksums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltag.llm import (decontamination, importance_resampling, language_id, license_scan, merkle_manifest,
                         quality_model, quality_rules, sequence_packing, simhash_dedup, span_dedup,
                         text_fingerprints, token_files)
from reeltag.llm.tokenization import tokenizer_path
from reeltag.session import work_dir
from reeltag.sources.tables import read_table


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most 3 bits.

    Returns doc_id, the fingerprint as 16 hex digits and the group's smallest doc_id.
    """
    groups = simhash_dedup.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")


def edited_text_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy, and compare it with the copy and its neighbour."""
    compared = text_fingerprints.edited_fingerprints(read_table(spark, data_dir, "documents"))
    return compared.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        *[text_fingerprints.as_text(F.col(c)).alias(c) for c in ("fingerprint", "edited_fingerprint")],
        "near_edited", "near_next")


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find licence names and notices in every document.

    n_base, first_word, last_word and base_labels cover the plain licence names;
    labels also holds the notices of particular versions; score is the best
    share of a notice's words found in place.
    """
    found = license_scan.find_notices(read_table(spark, data_dir, "documents"))
    names = [n.label for n in license_scan.NAMES]
    base = F.filter("matches", lambda m: m["label"].isin(names))

    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    places = F.transform("base", lambda m: m["place"])
    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        labels(F.col("base")).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["coverage"])), F.lit(0.0)).alias("score"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to compressed files and list what the files hold."""
    folder = work_dir(spark, "token_files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer_path())
    read = token_files.read_token_files(spark, folder)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 2048 and list each piece's place."""
    pieces = sequence_packing.token_pieces(read_table(spark, data_dir, "documents"), tokenizer_path())
    digests = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return sequence_packing.pack_pieces(digests)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; a third of the documents is held out of training."""
    docs = read_table(spark, data_dir, "documents", ("doc_id", "text", "lang"))
    held_out = language_id.held_out(F.col("doc_id"))
    model = language_id.train(language_id.training_runs(docs.where(~held_out)))
    return (language_id.predict(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with passages that repeat across them cut from every text but the first."""
    return span_dedup.remove_repeated_passages(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, with their similarity and place."""
    return decontamination.find_items(read_table(spark, data_dir, "documents"),
                                      read_table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by a language model of the documents labelled good and not toxic."""
    labels = read_table(spark, data_dir, "labels")
    return quality_model.classify_quality(read_table(spark, data_dir, "documents"),
                                          labels.where("quality = 1 AND toxic = 0"))


def tamper_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every document's place in a manifest of the table, after about one in seven got a wrong n_chars.

    Documents form one tree per language.  The digests and proofs are those of
    the true rows; folded_root follows from what a reader of the changed rows would see.
    """
    docs = read_table(spark, data_dir, "documents")
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = [*values[:3], F.col("n_chars") + 1, values[4]]
    picked = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaves = docs.select("doc_id", F.col("lang").alias("group"), merkle_manifest.record_digest(values).alias("digest"),
                         F.when(picked, merkle_manifest.record_digest(changed)).alias("changed"))
    proved = merkle_manifest.manifest(leaves, [F.col("doc_id"), F.col("digest")])
    seen = F.coalesce("changed", "digest")
    return proved.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(F.array_join("siblings", ""), 256).alias("proof_sha256"),
        merkle_manifest.fold(seen, F.col("siblings")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def benchmark_like_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of the documents, preferring those whose words and word pairs resemble the benchmark's."""
    drawn = importance_resampling.draw_like(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def documents_by_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count symbols and repeats in every document; keep those that are long and varied enough and no outliers."""
    judged = quality_rules.judge(read_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & ~F.col("outlier")).alias("kept"), "distance")
