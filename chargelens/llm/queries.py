"""Corpus jobs over whole tables: each takes ``(spark, data_dir)`` and returns one row per document or page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelens.llm import (
    decontamination, divergence, hosts, language, licenses, manifest, mixing, near_duplicates, page_text, personal_data, quality, repeats, toxicity
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _remainder(divisor: int):
    """A fixed split of the documents: the CRC-32 of the id as text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    return mixing.mix_sources(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat a passage of a benchmark item, and which items."""
    found = decontamination.benchmark_overlaps(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat a 50-word passage of an earlier document, and a digest of the rest."""
    cut = repeats.remove_repeats(table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from three quarters of the labels."""
    docs = table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, table(spark, data_dir, "labels"), _remainder(4) != 2)
    return scored.select("doc_id", (_remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled ones."""
    found = language.identify_languages(table(spark, data_dir, "documents"), _remainder(3) != 1)
    return found.select("doc_id", (_remainder(3) == 1).alias("held_out"), "lang_pred", "score")


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text signals of each document and whether the rules, with its source's record, keep it."""
    judged = hosts.judge_documents(table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_failure_rate")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data stands in each document: counts by kind, a digest of the known formats, and all spans."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("known", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, personal_data.KINDS), F.sha2(personal_data.joined_spans(F.col("known")), 256).alias("base_sha256"),
        personal_data.joined_spans(F.concat("known", "learned")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good, and whether it is kept."""
    scored = quality.score_quality(table(spark, data_dir, "documents"))
    return scored.select("doc_id", "score", (F.col("score") >= quality.MIN_SCORE).alias("kept"))


def near_duplicates_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of each document."""
    return near_duplicates.near_duplicate_classes(table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return page_text.extract_main_text(table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in the dataset's tree of hashes, with a fifth of the texts altered in letter case to show that it is noticed."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    received = F.when(_remainder(5) == 0, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    checked = manifest.check_documents(table(spark, data_dir, "documents"), received)
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the vocabulary of each source is from the others of its language, and what stands out in it."""
    return divergence.source_divergence(table(spark, data_dir, "documents"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document names."""
    found = licenses.find_licenses(table(spark, data_dir, "documents"))
    at = F.transform("stated", lambda x: x["at"].cast("long"))
    base, more = licenses.stated_labels(F.col("stated")), F.transform("recognised", lambda x: x["label"])
    best = F.coalesce(F.array_max(F.transform("recognised", lambda x: x["share"])), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("stated").cast("long").alias("n_base"), F.array_min(at).alias("first_word"), F.array_max(at).alias("last_word"),
        F.array_join(base, ",").alias("base_labels"), F.array_join(F.array_sort(F.array_distinct(F.concat(base, more))), ",").alias("labels"),
        F.when(F.size("stated") > 0, 1.0).otherwise(best).alias("score"),
    )
