"""The cleaning pipeline for training corpora: documents in, a weighted mix of clean documents out.

``STAGES`` lists its steps in order.  Each takes ``(spark, docs, data_dir)`` and returns the documents it keeps, in the
columns of ``docs``; the last adds how often the mix takes each document.  Every step works on all that the step before
kept, and is written out and read back, so that a lost executor costs at most one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargelens.llm import decontamination, mixing, near_duplicates, personal_data, quality
from chargelens.session import run_path
from chargelens.sources.parquet_tables import read_published, replace_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.drop_poor(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold passages of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.mask_personal_data(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents so that sources come near their target weights; ``copies`` says how often each is taken."""
    return mixing.taken_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        replace_table(stage(spark, docs, data_dir), path := run_path(spark, "pipeline", name.replace(" ", "_")))
        docs = read_published(spark, path)
    return docs
