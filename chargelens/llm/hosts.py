"""Quality rules for documents, judged together with the host they come from.

Rules measure each text on its own.  A single odd document says little, so the
share of failing documents is taken per host and drawn towards the share that
hosts have in general: a Beta prior fitted to all hosts, which matters most for
hosts with few documents.  A document that breaks one of the softer rules is
dropped only where its host has a record of failures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens.operators.registry import broadcast_if_small
from chargelens.session import run_path
from chargelens.sources.parquet_tables import read_published, replace_table

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
MAX_SYMBOL_PERCENT = 10
MAX_DUPLICATE_LINE_PERCENT = 30
MAX_HOST_FAILURE_RATE = 0.05

SPACE = r"[ \x09-\x0D]"
NOT_SPACE = r"[^ \x09-\x0D]"


def repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur at least twice, from the fingerprints of all windows in text order."""
    placed = F.sort_array(F.transform(windows, lambda name, i: F.struct(name.alias("name"), i.alias("at"))))
    n = F.size(windows)
    twins = F.zip_with(
        F.slice(placed, 1, n - 1), F.slice(placed, 2, n - 1),
        lambda a, b: F.when(a["name"] == b["name"], F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>")),
    )
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
    return F.aggregate(
        F.array_sort(F.array_distinct(F.flatten(twins))), start,
        lambda done, at: F.struct((at + REPEAT_WINDOW).alias("end"), (done["words"] + at + REPEAT_WINDOW - F.greatest(at, done["end"])).alias("words")),
        lambda done: done["words"],
    )


def text_signals(docs: DataFrame, host: str = "source") -> DataFrame:
    """doc_id, host and the counts that the rules use.  A NULL text counts as empty."""
    text, no_names = F.coalesce(F.col("text"), F.lit("")), F.array().cast("array<bigint>")
    split = docs.select("doc_id", F.col(host).alias("host"), text.alias("text"), F.array_remove(F.split(text, SPACE + "+"), "").alias("words"))
    n = F.size("words")
    # Each window is named by hashing its words in place; "words" is read twice here, so it is computed once per row.
    windows = F.when(n > REPEAT_WINDOW, F.transform(F.sequence(F.lit(1), n - (REPEAT_WINDOW - 1)), lambda i: F.xxhash64(F.slice("words", i, REPEAT_WINDOW)))).otherwise(no_names)
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(NOT_SPACE))
    counted = split.select(
        "doc_id", "host", n.cast("long").alias("n_words"),
        (F.char_length("text") - F.regexp_count("text", F.lit(SPACE))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("lines"), windows.alias("windows"),
    )
    return counted.select(
        "doc_id", "host", "n_words", "word_chars", "n_symbols", F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"), repeated_words(F.col("windows"))).otherwise(0).cast("long").alias("n_repeat_words"),
    )


def judge_documents(docs: DataFrame, host: str = "source", max_host_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """Every document with its signals, base_failed, rule_failed, host_failure_rate and kept.

    ``base_failed``: under 20 words, or over 30% of the words in 8-word windows that repeat.  ``rule_failed``: that, or
    over 10% symbols, or over 30% repeated lines.  ``kept``: neither, or only a softer rule on a host whose shrunk
    failure rate is at most ``max_host_rate``.  Documents without a host are judged by the rate of all hosts.
    """
    spark = docs.sparkSession
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    soft = (100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * F.col("word_chars")) | (100 * F.col("n_dup_lines") > MAX_DUPLICATE_LINE_PERCENT * F.col("n_lines"))
    replace_table(text_signals(docs, host).withColumn("base_failed", base).withColumn("rule_failed", base | soft), path := run_path(spark, "text_signals"))
    signals = read_published(spark, path)
    hosts = signals.where("host is not null").groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("rule_failed").cast("long")).alias("failed"))
    rate = F.col("failed") / F.col("n")
    seen = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread"), F.avg(1 / F.col("n")).alias("noise")).first()
    mean = seen["mean"] or 0.0
    chance = mean * (1 - mean)
    spread = max((seen["spread"] or 0.0) - chance * (seen["noise"] or 0.0), 1e-6)
    strength = max(chance / spread - 1, 1.0)  # of the prior, in documents
    rates = hosts.select("host", ((F.col("failed") + mean * strength) / (F.col("n") + strength)).alias("host_failure_rate"))
    judged = signals.join(broadcast_if_small(rates), "host", "left").withColumn("host_failure_rate", F.coalesce("host_failure_rate", F.lit(mean)))
    return judged.withColumn("kept", ~F.col("base_failed") & (~F.col("rule_failed") | (F.col("host_failure_rate") <= max_host_rate)))
