"""Find license statements by the rarest words of known notices and the places they stand at.

The index holds, for each notice, its rarest words with their positions; how
rare a word is comes from all documents.  A notice is a candidate where enough
of its rare words stand at their places relative to each other, give or take a
few inserted words.  It counts if its mandatory phrases stand there too.

Only built-in functions are used.  Documents are read once; what is kept of
each are the places of words that occur in notices at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargelens.llm.license_notices import PHRASES, TEMPLATES
from chargelens.session import run_path
from chargelens.sources.parquet_tables import read_published, replace_table

#: Words of each notice that are looked up, its rarest ones.
RARE_WORDS = 12
#: Share of a notice's rare words that must stand at their places.
MIN_SHARE = 0.5
#: Words that may be inserted or missing within a notice.
SLACK = 8

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_MANDATORY = sorted({p for _, _, phrases in TEMPLATES for p in phrases} | set(PHRASES))
_VOCABULARY = sorted({w for _, wording, _ in TEMPLATES for w in wording.split()} | {w for p in _MANDATORY for w in p.split()})
#: Words of most notices say nothing about which one it is, and are as frequent elsewhere.
_NOTICES_WITH = {w: sum(w in wording.split() for _, wording, _ in TEMPLATES) for w in _VOCABULARY}
_LISTED = [w for w in _VOCABULARY if len(w) > 3 or w in ("mit", "gnu", "fee", "nc")]


def _places(words: Column, marks: Column, phrase: str) -> Column:
    """First words of all places where the phrase stands, looked for around its most telling word."""
    parts = phrase.split()
    k = min((i for i, w in enumerate(parts) if w in _LISTED), key=lambda i: (_NOTICES_WITH[parts[i]], -len(parts[i])))
    here = F.filter(
        marks,
        lambda x: (x["word"] == parts[k]) & (x["at"] >= k) & (F.slice(words, F.greatest(x["at"] - (k - 1), F.lit(1)), F.lit(len(parts))) == F.array(*map(F.lit, parts))),
    )
    return F.transform(here, lambda x: F.struct(F.lit(phrase).alias("phrase"), (x["at"] - k).alias("at")))


def license_marks(docs: DataFrame) -> DataFrame:
    """row, doc_id, n_words, ``marks`` (places of words that notices use) and ``phrases`` (places of mandatory phrases)."""
    # A-Z alone need small letters; what other letters become is never part of a phrase.
    split = docs.select("doc_id", F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), NOT_WORD), "").alias("words"))
    marked = split.select(
        "doc_id", "words", F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))), lambda x: x["word"].isin(_LISTED)).alias("marks")
    )
    phrases = F.concat(*(_places(F.col("words"), F.col("marks"), p) for p in _MANDATORY))
    none = F.array().cast("array<struct<phrase: string, at: int>>")
    return marked.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.size("words").cast("long").alias("n_words"), "marks",
        F.when(F.size("marks") > 0, phrases).otherwise(none).alias("phrases"),
    )


def _notices(spark: SparkSession) -> DataFrame:
    """notice, label and wording of each notice."""
    each = [F.struct(F.lit(i).alias("notice"), F.lit(label).alias("label"), F.lit(wording).alias("wording")) for i, (label, wording, _) in enumerate(TEMPLATES)]
    return spark.range(1).select(F.inline(F.array(*each)))


def _required(spark: SparkSession) -> DataFrame:
    """notice, phrase and place of each notice's mandatory phrases."""
    before = lambda wording, phrase: len(f" {wording} ".split(f" {phrase} ")[0].split())
    each = [
        F.struct(F.lit(i).alias("notice"), F.lit(p).alias("phrase"), F.lit(before(wording, p)).alias("place"))
        for i, (_, wording, phrases) in enumerate(TEMPLATES) for p in phrases
    ]
    return spark.range(1).select(F.inline(F.array(*each)))


def rare_word_index(spark: SparkSession, marked: DataFrame, rare_words: int = RARE_WORDS) -> DataFrame:
    """notice, label, word, place and ``of``, the number of rare words: the words of each notice in fewest documents."""
    seen = marked.select(F.explode(F.array_distinct(F.transform("marks", lambda x: x["word"]))).alias("word")).groupBy("word").agg(F.count("*").alias("documents"))
    words = _notices(spark).select("notice", "label", F.posexplode(F.split("wording", " ")).alias("place", "word")).where(F.col("word").isin(_LISTED))
    rank = F.row_number().over(Window.partitionBy("notice").orderBy(F.coalesce("documents", F.lit(0)), "place"))
    rare = words.join(seen, "word", "left").withColumn("rank", rank).where(F.col("rank") <= rare_words)
    return rare.select("notice", "label", "word", "place", F.count("*").over(Window.partitionBy("notice")).alias("of"))


def find_licenses(docs: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Each document's doc_id, n_words, ``stated`` and ``recognised``.

    ``stated`` holds (phrase, at) for each place of a phrase that settles a license by itself; words count from 0.
    ``recognised`` holds (label, share) for each license whose notice was found, with the share of its rare words in
    place.  Letter case (A-Z), white space and punctuation don't matter.  A NULL or empty text has no words and no
    finds; repeated rows each get their finds.
    """
    spark = docs.sparkSession
    replace_table(license_marks(docs), path := run_path(spark, "license_marks"))
    marked = read_published(spark, path)
    replace_table(rare_word_index(spark, marked), path := run_path(spark, "license_words"))
    index = F.broadcast(read_published(spark, path))  # a few words for each notice

    words = marked.select("row", F.explode("marks").alias("x")).select("row", "x.*").join(index, "word").select(
        "row", "notice", (F.col("at") - F.col("place")).alias("start"), F.col("place"), F.lit(None).cast("string").alias("phrase")
    )
    required = _required(spark)
    phrases = marked.select("row", F.explode("phrases").alias("x")).select("row", "x.*").join(F.broadcast(required), "phrase").select(
        "row", "notice", (F.col("at") - F.col("place")).alias("start"), F.lit(None).cast("int").alias("place"), "phrase"
    )
    # Two grids of starts, half a cell apart: finds at most SLACK words out of place share a cell in one of them.
    cells = F.explode(F.array(*(F.struct(F.lit(g).alias("grid"), F.floor((F.col("start") + g * SLACK) / (2 * SLACK)).alias("cell")) for g in (0, 1))))
    together = words.unionByName(phrases).select("row", "notice", "place", "phrase", cells.alias("c")).groupBy("row", "notice", "c").agg(
        F.size(F.collect_set("place")).alias("words"), F.size(F.collect_set("phrase")).alias("phrases")
    )
    needs = index.groupBy("notice", "label").agg(F.max("of").alias("of")).join(required.groupBy("notice").agg(F.count("*").alias("required")), "notice")
    found = together.join(F.broadcast(needs), "notice").where((F.col("phrases") == F.col("required")) & (F.col("words") >= min_share * F.col("of")))
    best = found.groupBy("row", "label").agg(F.max(F.col("words") / F.col("of")).alias("share"))
    per_row = best.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("label", "share"))).alias("recognised"))

    none = F.array().cast("array<struct<label: string, share: double>>")
    return marked.join(per_row, "row", "left").select(
        "doc_id", "n_words", F.filter("phrases", lambda x: x["phrase"].isin(*PHRASES)).alias("stated"), F.coalesce("recognised", none).alias("recognised")
    )


def stated_labels(stated: Column) -> Column:
    """The licenses that the phrases in ``stated`` settle, each once, sorted."""
    names = F.create_map(*(F.lit(x) for pair in PHRASES.items() for x in pair))
    return F.array_sort(F.array_distinct(F.transform(stated, lambda x: names[x["phrase"]])))
