"""Language identification: known words first, then ever shorter character n-grams.

A word seen in training counts by its log frequency in each language, however
rare it is.  Any other word is scored by its four-character sequences, and if
none of these was ever seen, by three, two and single characters.

Counts come from every labelled document.  Tasks are sent n-gram tables of fixed
size and the ``MAX_WORDS`` most frequent words.  If there are more words, texts
look up the others by a join, which gives the same scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens.llm import words as w
from chargelens.session import run_path
from chargelens.sources.parquet_tables import read_published, replace_table

MAX_WORDS = 1_000_000
ORDERS = (4, 3, 2, 1)
GRAM_BITS = 16
COUNT_BYTES = 16 << 20
UNKNOWN = "und"


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words and n-grams by language; n-grams are counted once per distinct word, weighted by its count."""
    grams: dict[tuple[str, int], np.ndarray] = {}

    def rows(lang: str, order: int, item: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(item), pa.string()), pa.array(np.full(len(item), order, dtype=np.int32)), pa.array(item), pa.array(n)], ["lang", "kind", "item", "n"]
        )

    for batch in batches:
        for part in w.blocks(batch, "text", COUNT_BYTES):
            langs = part.column("lang").to_numpy(zero_copy_only=False)
            for lang in sorted(set(langs)):
                words = w.split(part.column("text").take(pa.array(np.flatnonzero(langs == lang))), w.LETTERS, w.LOWER)
                if not len(words.starts):
                    continue
                names, first, n = np.unique(w.fingerprints(words), return_index=True, return_counts=True)
                yield rows(lang, 0, names.view(np.int64), n.astype(np.int64))
                keep = np.sort(first)
                n = n[np.argsort(first)]
                chars = w.Characters(w.Words(words.data, words.bytes_at, np.array([0, len(keep)]), words.starts[keep], words.ends[keep]))
                for order in ORDERS:
                    found = chars.grams(order, GRAM_BITS)
                    sums = np.bincount(found.bucket, weights=n[found.word], minlength=1 << GRAM_BITS)
                    held = grams.setdefault((lang, order), np.zeros(1 << GRAM_BITS))
                    held += sums
    for (lang, order), sums in grams.items():
        seen = np.flatnonzero(sums)
        yield rows(lang, order, seen.astype(np.int64), sums[seen].astype(np.int64))


def _stored(df: DataFrame, what: str) -> DataFrame:
    spark = df.sparkSession
    replace_table(df, path := run_path(spark, what))
    return read_published(spark, path)


def _logs(n: np.ndarray, total: np.ndarray, kinds: int) -> np.ndarray:
    return np.log((n + 0.5) / (total + 0.5 * kinds)).astype(np.float32)


def _arrays(df: DataFrame, keys: list[str], columns: list[str]) -> tuple[np.ndarray, ...]:
    """The keys and a matrix of the other columns; as Arrow, since Python rows would take far more memory."""
    table = df.select(*keys, *columns).toArrow()
    return (*(table.column(k).to_numpy() for k in keys), np.stack([table.column(c).to_numpy() for c in columns], axis=1))


def learn_languages(docs: DataFrame, max_words: int = MAX_WORDS) -> tuple[dict, DataFrame | None]:
    """Word and n-gram log frequencies of each language, from all rows of ``docs`` (text, lang) that have both.

    Returns the model and, if there are over ``max_words`` words, a table (word, logs) of the less frequent ones.
    """
    labelled = docs.where("lang is not null and text is not null").select("text", "lang")
    counts = _stored(labelled.mapInArrow(_count, "lang string, kind int, item bigint, n bigint").groupBy("lang", "kind", "item").agg(F.sum("n").alias("n")), "language_counts")
    size = {(r["lang"], r["kind"]): r["n"] for r in counts.groupBy("lang", "kind").agg(F.sum("n").alias("n")).collect()}
    langs = sorted({lang for lang, _ in size})
    model: dict = {"langs": langs, "grams": {}, "words": np.zeros(0, dtype=np.uint64), "logs": np.zeros((0, len(langs)), dtype=np.float32)}
    if not langs:
        return model, None
    by_lang = [F.sum(F.when(F.col("lang") == x, F.col("n")).otherwise(0)).alias(f"n{i}") for i, x in enumerate(langs)]
    columns = [f"n{i}" for i in range(len(langs))]
    kinds, items, sums = _arrays(counts.where("kind > 0").groupBy("kind", "item").agg(*by_lang), ["kind", "item"], columns)
    for order in ORDERS:
        n = np.zeros((1 << GRAM_BITS, len(langs)))
        n[items[kinds == order]] = sums[kinds == order]
        model["grams"][order] = (n.sum(axis=1) > 0, _logs(n, np.array([size.get((x, order), 0) for x in langs]), 1 << GRAM_BITS))
    words = _stored(counts.where("kind = 0").groupBy("item").agg(*by_lang, F.sum("n").alias("n")), "language_words")
    total, distinct = np.array([size.get((x, 0), 0) for x in langs]), words.count()
    rare = None
    if distinct > max_words:
        usual = words.agg(F.percentile_approx("n", 1 - max_words / distinct)).first()[0]
        logs = F.array(*(F.log((F.col(c) + 0.5) / (int(t) + 0.5 * distinct)).cast("float") for c, t in zip(columns, total)))
        rare = words.where(F.col("n") <= usual).select(F.col("item").alias("word"), logs.alias("logs"))
        words = words.where(F.col("n") > usual)
    items, sums = _arrays(words, ["item"], columns)
    order = np.argsort(items.view(np.uint64))
    model["words"], model["logs"] = items.view(np.uint64)[order], _logs(sums[order], total, distinct)
    return model, rare


def word_scores(words: w.Words, model: dict) -> tuple[np.ndarray, np.ndarray]:
    """For each word, its log score in each language, and whether the model holds the word itself."""
    names, known = w.fingerprints(words), model["words"]
    out = np.zeros((len(names), len(model["langs"])), dtype=np.float32)
    open_ = np.ones(len(names), dtype=bool)
    if len(known):
        at = np.minimum(np.searchsorted(known, names), len(known) - 1)
        hit = known[at] == names
        out[hit], open_ = model["logs"][at[hit]], ~hit
    held = ~open_
    chars = w.Characters(words)
    for order in ORDERS:
        if not open_.any():
            break
        seen, logs = model["grams"][order]
        found = chars.grams(order, GRAM_BITS, open_)
        ok = seen[found.bucket]
        word, bucket = found.word[ok], found.bucket[ok]
        n = np.bincount(word, minlength=len(names))
        some = n > 0
        for i in range(out.shape[1]):
            out[some, i] = np.bincount(word, weights=logs[bucket, i], minlength=len(names))[some] / n[some]
        open_ &= ~some
    return out, held


def _answers(doc_id: pa.Array, total: np.ndarray, lettered: pa.Array, langs: list[str]) -> pa.RecordBatch:
    """The best language of each text and its probability, from the texts' log scores."""
    best = total.argmax(axis=1)
    sure = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
    known = lettered.to_numpy(zero_copy_only=False).astype(bool)
    return pa.RecordBatch.from_arrays([doc_id, pa.array(np.where(known, np.array(langs, dtype=object)[best], UNKNOWN), pa.string()), pa.array(np.where(known, sure, 0.0))], ["doc_id", "lang_pred", "score"])


def _scored(part: pa.RecordBatch, model: dict, rest: bool) -> tuple[np.ndarray, tuple | None]:
    """Log scores of each text; with ``rest``, words the model doesn't hold are left out and returned one by one."""
    words = w.split(part.column("text"), w.LETTERS, w.LOWER)
    scores, held = word_scores(words, model)
    text = words.text_of_word()
    counted = held if rest else np.ones(len(held), dtype=bool)
    total = np.stack([np.bincount(text[counted], weights=scores[counted, i], minlength=part.num_rows) for i in range(scores.shape[1])], axis=1)
    return total, (w.fingerprints(words)[~held], text[~held], scores[~held]) if rest else None


def _predict(shared) -> callable:
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in w.blocks(batch, "text"):
                yield _answers(part.column("doc_id"), _scored(part, shared.value, False)[0], part.column("lettered"), shared.value["langs"])

    return step


def _score_frequent(shared) -> callable:
    """Scores from the words that the model holds; each distinct other word comes with its count and what its n-grams say."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in w.blocks(batch, "text"):
                total, (name, text, scores) = _scored(part, shared.value, True)
                order = np.lexsort((name, text))
                name, text, scores = name[order], text[order], scores[order]
                first = np.flatnonzero(np.append(True, (name[1:] != name[:-1]) | (text[1:] != text[:-1]))[: len(name)])
                n, width = np.diff(np.append(first, len(name))), scores.shape[1]
                lists = lambda x: pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * width), pa.array(x.ravel()))
                words = pa.StructArray.from_arrays([pa.array(name[first].view(np.int64)), pa.array(n), lists(scores[first])], ["word", "n", "by_grams"])
                at = np.searchsorted(text[first], np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("lettered"), lists(total), pa.ListArray.from_arrays(pa.array(at), words)], ["doc_id", "lettered", "total", "others"])

    return step


def _add_rare_words(scored: DataFrame, rare: DataFrame, langs: list[str]) -> DataFrame:
    """Complete the scores with the words of ``rare``; words that are in neither count by their n-grams."""
    scored = _stored(scored.withColumn("row", F.monotonically_increasing_id()), "frequent_word_scores")
    each = scored.select("row", F.explode("others").alias("x")).select("row", "x.*").join(rare, "word", "left").withColumn("logs", F.coalesce("logs", "by_grams"))
    more = each.groupBy("row").agg(*(F.sum(F.col("n") * F.col("logs")[i].cast("double")).alias(f"s{i}") for i in range(len(langs))))
    total = F.array(*(F.col("total")[i] + F.coalesce(f"s{i}", F.lit(0.0)) for i in range(len(langs)))).alias("total")

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = batch.column("total").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                yield _answers(batch.column("doc_id"), scores, batch.column("lettered"), langs)

    return scored.join(more, "row", "left").select("doc_id", "lettered", total).mapInArrow(step, "doc_id bigint, lang_pred string, score double")


def identify_languages(docs: DataFrame, learn_from: Column, max_words: int = MAX_WORDS) -> DataFrame:
    """Predict each document's language: doc_id, lang_pred and the model's probability for it.

    ``learn_from`` selects the labelled rows of ``docs`` (doc_id, text, lang) that the model may learn from; lang is
    read nowhere else.  A text that is NULL or has no letter gets ``und`` with score 0, and so does every text if
    nothing was learned.  Equal scores go to the language that comes first by name.
    """
    model, rare = learn_languages(docs.where(learn_from), max_words)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    if not model["langs"]:
        return texts.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    if rare is None:
        return texts.mapInArrow(_predict(shared), "doc_id bigint, lang_pred string, score double")
    others = "array<struct<word: bigint, n: bigint, by_grams: array<float>>>"
    return _add_rare_words(texts.mapInArrow(_score_frequent(shared), f"doc_id bigint, lettered boolean, total array<double>, others {others}"), rare, model["langs"])
