"""A quality classifier learned without labels, from heuristics that disagree.

Several simple heuristics each call a text good or bad, or abstain.  None is
right always, and they overlap.  Expectation-maximisation finds how accurate
each is from how their votes agree over the whole corpus: only the number of
documents with each combination of votes is needed.  The resulting probability
of being good labels a sample of documents, on which a linear scorer over hashed
text features is trained.  The scorer judges every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens.llm import words as w
from chargelens.session import run_path
from chargelens.sources.parquet_tables import read_published, replace_table

BITS = 14
SAMPLE_ROWS = 4_000
#: Characters that the sample holds, about; longer texts make a smaller sample.
SAMPLE_CHARS = 20_000_000
MIN_SCORE = 0.3
EPOCHS = 60
SEED = 11
EM_ROUNDS = 200

#: Bytes by sort: capital, small and digit each count as one letter, the rest as themselves.
SORT = np.arange(256, dtype=np.uint8)
SORT[0x41:0x5B], SORT[0x61:0x7B], SORT[0x30:0x3A], SORT[0x80:] = ord("A"), ord("a"), ord("0"), ord("a")

HEURISTICS = ("symbols", "capitals", "variety", "repeats", "endings", "table_marks")


def _shares(words: w.Words, names: np.ndarray, rows: int) -> dict[str, np.ndarray]:
    """What the heuristics look at, per text."""
    text, n = words.text_of_word(), np.maximum(words.counts, 1)
    raw = words.data
    last, before = raw[words.ends - 1], raw[np.maximum(words.ends - 2, words.starts)]
    symbol = np.isin(last, np.frombuffer(b"#*$%&|<>!=_~^", dtype=np.uint8))
    capital = (SORT[raw[words.starts]] == 65) & (SORT[before] == 65) & (words.ends - words.starts > 2)
    same = np.zeros(len(names), dtype=bool)
    same[1:] = (names[1:] == names[:-1]) & (text[1:] == text[:-1])
    share = lambda flag: np.bincount(text, weights=flag, minlength=rows) / n
    distinct = np.bincount((np.unique(text.astype(np.int64) * (1 << 20) + (names >> np.uint64(44)).astype(np.int64)) >> 20), minlength=rows)
    return {
        "symbols": share(symbol), "capitals": share(capital), "variety": distinct / n**0.8, "repeats": share(same),
        "endings": share(np.isin(last, np.frombuffer(b".?!", dtype=np.uint8)) & ~symbol), "table_marks": share(words.ends - words.starts == 1) * share(symbol),
    }


def votes(words: w.Words, names: np.ndarray, rows: int) -> np.ndarray:
    """Each heuristic's vote on each text: 1 good, 0 bad, 2 no opinion.  A text without words gets none."""
    x, none = _shares(words, names, rows), words.counts == 0
    rules = {
        "symbols": (x["symbols"] > 0.2, x["symbols"] < 0.02), "capitals": (x["capitals"] > 0.3, x["capitals"] < 0.05),
        "variety": (x["variety"] < 0.3, x["variety"] > 0.8), "repeats": (x["repeats"] > 0.15, x["repeats"] < 0.03),
        "endings": (x["endings"] < 0.01, x["endings"] > 0.03), "table_marks": (x["table_marks"] > 0.05, x["table_marks"] < 0.001),
    }
    out = np.full((rows, len(HEURISTICS)), 2, dtype=np.int8)
    for k, name in enumerate(HEURISTICS):
        bad, good = rules[name]
        out[good & ~none, k], out[bad & ~none, k] = 1, 0
    return out


def features(words: w.Words, names: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features as (text, bucket, share of the text's words): word shapes, pairs of shapes, and repeats."""
    text, raw = words.text_of_word(), words.data
    if not len(text):
        return text, text, np.zeros(0)
    size = words.ends - words.starts
    at = [raw[words.starts], raw[words.starts + size // 2], raw[np.maximum(words.ends - 2, words.starts)], raw[words.ends - 1]]
    shape = np.minimum(size, 3).astype(np.uint64)
    for x in at:
        shape = shape * np.uint64(257) + SORT[x]
    again = np.zeros(len(names), dtype=np.uint64)
    again[1:] = (names[1:] == names[:-1]) & (text[1:] == text[:-1])
    previous = np.append(np.uint64(0), shape[:-1]) * (np.append(-1, text[:-1]) == text)
    one = w.pair_names(shape, again)
    two = w.pair_names(shape, previous + np.uint64(1))
    bucket = np.concatenate([one, two]) >> np.uint64(64 - BITS)
    keys, n = np.unique(np.concatenate([text, text]).astype(np.int64) << BITS | bucket.astype(np.int64), return_counts=True)
    return keys >> BITS, keys & ((1 << BITS) - 1), n / np.maximum(words.counts, 1)[keys >> BITS]


def estimate_accuracies(patterns: np.ndarray, n: np.ndarray, rounds: int = EM_ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Probability of being good for each vote pattern, and each heuristic's (vote given bad, vote given good) rates.

    ``patterns`` holds votes 0, 1 or 2 by heuristic, ``n`` the documents with each.  The start takes every heuristic as
    somewhat right, which fixes which of the two classes is the good one.
    """
    chance = np.full((2, patterns.shape[1], 3), 0.2)
    chance[0, :, 0] = chance[1, :, 1] = 0.6
    prior = np.array([0.2, 0.8])
    good = np.full(len(n), 0.5)
    for _ in range(rounds):
        logs = np.log(prior)[:, None] + sum(np.log(chance[:, k, patterns[:, k]]) for k in range(patterns.shape[1]))
        good = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
        for c, weight in enumerate((n * (1 - good), n * good)):
            prior[c] = (weight.sum() + 1) / (n.sum() + 2)
            for k in range(patterns.shape[1]):
                chance[c, k] = (np.bincount(patterns[:, k], weights=weight, minlength=3) + 0.5) / (weight.sum() + 1.5)
    return good, chance


def fit_scorer(text: np.ndarray, bucket: np.ndarray, share: np.ndarray, good: np.ndarray, epochs: int = EPOCHS) -> np.ndarray:
    """Logistic regression of the probabilities ``good`` on hashed features; the bias comes last."""
    weights, speed = np.zeros((1 << BITS) + 1), np.full((1 << BITS) + 1, 1e-4)
    for _ in range(epochs):
        logit = np.bincount(text, weights=weights[bucket] * share, minlength=len(good)) + weights[-1]
        error = 1 / (1 + np.exp(-logit)) - good
        slope = np.append(np.bincount(bucket, weights=error[text] * share, minlength=1 << BITS), error.sum()) / len(good) + 1e-6 * weights
        speed += slope**2
        weights -= 0.5 * slope / np.sqrt(speed)
    return weights


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in w.blocks(batch, "text"):
            words = w.split(part.column("text"))
            cast = votes(words, w.fingerprints(words), part.num_rows)
            code = cast.astype(np.int64) @ 3 ** np.arange(len(HEURISTICS))
            yield pa.RecordBatch.from_arrays([part.column("spot"), pa.array(code), pa.array(np.diff(words.bytes_at))], ["spot", "votes", "chars"])


def _score(shared) -> callable:
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in batches:
            for part in w.blocks(batch, "text"):
                words = w.split(part.column("text"))
                text, bucket, share = features(words, w.fingerprints(words), part.num_rows)
                logit = np.bincount(text, weights=weights[bucket] * share, minlength=part.num_rows) + weights[-1]
                score = np.where(words.counts > 0, 1 / (1 + np.exp(-logit)), 0.0)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return step


def learn_quality(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights of the scorer, from the votes on all documents and the texts of about ``sample_rows`` of them."""
    spark = docs.sparkSession
    spot = F.pmod(F.xxhash64(F.lit(SEED), "doc_id", "text"), F.lit(1 << 30)).alias("spot")
    path = run_path(spark, "quality_votes")
    replace_table(docs.select("text", spot).mapInArrow(_vote, "spot bigint, votes bigint, chars bigint"), path)
    by_votes = read_published(spark, path).groupBy("votes").agg(F.count("*").alias("count"), F.sum("chars").alias("chars"))
    patterns = by_votes.orderBy("votes").toPandas()  # at most three to the power of the heuristics
    if patterns.empty:
        return np.zeros((1 << BITS) + 1)
    code = patterns["votes"].to_numpy()
    good, _ = estimate_accuracies(np.stack([code // 3**k % 3 for k in range(len(HEURISTICS))], axis=1), patterns["count"].to_numpy().astype(float))
    limit = int(min(1, sample_rows / patterns["count"].sum(), SAMPLE_CHARS / max(patterns["chars"].sum(), 1)) * (1 << 30))
    texts = docs.select("text", spot).where((F.col("spot") < limit) & F.col("text").isNotNull()).orderBy("spot", "text").toPandas()["text"]
    parts = []
    for i in range(0, len(texts), 100):  # in small parts, to save memory
        some = texts[i : i + 100].tolist()
        words = w.split(pa.array(some, pa.string()))
        names = w.fingerprints(words)
        cast = votes(words, names, len(some)).astype(np.int64) @ 3 ** np.arange(len(HEURISTICS))
        text, bucket, share = features(words, names, len(some))
        parts.append((text + i, bucket, share, good[np.searchsorted(code, cast)]))
    return fit_scorer(*map(np.concatenate, zip(*parts))) if parts else np.zeros((1 << BITS) + 1)


def score_quality(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """doc_id and score, the probability that the document is good.

    Reads doc_id and text only.  The scorer is trained on about ``sample_rows`` whole texts, chosen by hash whatever
    their length, or fewer if they hold over ``SAMPLE_CHARS`` characters; all documents count for the heuristics'
    accuracies, and all are scored whole.  A NULL text, or one without words, scores 0.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn_quality(docs, sample_rows))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_score(model), "doc_id bigint, score double")


def drop_poor(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents that score at least ``min_score``, all columns unchanged; rows without an id are kept."""
    poor = score_quality(docs).where(F.col("score") < min_score).select(F.col("doc_id").alias("poor_doc"))
    return docs.join(poor, docs["doc_id"] == poor["poor_doc"], "left_anti")
