"""Toxicity scores from averaged subword vectors and a linear softmax.

A word is the bag of its character n-grams, so a misspelling shares most of
its vector with the word it disguises.  A passage of a few words is the mean of
its n-gram vectors, and a linear softmax turns that into a probability.  A text
is as toxic as its worst passage; one insult in a long text is not averaged away.

Vectors and softmax are trained together on a bounded sample of labelled
documents.  Since averaging and the last layer are both linear, scoring needs
one number for each n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens.llm import words as w

ORDERS = (3, 4, 5)
BITS = 18
DIMENSIONS = 8
PASSAGE = 3
SAMPLE_ROWS = 2_000
#: Characters that the sample of a class holds, about; longer texts make a smaller sample.
SAMPLE_CHARS = 4_000_000
MIN_SAMPLE_ROWS = 20
EPOCHS = 12
SEED = 7


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-gram buckets of all passages, where each passage begins among them, and its text."""
    words = w.split(column, w.LETTERS, w.LOWER)
    text = words.text_of_word()
    chars = w.Characters(words)
    found = [chars.grams(n, BITS) for n in ORDERS]
    passage_of_word = (np.arange(len(text)) - words.offsets[text]) // PASSAGE
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (passage_of_word[1:] != passage_of_word[:-1])
    passage_of_word = np.cumsum(new) - 1
    passage = passage_of_word[np.concatenate([g.word for g in found])] if len(text) else np.zeros(0, dtype=np.int64)
    return np.concatenate([g.bucket for g in found]), passage, text[new]


def _joined_passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``passages`` of many texts, made in small parts and kept in 32-bit numbers to save memory."""
    parts, done, rows = [], 0, 0
    for i in range(0, len(texts), 200):
        bucket, passage, text = passages(pa.array(texts[i : i + 200], pa.string()))
        parts.append((bucket.astype(np.int32), (passage + done).astype(np.int32), (text + rows).astype(np.int32)))
        done, rows = done + len(text), rows + 200
    return tuple(np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, dtype=np.int32),) * 3


def passage_scores(weight: np.ndarray, bucket: np.ndarray, passage: np.ndarray, total: int) -> np.ndarray:
    """Mean weight of each passage's n-grams; 0 for one without any."""
    return np.bincount(passage, weights=weight[bucket], minlength=total) / np.maximum(np.bincount(passage, minlength=total), 1)


def _worst(score: np.ndarray, text: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text with a passage: the index of its highest-scoring one."""
    order = np.lexsort((-score, text))
    first = np.ones(len(order), dtype=bool)
    first[1:] = text[order][1:] != text[order][:-1]
    return order[first], text[order][first]


def train(texts: list[str], labels: np.ndarray, epochs: int = EPOCHS) -> tuple[np.ndarray, float]:
    """Fit vectors and softmax; returns the weight of each n-gram bucket and the bias of the toxic class."""
    rng = np.random.default_rng(SEED)
    bucket, passage, text = _joined_passages(texts)
    total, y = len(text), labels.astype(np.float64)
    if not total or y.min() == y.max():
        return np.zeros(1 << BITS, dtype=np.float32), float(6 if len(y) and y.min() == 1 else -6)
    # Start from how much more often an n-gram stands in toxic texts than in clean ones.
    seen = np.unique(text[passage].astype(np.int64) << BITS | bucket)
    toxic = y[seen >> BITS] == 1
    one, zero = (np.bincount(seen[m] & ((1 << BITS) - 1), minlength=1 << BITS) for m in (toxic, ~toxic))
    del seen, toxic
    odds = np.log((one + 0.5) / (y.sum() + 1)) - np.log((zero + 0.5) / (len(y) - y.sum() + 1))
    vectors = rng.normal(0, 0.05, (1 << BITS, DIMENSIONS))
    vectors[:, 0] = np.where(one + zero >= 3, odds, 0)
    layer, bias = np.zeros((DIMENSIONS, 2)), np.zeros(2)
    layer[0] = -0.5, 0.5
    speed, speed_layer, speed_bias = np.full(len(vectors), 1e-2), 1e-2, 1e-2
    order = np.argsort(passage, kind="stable")
    bucket, starts = bucket[order], np.searchsorted(passage[order], np.arange(total + 1))
    passage = passage[order]
    for _ in range(epochs):
        score = passage_scores(vectors @ (layer[:, 1] - layer[:, 0]), bucket, passage, total)
        chosen, of = _worst(score, text, len(y))
        spare = rng.integers(0, total, len(chosen))
        spare = spare[y[text[spare]] == 0]
        chosen, truth = np.append(chosen, spare), np.append(y[of], np.zeros(len(spare)))
        mixed = rng.permutation(len(chosen))
        for batch in np.array_split(mixed, max(1, len(mixed) // 256)):
            picks = chosen[batch]
            sizes = starts[picks + 1] - starts[picks]
            rows = np.repeat(np.arange(len(picks)), sizes)
            items = bucket[np.repeat(starts[picks] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
            mean = np.stack([np.bincount(rows, weights=vectors[items, k], minlength=len(picks)) for k in range(DIMENSIONS)], axis=1) / np.maximum(sizes, 1)[:, None]
            logits = mean @ layer + bias
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(picks)), truth[batch].astype(int)] -= 1
            p /= len(picks)
            slope = (p @ layer.T / np.maximum(sizes, 1)[:, None])[rows]
            used, where = np.unique(items, return_inverse=True)
            step = np.stack([np.bincount(where, weights=slope[:, k], minlength=len(used)) for k in range(DIMENSIONS)], axis=1)
            to_layer, to_bias = mean.T @ p, p.sum(axis=0)
            speed[used] += (step**2).sum(axis=1)
            speed_layer, speed_bias = speed_layer + (to_layer**2).sum(), speed_bias + (to_bias**2).sum()
            vectors[used] -= 0.5 * step / np.sqrt(speed[used])[:, None]
            layer -= 0.5 * to_layer / np.sqrt(speed_layer)
            bias -= 0.5 * to_bias / np.sqrt(speed_bias)
    return (vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0])


def _score(shared) -> callable:
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, bias = shared.value
        for batch in batches:
            for part in w.blocks(batch, "text"):
                bucket, passage, text = passages(part.column("text"))
                worst = np.zeros(part.num_rows)
                some, of = _worst(score := passage_scores(weight, bucket, passage, len(text)), text, part.num_rows)
                worst[of] = score[some]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(1 / (1 + np.exp(-(worst + bias))))], ["doc_id", "score"])

    return step


def _sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` labelled ids of each class, chosen by a hash of the id alone; fewer if texts are long."""
    lengths = docs.select("doc_id", F.char_length("text").alias("chars")).where("chars is not null")
    sizes = lengths.join(labels, lengths["doc_id"] == labels["labelled"]).groupBy("toxic").agg(F.count("*").alias("n"), F.sum("chars").alias("chars"))
    spot, limit = F.pmod(F.xxhash64(F.lit(SEED), "labelled"), F.lit(1 << 20)), F.lit(0)
    for r in sizes.collect():
        share = min(1, max(min(rows / r["n"], SAMPLE_CHARS / max(r["chars"], 1)), MIN_SAMPLE_ROWS / r["n"]))
        limit = F.when(F.col("toxic") == r["toxic"], int(share * (1 << 20))).otherwise(limit)
    return labels.where(spot < limit)


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The probability that each document is toxic: doc_id and score, from 0 to 1.

    Learns from ``labels`` (doc_id, toxic) rows selected by ``learn_from``: about ``sample_rows`` whole texts of each
    class, chosen by hash whatever their length, or fewer if they hold over ``SAMPLE_CHARS`` characters.  Every text is
    scored whole.
    Rows of ``labels`` without an id or label are ignored; an id labelled both ways counts as toxic.  A NULL or
    empty text is scored like a passage without words.  With labels of one class only, all texts get that class.
    """
    known = labels.where(learn_from).where("toxic in (0, 1) and doc_id is not null").groupBy(F.col("doc_id").alias("labelled")).agg(F.max("toxic").alias("toxic"))
    chosen = F.broadcast(_sample(docs, known, sample_rows))
    rows = (
        docs.join(chosen, docs["doc_id"] == chosen["labelled"]).where("text is not null")
        .select("labelled", "toxic", "text").toPandas().drop_duplicates().sort_values(["labelled", "text"])
    )
    model = docs.sparkSession.sparkContext.broadcast(train(rows["text"].tolist(), rows["toxic"].to_numpy()))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_score(model), "doc_id bigint, score double")
