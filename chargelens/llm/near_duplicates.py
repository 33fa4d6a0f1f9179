"""Group near-duplicate documents by weighted similarity of their five-word shingles.

A shingle's weight grows with its count in the text (by its logarithm) and with
its inverse document frequency, so phrases that many documents share matter less.  Improved consistent
weighted sampling draws samples from each text that two texts share with a
probability equal to their weighted Jaccard similarity.  Texts that agree on a
whole band of samples are candidates, and their exact similarity is computed.

Identical texts are collapsed first and count as one.  Within a band, each text
is compared with the band's first text, which joins a group of any size through
its links.  Where some fail, as when many texts share a template, all texts of
the band are searched for further pairs exactly: two texts can only be similar
if they share one of the rarest shingles of each, with enough weight from it on.
Texts that are linked already are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens.llm import words as w
from chargelens.operators.components import connected_components
from chargelens.session import run_path
from chargelens.sources.parquet_tables import read_published, replace_table

SHINGLE = 5
MIN_SIMILARITY = 0.8
#: Nine bands of three samples find a pair of similarity 0.8 with a chance of 99.8%.
BANDS, ROWS = 9, 3
#: Shingle frequencies are counted in a table of this many buckets, whatever the size of the corpus.
FREQUENCY_BITS = 18
#: Shingles in a smaller share of the documents all weigh the same.
RARE_SHARE = 1e-3
COMMON_WEIGHT = 0.75
SEED = 5
#: Sums of weights in different orders may differ by this share.
ROUNDING = 1e-6

_ID_BITS = np.uint64(44)
_ID_MASK = np.uint64((1 << 44) - 1)
_DRAW_BITS = 16


def shingle_counts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles as (text, shingle id, count), and a fingerprint of each text's words.

    A text of fewer words than a shingle is one shingle; one without words has none.
    """
    words = w.split(column, w.NOT_SPACE, w.LOWER)
    names, rows = w.fingerprints(words), len(words.offsets) - 1
    here = w.sequence_names(names, SHINGLE)
    at = np.flatnonzero(words.inside(SHINGLE)[: len(here)])
    text = np.searchsorted(words.offsets, at, side="right") - 1 if len(at) < 1000 else words.text_of_word()[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    whole = np.array([int(names[words.offsets[i]]) + int(words.counts[i]) for i in short], dtype=object)
    for k in range(1, SHINGLE - 1):
        for j, i in enumerate(short):
            if words.counts[i] > k:
                whole[j] = (whole[j] * 0x9E3779B97F4A7C15 + int(names[words.offsets[i] + k])) % (1 << 64)
    whole = np.array([int(x) % (1 << 64) for x in whole], dtype=np.uint64)
    text, here = np.append(text, short).astype(np.uint64), np.append(here[at], whole)
    keys, n = np.unique(text << _ID_BITS | here >> np.uint64(20), return_counts=True)
    place = (np.arange(len(names)) - np.repeat(words.offsets[:-1], words.counts)).astype(np.uint64)
    mixed = w.pair_names(w.pair_names(names, place), place)  # once leaves the upper half of the sum blind to word order
    sums = np.zeros(len(names) + 1, dtype=np.uint64)
    np.cumsum(mixed, out=sums[1:])
    return (keys >> _ID_BITS).astype(np.int64), keys & _ID_MASK, n, w.pair_names(sums[words.offsets[1:]] - sums[words.offsets[:-1]], words.counts.astype(np.uint64))


def _bucket(shingle: np.ndarray) -> np.ndarray:
    return (shingle & np.uint64((1 << FREQUENCY_BITS) - 1)).astype(np.int64)


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << FREQUENCY_BITS, dtype=np.int64)
    for batch in batches:
        for part in w.blocks(batch, "text"):
            total += np.bincount(_bucket(shingle_counts(part.column("text"))[1]), minlength=len(total))
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["bucket", "n"])


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """In how many texts the shingles of each bucket stand."""
    counts = docs.select("text").mapInArrow(_count_documents, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(1 << FREQUENCY_BITS)
    n[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return n


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """Weight by inverse document frequency, for each bucket and from all documents.

    1 for rare shingles, down to ``COMMON_WEIGHT`` for one in every document.  The range is narrow on purpose: an edit
    next to a common phrase should not weigh much more than the same edit elsewhere.
    """
    n = bucket_counts(docs)
    usual = np.median(n)  # what other shingles of the bucket add
    share = np.maximum(n - usual, 0) / max(docs.count(), 1)
    idf = np.log((1 + RARE_SHARE) / (share.clip(0, 1) + RARE_SHARE)) / np.log((1 + RARE_SHARE) / RARE_SHARE)
    return (COMMON_WEIGHT + (1 - COMMON_WEIGHT) * idf).astype(np.float32)


def tf_idf(shingle: np.ndarray, n: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return (1 + np.log(n)) * idf[_bucket(shingle)]


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, np.ndarray]:
    """For each sample, a multiplier and a table of (1 / r, r, beta, log c): r and c from Gamma(2, 1), beta uniform."""
    rng = np.random.default_rng(SEED)
    size = (BANDS * ROWS, 1 << _DRAW_BITS)
    r = rng.gamma(2, 1, size).clip(1e-3)
    table = np.stack([1 / r, r, rng.random(size), np.log(rng.gamma(2, 1, size).clip(1e-30))], axis=-1).astype(np.float32)
    return rng.integers(1 << 62, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1), table


def weighted_samples(shingle: np.ndarray, weight: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One column of samples for each text, whose shingles begin at ``starts``; equal samples have equal numbers."""
    multipliers, table = _draws()
    logs = np.log(weight).astype(np.float32)
    out = np.empty((BANDS * ROWS, len(starts)), dtype=np.uint64)
    for k, m in enumerate(multipliers):
        mixed = shingle * m
        inverse, r, beta, log_c = table[k][(mixed >> np.uint64(64 - _DRAW_BITS)).astype(np.int64)].T
        level = np.floor(logs * inverse + beta)
        rank = (log_c - r * (level - beta + 1) + np.float32(4096)).clip(1, None)
        rank = rank.astype(np.float32).view(np.uint32).astype(np.uint64)
        name = (mixed + level.astype(np.int64).view(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(16) & np.uint64(0xFFFFFFFF)
        out[k] = np.minimum.reduceat(rank << np.uint64(32) | name, starts)
    return out


def _signatures(shared) -> callable:
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf = shared.value
        for batch in batches:
            for part in w.blocks(batch, "text"):
                text, shingle, n, code = shingle_counts(part.column("text"))
                filled, starts = np.unique(text, return_index=True)
                bands: list = [None] * part.num_rows
                if len(filled):
                    samples = weighted_samples(shingle, tf_idf(shingle, n, idf), starts)
                    named = []
                    for band in range(BANDS):
                        value = np.full(len(filled), band, dtype=np.uint64)
                        for row in samples[band * ROWS : (band + 1) * ROWS]:
                            value = w.pair_names(value, row)
                        named.append(value.view(np.int64))
                    for i, row in zip(filled.tolist(), np.stack(named, axis=1)):
                        bands[i] = row
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(code.view(np.int64)), pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "code", "bands"]
                )

    return step


def similarities(one: pa.Array, other: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts: shared weight over joint weight."""
    sides = []
    for column in (one, other):
        text, shingle, n, _ = shingle_counts(column)
        sides.append((text.astype(np.uint64) << _ID_BITS | shingle, tf_idf(shingle, n, idf), text))
    (a, weight_a, text_a), (b, weight_b, text_b) = sides
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = np.bincount(text_a[i], weights=np.minimum(weight_a[i], weight_b[j]), minlength=len(one))
    total = np.bincount(text_a, weights=weight_a, minlength=len(one)) + np.bincount(text_b, weights=weight_b, minlength=len(one))
    return shared / np.maximum(total - shared, 1e-12)


def _verify(shared) -> callable:
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in w.blocks(batch, "text"):
                alike = similarities(part.column("text"), part.column("hub_text"), shared.value)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("hub"), pa.array(alike)], ["doc_id", "hub", "similarity"])

    return step


def _rarest_shingles(weights, counts, min_similarity: float) -> callable:
    """For each text, the shingles of which a similar text must share one, with the text's weight and that from each on."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in w.blocks(batch, "text"):
                text, shingle, n, _ = shingle_counts(part.column("text"))
                weight = tf_idf(shingle, n, weights.value).astype(np.float64)
                order = np.lexsort((shingle, counts.value[_bucket(shingle)], text))
                text, shingle, weight = text[order], shingle[order], weight[order]
                total = np.bincount(text, weights=weight, minlength=part.num_rows)
                before = np.cumsum(weight) - weight
                rest = total[text] - (before - before[np.searchsorted(text, text)])
                pick = np.flatnonzero(rest >= min_similarity * total[text] * (1 - ROUNDING))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(text[pick])), part.column("group").take(pa.array(text[pick])), pa.array(shingle[pick].view(np.int64)), pa.array(total[text[pick]]), pa.array(rest[pick])],
                    ["doc_id", "group", "shingle", "total", "rest"],
                )

    return step


def _possible_pairs(rarest: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs (doc_id, hub) from different groups that may be similar; every pair that is similar is among them.

    Similar texts share at least ``need`` of their summed weight.  From their first common shingle on, in order of
    rarity, each has at least that weight left.  Groups are paired first, so that a group's own texts never meet.
    """
    need = min_similarity / (1 + min_similarity) * (1 - ROUNDING)
    enough = F.least("rest", "other_rest") >= need * (F.col("total") + F.col("other_total"))
    smaller = rarest.where(F.col("rest") >= 2 * need * F.col("total"))
    other = {"doc_id": "hub", "group": "other_group", "total": "other_total", "rest": "other_rest"}

    def groups(df: DataFrame) -> DataFrame:
        return df.groupBy("shingle", "group").agg(F.min("total").alias("total"), F.max("rest").alias("rest"))

    met = groups(smaller).join(groups(rarest).withColumnsRenamed(other), "shingle").where((F.col("group") != F.col("other_group")) & enough)
    one = met.select("shingle", "group", "other_group").join(smaller, ["shingle", "group"])
    both = one.join(rarest.withColumnsRenamed(other), ["shingle", "other_group"]).where(enough & (F.col("total") <= F.col("other_total")))
    return both.select(F.greatest("doc_id", "hub").alias("doc_id"), F.least("doc_id", "hub").alias("hub")).distinct()


def near_duplicate_classes(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """doc_id, class_id (the smallest doc_id of its class) and class_size for every document.

    Documents are in one class if links of at least ``min_similarity`` join them.  Letter case (A-Z) and white space
    do not matter.  A document whose text is NULL or has no words is a class of its own, as is a row without an id.
    Rows that repeat a doc_id count as copies of one document.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, what: str) -> DataFrame:
        replace_table(df, path := run_path(spark, what))
        return read_published(spark, path)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    idf = spark.sparkContext.broadcast(shingle_weights(docs))
    signed = stored(texts.mapInArrow(_signatures(idf), "doc_id bigint, code bigint, bands array<bigint>"), "signatures")
    usable = signed.where("bands is not null and doc_id is not null")
    firsts = stored(usable.groupBy("code").agg(F.min("doc_id").alias("first"), F.min_by("bands", "doc_id").alias("bands")), "distinct_texts")
    members = firsts.select(F.col("first").alias("doc_id"), F.explode("bands").alias("band"))
    hubs = stored(members.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1").select("band", "hub"), "band_hubs")
    members = stored(members.join(hubs, "band"), "band_members")

    involved = members.select("doc_id").union(hubs.select("hub")).distinct()
    texts = stored(texts.join(stored(involved, "involved"), "doc_id").dropDuplicates(["doc_id"]), "involved_texts")

    def links(pairs: DataFrame) -> DataFrame:
        hub_texts = texts.select(F.col("doc_id").alias("hub"), F.col("text").alias("hub_text"))
        both = pairs.join(texts, "doc_id").join(hub_texts, "hub").select("doc_id", "hub", "text", "hub_text")
        alike = both.mapInArrow(_verify(idf), "doc_id bigint, hub bigint, similarity double")
        return alike.where(F.col("similarity") >= min_similarity).select("doc_id", "hub")

    near = stored(links(stored(members.where("doc_id != hub").select("doc_id", "hub").distinct(), "pairs")), "links")
    left = members.where("doc_id != hub").join(near, ["doc_id", "hub"], "left_anti").select("band").distinct()
    crowded = members.where("doc_id != hub").join(stored(left, "crowded_bands"), "band", "left_semi").groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    crowded = members.where("doc_id != hub").join(stored(crowded.select("band"), "crowded_bands"), "band", "left_semi").select("doc_id").distinct()

    classes = stored(connected_components(near), "linked_groups")
    crowded = crowded.join(classes, crowded["doc_id"] == classes["node"], "left").select("doc_id", F.coalesce("component", "doc_id").alias("group"))
    crowded = stored(texts.join(stored(crowded, "crowded"), "doc_id").select("doc_id", "group", "text"), "crowded_texts")
    counts = spark.sparkContext.broadcast(bucket_counts(crowded))
    rarest = crowded.mapInArrow(_rarest_shingles(idf, counts, min_similarity), "doc_id bigint, group bigint, shingle bigint, total double, rest double")
    further = stored(links(stored(_possible_pairs(stored(rarest, "rarest_shingles"), min_similarity), "further_pairs")), "further_links")
    if not further.isEmpty():
        classes = connected_components(near.unionByName(further))
    named = firsts.join(classes, firsts["first"] == classes["node"], "left").select("code", F.coalesce("component", "first").alias("class_id"))
    known = usable.select("doc_id", "code").join(stored(named, "classes"), "code").select("doc_id", "class_id")
    alone = signed.where("bands is null or doc_id is null").select("doc_id", F.col("doc_id").alias("class_id"))
    every = stored(known.unionByName(alone), "document_classes")
    sizes = stored(every.where("class_id is not null").groupBy("class_id").agg(F.count("*").alias("class_size")).where("class_size > 1"), "class_sizes")
    return every.join(sizes, "class_id", "left").select("doc_id", "class_id", F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The document with the smallest doc_id of every class, all columns unchanged; rows without an id are kept."""
    copies = near_duplicate_classes(docs).where("doc_id != class_id").select(F.col("doc_id").alias("copied_doc"))
    return docs.join(copies, docs["doc_id"] == copies["copied_doc"], "left_anti")
