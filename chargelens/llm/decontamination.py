"""Find and remove passages of evaluation benchmarks in training documents.

Every run of ``window`` consecutive words of a benchmark item is looked up in
a broadcast set while the documents are scanned once.  Words are compared
without regard to letter case (A-Z) or punctuation.  An item shorter than the
window counts as one window; an item without words is ignored.

The set is sent out in blocks of at most ``MAX_WINDOWS`` windows (about 60 MB
in a task).  Each block is a scan step over the same stream of documents,
without a shuffle.  After ``BLOCKS_AT_ONCE`` steps the hits so far are written
out, so memory stays the same however large the benchmark is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens.llm import words as w
from chargelens.session import run_path
from chargelens.sources.parquet_tables import read_published, replace_table

WINDOW = 10
MAX_WINDOWS = 200_000
BLOCKS_AT_ONCE = 3

_SCANNED = "doc_id bigint, text string, n_words bigint, hits array<struct<first: bigint, length: bigint, item: string>>"


class _Blocks:
    """Distinct windows with their items, handed out block by block."""

    def __init__(self, window: int, limit: int):
        self.window, self.limit, self.items = window, limit, {}

    def add(self, item: str, text: str | None) -> Iterator[dict[bytes, set[str]]]:
        words = w.split(pa.array([text], pa.string()), w.ALPHANUMERIC, w.LOWER)
        n = len(words.starts)
        for i in range(max(n - self.window + 1, min(n, 1))):
            self.items.setdefault(words.joined(i, min(n, i + self.window)), set()).add(item)
            if len(self.items) >= self.limit:
                yield self.items
                self.items = {}


def _window_blocks(items: DataFrame, window: int, limit: int) -> Iterator[dict[bytes, set[str]]]:
    held = _Blocks(window, limit)
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        yield from held.add(row[0], row[1])
    if held.items:
        yield held.items


def _scan(shared) -> callable:
    """A step that adds the hits of one block of windows to each document."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        by_length: dict[int, np.ndarray] = {}
        for length in {k.count(b" ") + 1 for k in items}:
            texts = pa.array([k.decode() for k in items if k.count(b" ") + 1 == length], pa.large_string())
            split = w.split(texts, w.ALPHANUMERIC)
            by_length[length] = np.unique(w.sequence_names(w.fingerprints(split), length)[split.offsets[:-1]])
        quick = {n: np.zeros(1 << 22, dtype=bool) for n in by_length}
        for n, names in by_length.items():
            quick[n][names & np.uint64((1 << 22) - 1)] = True
        for batch in batches:
            for part in w.blocks(batch, "text"):
                split = w.split(part.column("text"), w.ALPHANUMERIC, w.LOWER)
                names, found = w.fingerprints(split), [list(x or ()) for x in part.column("hits").to_pylist()]
                for n, known in by_length.items():
                    here = w.sequence_names(names, n)
                    at = np.flatnonzero(quick[n][here & np.uint64((1 << 22) - 1)])
                    at = at[known[np.minimum(np.searchsorted(known, here[at]), len(known) - 1)] == here[at]]
                    doc = np.searchsorted(split.offsets, at, side="right") - 1
                    for i, d in zip(at.tolist(), doc.tolist()):
                        if i + n <= split.offsets[d + 1]:
                            for item in items.get(split.joined(i, i + n), ()):
                                found[d].append({"first": i - int(split.offsets[d]), "length": n, "item": item})
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text"), pa.array(split.counts, pa.int64()), pa.array(found, _HITS)],
                    ["doc_id", "text", "n_words", "hits"],
                )

    return step


_HITS = pa.list_(pa.struct([("first", pa.int64()), ("length", pa.int64()), ("item", pa.string())]))


def _summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, n_hit, found = [], [], []
        for hits in batch.column("hits").to_pylist():
            merged: list[list[int]] = []
            for a, b in sorted({(h["first"], h["first"] + h["length"]) for h in hits}):
                if merged and a <= merged[-1][1]:
                    merged[-1][1] = max(b, merged[-1][1])
                else:
                    merged.append([a, b])
            spans.append([{"first": a, "last": b} for a, b in merged])
            n_hit.append(sum(b - a for a, b in merged))
            found.append(sorted({h["item"] for h in hits if h["item"] is not None}))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_words"), pa.array(n_hit, pa.int64()), pa.array(found, pa.list_(pa.string())),
             pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))],
            ["doc_id", "n_words", "n_hit", "items", "spans"],
        )


def benchmark_overlaps(docs: DataFrame, items: DataFrame, window: int = WINDOW, max_windows: int = MAX_WINDOWS) -> DataFrame:
    """Per document: its words, how many lie in a benchmark window, the items found and the word spans.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other columns are ignored.
    A NULL or empty text has no words and no hits.  A repeated document gives a row each time, a repeated item
    counts once.  An item without an id marks words but is not listed.  ``spans`` count words from 0, end exclusive.
    """
    spark = docs.sparkSession
    scanned = docs.select(
        F.col("doc_id").cast("long"), "text", F.lit(0).cast("long").alias("n_words"),
        F.lit(None).cast("array<struct<first: bigint, length: bigint, item: string>>").alias("hits"),
    )
    sent = []
    for blocks in batched(_window_blocks(items, window, max_windows), BLOCKS_AT_ONCE):
        if sent:
            replace_table(scanned, path := run_path(spark, "benchmark_hits"))
            scanned = read_published(spark, path)
            for block in sent:
                block.destroy()
        sent = [spark.sparkContext.broadcast(block) for block in blocks]
        scanned = reduce(lambda df, block: df.mapInArrow(_scan(block), _SCANNED), sent, scanned)
    if not sent:
        scanned = scanned.mapInArrow(_scan(spark.sparkContext.broadcast({})), _SCANNED)
    return scanned.select("doc_id", "n_words", "hits").mapInArrow(
        _summary, "doc_id bigint, n_words bigint, n_hit bigint, items array<string>, spans array<struct<first: bigint, last: bigint>>"
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no benchmark window, all columns unchanged.  Rows without an id are kept."""
    leaks = benchmark_overlaps(docs, items, window).where("n_hit > 0").select(F.col("doc_id").alias("leaking_doc"))
    return docs.join(leaks, docs["doc_id"] == leaks["leaking_doc"], "left_anti")
