"""Remove long passages that already stand in an earlier document.

Texts are parsed by recompression: a run of one word becomes one symbol, then
rounds of pairing replace neighbouring symbols by a new one.  Which symbols
pair depends only on their names, and a name depends only on the words below
it.  So equal passages get equal symbols away from their ends, in every
document, without a shared dictionary.

With each border between symbols goes the stretch of words that decided it.  A
symbol whose borders are both decided inside a window stands in every other
window of the same words too.  Each window of 50 words is filed under such a
symbol, of the highest round that has one and there the lowest name.
Neighbouring windows under one name form a stretch.  Two equal windows
therefore always meet under the same symbol:

* stretches that are equal as a whole are settled by one row each;
* stretches that share a name but differ elsewhere are compared window by
  window, one document for each distinct stretch.

No window is left out, and a text repeated thousands of times costs one
comparison row per stretch and document, combined before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens.llm import words as w
from chargelens.session import run_path
from chargelens.sources.parquet_tables import read_published, replace_table

WINDOW = 50
#: Symbols of this many pairing rounds hold four words on average; a window has several to choose from, so neighbours share one.
ROUNDS = 5

_BASE = 0x9E3779B97F4A7C15 | 1


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def up_to(base: int) -> np.ndarray:
        out = np.full(size, base, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return up_to(_BASE), up_to(pow(_BASE, -1, 1 << 64))


def symbols_by_round(names: np.ndarray, text_starts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each round, from the runs of equal words on: the symbols' names, and the words [first, end) that decide each.

    What decides a symbol at the edge of a text reaches beyond the text, so no window inside the text holds it.
    """
    new = np.ones(len(names), dtype=bool)
    new[1:] = names[1:] != names[:-1]
    new[text_starts[text_starts < len(names)]] = True
    runs = np.flatnonzero(new)
    edge = np.zeros(len(names) + 1, dtype=bool)
    edge[text_starts] = True
    edge = edge[runs]
    symbols, first, end = names[runs], np.append(runs, len(names)) - 1, np.append(runs, len(names)) + 1
    found = [(symbols, first[:-1], end[1:])]
    for turn in range(ROUNDS):
        right = (symbols >> np.uint64(17 + turn)) & np.uint64(1) == 1
        pairs = np.flatnonzero(~right[:-1] & right[1:] & ~edge[1:])
        symbols = symbols.copy()
        symbols[pairs] = w.pair_names(symbols[pairs], symbols[pairs + 1])
        keep = np.ones(len(symbols) + 1, dtype=bool)
        keep[pairs + 1] = False
        # A border is decided by the names of the symbols on both sides, so by all that decided their far borders.
        first, end = np.append(first[:1], first[:-1])[keep], np.append(end[1:], end[-1:])[keep]
        symbols, edge = symbols[keep[:-1]], edge[keep[:-1]]
        found.append((symbols, first[:-1], end[1:]))
    return found


def _lowest(names: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The lowest of ``names[low:high]`` for each of the non-empty ranges."""
    out, width = np.empty(len(low), dtype=names.dtype), high - low
    step = np.frexp(width.astype(np.float64))[1] - 1
    for level in range(int(step.max()) + 1 if len(step) else 0):
        if level:
            names = np.minimum(names[: -(1 << (level - 1))], names[1 << (level - 1) :])
        here = np.flatnonzero(step == level)
        out[here] = np.minimum(names[low[here]], names[high[here] - (1 << level)])
    return out


def window_names(words: w.Words, names: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window inside a text: its first word, the symbol it is filed under, and a name of all its words."""
    whole = w.sequence_names(names, window)
    at = np.flatnonzero(words.inside(window)[: len(whole)])
    whole = whole[at]
    filed, left = whole.copy(), np.arange(len(at))
    for symbols, first, end in reversed(symbols_by_round(names, words.offsets[:-1])) if len(at) else ():
        low, high = np.searchsorted(first, at[left]), np.searchsorted(end, at[left] + window, side="right")
        some = high > low
        filed[left[some]] = _lowest(symbols, low[some], high[some])
        left = left[~some]
    return at, filed, whole


def stretches(words: w.Words, names: np.ndarray, at: np.ndarray, filed: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """For each run of windows filed under one name: its first window (as an index of ``at``) and a name of its words."""
    new = np.ones(len(at), dtype=bool)
    new[1:] = (filed[1:] != filed[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    up, down = _powers(1 << max(16, int(len(names)).bit_length()))
    sums = np.zeros(len(names) + 1, dtype=np.uint64)
    np.cumsum(names * up[: len(names)], out=sums[1:])
    a, b = at[first], at[last] + window
    return first, w.pair_names((sums[b] - sums[a]) * down[a], (b - a).astype(np.uint64))


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64), pa.int64())


def _distinct(doc: np.ndarray, *names: np.ndarray) -> np.ndarray:
    one = doc.astype(np.uint64)
    for x in names:
        one = w.pair_names(one, x)
    return np.unique(one, return_index=True)[1]


def _emit_stretches(window: int) -> callable:
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in w.blocks(batch, "text"):
                words = w.split(part.column("text"))
                names = w.fingerprints(words)
                at, filed, _ = window_names(words, names, window)
                if not len(at):
                    continue
                first, whole = stretches(words, names, at, filed, window)
                doc = np.searchsorted(words.offsets, at[first], side="right") - 1
                one = _distinct(doc, filed[first], whole)
                yield pa.RecordBatch.from_arrays(
                    [_signed(filed[first][one]), _signed(whole[one]), part.column("doc_id").take(pa.array(doc[one]))], ["name", "stretch", "doc_id"]
                )

    return step


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row of each list element, and the elements; NULL lists are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.list_parent_indices(column).to_numpy(zero_copy_only=False), pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


def _emit_windows(window: int) -> callable:
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in w.blocks(batch, "text"):
                words = w.split(part.column("text"))
                at, filed, whole = window_names(words, w.fingerprints(words), window)
                doc = np.searchsorted(words.offsets, at, side="right") - 1
                row, asked = _lists(part.column("names"))
                hit = np.flatnonzero(np.isin(w.pair_names(filed, doc.astype(np.uint64)), w.pair_names(asked, row.astype(np.uint64))))
                hit = hit[_distinct(doc[hit], filed[hit], whole[hit])] if len(hit) else hit
                yield pa.RecordBatch.from_arrays(
                    [_signed(filed[hit]), _signed(whole[hit]), part.column("doc_id").take(pa.array(doc[hit]))], ["name", "stretch", "doc_id"]
                )

    return step


def _cut(window: int) -> callable:
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in w.blocks(batch, "text"):
                n = part.num_rows
                removed, counts, kept = [0] * n, np.zeros(n, dtype=np.int64), [b""] * n
                marked = pc.is_valid(part.column("seen")).to_numpy(zero_copy_only=False)
                for i in np.flatnonzero(~marked):
                    own = (part.column("text")[i].as_py() or "").encode().split()
                    counts[i], kept[i] = len(own), b" ".join(own)
                if marked.any():
                    rows = np.flatnonzero(marked)
                    some = part.take(pa.array(rows))
                    words = w.split(some.column("text"))
                    names = w.fingerprints(words)
                    at, filed, whole = window_names(words, names, window)
                    row, seen = _lists(some.column("seen"))
                    seen = w.pair_names(seen, row.astype(np.uint64))
                    doc = (np.searchsorted(words.offsets, at, side="right") - 1).astype(np.uint64)
                    first, stretch = stretches(words, names, at, filed, window)
                    again = np.isin(w.pair_names(w.pair_names(filed, whole), doc), seen)
                    known = np.isin(w.pair_names(w.pair_names(filed[first], stretch), doc[first]), seen)
                    again |= np.repeat(known, np.diff(np.append(first, len(at))))
                    gone = w.covered(at[again], window, len(names))
                    for k, i in enumerate(rows):
                        a, b = words.offsets[k], words.offsets[k + 1]
                        stay = np.flatnonzero(~gone[a:b]) + a
                        counts[i], removed[i] = b - a, int(b - a - len(stay))
                        kept[i] = b" ".join(words.data[x:y].tobytes() for x, y in zip(words.starts[stay], words.ends[stay]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts), pa.array(removed, pa.int64()), pa.array([x.decode() for x in kept], pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept"],
                )

    return step


def _combined(name: str, other: str):
    """The fingerprint that ``pair_names`` gives, so that one number identifies a (name, stretch) pair."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch.column(x).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) for x in (name, other))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _signed(w.pair_names(a, b))], ["doc_id", "seen"])

    return step


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut every word that lies in a ``window``-word passage also found in a document with a smaller ``doc_id``.

    Returns doc_id, n_words, n_removed and kept (the words left, one space between them).  Words stand between
    spaces and the control characters 9 to 13 and are compared as they are.  Passages are judged on the input, so a
    repeat of a passage that is itself removed is removed too.  A NULL text has no words; a text shorter than the
    window is kept whole.  Rows that share a doc_id each keep their own text, and never count as earlier than each other.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema, key = "name bigint, stretch bigint, doc_id bigint", ["name", "stretch"]

    def stored(df: DataFrame, what: str) -> DataFrame:
        replace_table(df, path := run_path(spark, what))
        return read_published(spark, path)

    filed = stored(texts.mapInArrow(_emit_stretches(window), schema), "stretches")
    range_ = [F.min("doc_id").alias("first"), F.max("doc_id").alias("last")]
    names = stored(filed.groupBy("name").agg(*range_).where("first < last").select("name"), "shared_names")
    shared = stored(filed.join(names, "name"), "shared_stretches")
    firsts = stored(shared.groupBy(*key).agg(F.min("doc_id").alias("first")), "first_stretches")
    seen_whole = shared.join(firsts, key).where("first < doc_id").select(*key, "doc_id")

    unlike = stored(firsts.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name"), "unlike_names")
    asked = firsts.join(unlike, "name").groupBy(F.col("first").alias("doc_id")).agg(F.collect_set("name").alias("names"))
    windows = stored(texts.join(asked, "doc_id").mapInArrow(_emit_windows(window), schema), "windows")
    earlier = stored(windows.groupBy(*key).agg(*range_).where("first < last").select(*key, "first"), "shared_windows")
    seen_part = windows.join(earlier, key).where("first < doc_id").select(*key, "doc_id")

    seen = seen_whole.unionByName(seen_part).mapInArrow(_combined(*key), "doc_id bigint, seen bigint")
    marks = seen.groupBy("doc_id").agg(F.collect_set("seen").alias("seen"))
    return texts.join(marks, "doc_id", "left").select("doc_id", "text", "seen").mapInArrow(
        _cut(window), "doc_id bigint, n_words bigint, n_removed bigint, kept string"
    )
