"""Whole-column word splitting and word-sequence fingerprints for Arrow batches.

Texts arrive as Arrow string columns.  Their UTF-8 bytes are split into words
and named by 64-bit fingerprints with array operations, so no Python object is
made per word.  Equal words have equal fingerprints in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_K1 = np.uint64(0x9E3779B97F4A7C15)
_K2 = np.uint64(0xC2B2AE3D27D4EB4F)
_K3 = np.uint64(0x165667B19E3779F9)
_S29, _S32 = np.uint64(29), np.uint64(32)
_MASK = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)

#: Words are whatever stands between spaces and the control characters 9 to 13.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Words are letters, digits and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Words are ASCII letters and everything beyond ASCII.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


@dataclass
class Words:
    """Words of a block of texts.  ``offsets[i]:offsets[i + 1]`` are the words of text ``i``."""

    data: np.ndarray
    bytes_at: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_of_word(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def inside(self, length: int) -> np.ndarray:
        """For each word, whether ``length`` words from it on lie in its text."""
        ok = np.ones(len(self.starts), dtype=bool)
        for k in range(1, length):
            last = self.offsets[1:] - k
            ok[last[last >= self.offsets[:-1]]] = False
        return ok

    def joined(self, first: int, last: int) -> bytes:
        """Words ``first`` up to but not including ``last``, one space between them."""
        raw = self.data
        return b" ".join(raw[a:b].tobytes() for a, b in zip(self.starts[first:last], self.ends[first:last]))


def blocks(batch: pa.RecordBatch, text: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text; a longer text stands alone."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def utf8(column: pa.Array, table: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, eight zeros at the end, and where each text begins; NULL is empty."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    at = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.zeros(int(at[-1] - at[0]) + 8, dtype=np.uint8)
    if len(data) > 8:
        raw = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[at[0] : at[-1]]
        data[:-8] = raw if table is None else table[raw]
    return data, at - at[0]


def split(column: pa.Array, letters: np.ndarray = NOT_SPACE, table: np.ndarray | None = None) -> Words:
    """Split texts into maximal runs of the bytes marked in ``letters``; ``table`` maps bytes first."""
    data, at = utf8(column, table)
    inner = letters[data[:-8]]
    before, after = np.zeros(len(inner) + 1, dtype=bool), np.zeros(len(inner) + 1, dtype=bool)
    before[1:], after[:-2] = inner, inner[1:]
    before[at] = False
    after[at[1:] - 1] = False
    starts = np.flatnonzero(inner & ~before[:-1])
    ends = np.flatnonzero(inner & ~after[:-1]) + 1
    return Words(data, at, np.searchsorted(starts, at), starts, ends)


def fingerprints(words: Words) -> np.ndarray:
    """A 64-bit name for each word, from all of its bytes."""
    eights = np.ndarray(len(words.data) - 7, dtype="<u8", buffer=words.data, strides=(1,))
    at, left = words.starts, words.ends - words.starts
    out = left.astype(np.uint64) * _K3
    rest = None
    while len(at):
        part = eights[at] & _MASK[np.minimum(left, 8)]
        named = (out if rest is None else out[rest]) ^ part
        named *= _K1
        named ^= named >> _S29
        named *= _K2
        named ^= named >> _S32
        if rest is None:
            out = named
        else:
            out[rest] = named
        more = np.flatnonzero(left > 8)
        rest = more if rest is None else rest[more]
        at, left = at[more] + 8, left[more] - 8
    return out


def pair_names(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit name for each ordered pair of names."""
    out = a * _K1
    out ^= out >> _S29
    out += b
    out *= _K2
    out ^= out >> _S32
    return out


@dataclass
class Grams:
    """Runs of ``order`` characters inside words: a hashed bucket and the word of each."""

    bucket: np.ndarray
    word: np.ndarray


class Characters:
    """The characters of all words of a block, for character n-grams of any order."""

    def __init__(self, words: Words):
        marks = np.zeros(len(words.data) + 1, dtype=np.int8)
        marks[words.starts] = 1
        marks[words.ends] -= 1
        inner = np.cumsum(marks[:-1], dtype=np.int8) > 0
        self.eights = np.ndarray(len(words.data) - 7, dtype="<u8", buffer=words.data, strides=(1,))
        self.at = np.flatnonzero(inner & ((words.data & 0xC0) != 0x80))
        per_word = np.diff(np.append(np.searchsorted(self.at, words.starts), len(self.at)))
        self.word = np.repeat(np.arange(len(words.starts), dtype=np.int32), per_word)
        self.end = np.append(self.at[1:], 0)
        last = np.cumsum(per_word)[per_word > 0] - 1
        self.end[last] = words.ends[per_word > 0]

    def grams(self, order: int, bits: int, only: np.ndarray | None = None) -> Grams:
        """All n-grams, or those of the words marked in ``only``; of characters beyond eight bytes the first eight count."""
        n = len(self.at) - order + 1
        if n <= 0:
            return Grams(np.zeros(0, dtype=np.int64), self.word[:0])
        pick = self.word[:n] == self.word[order - 1 :]
        if only is not None:
            pick &= only[self.word[:n]]
        pick = np.flatnonzero(pick)
        width = np.minimum(self.end[pick + order - 1] - self.at[pick], 8)
        value = (self.eights[self.at[pick]] & _MASK[width]) + np.uint64(order)
        value *= _K1
        value ^= value >> _S32
        value *= _K2
        return Grams((value >> np.uint64(64 - bits)).astype(np.int64), self.word[pick])


def sequence_names(names: np.ndarray, length: int) -> np.ndarray:
    """For each position, a name of the ``length`` names from it on (positions near the end are cut off)."""
    if len(names) < length:
        return names[:0]
    done, out, power, width = 0, None, names, 1
    while True:
        if length & width:
            if out is None:
                out = power
            else:
                n = len(names) - done - width + 1
                out = pair_names(out[:n], power[done : done + n])
            done += width
        if done == length:
            return out
        power = pair_names(power[:-width], power[width:])
        width *= 2


def covered(first: np.ndarray, length: np.ndarray | int, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in any run of ``length`` positions from ``first`` on."""
    change = np.bincount(first, minlength=total + 1)[: total + 1] - np.bincount(first + length, minlength=total + 1)[: total + 1]
    return np.cumsum(change[:-1]) > 0
