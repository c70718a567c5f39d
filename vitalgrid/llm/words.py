"""Splitting Arrow text columns into words, without a Python object per word.

A word is a run of bytes other than blank and the control characters 9 to 13.
A slice of texts becomes one dictionary of distinct words and an index per
word, so costly work (hashing, tokenizing, scoring) is done once per distinct
word and spread to all its places with array operations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20  # text worked on at once; a longer single text is taken alone
SLICE_ROWS = 1 << 14

_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
# For word features, ASCII punctuation parts words too.
_IS_LETTER = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_IS_ASCII_LETTER = np.array([b < 0x80 and chr(b).isalpha() for b in range(256)])
_ENDS_PIECE = np.array([0x20 < b < 0x7F and not chr(b).isalnum() and b != ord("'") for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


@dataclass
class Words:
    ids: np.ndarray       # for each word of the slice, its place in ``distinct``
    distinct: pa.Array    # the distinct words, as binary
    counts: np.ndarray    # words of each text


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes and each text's start (one more entry for the end)."""
    if texts.null_count:
        texts = pc.fill_null(texts, pa.scalar("", texts.type))
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches to at most ``max_bytes`` of text (or one row) and SLICE_ROWS rows."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            end = min(end, start + SLICE_ROWS)
            yield batch.slice(start, end - start)
            start = end


def split_words(texts: pa.Array, lower: bool = False, plain: bool = False, pieces: bool = False) -> Words:
    """Split texts into words.

    ``lower`` turns A-Z into a-z, ``plain`` leaves out ASCII punctuation, and
    ``pieces`` begins a new word where punctuation follows an ASCII letter.
    """
    data, at = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = (_IS_LETTER if plain else _IS_WORD)[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    if pieces:
        first[1:] |= _IS_ASCII_LETTER[data[:-1]] & _ENDS_PIECE[data[1:]]
    begins = at[:-1][at[:-1] < len(data)]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    offsets = np.append(np.flatnonzero(first[inside]), np.count_nonzero(inside)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts),
                                  [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    coded = words.dictionary_encode()
    return Words(coded.indices.to_numpy(), coded.dictionary, np.diff(np.searchsorted(starts, at)))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of splitmix64)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1 << 20, (1 << 20) + 256, dtype=np.uint64)) | np.uint64(1)


def hash_words(distinct: pa.Array, beginning: int | None = None) -> np.ndarray:
    """A 64-bit hash of each word, or of its first ``beginning`` bytes.

    Sums a random number per byte value times one per place, modulo 2**64.
    """
    data, at = text_bytes(distinct)
    if not len(distinct):
        return np.empty(0, np.uint64)
    lengths = np.diff(at)
    place = np.arange(len(data)) - np.repeat(at[:-1], lengths)
    terms = _BYTE_CODES[data] * mix(np.arange(lengths.max(), dtype=np.uint64))[place]
    if beginning is not None:
        terms[place >= beginning] = 0
    return mix(np.add.reduceat(terms, at[:-1]))


def gather(flat: np.ndarray, offsets: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the pieces ``flat[offsets[i]:offsets[i + 1]]`` for every i of ``which``; also their lengths."""
    lengths = np.diff(offsets)[which]
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.arange(total) + np.repeat(offsets[which] - (ends - lengths), lengths)], lengths


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum consecutive runs of ``values``, one run of ``counts[i]`` entries per text."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in ascending order and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.empty(0, np.int64)
    return values[first], np.diff(np.append(first, len(values)))
