"""Vectorised word splitting and hashing over Arrow batches of texts.

Texts stay UTF-8 bytes.  A fold table maps every byte to itself, to its
lower-case letter or to a space; words are the runs between spaces.  All
separators are ASCII, so multi-byte characters are never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20


def fold_table(separators: bytes) -> bytes:
    """Byte map that lower-cases A-Z and turns ``separators`` into spaces."""
    return bytes(SPACE if b in separators else b + 32 if b in range(ord("A"), ord("Z") + 1) else b for b in range(256))


#: Words are runs of ASCII letters, digits and all non-ASCII characters.
LETTERS_AND_DIGITS = fold_table(bytes(b for b in range(128) if not chr(b).isalnum()))
#: Words are runs of anything but ASCII white space.
NOT_BLANK = fold_table(b" \t\n\v\f\r")
#: The same words with their capital letters.
NOT_BLANK_CASED = bytes(SPACE if chr(b) in " \t\n\v\f\r" else b for b in range(256))


class Words(NamedTuple):
    """Words of a batch in text order; ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray  # folded bytes, eight spare bytes at the end
    start: np.ndarray
    stop: np.ndarray
    first: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``max_bytes`` of text, or one longer row."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0))
        total, at = np.cumsum(sizes, dtype=np.int64), 0
        while at < len(total):
            before = total[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(total, before + max_bytes, side="right")))
            yield batch.slice(at, stop - at)
            at = stop


def runs(inside: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values, cut at ``edges``; the last value must be false."""
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    ends = np.zeros(len(inside), bool)
    ends[1:] = inside[:-1] & ~inside[1:]
    ends[edges] |= inside[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends)


def split_words(texts: pa.Array, fold: bytes) -> Words:
    """Find the words of a binary or string column; null texts have none."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    raw = data[offsets[0] : offsets[-1]].to_pybytes() if size else b""
    folded = np.frombuffer(raw.translate(fold) + bytes([SPACE] * 8), np.uint8)
    edges = offsets - offsets[0]
    start, stop = runs(folded[: size + 1] != SPACE, edges)
    return Words(folded, start, stop, np.searchsorted(start, edges))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash for each word, the same in every process; reads eight bytes a step."""
    eights = np.ndarray((len(words.data) - 7,), "<u8", buffer=words.data, strides=(1,))
    keep = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    left = words.stop - words.start
    out, at, rows = mixed(left.astype(np.uint64)), words.start, slice(None)
    while len(left):
        out[rows] = mixed(out[rows] ^ (eights[at] & keep[np.minimum(left, 8)]))
        more = np.flatnonzero(left > 8)
        rows = more if isinstance(rows, slice) else rows[more]
        at, left = at[more] + 8, left[more] - 8
    return out


def chained(previous: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Hash of a sequence from the hash of its beginning and that of its last word."""
    return mixed(previous * np.uint64(0x9E3779B97F4A7C15) + following)
