"""Words of whole Arrow string columns as hash arrays, without a Python loop per word.

A word is a run of bytes outside a separator set.  Its 64-bit hash comes from
prefix sums of a polynomial over its bytes, so a block of text is hashed with a
few array operations however many words it holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\v\f\r"
#: Every ASCII byte that is neither a letter nor a digit.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())

_BASE = np.uint64(0x9E3779B97F4A7C17)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_BLOCK = 1 << 20  # bytes hashed at once: bounds the 8-byte-wide temporaries


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _byte_values() -> np.ndarray:
    low = np.arange(256, dtype=np.uint64)
    low[65:91] += np.uint64(32)
    return mix(low * _BASE + np.uint64(1))


_VALUES = _byte_values()


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS = _powers(_BASE, _BLOCK + 1)
_INVERSES = _powers(_INVERSE, _BLOCK + 1)


@dataclass
class Words:
    """Hashes of all words of some texts; text i has hashes[bounds[i]:bounds[i + 1]]."""

    hashes: np.ndarray
    bounds: np.ndarray


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and len(texts) + 1 offsets; NULL is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def _hash(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash data[start[i]:end[i]], A-Z as a-z, working in blocks of whole words."""
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        first = start[at]
        stop = max(at + 1, int(np.searchsorted(end, first + _BLOCK, "right")))
        size = int(end[stop - 1] - first)
        power, inverse = _POWERS, _INVERSES
        if size > _BLOCK:  # one word longer than a block
            power, inverse = _powers(_BASE, size), _powers(_INVERSE, 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_VALUES[data[first : first + size]] * power[:size], out=sums[1:])
        a, b = start[at:stop] - first, end[at:stop] - first
        out[at:stop] = (sums[b] - sums[a]) * inverse[a]
        at = stop
    return mix(out)


def hash_words(texts: pa.Array, separators: bytes = WHITESPACE, first: int | None = None) -> Words:
    """All words of all texts, lower-casing A-Z only; with ``first``, just so many bytes of each."""
    data, offsets = utf8(texts)
    table = np.ones(256, bool)
    table[list(separators)] = False
    inside = table[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([True], ~inside[:-1])) if len(data) else inside
    after = np.concatenate((~inside[1:], [True])) if len(data) else inside
    start = np.flatnonzero(inside & (before | edge[:-1]))
    end = np.flatnonzero(inside & (after | edge[1:])) + 1
    if first is not None:
        end = np.minimum(end, start + first)
    return Words(_hash(data, start, end), np.searchsorted(start, offsets))


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the column's text in each stays near ``limit`` bytes.

    Word arrays take tens of bytes for each byte of text, so this bounds a task's memory.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = utf8(batch.column(column))
        at = 0
        while at < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1
            stop = min(max(stop, at + 1), batch.num_rows)
            yield batch.slice(at, stop - at)
            at = stop
