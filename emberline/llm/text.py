"""Words and word shingles of whole columns of text as 64-bit hashes, without a
Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Bytes of text that are hashed at once; a longer text is hashed alone.
SLAB_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_BYTES = np.random.default_rng(5).integers(1 << 62, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


#: Bytes of words with punctuation and digits left off; letters beyond ASCII count.
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32


class Slab(NamedTuple):
    """Some consecutive texts of a column, from ``first`` on, and their words: text
    ``i`` of the slab has ``words[starts[i]:starts[i + 1]]``."""

    first: int
    words: np.ndarray
    starts: np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly; different values stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def text_slabs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, their UTF-8 bytes end to end, where each begins and the last ends)."""
    column = column.fill_null("").cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + SLAB_BYTES, side="right")) - 1)
        yield first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def running_sums(data: np.ndarray, base: int = _BASE) -> np.ndarray:
    """Sums from which ``range_hash`` gets the hash of any range of the bytes."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[data] * powers(base, len(data)), out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, begin: np.ndarray, end: np.ndarray, base: int = _BASE) -> np.ndarray:
    """Hashes of byte ranges: equal for equal bytes, wherever they stand."""
    return mixed((sums[end] - sums[begin]) * powers(pow(base, -1, 1 << 64), len(sums))[begin])


def word_edges(inside: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the runs of true bytes; no run crosses from text to text."""
    padded = np.zeros(len(inside) + 2, dtype=bool)
    padded[1:-1] = inside
    edge = np.zeros(len(inside) + 1, dtype=bool)
    edge[ends] = True
    return np.flatnonzero(padded[1:] & (~padded[:-1] | edge)), np.flatnonzero(padded[:-1] & (~padded[1:] | edge))


def term_slabs(column: pa.Array, stems: tuple[int, ...]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Hashes of lower-cased words and of their first ``stems`` bytes, for longer words.

    Yields (first text, number of texts, terms, the text of each term).
    """
    for first, data, ends in text_slabs(column):
        begins, stops = word_edges(_LETTER[data], ends)
        sums = running_sums(_FOLDED[data])
        owner = np.searchsorted(ends, begins, side="right") - 1
        terms, owners = [range_hash(sums, begins, stops)], [owner]
        for n in stems:
            long = stops - begins > n
            terms.append(range_hash(sums, begins[long], begins[long] + n) ^ np.uint64(n))
            owners.append(owner[long])
        yield first, len(ends) - 1, np.concatenate(terms), np.concatenate(owners)


def word_slabs(column: pa.Array) -> Iterator[Slab]:
    """Hash the words (runs of bytes between ASCII white space) of a text column.
    NULL counts as empty."""
    for first, data, ends in text_slabs(column):
        begins, stops = word_edges(~_SPACE[data], ends)
        words = range_hash(running_sums(data), begins, stops)
        yield Slab(first, words, np.searchsorted(begins, ends))


def shingles(slab: Slab, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and where each text's begin.

    A text of fewer words has one shingle, made of all of them; one without words none.
    """
    words, starts = slab.words, slab.starts
    counts = np.diff(starts)
    owner = np.repeat(np.arange(len(counts)), counts)
    factors = powers(0xD6E8FEB86659FD93, size)
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    owners = np.concatenate([owner, np.full(size, -1)])
    total = np.zeros(len(words), dtype=np.uint64)
    for k in range(size):
        total += np.where(owners[k : k + len(words)] == owner, padded[k : k + len(words)], np.uint64(0)) * factors[k]
    place = np.arange(len(words)) - starts[owner]
    real = place <= np.maximum(counts[owner] - size, 0)
    return mixed(total[real]), np.concatenate([[0], np.cumsum(np.bincount(owner[real], minlength=len(counts)))])


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables that hold whole groups only."""
    held: list[pa.RecordBatch] = []

    def starts_new(a: pa.RecordBatch, i: int, b: pa.RecordBatch, j: int) -> bool:
        return any(a.column(k)[i] != b.column(k)[j] for k in keys)

    for batch in batches:
        if not len(batch):
            continue
        if held and starts_new(held[-1], len(held[-1]) - 1, batch, 0):
            yield pa.Table.from_batches(held)
            held = []
        change = np.zeros(len(batch), dtype=bool)
        for k in keys:
            values = batch.column(k).to_numpy(zero_copy_only=False)
            change[1:] |= values[1:] != values[:-1]
        last = int(np.flatnonzero(change)[-1]) if change.any() else 0
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def group_numbers(table: pa.Table, keys: list[str]) -> np.ndarray:
    """0, 1, 2, ... for each run of rows with equal keys."""
    change = np.zeros(len(table), dtype=bool)
    for k in keys:
        values = table.column(k).to_numpy()
        change[1:] |= values[1:] != values[:-1]
    return np.cumsum(change)
