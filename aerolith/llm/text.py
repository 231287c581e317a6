"""Words of whole document columns as Arrow and numpy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Work is done per slice of a few megabytes of
text, whatever the number of rows in an Arrow batch, so memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in order, in slices of about ``max_bytes`` of text (one longer text is a slice)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        cut = np.flatnonzero(np.diff(np.cumsum(size, dtype=np.int64) // max_bytes)) + 1
        edges = [0, *cut.tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)


def words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, pa.Array]:
    """Offsets (one more than rows) into the flat array of all words; a null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "").take(pa.array(np.arange(len(texts))))  # the split needs an array of its own, not a slice
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat, offsets = lists.flatten(), np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)])
    filled = pc.greater(pc.binary_length(flat), 0)
    kept = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False), dtype=np.int64)])
    return kept[offsets], flat.filter(filled)


def encode(flat: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Words as indices into the array of their distinct values."""
    coded = flat.dictionary_encode()
    if isinstance(coded, pa.ChunkedArray):
        coded = coded.combine_chunks()
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def hashes(distinct: pa.Array) -> np.ndarray:
    """A stable 64-bit hash of each value."""
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(x) for x in distinct.cast(pa.large_binary()).to_pylist()), np.uint64, len(distinct))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits of the input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def rows_of(offsets: np.ndarray) -> np.ndarray:
    """The row number of each flat element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
