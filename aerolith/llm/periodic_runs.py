"""Stretches of a text that repeat themselves, such as looping output or pasted boilerplate.

A run is a stretch of words that continues with the same period as far as it can. It is
caught by its squares, two equal neighbouring halves. Words are appended one after another.
Whenever a block of 8, 16, 32 ... words is complete, a catcher keeps it while the next such
block fills: a word that is appended then completes another stretch of that length, which
is compared with the kept block. If they are equal, the distance between them is a period,
and the square is extended both ways to the run it belongs to. A run of three periods
always holds a whole block that is caught, so none is missed, and each word costs one
comparison per block length.

The comparisons for all words of a stretch of text are done as one array operation per
block length. They use fingerprints; every run found is then read off the words themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.llm import text as tx

LEAST_WORDS = 24
LEAST_PERIODS = 3
BLOCK = 8
BASE = 0x9E3779B97F4A7C15
FOUND = "n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string"


class Fingerprints:
    """Comparable fingerprints of all stretches of a list of numbers."""

    def __init__(self, values: np.ndarray, base: int = BASE):
        n = len(values)
        power = np.ones(n + 1, np.uint64)
        power[1:] = np.uint64(base)
        self.scale = np.ones(n + 1, np.uint64)
        self.scale[1:] = np.uint64(pow(base, -1, 1 << 64))
        np.multiply.accumulate(power, out=power)
        np.multiply.accumulate(self.scale, out=self.scale)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * power[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.scale[start]

    def common(self, left: np.ndarray, right: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """How many words from ``left`` and ``right`` on are equal, at most ``most``; with step -1, how many before them."""
        low, high = np.zeros(len(left), np.int64), most.astype(np.int64)
        while (low < high).any():
            half = (low + high + 1) // 2
            if step > 0:
                same = self.of(left, left + half) == self.of(right, right + half)
            else:
                same = self.of(left - half, left) == self.of(right - half, right)
            low, high = np.where(same, half, low), np.where(same, high, half - 1)
        return low


def caught(prints: Fingerprints, n: int, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``block`` words and the distances, from ``block`` to twice that, at which their words come again.

    The shortest blocks also catch distances below their length.
    """
    stretches = max(n - block + 1, 0)
    rows = -(-stretches // block)
    if not rows:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    ends = np.zeros(rows * block, np.uint64)
    ends[:stretches] = prints.of(slice(0, stretches), slice(block, n + 1))
    ends = ends.reshape(rows, block)
    kept, word = np.nonzero(ends[1:] == ends[:-1, :1])
    start, distance = kept * block, word + block
    if block == BLOCK:
        kept, word = np.nonzero(ends[:, 1:] == ends[:, :1])
        start, distance = np.concatenate([start, kept * block]), np.concatenate([distance, word + 1])
    whole = start + distance < stretches
    return start[whole], distance[whole]


def runs(words: np.ndarray, longest: int, base: int = BASE) -> np.ndarray:
    """Start, length and smallest period of every run of at least 24 words and three periods, by start and period.

    No run is longer than ``longest``.
    """
    n = len(words)
    prints = Fingerprints(tx.mix(words.astype(np.uint64) + np.uint64(1)), base)
    found, reach, block = {}, np.zeros(n + 1, np.int64), BLOCK
    while longest >= LEAST_PERIODS * block:
        start, distance = caught(prints, n, block)
        new = reach[start] < start + distance + block  # else inside a run of a shorter period, which divides this one
        start, distance = start[new], distance[new]
        before = prints.common(start, start + distance, start, -1)
        after = prints.common(start, start + distance, n - start - distance, 1)
        long = before + after + distance >= np.maximum(LEAST_WORDS, LEAST_PERIODS * distance)
        squares = np.stack([start - before, start + distance + after, distance, start], 1)[long]
        if len(squares):
            order = np.lexsort(squares.T[[2, 1, 0]])
            squares = squares[order][np.concatenate([[True], (np.diff(squares[order][:, :2], axis=0) != 0).any(1)])]
        for first, end, period, at in squares.tolist():
            differs = np.flatnonzero(words[first : end - period] != words[first + period : end]) + first
            cut = np.searchsorted(differs, at)
            first = int(differs[cut - 1]) + 1 if cut else first
            end = int(differs[cut]) + period if cut < len(differs) else end
            if end - first >= max(LEAST_WORDS, LEAST_PERIODS * period) and found.setdefault((first, end), period) == period:
                reach[first] = max(reach[first], end)
        np.maximum.accumulate(reach, out=reach)
        block *= 2
    listed = sorted((first, period, end - first) for (first, end), period in found.items())
    return np.array(listed, np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def texts_with_runs(offsets: np.ndarray, codes: np.ndarray) -> dict[int, np.ndarray]:
    """The runs of each text that has any; texts are looked through together, with a word of its own after each."""
    rows = len(offsets) - 1
    marks = offsets[1:] + np.arange(rows)
    joined = np.empty(len(codes) + rows, np.int64)
    joined[marks] = np.arange(rows) + (int(codes.max(initial=0)) + 1)
    joined[np.delete(np.arange(len(joined)), marks)] = codes
    found = runs(joined, int(np.diff(offsets).max(initial=0)))
    row = np.searchsorted(marks, found[:, 0])
    found[:, 0] -= (offsets[:-1] + np.arange(rows))[row]
    edges = np.searchsorted(row, np.arange(rows + 1))
    return {k: found[edges[k] : edges[k + 1]] for k in np.unique(row).tolist()}


def summary(found: np.ndarray) -> tuple[int, int, int, int, int, str]:
    """Number of runs, start, length, period and thousandfold exponent of the one with most periods, and a digest of all."""
    listed = found.tolist()
    start, length, period = max(listed, key=lambda x: ((x[1] << 64) // x[2], -x[0], -x[2]))
    digest = hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in listed).encode()).hexdigest()
    return len(listed), start, length, period, 1000 * length // period, digest


def find_runs(docs: DataFrame) -> DataFrame:
    """doc_id and, for each text of ``docs`` (doc_id, text), its periodic runs and what is left with one period of each.

    Columns: n_runs; start, length, period and exponent_milli of the run with most periods, null
    without runs; runs_sha256 over all runs as lines of start, length and period; and
    collapsed_sha256 over the words left. Null, empty and short texts have no runs. Each row
    stands for itself, so repeated or missing ids change nothing.
    """
    none = (0, None, None, None, None, hashlib.sha256(b"").hexdigest())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, "text"):
            offsets, flat = tx.words(batch.column("text"))
            codes, _ = tx.encode(flat)
            found = texts_with_runs(offsets, codes)
            left = np.zeros(len(flat) + 1, np.int64)
            for row, listed in found.items():
                np.add.at(left, offsets[row] + listed[:, 0] + listed[:, 2], 1)
                np.add.at(left, offsets[row] + listed[:, 0] + listed[:, 1], -1)
            left = np.cumsum(left)[:-1] == 0
            edges, kept = np.concatenate([[0], np.cumsum(left)])[offsets], flat.cast(pa.large_binary()).filter(pa.array(left)).to_pylist()
            rows = [(*(summary(found[k]) if k in found else none), hashlib.sha256(b" ".join(kept[a:b])).hexdigest()) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int64()] * 5 + [pa.string()] * 2)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *(x.split()[0] for x in FOUND.split(", "))])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, f"doc_id long, {FOUND}")
