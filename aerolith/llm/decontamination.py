"""Benchmark decontamination by greedy string tiling.

Documents and benchmark items become sequences of lower-case words without outer
punctuation. Runs of a few words that both share are the seeds, found by their
Karp-Rabin hashes. From the seeds, the longest common run of words not yet marked is
marked in both texts, again and again, until none of the least length is left. The
share of an item's words under such tiles is its coverage, whatever the order in which
a document holds its passages. Items of a few words only count if a document holds all of
them in one run, as their parts occur by chance.

The benchmark is handled in blocks of bounded size: each goes out with the tasks and every
document is compared with it where it lies, so documents are never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm import text as tx

LEAST_TILE = 4
LEAST_COVERAGE = 0.7
LEAST_ITEM_WORDS = 8
BLOCK_BYTES = 16 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)

Tile = tuple[int, int, int]


def plain(word: str) -> str:
    """A word in lower case without punctuation at its ends; punctuation alone leaves nothing."""
    start, end = 0, len(word)
    while start < end and not word[start].isalnum():
        start += 1
    while end > start and not word[end - 1].isalnum():
        end -= 1
    return word[start:end].lower()


def run_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of each run of ``length`` ids."""
    n = len(ids) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    value = np.zeros(n, np.uint64)
    for k in range(length):
        value = value * BASE + ids[k : k + n].astype(np.uint64)
    return value


def shared_runs(ids: np.ndarray, offsets: np.ndarray, length: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position, row and hash of each run of ``length`` ids that lies in one row and has a known hash."""
    values = run_hashes(ids, length)
    at = np.flatnonzero(np.isin(values, known))
    row = np.searchsorted(offsets, at, side="right") - 1
    inside = at + length <= offsets[row + 1]
    return at[inside], row[inside], values[at[inside]]


def tile(item: np.ndarray, doc: np.ndarray, pairs: list[tuple[int, int]], least: int = LEAST_TILE) -> list[Tile]:
    """Greedy tiles (item start, document start, length) grown from pairs of positions where ``least`` words agree.

    The longest match comes first; of equal ones that earliest in the item, then in the
    document. Each word of either text lies in one tile at most.
    """
    used_item, used_doc = np.zeros(len(item), bool), np.zeros(len(doc), bool)
    tiles: list[Tile] = []
    while pairs:
        found = []
        for i, d in pairs:
            n = 0
            while i + n < len(item) and d + n < len(doc) and item[i + n] == doc[d + n] and not used_item[i + n] and not used_doc[d + n]:
                n += 1
            if n >= least:
                found.append((-n, i, d))
        found.sort()
        longest = -found[0][0] if found else 0
        for n, i, d in found:
            if -n < longest:
                break
            if not used_item[i : i - n].any() and not used_doc[d : d - n].any():
                used_item[i : i - n] = used_doc[d : d - n] = True
                tiles.append((i, d, -n))
        pairs = [(i, d) for _, i, d in found if not used_item[i] and not used_doc[d]]
    return sorted(tiles)


@dataclass
class Benchmark:
    """A block of benchmark items, ready to be compared with documents."""

    vocabulary: dict[str, int] = field(default_factory=dict)
    items: list[tuple[int, np.ndarray]] = field(default_factory=list)
    seeds: dict[int, list[tuple[int, int]]] = field(default_factory=lambda: defaultdict(list))
    short: dict[int, dict[int, list[int]]] = field(default_factory=dict)
    least: int = LEAST_TILE
    coverage: float = LEAST_COVERAGE

    def add(self, item_id: int, text: str | None, least_words: int = LEAST_ITEM_WORDS) -> None:
        known = self.vocabulary
        ids = np.array([known.setdefault(w, len(known) + 1) for w in map(plain, tx.words(pa.array([text], pa.string()))[1].to_pylist()) if w], np.int64)
        if not len(ids):
            return
        if len(ids) < max(least_words, self.least):
            self.short.setdefault(len(ids), {}).setdefault(int(run_hashes(ids, len(ids))[0]), []).append(len(self.items))
        else:
            for at, h in enumerate(run_hashes(ids, self.least).tolist()):
                self.seeds[h].append((len(self.items), at))
        self.items.append((item_id, ids))

    def matches(self, texts: pa.Array) -> list[list[tuple[int, float, list[Tile]]]]:
        """For each text the items it covers: item id, coverage and tiles."""
        offsets, flat = tx.words(texts)
        codes, distinct = tx.encode(flat)
        known = np.fromiter((self.vocabulary.get(w, 0) if (w := plain(x)) else -1 for x in distinct.to_pylist()), np.int64, len(distinct))
        ids = known[codes] if len(codes) else np.empty(0, np.int64)
        real = ids >= 0
        offsets = np.concatenate([[0], np.cumsum(real)])[offsets]
        ids = ids[real]
        out: list[list] = [[] for _ in range(len(texts))]
        for length, items in self.short.items():
            at, row, values = shared_runs(ids, offsets, length, np.fromiter(items, np.uint64, len(items)))
            _, first = np.unique(np.stack([row.astype(np.uint64), values]), axis=1, return_index=True)
            for r, d, h in zip(row[first].tolist(), (at - offsets[row])[first].tolist(), values[first].tolist()):
                out[r] += [(self.items[item][0], 1.0, [(0, d, length)]) for item in items[h]]
        at, row, values = shared_runs(ids, offsets, self.least, self.hashes)
        for r in np.unique(row):
            mine = slice(*np.searchsorted(row, [r, r + 1]))
            doc, pairs = ids[offsets[r] : offsets[r + 1]], defaultdict(list)
            for d, h in zip((at[mine] - offsets[r]).tolist(), values[mine].tolist()):
                for item, i in self.seeds[h]:
                    pairs[item].append((i, d))
            for item, found in pairs.items():
                item_id, words = self.items[item]
                reach = np.zeros(len(words) + 1, np.int64)
                for i in {i for i, _ in found}:
                    reach[i : i + self.least] = 1
                if reach.sum() < self.coverage * len(words):
                    continue
                tiles = tile(words, doc, found, self.least)
                covered = sum(n for _, _, n in tiles) / len(words)
                if covered >= self.coverage:
                    out[r].append((item_id, covered, tiles))
        return out

    def finish(self) -> Benchmark:
        self.seeds = dict(self.seeds)
        self.hashes = np.fromiter(self.seeds, np.uint64, len(self.seeds))
        return self


def benchmark_blocks(benchmark: DataFrame, least: int, coverage: float, least_words: int, block_bytes: int) -> Iterator[Benchmark]:
    """The items in blocks of about ``block_bytes`` of text, one at a time."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-total // block_bytes)
    for k in range(n):
        block = Benchmark(least=least, coverage=coverage)
        for item_id, text in items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).distinct().orderBy("item_id", "text").toLocalIterator():
            block.add(item_id, text, least_words)
        yield block.finish()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    least: int = LEAST_TILE,
    coverage: float = LEAST_COVERAGE,
    least_words: int = LEAST_ITEM_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row for each document and benchmark item it covers to ``coverage`` or more.

    Columns: doc_id, item_id, coverage and tiles (item_start, doc_start, length, in words
    that are not mere punctuation). Items of fewer than ``least_words`` words are reported
    where all their words occur in one run; null and empty texts match nothing. Rows that repeat in
    ``docs`` are each reported. ``item_id`` and ``doc_id`` are whole numbers, or null.
    """
    schema = "doc_id long, item_id long, coverage double, tiles array<struct<item_start:int, doc_start:int, length:int>>"
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    out = docs.sparkSession.createDataFrame([], schema)
    for block in benchmark_blocks(benchmark, least, coverage, least_words, block_bytes):

        def report(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            kind = pa.list_(pa.struct([("item_start", pa.int32()), ("doc_start", pa.int32()), ("length", pa.int32())]))
            for batch in tx.slices(batches, "text"):
                ids, found = batch.column("doc_id").to_pylist(), block.matches(batch.column("text"))
                rows = [(ids[r], *hit) for r, hits in enumerate(found) for hit in hits]
                tiles = [[{"item_start": i, "doc_start": d, "length": n} for i, d, n in x[3]] for x in rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[0] for x in rows], pa.int64()), pa.array([x[1] for x in rows], pa.int64()), pa.array([x[2] for x in rows], pa.float64()), pa.array(tiles, kind)],
                    ["doc_id", "item_id", "coverage", "tiles"],
                )

        out = out.unionByName(docs.mapInArrow(report, schema))
    return out


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    least: int = LEAST_TILE,
    coverage: float = LEAST_COVERAGE,
    least_words: int = LEAST_ITEM_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The rows of ``docs`` that cover no benchmark item, with all their columns; see ``find_leaks``."""
    for block in benchmark_blocks(benchmark, least, coverage, least_words, block_bytes):

        def clean(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch in tx.slices(batches, "text"):
                yield batch.filter(pa.array([not hits for hits in block.matches(batch.column("text"))], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, its coverage and the matching passages."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
