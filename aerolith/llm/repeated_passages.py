"""Removal of passages that already occur earlier in the corpus.

A window is a run of consecutive words of one document. A word goes if any window over it
has the same words as a window that starts earlier, in a document with a smaller id or
further up in the same one. So the first copy of a passage stays, whatever its length
beyond a window, and all later ones go.

1. Each window is represented by the smallest hash of the shorter runs inside it. Equal
   windows share this anchor and neighbours mostly do, so a document has few of them.
   Only windows whose anchor occurs more than once can repeat.
2. Their full hashes are exchanged; the earliest start of each is kept.
3. Every document then loses the words under windows that are not the earliest.

Whole copies of an earlier text are told from their hash and need none of this.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm import text as tx
from aerolith.llm.storage import lookup, stored

WINDOW_WORDS = 20
ANCHOR_WORDS = 12
BASE = np.uint64(0x9E3779B97F4A7C15)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` values."""
    n = max(len(hashes) - length + 1, 0)
    value = np.zeros(n, np.uint64)
    for k in range(length):
        value = value * BASE + hashes[k : k + n]
    return tx.mix(value)


def windows(offsets: np.ndarray, words: np.ndarray, size: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, start in the row's text, hash and anchor of every window."""
    starts = np.maximum(np.diff(offsets) - size + 1, 0)
    row = np.repeat(np.arange(len(starts)), starts)
    start = np.arange(len(row)) - np.repeat(np.cumsum(starts) - starts, starts)
    at = offsets[:-1][row] + start
    if not len(at):
        return row, start, np.empty(0, np.uint64), np.empty(0, np.uint64)
    short = runs(words, anchor)
    n = len(short) - (size - anchor)
    least = short[:n].copy()
    for k in range(1, size - anchor + 1):
        np.minimum(least, short[k : k + n], out=least)
    return row, start, runs(words, size)[at], least[at]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    offsets, flat = tx.words(texts)
    codes, distinct = tx.encode(flat)
    return offsets, tx.hashes(distinct)[codes] if len(codes) else np.empty(0, np.uint64), flat


def own(row: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Anchors told apart by the row they belong to."""
    return tx.mix(anchors ^ (row.astype(np.uint64) * BASE))


def may_repeat(row: np.ndarray, anchors: np.ndarray, repeated: pa.Array) -> np.ndarray:
    """Which windows have one of the anchors listed for their row."""
    count = np.diff(np.concatenate([[0], np.cumsum([len(x) if x else 0 for x in repeated.to_pylist()], dtype=np.int64)]))
    flat = repeated.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    return np.isin(own(row, anchors), own(np.repeat(np.arange(len(repeated)), count), flat))


def mark_repeats(docs: DataFrame, size: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """The rows of ``docs`` (doc_id, text) with copy, anchors and firsts, from which ``removed_words`` tells what goes."""
    texts = docs.filter("doc_id is not null")
    hashed = stored(texts.select("doc_id", F.xxhash64("text").alias("h"), F.xxhash64(F.lit(1), F.reverse("text")).alias("g")), "text-hashes")
    first = stored(hashed.groupBy("h", "g").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"), "copied-texts")
    copies = lookup(hashed.join(first, ["h", "g"]).filter("doc_id > first").select("doc_id"), "copies")
    texts = texts.join(copies, "doc_id", "left_anti")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, "text"):
            offsets, words, _ = word_hashes(batch.column("text"))
            row, _, whole, least = windows(offsets, words, size, anchor)
            values, count = np.unique(whole, return_counts=True)
            again = np.isin(whole, values[count > 1])
            new = np.ones(len(row), bool)
            new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1]) | (again[1:] & ~again[:-1])
            ids = batch.column("doc_id").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(least[new].view(np.int64)), pa.array(ids[row[new]]), pa.array(again[new])], ["anchor", "doc_id", "again"])

    found = stored(texts.mapInArrow(anchors, "anchor long, doc_id long, again boolean"), "anchors")
    often = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("again").alias("again")).filter("n > 1 or again").select("anchor")
    repeated = stored(found.join(often, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")), "repeated-anchors")

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, "text"):
            offsets, words, _ = word_hashes(batch.column("text"))
            row, start, whole, least = windows(offsets, words, size, anchor)
            keep = may_repeat(row, least, batch.column("anchors"))
            ids = batch.column("doc_id").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(whole[keep].view(np.int64)), pa.array(ids[row[keep]]), pa.array(start[keep].astype(np.int32))], ["window", "doc_id", "start"])

    spread = texts.join(repeated, "doc_id").select("doc_id", "text", "anchors").mapInArrow(candidates, "window long, doc_id long, start int")
    earliest = spread.groupBy("window").agg(F.min(F.struct("doc_id", "start")).alias("at")).select("at.*")
    firsts = earliest.groupBy("doc_id").agg(F.collect_list("start").alias("firsts"))
    known = repeated.join(firsts, "doc_id", "left").withColumn("copy", F.lit(False))
    known = stored(known.unionByName(copies.withColumn("copy", F.lit(True)), allowMissingColumns=True), "repeats")
    return docs.join(known, "doc_id", "left")


def removed_words(batch: pa.RecordBatch, size: int, anchor: int) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Offsets, words and which of them go, for a batch of ``mark_repeats``."""
    offsets, words, flat = word_hashes(batch.column("text"))
    row, start, _, least = windows(offsets, words, size, anchor)
    gone = may_repeat(row, least, batch.column("anchors"))
    at = offsets[:-1][row] + start
    length = [len(x) if x else 0 for x in batch.column("firsts").to_pylist()]
    first = batch.column("firsts").flatten().to_numpy(zero_copy_only=False).astype(np.int64) + np.repeat(offsets[:-1], length)
    gone &= ~np.isin(at, first)
    copied = np.array([bool(x) for x in batch.column("copy").to_pylist()], bool)
    gone |= copied[row]
    change = np.zeros(len(flat) + 1, np.int64)
    np.add.at(change, at[gone], 1)
    np.add.at(change, at[gone] + size, -1)
    return offsets, flat, np.cumsum(change)[:-1] > 0


def remove_repeats(docs: DataFrame, size: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """doc_id, n_words, n_removed and text, the words left joined by one space, for every row.

    doc_id is a whole number that tells documents apart; rows without one keep all words
    and count for no other. Null and empty texts have no words. Texts shorter than a window
    lose nothing.
    """

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, "text"):
            offsets, flat, gone = removed_words(batch, size, anchor)
            lost = np.concatenate([[0], np.cumsum(gone)])[offsets]
            left, edges = flat.filter(pa.array(~gone)).to_pylist(), offsets - lost
            texts = [" ".join(left[a:b]) for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(np.diff(lost)), pa.array(texts, pa.string())], ["doc_id", "n_words", "n_removed", "text"]
            )

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    marked = mark_repeats(docs, size, anchor).select("doc_id", "text", "copy", "anchors", "firsts")
    return marked.mapInArrow(strip, "doc_id long, n_words long, n_removed long, text string")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without 20-word passages seen earlier: doc_id, n_words, n_removed, kept_sha256."""
    kept = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
