"""Near-duplicate documents by SetSketch registers.

A document is the set of its word shingles. For every shingle and register an
exponentially distributed value is hashed; a register keeps the floor of the logarithm
of the least one, so registers of a union are the maxima of the parts' registers, and
equal registers are about as likely as the sets are similar.

1. Documents with the same shingle set become one node.
2. Bands of registers deal the nodes into buckets. In each bucket every node is paired
   with the one that meets most others. The likelihood of how often one register exceeds, equals or falls
   below the other gives the similarity; pairs that cannot reach the threshold go.
3. The rest are confirmed on the full shingle sets, and the links make components.
4. Nodes that a bucket still holds apart are compared across components by bitmaps of
   their shingles; pairs that may be linked are confirmed as well. So no link within a
   bucket is lost, while a large group of copies is never compared with itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm import text as tx
from aerolith.llm.components import components
from aerolith.llm.storage import stored, unused

REGISTERS = 256
BAND = 6
SPACING = 1.001
RATE = 20.0
LEVELS = (1 << 16) - 2
MARGIN = 0.12
MARK_WORDS = 16
SHARE = 1000


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and sorted distinct hashes of each text's runs of ``size`` lower-case words; a shorter text is one run."""
    offsets, flat = tx.words(texts, lower=True)
    codes, distinct = tx.encode(flat)
    words, n = tx.hashes(distinct)[codes] if len(codes) else np.empty(0, np.uint64), np.diff(offsets)
    runs = np.where(n > 0, np.maximum(n - size + 1, 1), 0)
    ends = np.cumsum(runs)
    row = np.repeat(np.arange(len(n)), runs)
    start = np.arange(len(row)) - np.repeat(ends - runs, runs) + offsets[:-1][row]
    value = np.zeros(len(row), np.uint64)
    for k in range(size):
        inside = start + k < offsets[row + 1]
        value = np.where(inside, tx.mix(value * np.uint64(3) + words[np.minimum(start + k, len(words) - 1)]), value) if len(row) else value
    order = np.lexsort((value, row))
    value, row = value[order], row[order]
    first = np.ones(len(row), bool)
    first[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    return np.concatenate([[0], np.cumsum(np.bincount(row[first], minlength=len(n)))]), value[first]


def registers(offsets: np.ndarray, values: np.ndarray, m: int = REGISTERS) -> np.ndarray:
    """SetSketch registers of each set, one row of ``m`` each; ``m`` is a power of two.

    An element meets the registers in an order of its own, at ascending values. Values
    above a bound that leaves a register empty only rarely are not drawn; where one stays
    empty, that set is drawn again with a higher bound.
    """
    n = np.diff(offsets)
    least = np.full((len(n), m), np.inf)
    todo, bound = n > 0, (np.log(m) + 3) / (np.maximum(n, 1) * RATE)
    rows = tx.rows_of(offsets)
    step = tx.mix(values + np.uint64(1)) | np.uint64(1)
    while todo.any():
        least[todo] = np.inf
        at = np.flatnonzero(todo[rows])
        x = np.zeros(len(at))
        for k in range(m):
            drawn = tx.mix(values[at] ^ np.uint64((k + 1) * 0x9E3779B97F4A7C15 & (2**64 - 1)))
            x -= np.log(((drawn >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / (RATE * (m - k))
            under = x <= bound[rows[at]]
            at, x = at[under], x[under]
            if not len(at):
                break
            place = (values[at] + np.uint64(k) * step[at]) & np.uint64(m - 1)
            np.minimum.at(least.reshape(-1), rows[at] * m + place.astype(np.int64), x)
        todo &= np.isinf(least).any(axis=1)
        bound = bound * 3
    with np.errstate(divide="ignore"):
        return np.clip(np.floor(1 - np.log(least) / np.log(SPACING)) + LEVELS // 2, 0, LEVELS + 1).astype(np.uint16)


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The registers of the union of two sets."""
    return np.maximum(a, b)


def similarity(above: np.ndarray, below: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, m: int = REGISTERS) -> np.ndarray:
    """Most likely Jaccard similarity, given how many registers of a lie above and below those of b."""
    u, v = n_a / (n_a + n_b), n_b / (n_a + n_b)
    chance = lambda x: np.maximum(-np.log1p(-np.maximum(x, 0) * (SPACING - 1) / SPACING) / np.log(SPACING), 1e-12)

    def likelihood(j: np.ndarray) -> np.ndarray:
        more, less = chance(u - v * j), chance(v - u * j)
        return above * np.log(more) + below * np.log(less) + (m - above - below) * np.log(np.maximum(1 - more - less, 1e-12))

    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(30):
        a, b = low + (high - low) / 3, high - (high - low) / 3
        rising = likelihood(a) < likelihood(b)
        low, high = np.where(rising, a, low), np.where(rising, high, b)
    return (low + high) / 2


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """row (as given), n_shingles, node (a hash of the whole set, null without words) and registers of every row."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, "text", tx.SLICE_BYTES // 2):
            offsets, values = shingles(batch.column("text"), size)
            n = np.diff(offsets)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tx.mix(values), dtype=np.uint64)])
            node = tx.mix(total[offsets[1:]] - total[offsets[:-1]] + n.astype(np.uint64)).view(np.int64)
            blobs = [x.tobytes() for x in registers(offsets, values)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(n.astype(np.int64)), pa.array(node, mask=n == 0), pa.array(blobs, pa.binary(), mask=n == 0)],
                ["row", "n_shingles", "node", "registers"],
            )

    return docs.mapInArrow(sketch, "row struct<doc_id:long,text_id:long>, n_shingles long, node long, registers binary")


def buckets(nodes: DataFrame) -> DataFrame:
    """bucket and node for each band of a node's registers."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint16).reshape(batch.num_rows, -1)
            for start in range(0, x.shape[1] - BAND + 1, BAND):
                key = np.full(len(x), start, np.uint64)
                for k in range(BAND):
                    key = tx.mix(key * np.uint64(3) + x[:, start + k])
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column("node")], ["bucket", "node"])

    return nodes.select("node", "registers").mapInArrow(deal, "bucket long, node long")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets share at least ``percent`` of their union."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    both = pairs.join(left, "a").join(right, "b")
    shared = both.select("a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("n"), (F.size("of_a") + F.size("of_b")).alias("total"))
    return shared.filter(100 * F.col("n") >= percent * (F.col("total") - F.col("n"))).select("a", "b")


def dealt_with_hub(nodes: DataFrame) -> DataFrame:
    """bucket, node, size and hub of every bucket that holds several nodes.

    The hub is the node that meets most others over all its buckets. In a group of edited
    copies that is their common original, so one comparison a node links most of the group.
    """
    dealt = buckets(nodes)
    sizes = stored(dealt.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1"), "bucket-sizes")
    shared = stored(dealt.join(sizes, "bucket"), "shared-buckets")
    met = shared.join(shared.groupBy("node").agg(F.sum("size").alias("met")), "node")
    hubs = met.groupBy("bucket").agg(F.max_by("node", F.struct("met", "node")).alias("hub"))
    return stored(shared.join(stored(hubs, "hubs"), "bucket"), "buckets")


def pairs_across(shared: DataFrame, sets: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes that share a bucket, lie in different components and may still be linked.

    Nodes of a bucket's largest component are compared with the others only, never with each
    other, and pairs with the hub have been judged before. Every mark that one set has and the
    other lacks is a shingle that they do not share; pairs with too many of them never become
    rows. A large bucket is compared in shares, so that no task has more than ``SHARE`` nodes
    to hold against it.
    """
    known = shared.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    known = stored(known, "bucket-components")
    parts = known.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("nodes"))
    mixed = parts.groupBy("bucket").agg(F.max_by("root", F.struct("nodes", "root")).alias("main"), F.count(F.lit(1)).alias("roots"))
    apart = known.filter("node <> hub").join(stored(mixed.filter("roots > 1").drop("roots"), "mixed-buckets"), "bucket")
    apart = apart.join(sets.select("node", "marks", F.size("shingles").alias("n")), "node")
    apart = stored(apart.withColumn("shares", F.ceil(F.col("size") / SHARE).cast("int")), "apart")

    x = apart.filter("root <> main").withColumn("share", F.pmod(F.xxhash64("node"), "shares").cast("int")).alias("x")
    y = apart.withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))).alias("y")
    lacking = lambda a, b: sum((F.bit_count(F.col(f"{a}.marks")[k].bitwiseAND(F.bitwise_not(F.col(f"{b}.marks")[k]))) for k in range(MARK_WORDS)), F.lit(0))
    most = F.least(F.col("x.n") - lacking("x", "y"), F.col("y.n") - lacking("y", "x"))
    once = (F.col("y.root") == F.col("y.main")) | (F.col("x.node") < F.col("y.node"))
    possible = once & (F.col("x.root") != F.col("y.root")) & (most * (100 + percent) >= (F.col("x.n") + F.col("y.n")) * percent)
    met = x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.share") == F.col("y.share")) & possible)
    return met.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row with a doc_id.

    Rows are linked if their shingle sets share ``percent`` of their union; component_id
    is the smallest doc_id reachable by links, and kept says whether it is the row's own.
    Rows without words are linked with nothing. Repeated rows share a component; if rows
    repeat a doc_id with other words, each row counts for itself.
    """
    out = with_first(docs, shingle_words, percent)
    return out.select("row.doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), (F.col("row.doc_id") == F.col("first.doc_id")).alias("kept"))


def row_id() -> Column:
    """What tells rows apart: doc_id and a hash of the text, as texts may share a doc_id."""
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("text").cast("string")).alias("text_id"))


def with_first(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """row, n_shingles and first (the least row reachable by links) for every row with a doc_id; see ``row_id``."""
    docs = docs.filter("doc_id is not null").select(row_id().alias("row"), F.col("text").cast("string"))
    sketched = stored(sketches(docs, shingle_words), "sketches")
    nodes = sketched.filter("node is not null").groupBy("node").agg(F.min("row").alias("first"), F.first("n_shingles").alias("n"), F.first("registers").alias("registers"))
    nodes = stored(nodes, "nodes")

    shared = dealt_with_hub(nodes)
    of = lambda side: nodes.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col("registers").alias(f"of_{side}"))
    pairs = shared.filter("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()

    @F.pandas_udf("double")
    def likely(of_a: pd.Series, of_b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(x), np.uint16).reshape(len(x), -1) for x in (of_a, of_b))
        return pd.Series(similarity((a > b).sum(axis=1), (a < b).sum(axis=1), n_a.to_numpy(float), n_b.to_numpy(float)))

    estimated = pairs.join(of("a"), "a").join(of("b"), "b").withColumn("j", likely("of_a", "of_b", "n_a", "n_b"))
    pairs = stored(estimated.filter(F.col("j") >= percent / 100 - MARGIN).select("a", "b"), "pairs")

    candidates = shared.select("node").distinct().join(nodes, "node").select(F.col("first").alias("row"), "node")
    sets = stored(shingle_sets(docs.join(candidates, "row"), shingle_words).dropDuplicates(["node"]), "shingle-sets")
    links = stored(confirmed(pairs, sets, percent), "confirmed")
    across = stored(pairs_across(shared, sets, components(links), percent), "pairs")
    links = links.unionByName(confirmed(across, sets, percent))

    linked = components(links)
    least = linked.join(nodes.select("node", "first"), "node")
    least = least.join(stored(least.groupBy("root").agg(F.min("first").alias("least")), "groups"), "root").select("node", "least")
    least = nodes.select("node", "first").join(least, "node", "left").select("node", F.coalesce("least", "first").alias("first"))
    out = sketched.select("row", "n_shingles", "node").join(stored(least, "members"), "node", "left")
    return out.select("row", "n_shingles", F.coalesce("first", "row").alias("first"))


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """node, shingles and marks (a bitmap with a bit set for each shingle's hash) of the rows' texts."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, "text"):
            offsets, values = shingles(batch.column("text"), size)
            sets = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))
            marks = np.zeros((batch.num_rows, MARK_WORDS), np.uint64)
            bit = values % np.uint64(64 * MARK_WORDS)
            np.bitwise_or.at(marks, (tx.rows_of(offsets), (bit // np.uint64(64)).astype(np.int64)), np.uint64(1) << (bit % np.uint64(64)))
            yield pa.RecordBatch.from_arrays([batch.column("node"), sets, pa.array(list(marks.view(np.int64)))], ["node", "shingles", "marks"])

    return docs.select("node", "text").mapInArrow(gather, "node long, shingles array<long>, marks array<long>")


def keep_first(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one document of each group of near-duplicates, with all their columns.

    Of rows that repeat a doc_id and its text one stays; other texts under the same doc_id
    only go if they are near-duplicates. Rows without a doc_id all stay.
    """
    row = unused(docs, "row")
    kept = with_first(docs, shingle_words, percent).filter("row = first").select(F.col("row").alias(row)).distinct()
    once = docs.filter("doc_id is not null").withColumn(row, row_id()).join(kept, row, "left_semi")
    return once.dropDuplicates([row]).drop(row).unionByName(docs.filter("doc_id is null"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles overlap by 80 per cent."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), shingle_words=2)
