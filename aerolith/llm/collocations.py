"""Phrases whose words keep company more often than their frequency explains, per language.

Words are counted in stripes: every prefix of no, one or two words keys a counter of the words
that come next. Each task adds up the stripes of some megabytes of text; the stripes of all
tasks are then merged element by element, so the many followers of a common word are spread
over tasks. The merged stripes hold all that the scores need: a phrase is a prefix with one
extension, its parts are extensions of shorter prefixes, and the largest extension of a phrase
tells whether a longer one absorbs it.

A phrase is rare if a part of it is. So two-word prefixes are extended only where both
neighbouring pairs may be frequent by a bit table of fixed size; it never leaves out a frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.llm import text as tx
from aerolith.llm.storage import stored

LEAST_COUNT = 10
ABSORBED_PERCENT = 50
PHRASES = 2000
STRIPE_ENTRIES = 4096
TABLE_BITS = 1 << 27
NO_LANGUAGE = "und"
STRIPE = "lang string, prefix string, next map<string,long>"

KIND = np.zeros(256, np.uint8)  # 1: parts words, 2: parts pieces of text
KIND[list(b" \t")] = 1
KIND[list(b".,;:!?\n\v\f\r")] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def split_pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The text and the piece that each word is in, and the words with A to Z in lower case."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "").take(pa.array(np.arange(len(texts))))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[: len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: offsets[-1]]
    kind = KIND[data]
    inside = kind == 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[-1]]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    row = np.searchsorted(offsets, starts, "right") - 1
    piece = np.cumsum(kind == 2, dtype=np.int32)[starts] + row
    length = np.add.reduceat(inside, starts, dtype=np.int64) if len(starts) else np.empty(0, np.int64)
    ends = np.concatenate([[0], np.cumsum(length)])
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(LOWER[data[inside]])])
    return row, piece, words


def stripes(lang: pa.Array, prefix: pa.Array | None, key: np.ndarray, follower: pa.Array, count: np.ndarray) -> pa.RecordBatch:
    """Entries sorted by their prefix's ``key`` as one counter per prefix, long ones in parts."""
    at = np.arange(len(key))
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (at[1:] % STRIPE_ENTRIES == 0)
    heads = np.flatnonzero(new)
    counters = pa.MapArray.from_arrays(pa.array(np.append(heads, len(key)), pa.int32()), follower.cast(pa.string()), pa.array(count, pa.int64()))
    heads = pa.array(heads)
    prefixes = pa.nulls(len(heads), pa.string()) if prefix is None else prefix.take(heads).cast(pa.string())
    return pa.RecordBatch.from_arrays([lang.take(heads).cast(pa.string()), prefixes, counters], ["lang", "prefix", "next"])


class Numbered:
    """The words of a batch, numbered so that equal words of one language share a number."""

    def __init__(self, batch: pa.RecordBatch):
        row, self.piece, words = split_pieces(batch.column("text"))
        codes, distinct = tx.encode(words)
        langs, names = tx.encode(batch.column("lang").cast(pa.large_string()))
        both, self.word, self.count = np.unique(langs[row].astype(np.int64) * max(len(distinct), 1) + codes, return_inverse=True, return_counts=True)
        self.lang, self.text = names.take(pa.array(both // max(len(distinct), 1))), distinct.take(pa.array(both % max(len(distinct), 1)))

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Where two neighbouring words of a piece start, and a number for the two."""
        at = np.flatnonzero(self.piece[1:] == self.piece[:-1])
        return at, self.word[at].astype(np.int64) * len(self.count) + self.word[at + 1]

    def split(self, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return pair // len(self.count), pair % len(self.count)


def table_places(lang: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The place of word pairs in the bit table, from the hashes of the language and both words."""
    return (tx.mix(tx.mix(lang ^ first) * np.uint64(3) + second) % np.uint64(TABLE_BITS)).astype(np.int64)


def count_words_and_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of no and of one word; the empty follower of no word counts all words."""
    for batch in tx.slices(batches, "text"):
        words = Numbered(batch)
        if not len(words.count):
            continue
        langs, names = tx.encode(words.lang)
        total = np.bincount(langs, words.count, len(names)).astype(np.int64)
        yield stripes(names, None, np.arange(len(names)), pa.array([""] * len(names)), total)
        yield stripes(words.lang, None, langs, words.text, words.count)
        pairs, count = np.unique(words.pairs()[1], return_counts=True)
        first, second = words.split(pairs)
        yield stripes(words.lang.take(pa.array(first)), words.text.take(pa.array(first)), first, words.text.take(pa.array(second)), count)


def merged(found: DataFrame, least: int) -> DataFrame:
    """lang, prefix, next and n: all stripes added up, without entries below ``least``."""
    entries = found.select("lang", "prefix", F.explode("next").alias("next", "n"))
    return entries.groupBy("lang", "prefix", "next").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def pair_table(pairs: DataFrame) -> np.ndarray:
    """A table of ``TABLE_BITS`` bits in which the place of every pair (lang, prefix, next) is set."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = table_places(*(tx.hashes(batch.column(x)) for x in ("lang", "prefix", "next")))
            yield pa.RecordBatch.from_arrays([pa.array(at)], ["at"])

    bytes_set = pairs.select("lang", "prefix", "next").mapInArrow(places, "at long").groupBy(F.expr("at div 8").alias("byte")).agg(F.expr("bit_or(shiftleft(1, cast(at % 8 as int)))").alias("bits"))
    found, table = bytes_set.toArrow(), np.zeros(TABLE_BITS // 8, np.uint8)
    table[found["byte"].to_numpy()] = found["bits"].to_numpy()
    return table


def count_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """The merged stripes of ``docs`` (lang, text): lang, prefix of no, one or two words, next and n, at least ``least``."""
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("string"))
    short = stored(merged(texts.mapInArrow(count_words_and_pairs, STRIPE), least), "words-and-pairs")
    table = docs.sparkSession.sparkContext.broadcast(pair_table(short.filter("prefix is not null")))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, "text"):
            words = Numbered(batch)
            at, pairs = words.pairs()
            if not len(at):
                continue
            pairs, pair = np.unique(pairs, return_inverse=True)
            first, second = words.split(pairs)
            codes, names = tx.encode(words.lang)
            hashes = tx.hashes(words.text)
            place = table_places(tx.hashes(names)[codes][first], hashes[first], hashes[second])
            live = ((table.value[place >> 3] >> (place & 7).astype(np.uint8)) & 1).astype(bool)[pair]
            both = np.flatnonzero(live[1:] & live[:-1] & (at[1:] == at[:-1] + 1))
            triples, count = np.unique(pair[both] * len(words.count) + words.word[at[both] + 2], return_counts=True)
            prefix, follower = words.split(triples)
            first, second = pa.array(first[prefix]), pa.array(second[prefix])
            named = pc.binary_join_element_wise(words.text.take(first), words.text.take(second), pa.scalar(" ", pa.large_string()))
            yield stripes(words.lang.take(first), named, prefix, words.text.take(pa.array(follower)), count)

    return short.unionByName(stored(merged(texts.mapInArrow(extend, STRIPE), least), "triples"))


def best_phrases(docs: DataFrame, most: int = PHRASES, least: int = LEAST_COUNT, absorbed: int = ABSORBED_PERCENT) -> DataFrame:
    """The ``most`` best phrases of two or three words in each language: lang, rank, phrase, a, l, r, n, score.

    a is how often the phrase occurs, l and r how often the parts before and after its weakest
    cut do, n the words of the language. The score is floor(1,000,000 a a / (l r)), and the cut
    with the lowest counts, the first of equal ones. A phrase goes if a longer one that holds
    it occurs at least ``absorbed`` percent as often. Phrases end at ``. , ; : ! ?`` and line
    breaks. Null, empty and blank texts have no words, a null lang counts as ``und``, repeated
    rows count again, and an empty table gives no phrases.
    """
    counts = count_phrases(docs, least).withColumn("phrase", F.concat_ws(" ", "prefix", "next"))
    words, longer = F.split("prefix", " "), F.instr("prefix", " ") > 0
    tail = F.concat_ws(" ", words[1], "next")
    cut = lambda k, left, right: F.struct(F.lit(k).alias("k"), left.alias("left"), right.alias("right"))
    last = cut(2, F.col("prefix"), F.col("next"))
    phrases = counts.filter("prefix is not null").withColumnRenamed("n", "a")
    cuts = phrases.select("lang", "phrase", "a", F.explode(F.when(longer, F.array(cut(1, words[0], tail), last)).otherwise(F.array(last))).alias("cut"))
    part = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    cuts = cuts.select("lang", "phrase", "a", "cut.*").join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    wide = "cast({} as decimal(20,0))".format
    score = F.expr(f"(1000000 * ({wide('a')} * {wide('a')})) div ({wide('l')} * {wide('r')})")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    holders = phrases.filter(longer).select("lang", "a", F.explode(F.array("prefix", tail)).alias("phrase"))
    holders = holders.groupBy("lang", "phrase").agg(F.max("a").alias("held"))
    alone = scored.join(holders, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("held") < absorbed * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= most)
    totals = counts.filter("next = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The best phrases of each language in all documents."""
    return best_phrases(spark.read.parquet(f"{root}/documents.parquet"))
