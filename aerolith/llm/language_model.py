"""Language model scores from a hidden Markov model over the words of whole documents.

Latent states share one vocabulary. Each state has its own distribution over word
classes, of which there is a fixed number whatever the size of the vocabulary; inside a
class a word is as likely as its count in the training documents says. So the parameters
that every task needs stay small, while counts cover every word of the corpus.

1. Documents are encoded in blocks: word codes, and the hashes of the block's words.
2. Word counts of all blocks are added up, and each block gets those of its own words.
3. Baum-Welch: each task sums expected state and transition counts over the training
   documents in its blocks, Spark adds them up per class, and the driver renews the
   parameters, a table of fixed size.
4. The scaled forward recursion over each whole document gives its exact likelihood.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm import text as tx
from aerolith.llm.storage import stored

STATES = 6
CLASSES = 1 << 14
ROUNDS = 3
PIECE_WORDS = 64
SEED_PIECES = 2000
SEED_ROUNDS = 25
BLOCK_BYTES = 8 << 20
PRIOR = 0.01
END = ""


def held_out(doc_id: int) -> bool:
    """Whether a document is kept from training: a fifth of the ids, by checksum."""
    return zlib.crc32(str(doc_id).encode()) % 5 == 1


@dataclass
class Parameters:
    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray
    """Per class and state: the probability of the class."""


def renewed(start: np.ndarray, step: np.ndarray, emit: np.ndarray, mass: np.ndarray) -> Parameters:
    """Parameters from expected counts, with a small prior that follows the classes' overall shares."""
    emit = emit + PRIOR * emit.sum(axis=0) * mass[:, None] + 1e-9 * mass[:, None]
    start, step = start + 1e-3, step + 1e-3
    return Parameters(start / start.sum(), step / step.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def expected(pieces: np.ndarray, length: np.ndarray, model: Parameters) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected start, transition and emission counts of pieces of classes (rows padded with -1)."""
    n, width, k = *pieces.shape, len(model.start)
    seen = model.emit[pieces.T]  # word, piece, state
    inside = np.arange(width)[:, None] < length
    seen[~inside] = 1.0
    ahead = np.empty((width, n, k))
    state = np.broadcast_to(model.start, (n, k))
    for t in range(width):
        state = (state if t == 0 else state @ model.step) * seen[t]
        state = state / state.sum(axis=1, keepdims=True)
        ahead[t] = state
    step, back = np.zeros((k, k)), np.ones((n, k))
    share = ahead  # replaced from the end by the states' probabilities given all words
    for t in range(width - 1, 0, -1):
        onward = seen[t] * back
        before = ahead[t - 1]
        back = onward @ model.step.T
        scale = (before * back).sum(axis=1, keepdims=True)
        real = inside[t][:, None]
        step += (before / scale * real).T @ (onward * real)
        back = np.where(real, back / scale, 1.0)
        share[t - 1] = before * back
    share /= share.sum(axis=2, keepdims=True)
    classes = pieces.T[inside]
    emit = np.stack([np.bincount(classes, share[..., s][inside], CLASSES) for s in range(k)], axis=1)
    return share[0].sum(axis=0), step * model.step, emit


def likelihood(offsets: np.ndarray, classes: np.ndarray, model: Parameters, ratio: np.ndarray) -> np.ndarray:
    """log10 of each document's forward probability, with ``ratio`` in place of the class probabilities."""
    length = np.diff(offsets)
    order = np.argsort(-length, kind="stable")
    begin, running = offsets[:-1][order], np.searchsorted(-length[order], -np.arange(length.max(initial=0)), side="left")
    total, state = np.zeros(len(length)), np.broadcast_to(model.start, (len(length), len(model.start)))
    for t, n in enumerate(running):
        state = (state[:n] if t == 0 else state[:n] @ model.step) * ratio[classes[begin[:n] + t]]
        scale = state.sum(axis=1)
        total[:n] += np.log10(scale)
        state = state / scale[:, None]
    out = np.empty(len(length))
    out[order] = total
    return out


def packed(values: np.ndarray) -> bytes:
    """Whole numbers with equal bytes side by side, which compress well."""
    return pa.compress(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def unpacked(blob: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(blob, 4 * n, "zstd", asbytes=True), np.uint8).reshape(4, n)
    return np.ascontiguousarray(planes.T).view("<u4").reshape(-1).astype(np.int64)


def classes_of(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(40)).astype(np.int64) % CLASSES


def encoded(docs: DataFrame) -> DataFrame:
    """Blocks of documents: block, ids, ends (offset after each document), codes, words (hash of each code) and counts in training."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, "text", BLOCK_BYTES):
            ids = batch.column("doc_id").to_pylist()
            offsets, flat = tx.words(batch.column("text"), lower=True)
            codes, distinct = tx.encode(flat)
            words = np.concatenate([tx.hashes(distinct), tx.hashes(pa.array([END]))])
            codes = np.insert(codes.astype(np.int64), offsets[1:], len(distinct))
            ends = offsets[1:] + np.arange(1, len(ids) + 1)
            training = np.repeat([not held_out(i) for i in ids], np.diff(np.concatenate([[0], ends])))
            counts = np.bincount(codes[training], minlength=len(words))
            content = [packed(codes), words.tobytes(), packed(counts)]
            block = xxhash.xxh3_64_intdigest(b"".join([str(ids).encode(), *content])) >> 1  # the same if a lost task runs again
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([ids], pa.list_(pa.int64())), pa.array([ends.tolist()], pa.list_(pa.int64())), *(pa.array([x], pa.binary()) for x in content)],
                ["block", "ids", "ends", "codes", "words", "counts"],
            )

    return docs.mapInArrow(encode, "block long, ids array<long>, ends array<long>, codes binary, words binary, counts binary")


def block_words(blocks: DataFrame) -> DataFrame:
    """block, at, word and n, the word's count in the block's training documents."""

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words, counts in zip(*(batch.column(c) for c in ("block", "words", "counts"))):
                words = np.frombuffer(words.as_py(), np.int64)
                n = len(words)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(n, block.as_py())), pa.array(np.arange(n, dtype=np.int32)), pa.array(words), pa.array(unpacked(counts.as_py(), n))], ["block", "at", "word", "n"])

    return blocks.select("block", "words", "counts").mapInArrow(unfold, "block long, at int, word long, n long")


def training_pieces(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """The training documents of a block in pieces of ``PIECE_WORDS`` words, as classes, and the pieces' lengths."""
    ends = np.array(row["ends"], np.int64)
    classes = classes_of(np.frombuffer(row["words"], np.uint64))[unpacked(row["codes"], int(ends[-1]))]
    begin = np.concatenate([[0], ends[:-1]])
    use = np.array([not held_out(i) for i in row["ids"]], bool)
    begin, ends = begin[use], ends[use]
    count = -(-(ends - begin) // PIECE_WORDS)
    doc = np.repeat(np.arange(len(begin)), count)
    at = begin[doc] + PIECE_WORDS * (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count))
    length = np.minimum(ends[doc] - at, PIECE_WORDS)
    place = at[:, None] + np.arange(PIECE_WORDS)
    return np.where(np.arange(PIECE_WORDS) < length[:, None], classes[np.minimum(place, len(classes) - 1)], -1), length


def drawn_pieces(blocks: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """About ``SEED_PIECES`` training pieces out of ``words`` words, drawn from all blocks by hash."""
    share = min(SEED_PIECES * PIECE_WORDS / max(words, 1), 1.0)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                pieces, length = training_pieces(batch.slice(k, 1).to_pylist()[0])
                h = tx.mix(np.arange(len(pieces), dtype=np.uint64) + tx.mix(batch.column("block").to_numpy()[k : k + 1].view(np.uint64)))
                use = h / 2.0**64 < share
                yield pa.RecordBatch.from_arrays([pa.array((h[use] >> np.uint64(1)).view(np.int64)), pa.array(list(pieces[use]), pa.list_(pa.int64())), pa.array(length[use])], ["h", "piece", "length"])

    found = blocks.select("block", "ids", "ends", "codes", "words").mapInArrow(draw, "h long, piece array<long>, length long").collect()
    found = sorted(found)[:SEED_PIECES]
    return np.array([x.piece for x in found], np.int64).reshape(-1, PIECE_WORDS), np.array([x.length for x in found], np.int64)


def seeded(blocks: DataFrame, mass: np.ndarray, words: int) -> Parameters:
    """Starting values that tell the states apart, from a bounded sample of pieces; training then goes over all documents."""
    rng, k = np.random.default_rng(7), STATES
    sticky = np.full((k, k), 0.05 / max(k - 1, 1))
    np.fill_diagonal(sticky, 0.95)
    pieces, length = drawn_pieces(blocks, words)
    model = Parameters(np.full(k, 1 / k), sticky, mass[:, None] * rng.uniform(0.5, 1.5, (CLASSES, k)))
    model.emit /= model.emit.sum(axis=0)
    for _ in range(SEED_ROUNDS if len(pieces) else 0):
        start, _, emit = expected(pieces, length, model)
        model = renewed(start, sticky * 1e6, emit, mass)
    return model


def train(blocks: DataFrame, mass: np.ndarray, words: int, rounds: int = ROUNDS) -> Parameters:
    """Baum-Welch over every training document, ``words`` words in all, counts added up by Spark per word class."""
    model = seeded(blocks, mass, words)
    for _ in range(rounds):

        def count(batches: Iterator[pa.RecordBatch], model: Parameters = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros((CLASSES + STATES + 1, STATES))
            for batch in batches:
                for k in range(batch.num_rows):
                    pieces, length = training_pieces(batch.slice(k, 1).to_pylist()[0])
                    for a in range(0, len(pieces), 4096):
                        start, step, emit = expected(pieces[a : a + 4096], length[a : a + 4096], model)
                        total += np.concatenate([emit, step, start[None]])
            used = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *(pa.array(total[used, s]) for s in range(STATES))], ["at", *(f"s{s}" for s in range(STATES))])

        columns = [f"s{s}" for s in range(STATES)]
        counted = blocks.select("ids", "ends", "codes", "words").mapInArrow(count, "at int, " + ", ".join(f"{c} double" for c in columns))
        total = np.zeros((CLASSES + STATES + 1, STATES))
        for at, *values in counted.groupBy("at").agg(*(F.sum(c) for c in columns)).collect():
            total[at] = values
        model = renewed(total[-1], total[CLASSES:-1], total[:CLASSES], mass)
    return model


def score_documents(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score of every row.

    Tokens are the lower-case words and one end. base_score takes each by its count alone,
    score is the log10 probability by the hidden Markov model; a word unseen in training is
    one of an own kind in its class. Null and empty texts hold the end alone. Rows without a
    doc_id are scored and trained on like any other.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    blocks = stored(encoded(docs), "blocks")
    words = block_words(blocks)
    counts = words.groupBy("word").agg(F.sum("n").alias("c"))
    known = stored(words.select("block", "at", "word").join(counts, "word"), "word-counts")

    word_class = F.pmod(F.shiftrightunsigned("word", 40), F.lit(CLASSES)).cast("int")
    once = known.groupBy("word").agg(F.first("c").alias("c")).filter("c > 0")
    mass, total, kinds = np.full(CLASSES, 0.5), 0, 0
    for at, c, n in once.groupBy(word_class).agg(F.sum("c"), F.count(F.lit(1))).collect():
        mass[at] += c + 0.5 * n
        total, kinds = total + c, kinds + n
    model = train(blocks, mass / mass.sum(), total)
    ratio, unit = model.emit / mass[:, None], total + 0.5 * (kinds + 1)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        count = np.zeros(right.num_rows, np.int64)
        count[right.column("at").to_numpy()] = right.column("c").to_numpy()
        for row in left.to_pylist():
            offsets = np.concatenate([[0], np.array(row["ends"], np.int64)])
            codes = unpacked(row["codes"], int(offsets[-1]))
            classes = classes_of(np.frombuffer(row["words"], np.uint64))[codes]
            add = lambda values: np.add.reduceat(values[codes], offsets[:-1])
            logs = add(np.log10(count + 0.5))
            n = np.diff(offsets)
            ids = row["ids"]
            out.append(pa.table({
                "doc_id": pa.array(ids, pa.int64()), "held_out": [held_out(i) for i in ids], "n_tokens": n, "n_known": add((count > 0).astype(np.int64)),
                "train_tokens": np.full(len(n), total), "base_score": logs - n * np.log10(unit), "score": logs + likelihood(offsets, classes, model, ratio),
            }))
        return pa.concat_tables(out)

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.select("block", "ids", "ends", "codes", "words").groupBy("block").cogroup(known.select("block", "at", "c").groupBy("block")).applyInArrow(score, schema)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is by a language model learned from four fifths of them."""
    return score_documents(spark.read.parquet(f"{root}/documents.parquet"))
