"""Quality scores of documents by regularised quadratic discriminant analysis.

Each text becomes a handful of statistics (letter case, symbols, repetition, layout),
transformed to be roughly normal. A few usual words are added to every text first, so
that the shares of very short ones say no more than they can. Each class, good or poor, gets a mean and a
covariance that is shrunk towards a multiple of the identity. The score is the
probability of the good class from the difference of the log densities, whose
Mahalanobis distances come from the Cholesky factors kept with the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm import text as tx
from aerolith.llm.storage import stored

ACCEPT = 0.7
SHRINKAGE = 0.1
FEATURES = (
    "characters per word", "upper-case letters", "letters and digits", "symbols", "pipes",
    "words repeating the last", "distinct words", "words ending in a symbol", "line breaks",
)
USUAL_WORDS, USUAL_LENGTH, USUAL_CAPITALS, USUAL_LINES = 10, 6, 1, 0.3
PLAIN_MARKS = ".,;:?'\"()-"


def word_traits(distinct: list[str]) -> np.ndarray:
    """Per distinct word: length, upper-case letters, letters and digits, symbols, pipes, whether it ends in a symbol."""
    out = np.zeros((len(distinct), 6))
    for k, w in enumerate(distinct):
        letters = len(w) if w.isalnum() else sum(map(str.isalnum, w))
        upper = 0 if w.islower() else sum(map(str.isupper, w))
        symbols = 0 if letters == len(w) else sum(not c.isalnum() and c not in PLAIN_MARKS for c in w)
        out[k] = len(w), upper, letters, symbols, w.count("|"), bool(symbols) and not w[-1].isalnum() and w[-1] not in PLAIN_MARKS
    return out


def statistics(texts: pa.Array) -> np.ndarray:
    """The transformed statistics of each text, one row each; an empty text has those of no words."""
    offsets, flat = tx.words(texts)
    codes, distinct = tx.encode(flat)
    n, rows = np.diff(offsets), tx.rows_of(offsets)
    traits = word_traits(distinct.to_pylist())[codes] if len(codes) else np.zeros((0, 6))
    chars, upper, letters, symbols, pipes, ending = (np.bincount(rows, traits[:, k], len(n)) for k in range(6))
    again = np.zeros(len(codes), bool)
    again[1:] = (codes[1:] == codes[:-1]) & (rows[1:] == rows[:-1])
    kinds = len(distinct) + 1
    unlike = np.bincount(np.unique(rows * kinds + codes) // kinds, minlength=len(n))
    lines = pc.count_substring(pc.fill_null(texts.cast(pa.large_string()), ""), "\n").to_numpy(zero_copy_only=False)
    words, usual = n + USUAL_WORDS, USUAL_WORDS * USUAL_LENGTH
    chars = chars + usual
    return np.stack(
        [
            np.log(chars / words), np.sqrt((upper + USUAL_CAPITALS) / chars), np.sqrt((letters + usual) / chars), np.sqrt(symbols / chars), np.sqrt(pipes / chars),
            np.sqrt(np.bincount(rows, again, len(n)) / words), np.log(unlike + USUAL_WORDS) / np.log(words), np.sqrt(ending / words), np.sqrt((lines + USUAL_LINES) / words),
        ],
        axis=1,
    )


@dataclass
class Model:
    """Means, Cholesky factors of the inverse covariances, log determinants and priors of classes 0 and 1."""

    centre: np.ndarray
    scale: np.ndarray
    means: list[np.ndarray]
    factors: list[np.ndarray]
    logs: list[float]

    def score(self, x: np.ndarray) -> np.ndarray:
        x = (x - self.centre) / self.scale
        density = [log - 0.5 * (((x - mean) @ factor) ** 2).sum(axis=1) for mean, factor, log in zip(self.means, self.factors, self.logs)]
        return 1.0 / (1.0 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def moments(rows: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Per class of (quality, x): count, sum and sum of products, added up over all rows in Spark."""
    d = len(FEATURES)
    cells = [F.sum(F.get("x", i) * F.get("x", j) if j >= 0 else F.get("x", i)) for i in range(d) for j in range(-1, i + 1)]
    out = {}
    for row in rows.groupBy("quality").agg(F.count(F.lit(1)), F.array(*cells)).collect():
        values, total, products = iter(row[2]), np.zeros(d), np.zeros((d, d))
        for i in range(d):
            total[i] = next(values)
            for j in range(i + 1):
                products[i, j] = products[j, i] = next(values)
        out[int(row[0])] = float(row[1]), total, products
    return out


def fit(rows: DataFrame, shrinkage: float = SHRINKAGE) -> Model:
    """Fit on rows of (quality 0 or 1, x); other labels and null are passed over.

    If a class has no rows it is taken to be like the other one, and every score is 0.5;
    without any rows a standard normal stands for both.
    """
    d, found = len(FEATURES), moments(rows.filter(F.col("quality").isin(0, 1)))
    n = sum(m[0] for m in found.values())
    if not n:
        found, n = {k: (1.0, np.zeros(d), np.eye(d)) for k in (0, 1)}, 2.0
    for k in (0, 1):
        found.setdefault(k, found[1 - k] if 1 - k in found else found[k])
    total, products = sum(m[1] for m in found.values()), sum(m[2] for m in found.values())
    n = found[0][0] + found[1][0]
    centre = total / n
    scale = np.sqrt(np.maximum(np.diag(products) / n - centre**2, 1e-6))
    model = Model(centre, scale, [], [], [])
    for k in (0, 1):
        count, s, p = found[k]
        mean = s / count
        cov = (p / count - np.outer(mean, mean)) / np.outer(scale, scale)
        cov = (1 - shrinkage) * cov + shrinkage * max(np.trace(cov) / d, 1e-3) * np.eye(d)
        lower = np.linalg.cholesky(cov)
        model.means.append((mean - centre) / scale)
        model.factors.append(np.linalg.inv(lower).T)
        model.logs.append(float(np.log(count / n) - np.log(np.diag(lower)).sum()))
    return model


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and x, the statistics of every text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, "text"):
            x = statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.ravel())], ["doc_id", "x"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(measure, "doc_id long, x array<double>")


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept from training: a quarter of the ids, by checksum."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(4)) == 2, F.lit(False))


def train(measured: DataFrame, labels: DataFrame) -> Model:
    """Fit on the labelled documents that are not held out; repeated labels of an id count each."""
    labels = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int")).filter(~held_out())
    return fit(measured.join(labels, "doc_id"))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of ``docs``; null and empty texts get a score too."""
    measured = stored(document_statistics(docs), "quality-statistics")
    model = train(measured, labels)

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(x.to_numpy())) if len(x) else [], dtype=float)

    scored = measured.select("doc_id", held_out().alias("held_out"), score("x").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """The rows of ``docs`` that score at least ``accept``, with all their columns."""
    model = train(document_statistics(docs), labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches, "text"):
            yield batch.filter(pa.array(model.score(statistics(batch.column("text"))) >= accept))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document: doc_id, held_out, score, predicted."""
    return score_documents(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
