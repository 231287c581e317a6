"""Near-duplicate embeddings by tiled comparison in the order of principal components.

Vectors are scaled to length one and rotated onto the principal components of all of
them, so that the leading dimensions hold most of every product. Vectors of one label
whose first components differ too much cannot be close; the others are compared tile by
tile. Products grow by blocks of dimensions, and what the remaining ones can still add is
bounded by the lengths of the two remainders: rows and columns of a tile that cannot
reach the threshold any more are dropped. Tiles report link counts and one link to a
common root for each vector, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from aerolith.llm.components import components
from aerolith.llm.storage import stored

LEAST_COSINE = 0.98
TILE_ROWS = 1024
DIMENSION_STEPS = (4, 8, 16, 32)
DOUBT = 1e-9


def unit_rows(vectors: pa.Array, width: int) -> np.ndarray:
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), width)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def valid(vectors: DataFrame) -> DataFrame:
    """vec_id, label, width and embedding of each distinct row that can be linked at all."""
    x = F.col("embedding")
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fine)
    return rows.select(F.col("vec_id").cast("long"), "label", F.size(x).alias("width"), x.cast("array<double>").alias("embedding")).distinct()


def principal_axes(rows: DataFrame) -> dict[int, np.ndarray]:
    """For each vector width the axes, strongest first, as columns."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for w in np.unique(widths).tolist():
                u = unit_rows(batch.column("embedding").filter(pa.array(widths == w)), w)
                total[w] = total.get(w, 0) + u.T @ u
        for w, p in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([w] * w, pa.int32()), pa.array(range(w), pa.int32()), pa.array(list(p))], ["width", "i", "p"])

    cells = rows.select("width", "embedding").mapInArrow(products, "width int, i int, p array<double>")
    summed = cells.select("width", "i", F.posexplode("p").alias("j", "v")).groupBy("width", "i", "j").agg(F.sum("v").alias("v"))
    out: dict[int, np.ndarray] = {}
    for width, i, j, v in summed.collect():
        out.setdefault(width, np.zeros((width, width)))[i, j] = v
    return {w: np.linalg.eigh((p + p.T) / 2)[1][:, ::-1] for w, p in out.items()}


def close_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of a and of b that may have partners, and whether each of their pairs reaches ``least``."""
    x, y = a @ axes, b @ axes
    tails = [np.sqrt(np.maximum((z[:, ::-1] ** 2).cumsum(axis=1)[:, ::-1], 0)) for z in (x, y)]
    rows, columns, done, product = np.arange(len(x)), np.arange(len(y)), 0, np.zeros((len(x), len(y)))
    for end in DIMENSION_STEPS:
        if end >= x.shape[1] or not len(rows) or not len(columns):
            break
        product += x[rows, done:end] @ y[columns, done:end].T
        open_ = product + tails[0][rows, end][:, None] * tails[1][columns, end] >= least - DOUBT
        r, c = open_.any(axis=1), open_.any(axis=0)
        rows, columns, product, done = rows[r], columns[c], product[r][:, c], end
    cosine = a[rows] @ b[columns].T
    linked = cosine >= least
    for i, j in zip(*np.nonzero(np.abs(cosine - least) < DOUBT)):
        linked[i, j] = float(np.sum(a[rows[i]] * b[columns[j]], dtype=np.longdouble)) >= least
    return rows, columns, linked


def tile_links(table: pa.Table, axes: dict[int, np.ndarray], least: float) -> pa.Table:
    """vec_id, links and root for the linked vectors of a pair of tiles, or of one tile with itself."""
    width = table.column("width")[0].as_py()
    ids, side = table.column("vec_id").to_numpy(), table.column("side").to_numpy()
    x = unit_rows(table.column("embedding").combine_chunks(), width)
    first, second = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    alone = table.column("alone")[0].as_py()
    second = first if alone else second
    rows, columns, linked = close_pairs(x[first], x[second], axes[width], least)
    i, j = first[rows], second[columns]
    linked &= ids[i][:, None] != ids[j][None, :]
    links = np.zeros(len(ids), np.int64)
    links[i] += linked.sum(axis=1)
    if not alone:
        links[j] += linked.sum(axis=0)
    root, most = ids.copy(), np.iinfo(np.int64).max
    while linked.size:
        before = root.copy()
        root[i] = np.minimum(root[i], np.where(linked, root[j][None, :], most).min(axis=1))
        root[j] = np.minimum(root[j], np.where(linked, root[i][:, None], most).min(axis=0))
        if (root == before).all():
            break
    found = links > 0
    return pa.table({"vec_id": ids[found], "links": links[found], "root": root[found]})


def near_vectors(vectors: DataFrame, least: float = LEAST_COSINE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """vec_id, n_links, component_id and kept for every vector with an id.

    Vectors of one label and width are linked at a cosine of ``least`` or more. Null and
    zero vectors, those with null or non-finite components and those without a label are
    linked with nothing. Repeated rows count once; a vector is never linked with its own id.
    """
    rows = stored(valid(vectors), "vectors")
    axes = principal_axes(rows)
    reach = float(np.sqrt(2 - 2 * least)) + DOUBT

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths, cell = batch.column("width").to_numpy(), np.zeros(batch.num_rows, np.int64)
            for w in np.unique(widths).tolist():
                mine = widths == w
                cell[mine] = np.floor(unit_rows(batch.column("embedding").filter(pa.array(mine)), w) @ axes[w][:, 0] / reach)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], [*batch.schema.names, "cell"])

    placed = stored(rows.mapInArrow(lead, StructType([*rows.schema.fields, StructField("cell", LongType())])), "placed-vectors")
    group = ["label", "width"]
    sizes = placed.groupBy(*group, "cell").agg(F.ceil(F.count(F.lit(1)) / tile_rows).cast("int").alias("tiles"))
    after = sizes.select(*group, (F.col("cell") - 1).alias("cell"), F.col("tiles").alias("tiles_after"))
    before = sizes.select(*group, (F.col("cell") + 1).alias("cell"), F.col("tiles").alias("tiles_before"))
    sizes = stored(sizes.join(after, [*group, "cell"], "left").join(before, [*group, "cell"], "left"), "tiles")

    tiled = placed.join(sizes, [*group, "cell"]).withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.col("tiles")).cast("int"))
    up_to = lambda n: F.when(F.coalesce(n, F.lit(0)) > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    meeting = lambda cell, i, j, step, side, alone: F.struct(
        cell.alias("at"), i.cast("int").alias("i"), j.cast("int").alias("j"), F.lit(step).alias("step"), side.cast("int").alias("side"), alone.alias("alone")
    )
    t, cell = F.col("tile"), F.col("cell")
    meetings = F.concat(
        F.transform(up_to(F.col("tiles")), lambda o: meeting(cell, F.least(t, o), F.greatest(t, o), 0, t > o, t == o)),
        F.transform(up_to(F.col("tiles_after")), lambda o: meeting(cell, t, o, 1, F.lit(0), F.lit(False))),
        F.transform(up_to(F.col("tiles_before")), lambda o: meeting(cell - 1, o, t, 1, F.lit(1), F.lit(False))),
    )
    dealt = tiled.select(*group, "vec_id", "embedding", F.explode(meetings).alias("m")).select(*group, "vec_id", "embedding", "m.*")
    found = dealt.groupBy(*group, "at", "i", "j", "step").applyInArrow(lambda table: tile_links(table, axes, least), "vec_id long, links long, root long")
    found = stored(found, "vector-links")

    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    roots = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).select(F.col("node").alias("vec_id"), F.col("root").alias("component_id"))
    out = vectors.filter("vec_id is not null").select(F.col("vec_id").cast("long")).distinct().join(counts, "vec_id", "left").join(roots, "vec_id", "left")
    out = out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine is at least 0.98."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
