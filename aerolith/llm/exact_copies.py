"""Groups of documents whose texts are the same but for white space, by naming blocks.

1. Each text without its white space is cut into blocks of a fixed number of bytes. The
   blocks are sorted, and equal ones get the same integer name: the smallest number that
   any of them has. No two different blocks share a name.
2. Adjacent pairs of names are named in the same way, then pairs of those, until each text
   has one name. With the number of blocks it identifies the text without collisions.

A task sends one copy of each distinct block it meets within some megabytes of text, so a
block that stands in very many documents is sorted a few times per task, not per document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.llm import text as tx
from aerolith.llm.storage import stored

BLOCK_BYTES = 4096
BLANKS = b" \t\n\v\f\r"
REMEMBERED_BYTES = 32 << 20
CUT = "doc_id long, chars long, text_sha256 string, row long, blocks int, parts array<struct<same:long,block:binary>>"


def cut_texts(docs: DataFrame, size: int) -> DataFrame:
    """Each document's blocks in order: the number of an equal block, and its bytes where it has that number itself.

    Blocks are numbered through all tasks; ``row`` is the number of a document's first block.
    """
    types = pa.struct([("same", pa.int64()), ("block", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, known, held = TaskContext.get().partitionId() << 40, {}, 0
        for batch in tx.slices(batches, "text"):
            digests, rows, counts, same, blocks = [], [], [], [], []
            for text in batch.column("text").cast(pa.large_binary()).to_pylist():
                text = (text or b"").translate(None, BLANKS)
                digests.append(hashlib.sha256(text).hexdigest())
                rows.append(number)
                for at in range(0, len(text) or 1, size):
                    block = text[at : at + size]
                    first = known.setdefault(block, number)
                    same.append(first)
                    blocks.append(block if first == number else None)
                    held += len(block) if first == number else 0
                    number += 1
                counts.append(number - rows[-1])
                if held > REMEMBERED_BYTES:
                    known, held = {}, 0
            parts = pa.StructArray.from_arrays([pa.array(same, pa.int64()), pa.array(blocks, pa.binary())], fields=list(types))
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("chars"), pa.array(digests), pa.array(rows, pa.int64()), pa.array(counts, pa.int32()), pa.ListArray.from_arrays(offsets, parts)],
                ["doc_id", "chars", "text_sha256", "row", "blocks", "parts"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("chars"), F.col("text").cast("string"))
    return texts.mapInArrow(cut, CUT)


def name_blocks(cut: DataFrame) -> DataFrame:
    """row, blocks, at (the block's place in its text) and the name of every block."""
    parts = cut.select("row", "blocks", F.posexplode("parts").alias("at", "part")).select("row", "blocks", "at", "part.*")
    sent = parts.filter("block is not null")
    names = sent.select("same", F.min("same").over(Window.partitionBy("block")).alias("name"))
    return parts.drop("block").join(names, "same").select("row", "blocks", "at", "name")


def name_pairs(names: DataFrame) -> DataFrame:
    """One name for each two adjacent names of a text; a last one without a neighbour is named alone."""
    even = F.col("at") % 2 == 0
    left, right = F.max(F.when(even, F.col("name"))), F.max(F.when(~even, F.col("name")))
    pairs = stored(names.groupBy("row", F.expr("at div 2").alias("at")).agg(left.alias("left"), F.coalesce(right, F.lit(-1)).alias("right")), "pairs")
    distinct = stored(pairs.groupBy("left", "right").agg(F.min(F.col("row") + F.col("at")).alias("name")), "pair-names")
    return pairs.join(distinct, ["left", "right"]).select("row", "at", "name")


def mark_copies(docs: DataFrame, size: int = BLOCK_BYTES) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 for every row of ``docs`` (doc_id, text).

    Texts that are equal without white space form a group; of these the longest original
    text stays, then the smallest doc_id. Null, empty and blank texts are one group. Rows that
    share a doc_id are separate members of their groups, and ``kept`` is true for each whose
    doc_id is the group's keep_id. Rows without a doc_id stay only where no other row of the
    group is as long. An empty table gives an empty result.
    """
    cut = stored(cut_texts(docs, size), "blocks")
    names = stored(name_blocks(cut), "names")
    single, longer = names.filter("blocks = 1").select("row", "name"), names.filter("blocks > 1").select("row", "at", "name")
    left = names.agg(F.max("blocks")).first()[0] or 1
    while left > 1:
        longer, left = stored(name_pairs(longer), "names"), (left + 1) // 2
    named = cut.drop("parts").join(single.unionByName(longer.select("row", "name")), "row")
    best = F.min_by("doc_id", F.struct(-F.col("chars"), F.col("doc_id").isNull(), "doc_id"))
    groups = stored(named.groupBy("blocks", "name").agg(best.alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "groups")
    return named.join(groups, ["blocks", "name"]).select("doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another one's text, and which of each group stays."""
    return mark_copies(spark.read.parquet(f"{root}/documents.parquet"))
