"""A reproducible global shuffle into shards whose places can be computed.

Rows are numbered in key order, and a Feistel network permutes the numbers.  A row's shard
and slot follow from its number, the seed and the row count alone, so the shuffle needs no
sort by random keys and any place can be found again without reading the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.llm.frames import map_arrow, mix, saved

ROUNDS = 6


def permuted(numbers: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Each of ``numbers`` (0 to n - 1) under a permutation of 0 to n - 1.

    The network permutes the next larger power of four; a result beyond ``n`` is
    permuted again until it falls below, which keeps the whole a permutation.
    """
    half = np.uint64(max(1, -(-(n - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + mix(np.array([seed], np.uint64)))
    found = numbers.astype(np.uint64)
    walking = np.arange(len(found))
    while len(walking):
        x = found[walking]
        left, right = x >> half, x & mask
        for key in keys:
            left, right = right, left ^ (mix(right + key) & mask)
        found[walking] = x = left << half | right
        walking = walking[x >= np.uint64(n)]
    return found.astype(np.int64)


def numbered(rows: DataFrame, order: list[str], name: str = "row_number") -> DataFrame:
    """``rows`` numbered from 0 without gaps in the order of ``order``.

    Rows that are equal in all of ``order`` take neighbouring numbers in any order.
    """
    ids = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                .withColumn(name, F.monotonically_increasing_id()), "ordered")
    part = F.shiftright(name, 33)
    # One row for each written partition, however many rows those hold.
    sizes = ids.groupBy(part.alias("part")).agg(F.count("*").alias("n")).orderBy("part").collect()
    starts = np.cumsum([0, *[r["n"] for r in sizes]]).tolist()
    bases = ids.sparkSession.createDataFrame(
        [(r["part"], start) for r, start in zip(sizes, starts)], "_part long, _base long")
    return (ids.withColumn("_part", part).join(F.broadcast(bases), "_part")
            .withColumn(name, F.col("_base") + F.col(name).bitwiseAND((1 << 33) - 1)).drop("_part", "_base"))


def shuffled_shards(rows: DataFrame, order: list[str], shards: int, seed: int) -> DataFrame:
    """``rows`` with ``row_number``, ``shard`` (0 to ``shards`` - 1) and ``slot``.

    Shards differ by at most one row, and slots count from 0 without gaps.  The same
    rows, seed and shard count always give the same places.  Pass narrow rows: keys
    and sizes, not texts.
    """
    found = numbered(rows, order)
    n = found.count()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = permuted(batch.column("row_number").to_numpy(), n, seed)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array((at % shards).astype(np.int32)), pa.array(at // shards)],
                names=[*batch.schema.names, "shard", "slot"])

    schema = T.StructType([*found.schema, T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])
    return map_arrow(found, place, schema)


def shard_documents(docs: DataFrame, shards: int, seed: int) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row of ``docs(doc_id, text)``.

    ``size`` is the text's UTF-8 bytes and one more for the end of the document; a null text
    has none and the checksum of an empty one.  Equal rows take different slots.  A null
    ``doc_id`` sorts first; other columns are ignored.
    """
    raw = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    narrow = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                               (F.octet_length(raw) + F.lit(1)).cast("long").alias("size"),
                               F.crc32(raw).alias("text_crc32")), "sizes")
    placed = shuffled_shards(narrow, ["doc_id", "text_crc32", "size"], shards, seed)
    return placed.select("doc_id", "size", "text_crc32", "shard", "slot")
