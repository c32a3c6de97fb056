"""Token ids in compact files that keep the order of documents.

A folder of token files is a Parquet table whose rows are blocks of whole documents in
ascending ``doc_id`` order.  Spark's writer commits it, so a lost executor leaves
no half-written file.  Within a block, ids are replaced by their rank in the block's own
table of ids by falling frequency, so frequent ids take one byte.  The bytes of all ranks
lie in ``data``; ``control`` holds their lengths apart, two bits each, four to a byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.frames import by_bytes, map_arrow
from isobar.llm.tokens import TextEncoder, with_end

#: Bytes of text in a block; a longer document is a block of its own.
BLOCK_BYTES = 8 << 20
BLOCK_SCHEMA = ("part int, before long, doc_ids array<long>, lengths array<long>, "
                "ranked array<long>, control binary, data binary")


def encode_ranks(ids: np.ndarray) -> tuple[np.ndarray, bytes, bytes]:
    """The ids by falling frequency (ties: smaller id first), control bytes, data bytes."""
    count = np.bincount(ids)
    order = np.argsort(-count, kind="stable")[:np.count_nonzero(count)]
    rank = np.zeros(len(count), np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)
    ranks = rank[ids]
    extra = sum((ranks >= np.uint32(1 << bits)).astype(np.uint8) for bits in (8, 16, 24))
    at = np.cumsum(extra + 1, dtype=np.int64) - extra - 1
    data = np.empty(int(extra.sum(dtype=np.int64)) + len(ids), np.uint8)
    for k in range(4):
        has = extra >= k
        data[at[has] + k] = (ranks[has] >> np.uint32(8 * k)).astype(np.uint8)
    codes = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    codes[:len(ids)] = extra
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return order, control.tobytes(), data.tobytes()


#: For each control byte, the data bytes of its four ranks.
_SIZES = (np.arange(256, dtype=np.uint8)[:, None] >> np.array([0, 2, 4, 6], np.uint8) & 3) + 1


def decode_ranks(ranked: np.ndarray, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids that :func:`encode_ranks` was given."""
    sizes = _SIZES[np.frombuffer(control, np.uint8)].ravel()[:n]
    raw = np.frombuffer(data, np.uint8)
    at = np.cumsum(sizes, dtype=np.int64) - sizes
    ranks = raw[at].astype(np.uint32)
    for k in range(1, 4):
        has = np.flatnonzero(sizes > k)
        ranks[has] |= raw[at[has] + k].astype(np.uint32) << np.uint32(8 * k)
    return ranked[ranks].astype("<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text of ``docs(doc_id, text)`` and write token files to ``path``.

    ``tokenizer`` is the definition of a tokenizers-library tokenizer.  ``end_id`` follows
    every document; null and empty texts are that id alone.  A null ``doc_id`` sorts first;
    other columns are ignored.  An empty table gives a folder without blocks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = TextEncoder(tokenizer), 0
        for batch in by_bytes(batches, "text", BLOCK_BYTES):
            ids, ends = with_end(*encoder.encode(batch.column("text")), end_id)
            ranked, control, data = encode_ranks(ids)
            yield pa.RecordBatch.from_pylist([{
                "part": TaskContext.get().partitionId(), "before": before, "doc_ids": batch.column("doc_id").to_pylist(),
                "lengths": np.diff(ends), "ranked": ranked, "control": control, "data": data}],
                schema=_blocks())
            before += len(ids)

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = narrow.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_arrow(ordered, run, BLOCK_SCHEMA).write.parquet(path)


def _blocks() -> pa.Schema:
    many = pa.list_(pa.int64())
    return pa.schema([("part", pa.int32()), ("before", pa.int64()), ("doc_ids", many), ("lengths", many),
                      ("ranked", many), ("control", pa.binary()), ("data", pa.binary())])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in the token files at ``path``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned
    32-bit integers.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row for each written file, however many documents those hold.
    sizes = (blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)))
             .orderBy("part").collect())
    starts = dict(zip([r[0] for r in sizes], np.cumsum([0, *[r[1] for r in sizes]]).tolist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {c: batch.column(c)[row] for c in batch.schema.names}
                lengths = block["lengths"].values.to_numpy()
                ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths)])
                ids = decode_ranks(block["ranked"].values.to_numpy(), block["control"].as_py(),
                                   block["data"].as_py(), int(ends[-1]))
                start = starts[block["part"].as_py()] + block["before"].as_py()
                yield pa.RecordBatch.from_arrays(
                    [block["doc_ids"].values, pa.array(start + ends[:-1]), pa.array(lengths),
                     pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths),
                                                      [None, pa.py_buffer(ends * 4), pa.py_buffer(ids)]).cast(pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return map_arrow(blocks, run, "doc_id long, start long, n_tokens long, ids binary")
