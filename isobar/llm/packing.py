"""Best-fit-decreasing packing of documents into training sequences.

Best fit needs lengths only, so it runs on the number of pieces of each length, never on
the pieces: at most ``capacity`` numbers reach the driver however large the corpus is.
Pieces of equal length are interchangeable, and so are sequences with equal room left.  The
plan places them run by run exactly as best fit would one by one, and every piece finds
its own place from its length and its number among the pieces of that length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.llm.frames import by_bytes, map_arrow, saved
from isobar.llm.tokens import TextEncoder, with_end

_TEXT_BYTES = 8 << 20


class OpenSequences:
    """Sequences by remaining room, with a segment tree over the rooms in use."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.used = [False] * (2 * self.leaves)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int) -> None:
        node = room + self.leaves
        self.used[node] = bool(self.runs[room])
        while node > 1:
            node //= 2
            self.used[node] = self.used[2 * node] or self.used[2 * node + 1]

    def put(self, room: int, first: int, n: int) -> None:
        if room and n:
            self.runs[room].append((first, n))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        self._mark(room)
        return run

    def tightest(self, length: int) -> int | None:
        """The smallest room of ``length`` or more that an open sequence has."""
        node = length + self.leaves
        while not self.used[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows ``(length, first piece, first sequence, pieces in each sequence, offset)``.

    Each row places the pieces of one length from ``first piece`` on, up to the next row's,
    in consecutive sequences.
    """
    rooms, plan, sequences = OpenSequences(capacity), [], 0
    for length in sorted(counts, reverse=True):
        placed, total = 0, counts[length]
        while placed < total:
            room = rooms.tightest(length)
            if room is None:
                room, first, n = capacity, sequences, -(-(total - placed) // (capacity // length))
                sequences += n
            else:
                first, n = rooms.take(room)
            each = room // length
            filled = min(n, (total - placed) // each)
            if filled:
                plan.append((length, placed, first, each, capacity - room))
                placed += filled * each
                rooms.put(room - each * length, first, filled)
            if filled < n and placed < total:  # the last pieces, fewer than would fit
                plan.append((length, placed, first + filled, each, capacity - room))
                rooms.put(room - (total - placed) * length, first + filled, 1)
                placed, filled = total, filled + 1
            rooms.put(room, first + filled, n - filled)
    return np.array(plan, np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Where every token of ``docs(doc_id, text)`` goes: ``(doc_id, piece, start, length,
    ids_crc32, sequence_id, offset)``.

    A document is its ids followed by ``end_id``; a null text is empty.  Documents
    longer than ``capacity`` are cut into full pieces, of which only the first may be
    shorter.  ``start`` is the piece's place in its document, ``offset`` its place in the
    sequence, and ``ids_crc32`` the checksum of its ids as little-endian unsigned 32-bit
    integers.  Repeated rows are packed each for itself; other columns are ignored.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = TextEncoder(tokenizer), np.zeros(capacity + 1, np.int64)
        for batch in by_bytes(batches, "text", _TEXT_BYTES):
            ids, ends = with_end(*encoder.encode(batch.column("text")), end_id)
            ids = ids.astype("<u4")
            sizes = np.diff(ends)
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            head = sizes - (pieces - 1) * capacity
            start = np.where(piece > 0, head[row] + (piece - 1) * capacity, 0)
            length = np.where(piece > 0, capacity, head[row])
            at = ends[row] + start
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(at.tolist(), (at + length).tolist())]
            order = np.argsort(length, kind="stable")
            lengths, first, n = np.unique(length[order], return_index=True, return_counts=True)
            number = np.empty(len(row), np.int64)
            number[order] = np.arange(len(row)) - np.repeat(first - seen[lengths], n)
            seen[lengths] += n
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
                 pa.array(length), pa.array(crc, pa.int64()),
                 pa.array(np.full(len(row), TaskContext.get().partitionId(), np.int32)), pa.array(number)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "number"])

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = saved(map_arrow(narrow, cut, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                          "part int, number long"), "pieces")
    counts = saved(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "lengths")
    plan = best_fit_plan({r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("n")).collect()}, capacity)

    # Pieces are numbered within a task; the tasks before it come first.
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    numbered = pieces.join(bases, ["length", "part"]).withColumn("number", F.col("number") + F.col("base"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((plan[:, 1], plan[:, 0]))
        steps = plan[order]
        keys = steps[:, 0] << 50 | steps[:, 1]
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            _, first, sequence, each, offset = steps[np.searchsorted(keys, length << 50 | number, "right") - 1].T
            sequence = sequence + (number - first) // each
            offset = offset + (number - first) % each * length
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")),
                 pa.array(sequence), pa.array(offset)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return map_arrow(numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "number"), place,
                     "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
