"""Helpers shared by the corpus operators: scratch tables, text buffers, hashes."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from isobar.session import scratch_path, ship_package

#: Text bytes that one numpy step handles.
SLICE_BYTES = 1 << 20


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared scratch folder and read it back.

    The written table replaces the lineage: a lost executor costs a re-read,
    not a recomputation.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_arrow(df: DataFrame, function, schema: str) -> DataFrame:
    """``mapInArrow`` that also works where the executors have no copy of the package."""
    ship_package()
    return df.mapInArrow(function, schema)


def by_bytes(batches: Iterator[pa.RecordBatch], column: str,
             limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of ``column``.

    Rows are never cut: a longer text forms a batch of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and each row's offsets; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, ends - ends[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly (the finalising step of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def odd_numbers(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit multipliers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


def text_pieces(batches: Iterator[pa.RecordBatch], column: str, back: int = 0,
                limit: int | None = None) -> Iterator[pa.RecordBatch]:
    """:func:`by_bytes` that also cuts longer texts, at ASCII white space, into a row for each piece.

    Every row gets two columns.  ``fresh``: the bytes at its start that an earlier piece of the same
    text held already, its last ``back`` words or more.  ``more``: whether the next row goes on with the
    text; such pieces come one to a batch.  Only a single word can exceed the limit.
    """
    limit = limit or SLICE_BYTES
    for batch in by_bytes(batches, column, limit):
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        long = np.flatnonzero(sizes > limit).tolist()
        for last, row in zip([-1, *long], [*long, batch.num_rows]):
            if row > last + 1:
                part = batch.slice(last + 1, row - last - 1)
                yield (part.append_column("fresh", pa.array(np.zeros(part.num_rows, np.int64)))
                       .append_column("more", pa.array(np.zeros(part.num_rows, bool))))
            if row < batch.num_rows:
                yield from _cut_row(batch.slice(row, 1), column, back, limit)


def _cut_row(row: pa.RecordBatch, column: str, back: int, limit: int) -> Iterator[pa.RecordBatch]:
    place, field = row.schema.get_field_index(column), row.schema.field(column)
    text = memoryview(row.column(column)[0].as_buffer())
    start = done = 0
    while done < len(text):
        stop = _space_after(text, done + limit)
        piece = bytes(text[start:stop])
        yield (row.set_column(place, field, pa.array([piece.decode()], field.type))
               .append_column("fresh", pa.array([done - start])).append_column("more", pa.array([stop < len(text)])))
        words = piece.rsplit(None, back) if back else [piece, b""]
        start, done = start + (len(words[0]) if len(words) > back else 0), stop


def _space_after(text: memoryview, at: int) -> int:
    """The first place from ``at`` on that holds ASCII white space, or the end."""
    while at < len(text):
        found = re.search(rb"[\t-\r ]", text[at:at + SLICE_BYTES])
        if found:
            return at + found.start()
        at += SLICE_BYTES
    return len(text)
