"""Byte-level BPE of texts of any length, as a reduction over a tree.

A text is halved until its parts are short enough to encode at once, and neighbours are
joined on the way up.  A join looks at a window around the seam and grows it until the ids outside
cannot change:

* The split pattern never puts a character that is not white space and white space after it into one
  match, nor a letter or digit and a character of another kind after it.  Such places are
  boundaries whatever the rest of the text is, so a window between two of them can be encoded alone.
* Where a single match is longer than a part, its ids are joined by merge rules.  A sequence of ids
  is the encoding of its bytes exactly if every two neighbours are the encoding of theirs, so the
  window is wide enough once the pairs at its edges hold.

Decoding concatenates up the same kind of tree.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.llm.frames import by_bytes, map_arrow

#: Split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that are encoded at once, and ids that are decoded at once.
LEAF = 1 << 14
#: Letters that every version of Unicode in use knows: those of ASCII, Latin, Greek, Cyrillic, kana, Han and Hangul.
_LETTERS = r"[[A-Za-zÀ-ɏͰ-ϿЀ-ӿぁ-んァ-ヶ一-龥가-힣]&&\p{L}]"
#: ASCII and full-width marks and digits.
_MARKS = r"[\x00-@\[-`{-\x7F、。！（），：；？]"
_BOUNDARY = rf"(?V1)(?<=\S)(?=[\t-\r ])|(?<={_LETTERS})(?={_MARKS})|(?<=[0-9])(?=[\x00-/:-\x7F])"


class BytePairCoder:
    """Encodes and decodes by the ranks of a ``.tiktoken`` file, as the tiktoken library does."""

    def __init__(self, ranks: bytes, pattern: str = PATTERN, leaf: int | None = None):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.library = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})
        self.leaf = leaf or LEAF
        self.tokens = {rank: token for token, rank in table.items()}
        self.sizes = np.zeros(max(self.tokens) + 1, np.int64)
        self.sizes[list(self.tokens)] = [len(t) for t in self.tokens.values()]
        self.pieces = regex.compile(pattern)
        self.ahead, self.behind = regex.compile(_BOUNDARY), regex.compile(_BOUNDARY, regex.REVERSE)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; special tokens are ordinary text."""
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, stop: int) -> np.ndarray:
        if stop - start <= self.leaf:
            return self.library.encode_to_numpy(text[start:stop], disallowed_special=()).astype(np.uint32, copy=False)
        seam = (start + stop) // 2
        left, right = self._encode(text, start, seam), self._encode(text, seam, stop)
        before, after = self.behind.search(text, start, seam + 1), self.ahead.search(text, seam, stop)
        low, high = before.start() if before else start, after.start() if after else stop
        keep = len(left) - self._count(left[::-1], text[low:seam])
        skip = self._count(right, text[seam:high])
        if high - low <= self.leaf:
            middle = self._encode(text, low, high)
        else:
            middle = self._join_runs(text, low, seam, high, left[keep:], right[:skip])
        return np.concatenate([left[:keep], middle, right[skip:]])

    def _count(self, ids: np.ndarray, text: str) -> int:
        """How many of the first ids spell ``text``."""
        size = len(text.encode())
        return int(np.searchsorted(np.cumsum(self.sizes[ids[:size]]), size)) + 1 if size else 0

    def _join_runs(self, text: str, low: int, seam: int, high: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of a window with a match longer than a leaf, from those of its two sides."""
        spans = [m.span() for m in self.pieces.finditer(text, low, high)]
        of_left = [low + m.end() for m in self.pieces.finditer(text[low:seam])]
        of_right = [seam + m.end() for m in self.pieces.finditer(text[seam:high])]
        same = 0  # matches that the left side has as well
        while same < len(of_left) and spans[same][1] == of_left[same]:
            same += 1
        start = spans[same - 1][1] if same else low
        known = {seam, *of_right}
        stop = next((end for _, end in spans if end >= max(start, seam) and end in known), high)
        start_left, end_right = self._count(left, text[low:start]), self._count(right, text[seam:stop])
        if start < seam < stop and (start, stop) in spans and of_left[same:] == [seam] and of_right[0] == stop:
            middle = [self._join_ids(left[start_left:], right[:end_right])]
        else:
            middle = [self._single(text[a:b].encode()) for a, b in spans if start <= a and b <= stop]
        return np.concatenate([left[:start_left], *middle, right[end_right:]])

    def _join_ids(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of one match from those of its two halves."""
        i = j = 4
        while True:
            i, j = min(i, len(left)), min(j, len(right))
            middle = self._single(self._spell(left[len(left) - i:]) + self._spell(right[:j]))
            fits_left = i == len(left) or self._neighbours(left[len(left) - i - 1], middle[0])
            fits_right = j == len(right) or self._neighbours(middle[-1], right[j])
            if fits_left and fits_right:
                return np.concatenate([left[:len(left) - i], middle, right[j:]])
            i, j = (i if fits_left else 2 * i), (j if fits_right else 2 * j)

    def _neighbours(self, a: int, b: int) -> bool:
        return self._single(self.tokens[int(a)] + self.tokens[int(b)]).tolist() == [a, b]

    def _single(self, piece: bytes) -> np.ndarray:
        return np.array(self.library._core_bpe.encode_single_piece(piece), np.uint32)

    def _spell(self, ids: np.ndarray) -> bytes:
        return b"".join([self.tokens[i] for i in ids.tolist()])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        if len(ids) <= self.leaf:
            return self.library.decode_bytes(ids.tolist())
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``(doc_id, n_tokens, ids)`` for every row of ``docs(doc_id, text)``.

    ``ids`` holds unsigned little-endian 32-bit integers.  A null text is empty, repeated rows are encoded
    each, and other columns are ignored.  A text is encoded by one task, in memory a few times its size.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairCoder(ranks)
        for batch in by_bytes(batches, "text"):
            ids = [coder.encode(t or "").astype("<u4", copy=False) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(i) for i in ids], pa.int64()),
                 pa.array([i.tobytes() for i in ids], pa.binary())], names=["doc_id", "n_tokens", "ids"])

    return map_arrow(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")),
                     run, "doc_id long, n_tokens long, ids binary")


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes that its ``ids`` stand for; null where they are null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairCoder(ranks)
        for batch in by_bytes(batches, "ids"):
            texts = [None if i is None else coder.decode(np.frombuffer(i, "<u4")) for i in batch.column("ids").to_pylist()]
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return map_arrow(encoded, run, f"{columns}, decoded binary")
