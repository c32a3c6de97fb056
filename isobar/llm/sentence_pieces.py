"""SentencePiece models run by the tokenizers library.

The model file's protobuf is read here and turned into a tokenizer definition: its
normaliser, the mark that stands for a space, its pieces with their scores (unigram models)
or the merges that these imply (BPE models), and byte fallback.  Before a model is used,
its ids are compared with the SentencePiece library's own on whole sample texts.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, normalizers

from isobar.llm.frames import by_bytes, map_arrow
from isobar.llm.tokens import TextEncoder

SPACE = "▁"
#: Piece types of the model format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
#: Whole texts that must encode alike in both libraries before a model is used.
PARITY_TEXTS = 200
_TEXT_BYTES = 8 << 20


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protobuf message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or number()
        yield key >> 3, message[at:at + size]
        at += size


class PieceModel:
    """What a SentencePiece model file holds."""

    def __init__(self, model: bytes):
        self.file = model
        self.pieces: list[tuple[str, float, int]] = []
        trainer: dict = {}
        normalizer: dict = {}
        for field, value in _fields(model):
            if field == 1:
                piece = dict(_fields(value))
                self.pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
            elif field == 2:
                trainer = dict(_fields(value))
            elif field == 3:
                normalizer = dict(_fields(value))
        self.kind = trainer.get(3, UNIGRAM)
        self.byte_fallback = bool(trainer.get(35, 0))
        self.unknown = next(i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN)
        self.charsmap = normalizer.get(2, b"")
        self.prefix = bool(normalizer.get(3, 1))
        self.single_spaces = bool(normalizer.get(4, 1))

    def definition(self) -> str:
        """The tokenizer definition, without the space put before a text."""
        if self.kind == UNIGRAM:
            model = models.Unigram([(p, s) for p, s, _ in self.pieces], self.unknown, self.byte_fallback)
        elif self.kind == BPE:
            vocabulary = {p: i for i, (p, _, _) in enumerate(self.pieces)}
            model = models.BPE(vocabulary, self._merges(), unk_token=self.pieces[self.unknown][0],
                               fuse_unk=True, byte_fallback=self.byte_fallback)
        else:
            raise ValueError("only unigram and BPE models can be rebuilt")
        tokenizer = Tokenizer(model)
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.single_spaces:
            steps.append(normalizers.Replace(Regex(" {2,}"), " "))
        tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
        return tokenizer.to_str()

    def _merges(self) -> list[tuple[str, str]]:
        """All pairs of pieces that form a piece, those of the best score first."""
        whole = {p: s for p, s, kind in self.pieces if kind in (NORMAL, USER_DEFINED)}
        found = []
        for piece, score in whole.items():
            for cut in range(1, len(piece)):
                if piece[:cut] in whole and piece[cut:] in whole:
                    found.append((-score, cut, piece))
        return [(piece[:cut], piece[cut:]) for _, cut, piece in sorted(found)]

    @property
    def by_word(self) -> bool:
        """Whether no piece or rule reaches over a space, so that words can be encoded alone."""
        return (not self.charsmap and not self.single_spaces
                and not any(SPACE in p.lstrip(SPACE) for p, _, _ in self.pieces))

    def piece_bytes(self) -> tuple[np.ndarray, np.ndarray]:
        """The text of every piece: all bytes, and each piece's offsets."""
        texts = [bytes([int(p[3:5], 16)]) if kind == BYTE else b"" if kind == CONTROL
                 else p.replace(SPACE, " ").encode() for p, _, kind in self.pieces]
        texts[self.unknown] = " ⁇ ".encode()
        return (np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)], dtype=np.int64))


class PieceCodec:
    """Encodes string columns to piece ids and back."""

    def __init__(self, model: bytes, threads: int = 1):
        self.model = PieceModel(model)
        self.encoder = TextEncoder(self.model.definition(), self.model.by_word, threads)
        self.bytes, self.offsets = self.model.piece_bytes()

    def _prepared(self, text: str | None) -> str:
        text = text or ""
        if self.model.single_spaces:
            text = text.strip(" ")
        return f" {text}" if self.model.prefix and text else text

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids and each row's offsets; null and empty texts have none."""
        return self.encoder.encode(pa.array([self._prepared(t) for t in column.to_pylist()], pa.large_string()))

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The text of each row of ids.  Bytes that are no UTF-8 become U+FFFD."""
        first = self.offsets[ids]
        sizes = self.offsets[ids.astype(np.int64) + 1] - first
        stops = np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes)])
        raw = self.bytes[np.repeat(first - stops[:-1], sizes) + np.arange(stops[-1])].tobytes()
        cuts = stops[ends].tolist()
        skip = int(self.model.prefix)
        return [(raw[a + skip:b] if raw[a:a + 1] == b" " else raw[a:b]).decode("utf-8", "replace")
                for a, b in zip(cuts, cuts[1:])]


def check_parity(model: bytes, texts: list[str]) -> None:
    """Raise if any text has other ids than in the SentencePiece library."""
    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids, ends = PieceCodec(model).encode(pa.array(texts, pa.string()))
    for text, start, end, expected in zip(texts, ends, ends[1:], own.encode(texts)):
        if ids[start:end].tolist() != expected:
            raise ValueError(f"the rebuilt tokenizer differs from the model's on {text[:80]!r}")


def encode_pieces(docs: DataFrame, model: bytes, threads: int = 2) -> DataFrame:
    """``(doc_id, n_tokens, ids, decoded, restored)`` for every row of ``docs(doc_id, text)``.

    ``ids`` are little-endian unsigned 32-bit integers, ``decoded`` the text that they give
    and ``restored`` whether that is the row's own text.  ``threads`` encode each batch.  Null and empty texts have no ids and decode to an empty
    text.  Repeated rows are encoded alike; other columns are ignored.
    """
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sample = narrow.where("length(text) > 0").orderBy(F.xxhash64("doc_id")).select("doc_id").limit(PARITY_TEXTS)
    check_parity(model, [r.text for r in narrow.join(F.broadcast(sample.distinct()), "doc_id").select("text").collect()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model, threads)
        for batch in by_bytes(batches, "text", _TEXT_BYTES):
            ids, ends = codec.encode(batch.column("text"))
            packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows,
                                                      [None, pa.py_buffer(ends * 4), pa.py_buffer(ids.astype("<u4"))])
            decoded = pa.array(codec.decode(ids, ends), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(ends)), packed.cast(pa.binary()), decoded,
                 pc.equal(decoded, pc.fill_null(batch.column("text"), ""))],
                names=["doc_id", "n_tokens", "ids", "decoded", "restored"])

    return map_arrow(narrow, run, "doc_id long, n_tokens long, ids binary, decoded string, restored boolean")
