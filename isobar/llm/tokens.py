"""Token ids of whole texts from a public tokenizer file, at corpus speed."""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from isobar.llm.frames import utf8

#: Distinct words whose ids a task remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
#: New words that are encoded in one call, a line each.
LINES = 64


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer or model file in ``folder`` (default: ``TOKENIZER_DIR``).

    The driver reads it and tasks receive it, so executors need no such folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The text of a tokenizers-library file."""
    return tokenizer_file(name, folder).decode()


def _word_starts(raw: np.ndarray, ends: np.ndarray, at_marks: bool) -> np.ndarray:
    """Where texts may be cut without changing any id: before a space that follows
    a character other than white space and, with ``at_marks``, before any other ASCII
    character that ends a run of letters.

    Byte-level tokenizers split there in any case.  Characters whose bytes resemble
    Unicode white space are not cut after, which costs speed only.
    """
    blank = np.zeros(256, bool)
    blank[[*range(9, 14), *range(28, 33)]] = True
    cut = np.zeros(len(raw), bool)
    at = np.flatnonzero(raw == 32)
    at = at[at > 2]
    one, two, three = raw[at - 1], raw[at - 2], raw[at - 3]
    unsure = (two == 0xC2) | (three >= 0xE1) & (three <= 0xE3) & (one >= 0x80)
    cut[at[~blank[one] & ~unsure]] = True
    if at_marks:
        letter = np.zeros(256, bool)
        letter[65:91] = letter[97:123] = True
        cut[1:] |= letter[raw[:-1]] & ~letter[raw[1:]] & (raw[1:] < 128)
    cut[ends[:-1][np.diff(ends) > 0]] = True
    return np.flatnonzero(cut)


class TextEncoder:
    """Encodes string columns with the tokenizers library.

    A byte-level tokenizer treats every word alone, so each distinct word is encoded
    once and looked up afterwards.  Any other tokenizer encodes whole texts.
    Strings of special tokens within a text count as ordinary text.
    """

    def __init__(self, definition: str, by_word: bool = False, threads: int = 1):
        """``by_word``: the tokenizer is known to treat words alone though not byte-level."""
        os.environ["TOKENIZERS_PARALLELISM"] = "true" if threads > 1 else "false"
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        layout = json.loads(definition)
        split = layout.get("pre_tokenizer") or {}
        self.at_marks = (layout.get("normalizer") is None and split.get("type") == "ByteLevel"
                         and split.get("use_regex", True) and not split.get("add_prefix_space"))
        self.by_word = by_word or self.at_marks
        self.line = self._ids(["\n"])[0]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode new words, many to a call; a group whose lines ran together is
        encoded word by word."""
        plain = [w for w in words if "\n" not in w]
        alone = [w for w in words if "\n" in w]
        found: list[np.ndarray] = []
        order: list[str] = []
        groups = [plain[i:i + LINES] for i in range(0, len(plain), LINES)]
        if len(self.line) != 1:
            alone, groups = words, []
        for group, ids in zip(groups, self._ids(["\n".join([*g, ""]) for g in groups])):
            ids = np.array(ids, np.uint32)
            if np.count_nonzero(ids == self.line[0]) != len(group):
                alone += group
                continue
            order += group
            found.append(ids)
        flat = np.concatenate([*found, np.zeros(0, np.uint32)])
        breaks = flat == self.line[0] if order else np.zeros(len(flat), bool)
        sizes = np.diff(np.flatnonzero(breaks), prepend=-1) - 1
        rest = self._ids(alone)
        sizes = np.concatenate([sizes, np.array([len(r) for r in rest], np.int64)])
        more = np.fromiter((i for r in rest for i in r), np.uint32)
        base = len(self.known)
        self.known.update(zip([*order, *alone], range(base, base + len(words))))
        self.ids = np.concatenate([self.ids, flat[~breaks], more])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a string column and each row's offsets; null counts as empty."""
        if not self.by_word:
            rows = self._ids([t or "" for t in column.to_pylist()])
            return (np.fromiter((i for r in rows for i in r), np.uint32),
                    np.cumsum([0, *map(len, rows)], dtype=np.int64))
        raw, ends = utf8(column)
        at = _word_starts(raw, ends, self.at_marks)
        if not len(at):
            return np.zeros(0, np.uint32), np.zeros(len(ends), np.int64)
        words = pa.LargeStringArray.from_buffers(
            len(at), pa.py_buffer(np.append(at, len(raw)).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(raw)))
        words = words.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        new = [w for w in distinct if w not in self.known]
        if new:
            self._learn(new)
        place = np.fromiter(map(self.known.__getitem__, distinct), np.int32, len(distinct))[words.indices.to_numpy()]
        first = self.starts[place]
        sizes = self.starts[place + 1] - first
        stops = np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes)])
        shift = (first - stops[:-1]).astype(np.int32)  # both tables are far below 2 ** 31 long
        ids = self.ids[np.repeat(shift, sizes) + np.arange(stops[-1], dtype=np.int32)]
        return ids, stops[np.searchsorted(at, ends)]


def with_end(ids: np.ndarray, ends: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same rows, each followed by ``end_id``."""
    return np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends))
