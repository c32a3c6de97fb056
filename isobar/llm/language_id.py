"""Language identification by prediction by partial matching.

For every language a tree of byte contexts (up to three bytes long) is counted on sample
texts and frozen.  A byte costs its code length after the longest context that the tree
knows it in; each shorter context that must be tried costs an escape.  The language that
codes a text in the fewest bits is its language.

All trees share one table of four-byte strings with each language's final cost, so a text is
scored by one lookup for each byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.llm.frames import by_bytes, map_arrow, utf8

#: Longest context, in bytes.
ORDER = 3
#: Sample texts of each language that its tree is counted on, about.
TRAINING_TEXTS = 1_000
#: Steps in which the sampled share of a language's texts is measured.
_PLACES = 1 << 40
UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
#: Byte pairs with places in the direct table; others are searched for.
_PAIRS = 2_000


def _strings(raw: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """All strings of ``size`` bytes within the texts, as integers."""
    if len(raw) < size:
        return np.zeros(0, np.uint32)
    value = np.zeros(len(raw) - size + 1, np.uint32)
    for k in range(size):
        value = value << np.uint32(8) | raw[k:len(raw) - size + 1 + k]
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    return value[text[:len(value)] == text[size - 1:]]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_bytes(batches, "text"):
        langs = batch.column("lang").to_numpy(zero_copy_only=False)
        for lang in sorted(set(langs)):
            raw, ends = utf8(batch.column("text").filter(pa.array(langs == lang)))
            for size in range(1, ORDER + 2):
                string, n = np.unique(_strings(raw, ends, size), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(n), pa.string()), pa.array(np.full(len(n), size, np.int32)),
                     pa.array(string.astype(np.int64)), pa.array(n)], names=["lang", "size", "string", "n"])


class LanguageModel:
    """Frozen context trees: for each string length, the known strings and every
    language's cost of the last byte, and the cost of leaving a context."""

    def __init__(self, rows: list[tuple[str, int, int, int]]):
        self.languages = sorted({r[0] for r in rows})
        place = {lang: i for i, lang in enumerate(self.languages)}
        lang = np.array([place[r[0]] for r in rows], np.int64)
        size, string, n = (np.array([r[i] for r in rows], np.int64) for i in (1, 2, 3))
        width = len(self.languages)
        self.known: list[np.ndarray] = []
        self.cost: list[np.ndarray] = []
        self.escape: list[np.ndarray] = []  # by known strings one byte shorter
        lower = np.full((256, width), 8.0)
        for k in range(1, ORDER + 2):
            at = size == k
            strings, row = np.unique(string[at], return_inverse=True)
            count = np.zeros((len(strings), width))
            count[row, lang[at]] = n[at]
            contexts, context = np.unique(strings >> 8, return_inverse=True)
            seen, kinds = np.zeros((2, len(contexts), width))
            np.add.at(seen, context, count)
            np.add.at(kinds, context, count > 0)
            # Method C: a context yields to a shorter one as often as it met a new byte.
            with np.errstate(divide="ignore", invalid="ignore"):
                leave = np.where(seen > 0, np.log2((seen + kinds) / kinds), 0.0)
                direct = np.log2((seen + kinds)[context] / count)
            shorter = lower[strings] if k == 1 else self._cost(strings & ((1 << 8 * (k - 1)) - 1), k - 1)
            self.known.append(strings)
            self.cost.append(np.where(count > 0, direct, leave[context] + shorter))
            self.escape.append(leave)
            self.contexts = [*getattr(self, "contexts", []), contexts]
        self._index()

    def _find(self, sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
        return at, sorted_keys[at] == keys

    def _cost(self, strings: np.ndarray, k: int) -> np.ndarray:
        """Every language's cost of the last byte of strings of length ``k``."""
        if not k:
            return np.full((len(strings), len(self.languages)), 8.0)
        at, hit = self._find(self.known[k - 1], strings)
        found = self.cost[k - 1][at]
        miss = np.flatnonzero(~hit)
        if len(miss):
            rest = strings[miss]
            at, hit = self._find(self.contexts[k - 1], rest >> 8)
            shorter = self._cost(rest & ((1 << 8 * (k - 1)) - 1), k - 1)
            found[miss] = np.where(hit[:, None], self.escape[k - 1][at], 0.0) + shorter
        return found

    def _index(self) -> None:
        """A direct table from two frequent byte pairs to the place of their string."""
        strings = self.known[ORDER]
        pairs, n = np.unique(np.concatenate([strings >> 16, strings & 0xFFFF]), return_counts=True)
        pairs = pairs[np.argsort(-n, kind="stable")[:_PAIRS]]
        self.pair = np.zeros(1 << 16, np.int32)
        self.pair[pairs] = np.arange(1, len(pairs) + 1)
        self.table = np.full((len(pairs) + 1) ** 2, -1, np.int32)
        first, second = self.pair[strings >> 16], self.pair[strings & 0xFFFF]
        both = (first > 0) & (second > 0)
        self.table[(first * (len(pairs) + 1) + second)[both]] = np.flatnonzero(both)
        self.final = self.cost[ORDER].astype(np.float32)

    def code_lengths(self, raw: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Bits of each text under each language's tree."""
        sums = np.zeros((len(ends) - 1, len(self.languages)))
        if not len(self.languages) or not len(raw):
            return sums
        # Three zero bytes before every text stand for the missing context.
        gaps = np.zeros(len(raw) + ORDER * (len(ends) - 1), np.uint8)
        text = np.repeat(np.arange(1, len(ends)), np.diff(ends))
        gaps[np.arange(len(raw)) + ORDER * text] = raw
        pair = gaps[:-1].astype(np.uint16) << np.uint16(8) | gaps[1:]
        place = self.pair[pair]
        at = self.table[place[:-2] * np.int32(round(len(self.table) ** 0.5)) + place[2:]]
        cost = self.final[at]
        miss = np.flatnonzero(at < 0)
        strings = pair[miss].astype(np.int64) << 16 | pair[miss + 2]
        cost[miss] = self._cost(strings, ORDER + 1)
        # the gaps themselves cost every language nothing
        starts = ends[:-1] + ORDER * np.arange(len(ends) - 1)
        full = np.flatnonzero(np.diff(ends))
        total = np.zeros((len(cost) + 1, len(self.languages)))
        np.cumsum(cost, axis=0, out=total[1:], dtype=np.float64)
        sums[full] = total[starts[full] + np.diff(ends)[full]] - total[starts[full]]
        return sums


def train_languages(texts: DataFrame) -> LanguageModel:
    """Trees for every language of ``texts(doc_id, lang, text)``; rows with a null ``lang`` or
    ``text`` are left out.  Each is counted on about ``TRAINING_TEXTS`` whole texts, chosen by
    hash, or on all where there are fewer."""
    known = texts.where("lang is not null and text is not null")
    # One row for each language, as many as the trees that the driver builds.
    shares = known.groupBy("lang").agg((F.lit(TRAINING_TEXTS) / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(_PLACES)) / _PLACES
    sample = known.join(F.broadcast(shares), "lang").where(place < F.col("share")).select("lang", "text")
    counts = (map_arrow(sample, _count, "lang string, size int, string long, n long")
              .groupBy("lang", "size", "string").agg(F.sum("n").alias("n")))
    return LanguageModel([tuple(r) for r in counts.collect()])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs(doc_id, text)``.

    ``score`` is the share of the language's probability of the text, for each letter, among
    all languages'.  A text that is null or has no letter, and any text where no language was
    learned, is ``und`` with score 0.  Ties go to the first language in the alphabet.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            raw, ends = utf8(batch.column("text"))
            bits = model.code_lengths(raw, ends)
            named = np.array([bool(model.languages) and bool(t) and _LETTER.search(t) is not None
                              for t in batch.column("text").to_pylist()], bool)
            best = bits.argmin(axis=1) if model.languages else np.zeros(len(bits), np.int64)
            each = (bits - bits.min(axis=1, keepdims=True, initial=np.inf)) / np.maximum(np.diff(ends), 1)[:, None]
            score = np.where(named, 1 / np.exp2(-each).sum(axis=1), 0.0) if model.languages else np.zeros(len(bits))
            names = [model.languages[b] if n else UNDETERMINED for b, n in zip(best.tolist(), named.tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score)],
                                             names=["doc_id", "lang_pred", "score"])

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_arrow(narrow, run, "doc_id long, lang_pred string, score double")
