"""Phrases whose words occur together more often than their parts suggest.

A phrase that occurs often enough to be judged is found without a counter for every phrase of the
corpus.  Phrases are hashed into partitions, and each partition keeps Misra-Gries counters: when
there are more than its capacity, all counters lose the largest count that leaves no more than
that.  Every unit lost costs more than ``capacity`` occurrences, so with a capacity above the
partition's occurrences divided by the wanted frequency, no frequent phrase can vanish.  Tasks
summarise their texts alone and summaries are merged the same way.

The survivors' hashes go into one bitmap of limited size.  A second pass over the texts counts
exactly what the bitmap lets through, so collisions in it cost time only.
Words and then pairs of words are filtered first: a phrase that holds a rare one is rare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.llm.frames import map_arrow, mix, saved, text_pieces, utf8
from isobar.llm.words import _LOWER, byte_flags, hash_ranges, word_hashes

#: Bytes that end a piece; no phrase goes across.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
LONGEST = 5
#: Times the capacity that keeps frequent phrases from vanishing.  Counters then lose under a
#: sixteenth of the wanted frequency, so few others survive with them.
SPARE = 16
#: Counters that a hash partition may need; more occurrences make more partitions.
PARTITION_COUNTERS = 1 << 20
#: Distinct phrases that a task gathers before it passes a summary on.
TASK_COUNTERS = 1 << 21
#: The bitmap has 16 bits for each possible survivor, but no more than 64 MB.
BITMAP_BITS = (20, 29)
_STEP = np.uint64(0x9E3779B97F4A7C55)


class Phrases:
    """All phrases of a batch of texts, hashed together with their language."""

    def __init__(self, batch: pa.RecordBatch):
        self.raw, ends = utf8(batch.column("text"))
        self.words, rows, (self.at, self.to) = word_hashes(self.raw, ends, b" \t" + PIECE_ENDS)
        self.row = np.repeat(np.arange(batch.num_rows, dtype=np.int32), np.diff(rows))
        self.piece = np.cumsum(byte_flags(PIECE_ENDS)[self.raw], dtype=np.int32)[self.at] if len(self.at) else self.row
        self.new = self.at >= (ends[:-1] + batch.column("fresh").to_numpy())[self.row]
        names = batch.column("lang").dictionary_encode()
        raw, ends = utf8(names.dictionary)
        self.langs, self.lang = names.dictionary, names.indices.to_numpy()[self.row]
        self.seed = hash_ranges(raw, ends[:-1], ends[1:])[self.lang]

    def of(self, sizes: range, passing: Bitmap | None = None,
           pairs: Bitmap | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each size the first words' places and the hashes of the phrases whose last word is
        new; only phrases take part whose words and pairs of words pass."""
        start = np.arange(len(self.words))
        found = mix(self.words + self.seed)
        good = passing.holds(found) if passing else np.ones(len(start), bool)
        start, found = start[good], found[good]
        for size in range(1, sizes.stop):
            if size > 1:
                last = np.minimum(start + size - 1, len(self.words) - 1)
                keep = ((start + size <= len(self.words)) & good[last] & (self.row[last] == self.row[start])
                        & (self.piece[last] == self.piece[start]))
                if pairs and size > 2:
                    keep &= joined[last - 1]
                start, found = start[keep], mix(found[keep] * _STEP + self.words[last[keep]])
            if pairs and size == 2:
                keep = pairs.holds(found)
                start, found = start[keep], found[keep]
                joined = np.zeros(len(self.words), bool)
                joined[start] = True
            if size in sizes:
                new = self.new[start + size - 1]
                yield size, start[new], found[new]

    def texts(self, start: np.ndarray, size: int) -> pa.Array:
        """The phrases of ``size`` words from ``start`` on, lower-cased, with single spaces."""
        words = (start[:, None] + np.arange(size)).ravel()
        lengths = self.to[words] - self.at[words] + 1
        ends = np.cumsum(lengths)
        place = np.repeat(self.at[words] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
        out = _LOWER[np.append(self.raw, 32)[np.minimum(place, len(self.raw))]]
        out[ends - 1] = 32
        keep = np.ones(len(out), bool)
        keep[ends[size - 1::size] - 1] = False
        stops = ends[size - 1::size] - np.arange(1, len(start) + 1)
        return pa.LargeStringArray.from_buffers(
            len(start), pa.py_buffer(np.append(0, stops).astype(np.int64)), pa.py_buffer(out[keep])).cast(pa.string())


class Counters:
    """Misra-Gries counters: no key that makes up ``1 / capacity`` of all occurrences is lost."""

    def __init__(self, capacity: int):
        self.capacity, self.lost, self.waiting = capacity, 0, []
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        if sum(len(k) for k, _ in self.waiting) > self.capacity:
            self.merge()

    def merge(self) -> None:
        keys, counts = zip((self.keys, self.counts), *self.waiting)
        self.waiting = []
        self.keys, self.counts = summed(np.concatenate(keys), np.concatenate(counts))
        over = len(self.keys) - self.capacity
        if over > 0:
            most = np.partition(self.counts, over - 1)[over - 1]
            self.lost += int(most)
            keep = self.counts > most
            self.keys, self.counts = self.keys[keep], self.counts[keep] - most

    def at_least(self, least: int) -> np.ndarray:
        """The keys that may have occurred ``least`` times."""
        self.merge()
        return self.keys[self.counts + self.lost >= least]


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, the counts of equal ones added up."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts.astype(np.int64)


def gaps(keys: np.ndarray) -> bytes:
    """Ascending keys as the gaps between them, all low bytes first: the high ones compress to nothing."""
    return np.diff(keys, prepend=np.uint32(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def from_gaps(held: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(held, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel(), dtype=np.uint32)


class Bitmap:
    """A set of hashes by their leading bits: it may hold others too, but misses none."""

    def __init__(self, bits: int, parts: int, rows: list):
        self.shift, self.bytes = np.uint64(64 - bits), np.zeros(1 << (bits - 3), np.uint8)
        each = len(self.bytes) // parts
        for part, held in rows:
            self.bytes[part * each:(part + 1) * each] = np.frombuffer(held, np.uint8)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes >> self.shift
        return (self.bytes[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def partition_bits(mass: int, least: int) -> int:
    """The logarithm of the number of hash partitions for so many occurrences."""
    return max(8, int(SPARE * mass // least // PARTITION_COUNTERS).bit_length())


def frequent(docs: DataFrame, sizes: range, least: int, mass: int, *filters: Bitmap) -> Bitmap:
    """A bitmap of all phrases of these sizes that occur ``least`` times in a language.

    ``mass`` is about how often phrases occur in all; it sets how many hash partitions there are.
    """
    log_parts = partition_bits(mass, least)
    bits = max(min(max(int(16 * mass // least).bit_length(), BITMAP_BITS[0]), BITMAP_BITS[1]), log_parts + 3)
    # Phrases may share a counter, which can only add survivors; a key for every occurrence keeps that rare.
    key_bits = min(max(int(mass >> log_parts).bit_length(), bits - log_parts), 32)

    def summaries(hashes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        keys, counts = summed(hashes >> np.uint64(64 - log_parts - key_bits), counts)
        part = (keys >> np.uint64(key_bits)).astype(np.int64)
        keys = (keys & np.uint64((1 << key_bits) - 1)).astype("<u4")
        found, first = np.unique(part, return_index=True)
        stops = np.append(first[1:], len(part))
        masses = np.add.reduceat(counts, first)
        n = len(found)
        # The occurrences of a partition sort before its counters: they give the capacity.
        blank = pa.nulls(n, pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array(np.tile(found, 2), pa.int32()), pa.array(np.concatenate([masses, np.zeros(n, np.int64)])),
             pa.concat_arrays([blank, pa.array([gaps(keys[a:b]) for a, b in zip(first, stops)], pa.binary())]),
             pa.concat_arrays([blank, pa.array([counts[a:b].astype("<i8" if counts[a:b].max() >> 31 else "<i4").tobytes()
                                                for a, b in zip(first, stops)], pa.binary())])],
            names=["part", "mass", "keys", "counts"])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in text_pieces(batches, "text", LONGEST - 1):
            for _, _, found in Phrases(batch).of(sizes, *filters):
                held.append(np.unique(found, return_counts=True))
            if sum(len(k) for k, _ in held) > TASK_COUNTERS:
                yield summaries(*map(np.concatenate, zip(*held)))
                held = []
        if sum(len(k) for k, _ in held):
            yield summaries(*map(np.concatenate, zip(*held)))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, counters, occurrences = None, None, 0
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("part", "mass", "keys", "counts"))):
                now, n, keys, counts = (v.as_py() for v in row)
                if now != part:
                    if counters:
                        yield held(part, counters)
                    part, counters, occurrences = now, None, 0
                if keys is None:
                    occurrences += n
                    continue
                counters = counters or Counters(SPARE * occurrences // least + 1)
                keys = from_gaps(keys)
                counters.add(keys, np.frombuffer(counts, f"<i{len(counts) // len(keys)}").astype(np.int64))
        if counters:
            yield held(part, counters)

    def held(part: int, counters: Counters) -> pa.RecordBatch:
        flags = np.zeros(1 << (bits - log_parts), np.uint8)
        flags[counters.at_least(least) >> np.uint32(key_bits - bits + log_parts)] = 1
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([np.packbits(flags, bitorder="little").tobytes()], pa.binary())],
            names=["part", "held"])

    parts = map_arrow(docs, summarise, "part int, mass long, keys binary, counts binary")
    merged = map_arrow(parts.repartition("part").sortWithinPartitions("part", F.col("keys").isNotNull()), merge,
                       "part int, held binary")
    return Bitmap(bits, 1 << log_parts, merged.collect())


def count_phrases(docs: DataFrame, words: Bitmap, pairs: Bitmap, phrases: Bitmap, least: int, mass: int) -> DataFrame:
    """``(lang, phrase, size, n)`` of all words and phrases that pass and occur ``least`` times; size 0 has
    all words of a language.

    Each task passes on one row for a hash partition, with the counts of all its phrases there.
    """
    part_shift = np.uint64(64 - partition_bits(mass, least))
    shape = {"lang": pa.string(), "phrase": pa.string(), "size": pa.int32(), "n": pa.int64()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, pa.Table]] = []
        for batch in text_pieces(batches, "text", LONGEST - 1):
            table = Phrases(batch)
            totals = np.bincount(table.lang[table.new], minlength=len(table.langs))
            raw, ends = utf8(table.langs)
            held.append((hash_ranges(raw, ends[:-1], ends[1:]), rows(table.langs, pa.nulls(len(totals), pa.string()), 0, totals)))
            for size, start, found in table.of(range(1, LONGEST + 1), words, pairs):
                if size > 2:
                    keep = phrases.holds(found)
                    start, found = start[keep], found[keep]
                hashes, first, n = np.unique(found, return_index=True, return_counts=True)
                lang = table.langs.take(pa.array(table.lang[start[first]]))
                held.append((hashes, rows(lang, table.texts(start[first], size), size, n)))
            if sum(len(h) for h, _ in held) > TASK_COUNTERS:
                held = [combined(held)]
                if len(held[0][0]) > TASK_COUNTERS // 2:
                    yield packed(*held.pop())
        if held:
            yield packed(*combined(held))

    def rows(lang: pa.Array, phrase: pa.Array, size: int, n: np.ndarray) -> pa.Table:
        return pa.table([lang, phrase, pa.array(np.full(len(n), size, np.int32)), pa.array(n.astype(np.int64))], names=list(shape))

    def combined(held: list[tuple[np.ndarray, pa.Table]]) -> tuple[np.ndarray, pa.Table]:
        """One row for each phrase of several batches, in the order of their hashes."""
        hashes, table = np.concatenate([h for h, _ in held]), pa.concat_tables([t for _, t in held])
        found, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        n = np.bincount(place, table.column("n").to_numpy(), len(found)).astype(np.int64)
        return found, table.take(pa.array(first)).set_column(3, "n", pa.array(n))

    def packed(hashes: np.ndarray, table: pa.Table) -> pa.RecordBatch:
        parts, first = np.unique(hashes >> part_shift, return_index=True)
        ends = pa.array(np.append(first, len(hashes)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(ends, pa.concat_arrays([pa.array([], kind), *table.column(c).chunks]))
                 for c, kind in shape.items()]
        return pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), *lists], names=["part", *shape])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = None, []
        for batch in batches:
            for i, now in enumerate(batch.column("part").to_pylist()):
                if now != part and held:
                    yield from enough(summed_up(held))
                    held = []
                part = now
                held.append(pa.table([batch.column(c)[i].values for c in shape], names=list(shape)))
                if sum(len(t) for t in held) > 2 * TASK_COUNTERS:
                    held = [summed_up(held)]
        if held:
            yield from enough(summed_up(held))

    def summed_up(held: list[pa.Table]) -> pa.Table:
        table = pa.concat_tables(held).group_by(["lang", "phrase", "size"]).aggregate([("n", "sum")])
        return table.rename_columns({"n_sum": "n"}).select(list(shape))

    def enough(table: pa.Table) -> list[pa.RecordBatch]:
        return table.filter((pc.field("size") == 0) | (pc.field("n") >= least)).to_batches()

    arrays = "part int, lang array<string>, phrase array<string>, size array<int>, n array<long>"
    parts = map_arrow(docs, count, arrays)
    return map_arrow(parts.repartition("part").sortWithinPartitions("part"), merge, "lang string, phrase string, size int, n long")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, inside_percent: int = 100) -> DataFrame:
    """The phrases of two to five words of ``docs(lang, text)`` that score highest in each language.

    Texts are lower-cased (A-Z only) and split into pieces at ``.,;:!?`` and line ends, pieces
    into words at spaces and tabs.  ``a`` counts all occurrences of a phrase within pieces, overlapping
    ones included; phrases below ``least`` are left out.  Cut after any of its words, a phrase has
    parts that occur ``l`` and ``r`` times among the ``n`` words of its language, and scores
    ``floor(1000 * a * n / (l * r))``; the cut with the lowest score counts, the earliest of equal ones.
    A phrase is dropped if a longer one that holds it occurs at least ``inside_percent`` percent as often.

    Returns ``(lang, rank, phrase, a, l, r, n, score)``, the first ``top`` of each language: by score,
    then ``a``, then the phrase itself.  A null language is ``und``, a null text is empty, repeated rows
    count each, and other columns are ignored.  Without frequent phrases the result is empty.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    letters = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    words = frequent(docs, range(1, 2), least, letters // 6)
    pairs = frequent(docs, range(2, 3), least, letters // 6, words)
    phrases = frequent(docs, range(3, LONGEST + 1), least, letters // 4, words, pairs)
    counts = saved(count_phrases(docs, words, pairs, phrases, least, letters), "phrases")

    known = counts.where("size > 0").select("lang", "phrase", F.col("n").alias("f"))
    found = counts.where("size > 1").withColumnRenamed("n", "a")
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', k)"),
                             "right": F.expr("substring_index(phrase, ' ', k - size)")})
    totals = F.broadcast(counts.where("size = 0").select("lang", "n"))  # a row for each language
    cuts = (cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
            .join(known.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
            .join(totals, "lang"))
    exact = "decimal(19, 0)"
    cuts = cuts.withColumn("score", F.expr(f"(cast(1000 * a as {exact}) * cast(n as {exact}))"
                                           f" div (cast(l as {exact}) * cast(r as {exact}))"))
    scored = (cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
              .select("lang", "phrase", "cut.*"))
    # A longer phrase also bounds those in between, so one word more is enough to look at.
    longer = (found.where("size > 2").select("lang", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase"), "a")
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < inside_percent * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
