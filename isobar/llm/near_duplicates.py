"""Jaccard join of documents on word n-grams, and the groups that its links form.

How a link is found:

1. Every text becomes a sorted array of distinct 64-bit shingle hashes.  Texts with
   equal arrays form one class, and one of them stands for all.
2. Min-wise hashes of each whole set are joined four by four into ``BANDS`` keys.
   Two sets of Jaccard similarity j share none of them with a chance of
   ``(1 - j ** 4) ** 40``: below one in a million million pairs at 0.85, and below one
   in a hundred million at 0.8, whether words were changed, added or cut off.
3. All texts that share a key with the key's smallest document meet in the tile of
   that document, so every pair with a common key meets somewhere, yet a text
   is copied only once per tile, not once per key or partner.
4. Within a tile, texts are sorted by set size and compared only within the size band
   that the threshold allows.  Hashed bitmaps bound each overlap from above; the pairs
   that pass are decided by intersecting the arrays.  Texts already joined through
   others are not compared again, and only joining links leave the task.
5. A tile with more than ``TILE_SHINGLES`` is dealt over several parts, its first
   document in each.  If some texts did not join that document's group, the tile is cut
   into blocks of texts of similar size.  Every two blocks that the size band
   lets link, at least one of them unjoined, then meet in a part of their own.  So all
   pairs are decided, and no part holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.llm.components import connected_components
from isobar.llm.frames import by_bytes, map_arrow, mix, odd_numbers, saved, text_pieces, utf8
from isobar.llm.words import word_hashes

BANDS, ROWS = 40, 4
BITMAP_WORDS = 16
#: Shingles, about, of the texts in a part of a tile or in a block.
TILE_SHINGLES = 1 << 20


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's sorted distinct shingles; a text with fewer words is one shingle.

    Long texts are read in pieces, so beyond the text itself only its distinct shingles are held.
    """
    found, parts = [], []
    factors = odd_numbers(words, 7)
    for batch in text_pieces(iter([pa.RecordBatch.from_arrays([column], names=["text"])]), "text", words - 1):
        raw, ends = utf8(batch.column("text"))
        hashes, ends, _ = word_hashes(raw, ends)
        padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
        total = np.full(len(hashes), words, np.uint64)
        for k in range(words):
            total += padded[k:k + len(hashes)] * factors[k]
        total = mix(total)
        more = batch.column("more")[0].as_py()
        for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
            if end - start >= words:
                parts.append(np.unique(total[start:end - words + 1]))
            elif end > start and not more and not parts:
                short = (hashes[start:end] * factors[:end - start]).sum(dtype=np.uint64)
                parts.append(mix(np.array([short + np.uint64(end - start)], np.uint64)))
            if not more:
                found.append(np.unique(np.concatenate(parts)) if len(parts) > 1 else parts[0] if parts else np.zeros(0, np.uint64))
                parts = []
    return found


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """A row of ``BANDS`` keys for each set, from min-wise hashes of all its members;
    those of an empty set are 0."""
    factors, joiners = odd_numbers(BANDS * ROWS, 1), odd_numbers(ROWS, 2)
    sizes = np.array([len(s) for s in sets], np.int64)
    filled = np.flatnonzero(sizes)
    keys = np.zeros((len(sets), BANDS), np.uint64)
    if not len(filled):
        return keys
    members = np.concatenate(sets)
    starts = (np.cumsum(sizes) - sizes)[filled]
    hashed = np.empty_like(members)
    for band in range(BANDS):
        key = np.full(len(filled), band + 1, np.uint64)
        for row in range(ROWS):
            np.multiply(members, factors[band * ROWS + row], out=hashed)
            key += np.minimum.reduceat(hashed, starts) * joiners[row]
        keys[filled, band] = mix(key)
    return keys


def _sketcher(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            sets = shingle_sets(batch.column("text"), words)
            sums = np.zeros((2, len(sets)), np.uint64)
            for i, s in enumerate(sets):
                if len(s):
                    sums[0, i], sums[1, i] = s.sum(), mix(s).sum()
            offsets = pa.array(np.arange(0, BANDS * len(sets) + 1, BANDS, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array([len(s) for s in sets], np.int64)),
                 _signed(sums[0]), _signed(sums[1]), pa.ListArray.from_arrays(offsets, _signed(band_keys(sets).ravel()))],
                names=["doc_id", "n_shingles", "sum1", "sum2", "keys"])
    return run


def links_within(sets: list[np.ndarray], groups: np.ndarray, sides: np.ndarray,
                 at_least: tuple[int, int]) -> list[tuple[int, int]]:
    """Positions of linked pairs that join the given groups of sets; pairs whose
    groups are already joined are left out, and so are pairs on one side, unless it is -1."""
    share, of = at_least
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order], np.int64)
    label, side = groups[order].copy(), sides[order]
    bitmaps = np.zeros((len(sets), BITMAP_WORDS), np.uint64)
    for k, i in enumerate(order):
        flags = np.zeros(64 * BITMAP_WORDS, np.uint8)
        flags[(sets[i] & np.uint64(64 * BITMAP_WORDS - 1)).astype(np.int64)] = 1
        bitmaps[k] = np.packbits(flags).view(np.uint64)
    found = []
    # a / b <= the Jaccard similarity's bound for sizes a <= b
    lows = np.searchsorted(sizes * of, sizes * share)
    for k in range(1, len(order)):
        low = lows[k]
        near = low + np.flatnonzero((label[low:k] != label[k]) & ((side[low:k] != side[k]) | (side[k] < 0)))
        if not len(near):
            continue
        alone = np.bitwise_count(bitmaps[near] & ~bitmaps[k]).sum(axis=1, dtype=np.int64)
        missing = np.bitwise_count(bitmaps[k] & ~bitmaps[near]).sum(axis=1, dtype=np.int64)
        most = np.minimum(sizes[near] - alone, sizes[k] - missing)
        passing = of * most >= share * (sizes[near] + sizes[k] - most)
        for j in near[passing][np.argsort(-most[passing], kind="stable")].tolist():
            if label[j] == label[k]:
                continue
            a, b = sets[order[j]], sets[order[k]]
            place = np.minimum(np.searchsorted(b, a), len(b) - 1)
            common = int((b[place] == a).sum())
            if of * common >= share * (len(a) + len(b) - common):
                found.append((order[j], order[k]))
                label[label == label[j]] = label[k]
    return found


def _comparer(words: int, at_least: tuple[int, int]):
    def compare(batch: pa.Table) -> pa.RecordBatch:
        tile = np.stack([batch["tile"].to_numpy(), batch["part"].to_numpy()])
        ids, groups, sides = (batch[c].to_numpy() for c in ("doc_id", "group", "side"))
        cuts = [0, *(np.flatnonzero((tile[:, 1:] != tile[:, :-1]).any(axis=0)) + 1).tolist(), len(ids)]
        a, b = [], []
        sets = shingle_sets(batch["text"].combine_chunks(), words)
        for start, end in zip(cuts, cuts[1:]):
            for i, j in links_within(sets[start:end], groups[start:end], sides[start:end], at_least):
                a.append(ids[start + i])
                b.append(ids[start + j])
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # rows of the tile that the next batch may continue
        for batch in by_bytes(batches, "text"):
            tile = np.stack([batch.column("tile").to_numpy(), batch.column("part").to_numpy()])
            same = (tile == tile[:, -1:]).all(axis=0)
            last = int(np.flatnonzero(~same)[-1]) + 1 if not same.all() else 0
            if held and (last or tile[0, 0] != held[-1].column("tile")[-1].as_py()
                         or tile[1, 0] != held[-1].column("part")[-1].as_py()):
                yield compare(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            elif last:
                yield compare(pa.Table.from_batches([batch.slice(0, last)]))
            held.append(batch.slice(last))
        if held:
            yield compare(pa.Table.from_batches(held))
    return run


def _block_pairs(texts: DataFrame, at_least: tuple[int, int]) -> DataFrame:
    """``(tile, part, doc_id, group, side)``: a part for every two blocks that may hold new links.

    ``texts(tile, doc_id, group, n_shingles, joined)`` are cut into blocks by size, joined
    and unjoined ones apart.  Joined texts are not compared with one another.
    """
    share, of = at_least
    texts = texts.withColumn("level", F.floor(8 * F.log2("n_shingles")))
    kind = ["tile", "joined"]
    smaller = Window.partitionBy(*kind).orderBy("level").rowsBetween(Window.unboundedPreceding, -1)
    levels = saved(
        texts.groupBy(*kind, "level").agg(F.sum("n_shingles").alias("total"), F.min("n_shingles").alias("low"),
                                          F.max("n_shingles").alias("high"))
        .withColumn("before", F.coalesce(F.sum("total").over(smaller), F.lit(0))), "levels")

    def block(place):
        return F.floor(place / TILE_SHINGLES)

    # A text's place among those of its level is drawn by hash, in 2 ** 20 steps.
    drawn = F.shiftright(F.col("total") * F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)), 20)
    placed = texts.join(levels, [*kind, "level"]).select(
        *kind, "doc_id", "group", block(F.col("before") + drawn).alias("block"))
    blocks = (levels.select(*kind, "low", "high", F.explode(F.sequence(
        block(F.col("before")), block(F.col("before") + F.col("total") - 1))).alias("block"))
        .groupBy(*kind, "block").agg(F.min("low").alias("low"), F.max("high").alias("high")))
    a, b = blocks.where("not joined").alias("a"), blocks.alias("b")
    pairs = a.join(b, (F.col("a.tile") == F.col("b.tile")) & (F.col("b.joined") | (F.col("a.block") <= F.col("b.block")))
                   & (of * F.col("a.high") >= share * F.col("b.low")) & (of * F.col("b.high") >= share * F.col("a.low")))
    two = F.array_distinct(F.array(*(F.struct(F.col(f"{x}.joined").alias("joined"), F.col(f"{x}.block").alias("block"))
                                     for x in "ab")))
    part = F.shiftleft("a.block", 32) + 2 * F.col("b.block") + F.col("b.joined").cast("long")
    sides = pairs.select(F.col("a.tile").alias("tile"), part.alias("part"), F.size(two).alias("n"),
                         F.posexplode(two).alias("side", "of"))
    sides = sides.select("tile", "part", "of.joined", "of.block",
                         F.when(F.col("n") > 1, F.col("side")).otherwise(-1).alias("side"))
    return placed.join(sides, [*kind, "block"]).select("tile", "part", "doc_id", "group", "side")


def near_duplicate_groups(docs: DataFrame, words: int, at_least: tuple[int, int]) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased.  A text's set holds its distinct runs of ``words`` words; a
    shorter text is one shingle, and a null text or one without words has none and
    links with nothing.  Two texts link when ``at_least[1] * intersection >=
    at_least[0] * union``.  ``component_id`` is the smallest ``doc_id`` that
    links reach, the row's own included.  ``doc_id`` must be unique; a null one
    keeps its row, with itself as the component.  Other columns are ignored.
    """
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = saved(map_arrow(narrow, _sketcher(words),
                               "doc_id long, n_shingles long, sum1 long, sum2 long, keys array<long>"), "sketches")
    named = sketches.where("doc_id is not null and n_shingles > 0")
    same = ["n_shingles", "sum1", "sum2"]
    classes = named.groupBy(*same).agg(F.min("doc_id").alias("first"), F.any_value("keys").alias("keys"))
    classes = saved(classes, "classes")
    keyed = classes.select("first", "n_shingles", F.explode("keys").alias("key"))
    tiles = keyed.groupBy("key").agg(F.min("first").alias("tile"), F.count("*").alias("n")).where("n > 1")
    members = saved(
        keyed.join(tiles.select("key", "tile"), "key")
        .groupBy("tile", F.col("first").alias("doc_id")).agg(F.any_value("n_shingles").alias("n_shingles")), "tiles")
    parts = members.groupBy("tile").agg(
        F.ceil(F.sum("n_shingles") / TILE_SHINGLES).cast("int").alias("parts"))
    members = members.join(parts, "tile").select(
        "tile", "doc_id", "n_shingles", "parts", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int").alias("own"))
    first_everywhere = F.explode(F.when(F.col("doc_id") == F.col("tile"), F.sequence(F.lit(0), F.col("parts") - 1))
                                 .otherwise(F.array("own"))).alias("part")

    def compared(rows: DataFrame) -> DataFrame:
        """Links among rows ``(tile, part, doc_id, group, side)``."""
        # Merged at any size: ids grow with the corpus, so a small one is no reason to broadcast them.
        texts = rows.join(narrow.hint("merge"), "doc_id").select(
            "tile", "part", "doc_id", "group", "side", "text")
        dealt = texts.repartition("tile", "part").sortWithinPartitions("tile", "part")
        return saved(map_arrow(dealt, _comparer(words, at_least), "a long, b long"), "found")

    links = compared(members.select("tile", "doc_id", F.col("doc_id").alias("group"), F.lit(-1).alias("side"),
                                    first_everywhere))
    groups = connected_components(links)
    wide = members.where("parts > 1")
    if not wide.isEmpty():
        of = groups.select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
        wide = wide.join(of, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))
        head = wide.where("doc_id = tile").select("tile", F.col("group").alias("head"))
        rest = saved(wide.join(head, "tile").select(
            "tile", "doc_id", "group", "n_shingles", (F.col("group") == F.col("head")).alias("joined")), "wide")
        more = compared(_block_pairs(rest, at_least))
        groups = connected_components(links.unionByName(more))
    groups = groups.select(F.col("node").alias("first"), "component")
    classes = classes.join(groups, "first", "left").select(*same, F.coalesce("component", "first").alias("component"))
    return (sketches.join(classes, same, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("component"))
                    .otherwise(F.col("doc_id")).alias("component_id")))
