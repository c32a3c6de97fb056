"""The weak-label classifier: its votes, its estimates and long texts.  All texts are made up for the test."""

import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from isobar.llm import frames
from isobar.llm.near_duplicates import shingle_sets
from isobar.llm.quality_classifier import (ABSTAIN, BUCKET_BITS, FORM, SOUND, UNSOUND, classify_quality, estimate_labels,
                                           votes, whole_texts)


def _read(texts):
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["text"])
    sums, sets = [], []
    for part, found, features in whole_texts(iter([batch]), features=True):
        sums.append(found)
        text = features >> BUCKET_BITS
        sets += [set((features[text == i] & ((1 << BUCKET_BITS) - 1)).tolist()) for i in range(part.num_rows)]
    return np.concatenate(sums), sets


def test_every_run_of_letters_is_read():
    sums, _ = _read(["that idiot's car", "a moron/man here", None, "some stupid-looking hat", "a plain hat",
                     "the hat is in the car", "ein idiotischer Hut"])
    tone = votes(sums)[:, len(FORM):]
    assert (tone == UNSOUND).any(axis=1).tolist() == [True, True, False, True, False, False, False]
    assert (tone[5] == SOUND).all() and (tone[[2, 4, 6]] == ABSTAIN).all()
    _, (first, _, same, other) = _read(["春夏秋冬東西南北", "", "上下左秋冬東西右前後", "上下左大小高低右前後"])
    assert len(first & same) == 3 and not first & other


def test_long_texts_are_read_in_pieces_as_if_whole(monkeypatch):
    rng = random.Random(9)
    words = ["idiot", "the", "THE", "of", "%%%", "naïve/word", "字" * 20, "x", "reallylongword" * 3]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "  ", "\n", " \t "]) for _ in range(n)) for n in (900, 3, 0, 500, 1)]
    texts += [None, "w" * 5000, " ".join(["same"] * 800), " " * 3000 + "end"]
    whole, whole_sets = _read(texts)
    shingles = shingle_sets(pa.array(texts), 4)
    monkeypatch.setattr(frames, "SLICE_BYTES", 200)
    cut, cut_sets = _read(texts)
    assert (whole == cut).all() and whole_sets == cut_sets
    assert all((a == b).all() and len(a) == len(b) for a, b in zip(shingles, shingle_sets(pa.array(texts), 4)))


def test_a_very_long_text_needs_no_more_memory_than_many_short_ones():
    import tracemalloc
    text = " ".join(random.Random(1).choices(["some", "ordinary", "words", "in", "a", "long", "text."], k=1_300_000))
    batch = pa.RecordBatch.from_arrays([pa.array([text])], names=["text"])
    tracemalloc.start()
    list(whole_texts(iter([batch]), features=True))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(text) > 6 << 20 and peak < 60 << 20


def test_estimates_match_a_plain_expectation_maximisation():
    rng = np.random.default_rng(2)
    truth = rng.random(3000) < 0.8
    cast = np.full((3000, 4), ABSTAIN)
    for k, (caught, wrong, speaks) in enumerate([(0.9, 0.001, 1.0), (0.6, 0.002, 0.7), (0.7, 0.001, 0.9), (0.95, 0.002, 0.4)]):
        objects = np.where(truth, rng.random(3000) < wrong, rng.random(3000) < caught)
        cast[:, k] = np.where(rng.random(3000) < speaks, np.where(objects, UNSOUND, SOUND), ABSTAIN)
    patterns, place, counts = np.unique(cast, axis=0, return_inverse=True, return_counts=True)
    found = estimate_labels(patterns, counts)[place.ravel()]
    assert np.mean((found > 0.5) == truth) > 0.97

    sound = [0.05 if UNSOUND in row else 0.95 for row in cast.tolist()]  # text by text
    for _ in range(100):
        model = []
        for side in (0, 1):
            weight = [p if side else 1 - p for p in sound]
            rates = [(sum(w for w, row in zip(weight, cast) if row[k] == UNSOUND) + (0.5, 0.01)[side])
                     / (sum(w for w, row in zip(weight, cast) if row[k] != ABSTAIN) + (3000 if side else 1) + 0.02) for k in range(4)]
            model.append((rates, (sum(weight) + 1) / 3002))
        by_row = {}
        for row in map(tuple, patterns.tolist()):
            likely = [math.log(prior) + sum(math.log(r if v == UNSOUND else 1 - r) for r, v in zip(rates, row) if v != ABSTAIN)
                      for rates, prior in model]
            by_row[row] = 1 / (1 + math.exp(min(50, max(-50, likely[0] - likely[1]))))
        sound = [by_row[row] for row in map(tuple, cast.tolist())]
    assert np.allclose(sound, found, atol=1e-6)


def test_reviews_held_out_from_training_agree(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, reviews = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    judged = classify_quality(docs, reviews.where(~held_out)).join(reviews.where(held_out), "doc_id")
    kept = {tuple(r)[:2]: r[2] for r in judged.groupBy("quality", "toxic").agg(F.avg(F.col("kept").cast("int"))).collect()}
    assert kept[1, 0] > 0.98 and kept[1, 1] < 0.35 and kept[0, 0] < 0.35
