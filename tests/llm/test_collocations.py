"""Phrase mining against a count of everything.  All texts are made up for the test."""

import random
import re
from collections import Counter

import pytest

from isobar.llm import collocations as module
from isobar.llm import frames
from isobar.llm.collocations import Counters, collocations

SCHEMA = "lang string, text string, phrase string, size string, n string"


def _by_force(rows, least, top, percent):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts.update((lang, *words[i:i + size]) for i in range(len(words) - size + 1))
    longer = {}
    for key, n in counts.items():
        for size in range(2, len(key) - 1):
            for i in range(1, len(key) - size + 1):
                part = (key[0], *key[i:i + size])
                longer[part] = max(longer.get(part, 0), n if n >= least else 0)
    found = {}
    for key, a in counts.items():
        lang, words = key[0], key[1:]
        if len(words) < 2 or a < least or 100 * longer.get(key, 0) >= percent * a:
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right, n = counts[lang, *words[:k]], counts[lang, *words[k:]], totals[lang]
            cuts.append((1000 * a * n // (left * right), k, left, right, n))
        score, _, left, right, n = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right, n))
    return sorted((lang, rank, phrase.decode(), -a, left, right, n, -score) for lang, all_found in found.items()
                  for rank, (score, a, phrase, left, right, n) in enumerate(sorted(all_found)[:top], 1))


def _rows():
    rng = random.Random(7)
    words = ["a", "b", "Über", "new", "York", "city", "of", "the", "x" * 300, "don't", "　", "ß"]
    rows = [(None, None), ("en", ""), ("en", " \t\n.,"), (None, "new york . new york"), ("und", "New  York\tcity")]
    for _ in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n"])
                       for _ in range(rng.randrange(0, 40)))
        rows.append((rng.choice(["en", "de", None]), text))
    rows.append(("en", "new york city of the " * 400))
    rows.append(("en", "a a a a a a a a a a a a"))
    return rows + rows[5:25]


@pytest.mark.parametrize("slice_bytes, percent", [(4 << 20, 100), (256, 70)])
def test_every_frequent_phrase_is_found_and_counted_exactly(spark, monkeypatch, slice_bytes, percent):
    monkeypatch.setattr(frames, "SLICE_BYTES", slice_bytes)  # small ones cut texts within phrases
    monkeypatch.setattr(module, "TASK_COUNTERS", 50)
    rows = _rows()
    docs = spark.createDataFrame([(lang, text, "p", "s", "n") for lang, text in rows], SCHEMA).repartition(5)
    got = sorted(map(tuple, collocations(docs, least=6, top=150, inside_percent=percent).collect()))
    want = _by_force(rows, 6, 150, percent)
    assert len(want) > 100
    assert got == want


def test_no_documents_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_counters_keep_every_frequent_key():
    import numpy as np
    rng = np.random.default_rng(1)
    keys = np.concatenate([rng.integers(0, 50_000, 60_000), np.repeat(np.arange(20), 70), np.full(30_000, 7)])
    rng.shuffle(keys)
    counters = Counters(len(keys) // 60 + 1)
    for part in np.array_split(keys, 300):
        counters.add(*np.unique(part.astype(np.uint32), return_counts=True))
    assert set(range(20)) <= set(counters.at_least(60).tolist())
    assert len(counters.keys) <= counters.capacity and 0 < counters.lost < 60
