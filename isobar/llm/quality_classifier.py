"""A quality classifier that needs no labelled documents.

Simple labellers vote on every document or abstain.  They overlap and err, so expectation-maximisation
estimates how often each is right from how their votes coincide, and gives every document
the probability of being sound.  Those probabilities then train a linear scorer on hashed
words, which also catches what no heuristic names.

Votes are reduced to their patterns before they leave the executors: however large the corpus,
the estimation sees at most three to the power of the number of labellers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.llm.frames import map_arrow, mix, saved, text_pieces, utf8
from isobar.llm.words import byte_flags, word_hashes

SOUND, UNSOUND, ABSTAIN = 1, 0, -1
#: Labellers of a text's form: a measure, from where on it is unsound, up to where sound.
FORM = {"marked_words": (0.10, 0.02), "symbols": (0.03, 0.005), "capitals": (0.40, 0.15),
        "repeats": (0.20, 0.02), "word_bytes": (20.0, 12.0)}
#: Labellers of a text's tone: insults in one language each, which judge only texts that use its common words.
TONE = {
    "insulted persons": ("idiot", "moron", "loser", "clown", "imbecile", "jerk", "fool"),
    "insulting verdicts": ("stupid", "disgusting", "pathetic", "worthless", "ugly", "dumb", "hateful"),
    "insulting things": ("trash", "garbage", "scum", "filth", "vermin", "crap"),
}
COMMON_WORDS = ("the", "of", "and", "to", "in", "is", "that", "you")
#: Share of common words from which a text is in their language.
COMMON_SHARE = 0.04
#: Sample documents that the scorer is trained on.
TRAINING_TEXTS = 20_000
BUCKET_BITS = 20
#: Shares of words that follow themselves from which a text has one more feature.
_REPEATS = (0.02, 0.1, 0.3)
_MARKS = byte_flags(b"#*$%&|<>!=~^_{}[]")
_UPPER, _LOWER_CASE = byte_flags(bytes(range(65, 91))), byte_flags(bytes(range(97, 123)))
_LETTER = byte_flags(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))
_SUMS = ["words", "marked", "again", "bytes", "symbols", "upper", "lower", "common", *TONE]


def _word_hash(words: tuple[str, ...]) -> np.ndarray:
    raw = " ".join(words).encode()
    return word_hashes(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))[0]


class WordTable:
    """The words of a batch of texts, or of pieces of texts, with what labellers and features need."""

    def __init__(self, batch: pa.RecordBatch):
        self.raw, self.ends = utf8(batch.column("text"))
        self.fresh = self.ends[:-1] + batch.column("fresh").to_numpy()
        words, rows, (self.at, self.to) = word_hashes(self.raw, self.ends)
        self.text = np.repeat(np.arange(batch.num_rows), np.diff(rows))
        again = np.zeros(len(words), bool)
        again[1:] = (words[1:] == words[:-1]) & (self.text[1:] == self.text[:-1])
        new = self.at >= self.fresh[self.text]
        self.again, self.at, self.to, self.text = again[new], self.at[new], self.to[new], self.text[new]
        # Runs of letters, bytes beyond ASCII among them; one word may hold several.
        raw = np.where(_LETTER[self.raw], self.raw, 32).astype(np.uint8)
        self.runs, rows, places = word_hashes(raw, self.ends)
        self.run_text = np.repeat(np.arange(batch.num_rows), np.diff(rows))
        new = places[0] >= self.fresh[self.run_text]
        self.runs, self.run_text, self.places = self.runs[new], self.run_text[new], places[:, new]

    def sums(self) -> np.ndarray:
        """A row for each text, a column for each of ``_SUMS``: what measures are made of, so that
        those of a text's pieces add up."""
        n = len(self.fresh)
        count = lambda text: np.bincount(text, minlength=n)
        bytes_of = lambda flags: count(np.searchsorted(self.ends, np.flatnonzero(flags[self.raw]), "right") - 1)
        symbols, upper, lower = (bytes_of(flags) for flags in (_MARKS, _UPPER, _LOWER_CASE))
        for row in np.flatnonzero(self.fresh > self.ends[:-1]):  # these bytes were counted with the piece before
            old = self.raw[self.ends[row]:self.fresh[row]]
            for total, flags in ((symbols, _MARKS), (upper, _UPPER), (lower, _LOWER_CASE)):
                total[row] -= np.count_nonzero(flags[old])
        return np.stack([count(self.text), count(self.text[_MARKS[self.raw[self.to - 1]]]) if len(self.to) else count(self.text),
                         count(self.text[self.again]), self.ends[1:] - self.fresh, symbols, upper, lower,
                         *(count(self.run_text[np.isin(self.runs, _word_hash(words))]) for words in (COMMON_WORDS, *TONE.values()))],
                        axis=1)

    def _inner_parts(self) -> tuple[np.ndarray, np.ndarray]:
        """Six bytes from every character on in runs that are longer than their first six and
        last three bytes, the texts' numbers before them."""
        at, to = self.places[:, self.places[1] - self.places[0] > 9]
        change = np.zeros(len(self.raw) + 1, np.int8)
        change[at] += 1
        change[to - 5] -= 1
        start = np.flatnonzero((np.cumsum(change[:-1], dtype=np.int8) > 0) & (self.raw & 0xC0 != 0x80))
        parts = np.zeros(len(start), np.uint64)
        for k in range(6):
            parts = parts << np.uint64(8) | self.raw[start + k]
        return np.searchsorted(self.ends, start, "right") - 1, parts

    def features(self) -> np.ndarray:
        """The texts' numbers with their hash buckets in the lower bits, in order and without repeats:
        runs of letters, the parts of long ones, and the words' first six and last three bytes."""
        first, last = np.zeros((2, len(self.to)), np.uint64)
        for k in range(6):
            inside = self.at + k < self.to
            first = first << np.uint64(8) | np.where(inside, self.raw[np.minimum(self.at + k, len(self.raw) - 1)], 0)
        for k in range(1, 4):
            inside = self.to - k >= self.at
            last = last << np.uint64(8) | np.where(inside, self.raw[np.maximum(self.to - k, 0)], 0)
        part_text, parts = self._inner_parts()
        shift = np.uint64(64 - BUCKET_BITS)
        return np.unique(np.concatenate([
            text << BUCKET_BITS | (mix(values) >> shift).astype(np.int64)
            for text, values in ((self.run_text, self.runs), (part_text, parts + np.uint64(1 << 51)),
                                 (self.text, first + np.uint64(1 << 50)), (self.text, last + np.uint64(1)))]))


def whole_texts(batches: Iterator[pa.RecordBatch], features: bool) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray | None]]:
    """Batches with every text's sums and, if asked for, its features; long texts are read in pieces."""
    held, kept = np.zeros(len(_SUMS), np.int64), []
    for batch in text_pieces(batches, "text", 1):
        table = WordTable(batch)
        sums, found = table.sums(), table.features() if features else None
        sums[0] += held
        if features:
            kept.append(found)
        if batch.column("more")[0].as_py():
            held, kept = sums[0], [np.unique(np.concatenate(kept))] if features else []
            continue
        yield batch, sums, with_repeats(sums, np.concatenate(kept)) if features else None
        held, kept = np.zeros(len(_SUMS), np.int64), []


def with_repeats(sums: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Features with those that tell how much of a text repeats itself."""
    share = sums[:, 2] / np.maximum(sums[:, 0], 1)
    more = [np.flatnonzero(share >= least) << BUCKET_BITS | i for i, least in enumerate(_REPEATS)]
    return np.unique(np.concatenate([found, *more]))


def votes(sums: np.ndarray) -> np.ndarray:
    """A row for each text, a column for each labeller; all abstain where there is no word."""
    words, marked, again, size, symbols, upper, lower, common = sums.T[:8].astype(float)
    n, size = np.maximum(words, 1), np.maximum(size, 1)
    measures = {"marked_words": marked / n, "symbols": symbols / size, "capitals": upper / np.maximum(upper + lower, 1),
                "repeats": again / n, "word_bytes": size / n}
    found = [np.where(measures[name] >= bad, UNSOUND, np.where(measures[name] <= good, SOUND, ABSTAIN))
             for name, (bad, good) in FORM.items()]
    found += [np.where(hits > 0, UNSOUND, np.where(common / n >= COMMON_SHARE, SOUND, ABSTAIN)) for hits in sums.T[8:]]
    found = np.stack(found, axis=1).astype(np.int8)
    found[words == 0] = ABSTAIN
    return found


def estimate_labels(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability of being sound for every row of ``votes``, which stands for ``counts`` texts.

    The two-class model of independent labellers: each has its own rate of objecting to
    sound and to unsound texts.  It starts from the rule that any objection counts, and
    holds that sound texts seldom meet one.
    """
    objects, speaks = votes == UNSOUND, votes != ABSTAIN
    sound = np.where(objects.any(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        log = np.zeros((len(votes), 2))
        for side, weight in enumerate((counts * (1 - sound), counts * sound)):
            seldom = counts.sum() if side else 1
            rate = (weight @ objects + (0.5, 0.01)[side]) / (weight @ speaks + seldom + 0.02)
            log[:, side] = (np.where(objects, np.log(rate), np.where(speaks, np.log1p(-rate), 0)).sum(axis=1)
                            + np.log((weight.sum() + 1) / (counts.sum() + 2)))
        sound = 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -50, 50)))
    return sound


class HashedScorer:
    """Logistic regression on the presence of hashed features, sparse by an L1 penalty."""

    def __init__(self, texts: list[np.ndarray], labels: np.ndarray, epochs: int = 10, batch: int = 100,
                 rate: float = 0.3, penalty: float = 2e-4):
        self.weights, self.bias = np.zeros(1 << BUCKET_BITS, np.float32), 0.0
        squares, bias_square = np.full(1 << BUCKET_BITS, 1e-6, np.float32), 1e-6
        order = np.random.default_rng(5)
        for _ in range(epochs):
            for rows in np.array_split(order.permutation(len(texts)), max(1, len(texts) // batch)):
                buckets = np.concatenate([np.zeros(0, np.int64), *(texts[r] for r in rows)]).astype(np.int64)
                text = np.repeat(np.arange(len(rows)), [len(texts[r]) for r in rows])
                error = self._probability(text, buckets, len(rows)) - labels[rows]
                used, place = np.unique(buckets, return_inverse=True)
                slope = np.bincount(place, error[text], minlength=len(used)) / max(1, len(rows))
                squares[used] += slope ** 2
                step = rate / np.sqrt(squares[used])
                moved = self.weights[used] - step * slope
                self.weights[used] = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
                bias_square += error.mean() ** 2 if len(rows) else 0.0
                self.bias -= rate * (error.mean() if len(rows) else 0.0) / bias_square ** 0.5

    def _probability(self, text: np.ndarray, buckets: np.ndarray, n: int) -> np.ndarray:
        total = np.bincount(text, self.weights[buckets], minlength=n) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))

    def score(self, features: np.ndarray, n: int) -> np.ndarray:
        """The probability of being sound of ``n`` texts with these features."""
        buckets = features & ((1 << BUCKET_BITS) - 1)
        known = self.weights[buckets] != 0
        return self._probability(features[known] >> BUCKET_BITS, buckets[known], n)


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, sums, _ in whole_texts(batches, features=False):
        pattern = (votes(sums) + 1).astype(np.int64) @ 3 ** np.arange(len(FORM) + len(TONE))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(pattern)], names=["doc_id", "pattern"])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, _, found in whole_texts(batches, features=True):
        ends = np.searchsorted(found >> BUCKET_BITS, np.arange(batch.num_rows + 1)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array((found & ((1 << BUCKET_BITS) - 1)).astype(np.int32)))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in _KINDS), lists], names=[*_KINDS, "features"])


_KINDS = ["pattern", "good", "civil"]


def _narrow(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def train_scorer(docs: DataFrame, reviews: DataFrame | None = None) -> HashedScorer:
    """Label ``docs(doc_id, text)`` by all votes and fit the scorer.

    Form and tone are estimated apart, each over the votes on all documents; reviews are one more
    labeller of either.  The scorer is fitted on ``TRAINING_TEXTS`` documents chosen by hash among
    those on whose form and tone some labeller has a vote.  Without reviews, texts that nobody judges
    take part too, as sound ones, since nothing else speaks for other languages.
    """
    docs = _narrow(docs)
    patterns = map_arrow(docs, _vote, "doc_id long, pattern long")
    if reviews is None:
        patterns = patterns.withColumns({"good": F.lit(ABSTAIN), "civil": F.lit(ABSTAIN)})
    else:
        once = (reviews.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
                .agg(F.min("quality").alias("good"), (1 - F.max("toxic")).alias("civil")))
        patterns = patterns.join(once, "doc_id", "left").withColumns(
            {c: F.coalesce(F.col(c).cast("int"), F.lit(ABSTAIN)) for c in ("good", "civil")})
    patterns = saved(patterns, "votes")
    # As many rows as there are combinations of votes.
    counted = patterns.groupBy(*_KINDS).count().orderBy(*_KINDS).collect()
    codes, good, civil, counts = np.array([tuple(r) for r in counted], np.int64).reshape(-1, 4).T
    cast = codes[:, None] // 3 ** np.arange(len(FORM) + len(TONE)) % 3 - 1
    sound, judged = np.ones(len(codes)), np.ones(len(codes), bool)
    for part, review in ((cast[:, :len(FORM)], good), (cast[:, len(FORM):], civil)):
        part = np.column_stack([part, review])
        silent = (part == ABSTAIN).all(axis=1)
        sound *= np.where(silent, 1, estimate_labels(part, np.where(silent, 0, counts)))
        judged &= ~silent | (reviews is None)
    labels = {tuple(r)[:3]: label for r, label, fit in zip(counted, sound.tolist(), judged) if fit}
    usable = F.broadcast(docs.sparkSession.createDataFrame(list(labels) or [(-1, -1, -1)], "pattern long, good int, civil int"))
    chosen = F.broadcast(patterns.where("doc_id is not null").join(usable, _KINDS, "left_semi")
                         .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS))
    sample = map_arrow(docs.join(chosen, "doc_id").select(*_KINDS, "text"), _features,
                       "pattern long, good int, civil int, features array<int>").toArrow()
    return HashedScorer([f.values.to_numpy() for f in sample["features"]],
                        np.array([labels[k] for k in zip(*(sample[c].to_pylist() for c in _KINDS))]))


def classify_quality(docs: DataFrame, reviews: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """``(doc_id, score, kept)`` for every row of ``docs(doc_id, text)``.

    ``score`` is the probability that the text is sound: prose in ordinary form that insults
    nobody.  ``kept`` holds where it reaches ``threshold``.  Texts that are null or have no
    words score 0.  Repeated rows are judged alike; other columns are ignored.

    ``reviews(doc_id, quality, toxic)``, where given, are labellers too: their accuracy is estimated
    like that of the heuristics, and they speak on texts in languages whose insults no heuristic
    knows.  A document's score depends on its text alone.
    """
    return score_quality(docs, train_scorer(docs, reviews), threshold)


def score_quality(docs: DataFrame, scorer: HashedScorer, threshold: float = 0.5) -> DataFrame:
    """``classify_quality`` by a scorer that is already trained."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sums, found in whole_texts(batches, features=True):
            score = np.where(sums[:, 0] > 0, scorer.score(found, batch.num_rows), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.array(score >= threshold)],
                                             names=["doc_id", "score", "kept"])

    return map_arrow(_narrow(docs), run, "doc_id long, score double, kept boolean")
