"""Rule counts of texts, and a likelihood-ratio test against trusted documents.

Everything here is DataFrame functions, so texts never leave the JVM.  Counts over
positions of one text sort packed integers inside the row instead of exploding the
text into rows, and the likelihood ratio looks its weights up in a constant array.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.llm.frames import saved

#: Hash buckets of words, word pairs and word endings.
BUCKETS = 1 << 14
#: Share of the trusted counts by which they are smoothed towards the raw corpus.
PRIOR = 0.1
_SPACES = " \t\n\x0b\x0c\r"
#: Characters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, Chinese, Japanese.
_UNSPACED = (r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3000-\u30FF\u3400-\u9FFF\uF900-\uFAFF"
             r"\x{20000}-\x{3FFFF}]")
#: Low bits of a packed window that hold its position: more words than a row can have.
_PLACE = 28


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space; null has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), 0)


def _packed_windows(hashes: Column) -> Column:
    """A hash and the position of every three-word window, packed into one integer each."""
    return F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
        lambda h, i: F.shiftleft(F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)), _PLACE)
        .bitwiseOR(i.cast("long")))


def _repeated(words: Column, packed: Column) -> Column:
    """Words inside three-word windows that occur twice or more.

    ``packed`` is sorted, so windows that may be equal are neighbours.  Only these are then sorted by
    their words, which puts equal ones side by side whatever their hashes.
    """
    def place(x):
        return x.bitwiseAND((1 << _PLACE) - 1).cast("int")

    def window(x):
        return F.struct(*[F.get(words, place(x) + k).alias(f"w{k}") for k in range(3)], place(x).alias("place"))

    def beside(rows, equal):
        return F.filter(rows, lambda x, i: equal(x, F.get(rows, i - 1)) | equal(x, F.get(rows, i + 1)))

    def same_words(x, y):
        return (x["w0"] == y["w0"]) & (x["w1"] == y["w1"]) & (x["w2"] == y["w2"])

    likely = _let(packed, lambda p: beside(p, lambda x, y: F.shiftright(x.bitwiseXOR(y), _PLACE) == 0))
    hits = _let(F.sort_array(F.transform(likely, window)), lambda w: beside(w, same_words))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        F.sort_array(F.transform(hits, lambda w: w["place"])), start,
        lambda a, p: F.struct(p.alias("last"), (a["n"] + F.least(F.lit(3), p - a["last"])).alias("n")),
        lambda a: a["n"])


def rule_counts(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` with ``text``, ``words`` and, per text, ``n_words``, ``word_chars`` (code
    points in words), ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word
    that equal an earlier one) and ``n_repeat_words`` (words in three-word windows that
    the text holds twice or more).  All are 0 for null and blank texts."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), words_of(text).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    packed = split.select("*", F.sort_array(_let(hashes, _packed_windows)).alias("packed"), lines.alias("lines"))
    return packed.select(
        "doc_id", "text", "words", F.size("words").cast("long").alias("n_words"),
        (F.char_length("text") - F.regexp_count("text", F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated(F.col("words"), F.col("packed")).alias("n_repeat_words"))


def _terms(text: Column, words: Column) -> Column:
    """``words``, but every character of a script without spaces is a term of its own."""
    apart = F.regexp_replace(text, _UNSPACED, " $0 ")
    return F.when(text.rlike(_UNSPACED), words_of(apart)).otherwise(words)


def _buckets(terms: Column) -> Column:
    """Three hash buckets for each term: its own, that of it and the next, and that of its
    last three characters."""
    def bucket(*values):
        return F.hash(*values).bitwiseAND(BUCKETS - 1)

    return _let(F.transform(terms, lambda t: F.hash(t)), lambda hashes: F.concat(
        F.transform(hashes, lambda h: bucket(F.lit(1), h)),
        F.transform(hashes, lambda h, i: bucket(F.lit(2), h, F.get(hashes, i + 1))),
        F.transform(terms, lambda t: bucket(F.substring(t, -3, 3)))))


def likelihood_weights(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """For every bucket, the log of its probability in trusted documents over that in all.

    The raw counts cover every document, the target's every one whose ``doc_id`` is in
    ``trusted``.  Without trusted documents all weights are 0.
    """
    ids = (trusted.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"))
           .distinct().withColumn("trusted", F.lit(1)))
    # Trusted ids grow with the corpus, so they are not broadcast at any size.
    marked = docs.select("doc_id", "text").join(ids.hint("merge"), "doc_id", "left")
    terms = marked.select("trusted", _terms(F.col("text"), words_of(F.col("text"))).alias("terms"))
    counts = (terms.select("trusted", F.explode(_buckets(F.col("terms"))).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("raw"), F.count("trusted").alias("target")).collect())
    raw, target = sum(r["raw"] for r in counts), sum(r["target"] for r in counts)
    weights = [0.0] * BUCKETS
    if target:
        for r in counts:
            share = r["raw"] / raw
            weights[r["bucket"]] = math.log((r["target"] / target / share + PRIOR) / (1 + PRIOR))
    return weights


def judge_quality(docs: DataFrame, trusted: DataFrame, threshold: float) -> DataFrame:
    """Rule counts and the verdict on every row of ``docs(doc_id, text)``.

    ``base_failed``: under 50 words, or more than half of them in repeated windows.
    ``score`` is the text's log-likelihood under the trusted documents' statistics less
    that under the whole corpus', divided by its number of n-grams; texts without words score 0.  ``kept``
    is false for a text that fails the base rules or scores under ``threshold``.
    Repeated rows are judged alike, other columns are ignored.
    """
    return judge_by_weights(docs, likelihood_weights(docs, trusted), threshold)


def judge_by_weights(docs: DataFrame, weights: list[float], threshold: float) -> DataFrame:
    """``judge_quality`` by likelihood weights that are already known."""
    table = F.split(F.lit(",".join(f"{w:.6g}" for w in weights)), ",").cast("array<double>")
    counted = rule_counts(docs).withColumn("terms", _terms(F.col("text"), F.col("words")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    total = F.aggregate(_buckets(F.col("terms")), F.lit(0.0), lambda a, b: a + F.get(table, b))
    scored = counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        F.when(F.col("n_words") > 0, total / (3 * F.size("terms"))).otherwise(0.0).alias("score"))
    # Written out, so that a later filter on the verdict cannot move into the text expressions
    # and evaluate them once for every word.
    return saved(scored.select("*", (~F.col("base_failed") & (F.col("score") >= threshold)).alias("kept")), "judged")
