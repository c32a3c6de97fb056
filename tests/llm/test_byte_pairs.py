"""Tree-reduced byte-pair encoding against the tiktoken library.  All texts are made up for the test."""

import random

import numpy as np
import pytest

from isobar.llm.byte_pairs import BytePairCoder, decode_ids, encode_texts
from isobar.llm.tokens import tokenizer_file

RANKS = "byte_bpe_multi_50k.tiktoken"
PARTS = ["a", "ab", "'re", "'", "s", "'ll", " ", "  ", "\n", "\t", "\r\n", "　", " ", "1", "23", "½", ".", "...", "!?", "-",
         "Straße", "字", "字符串", "。", "，", "ไทย", "न", "्", "́", "😀", "👩‍👧", "\U0001E900", "\U0002EBF0", "\x00", "\x85",
         "\x1f", "<|endoftext|>", " the", "ing", "THE", "_", "ß", "é"]


@pytest.fixture(scope="module")
def ranks():
    return tokenizer_file(RANKS)


def _texts():
    rng = random.Random(5)
    for _ in range(1500):
        chosen = rng.sample(PARTS, rng.randrange(1, 6))
        yield "".join(rng.choice(chosen) * rng.choice([1, 1, 1, 2, 30]) for _ in range(rng.randrange(0, 60)))


@pytest.mark.parametrize("leaf", [1, 2, 7, 40])
def test_any_tree_gives_the_librarys_ids(ranks, leaf):
    coder = BytePairCoder(ranks, leaf=leaf)
    for text in _texts():
        ids = coder.encode(text)
        assert ids.tolist() == coder.library.encode_ordinary(text), repr(text)
        assert coder.decode(ids) == text.encode()


def test_runs_longer_than_a_leaf(ranks):
    coder = BytePairCoder(ranks)
    rng = random.Random(2)
    for text in ("a" * 200_000, " " * 70_000 + "x", "".join(rng.choices("acgt", k=150_000)), "字" * 50_000 + "。", "\n" * 40_000,
                 "'" * 40_000 + "re" * 30_000, " ".join(["word"] * 60_000)):
        assert coder.encode(text).tolist() == coder.library.encode_ordinary(text)
    blank = " " * 1_500_000  # more white space than the library's own pattern engine takes
    assert coder.decode(coder.encode(blank)) == blank.encode()


def test_documents_are_encoded_and_decoded_whole(spark, ranks):
    texts = [None, "", " ", "It's", "It's", "long text, " * 9000, *list(_texts())[:50]]
    docs = spark.createDataFrame([(None if i == 3 else i, t, 5, b"x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_tokens int, ids binary")
    rows = decode_ids(encode_texts(docs, ranks), ranks).collect()
    library = BytePairCoder(ranks).library
    want = [(None if i == 3 else i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts)]
    got = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in rows]
    order = lambda r: (r[0] is not None, r[0] or 0)
    assert sorted(got, key=order) == sorted(want, key=order)
    assert all(r.n_tokens == len(r.ids) // 4 for r in rows)
    assert encode_texts(docs.limit(0), ranks).count() == 0
