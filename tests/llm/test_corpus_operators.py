"""The corpus operators on small hand-built rows, odd ones included.

All texts are made up for the tests.
"""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from isobar.llm import near_duplicates, quality_rules
from isobar.llm.components import connected_components
from isobar.llm.language_id import identify_languages, train_languages
from isobar.llm.near_duplicates import near_duplicate_groups
from isobar.llm.nearest_neighbours import nearest_vectors
from isobar.llm.packing import best_fit_plan, pack_documents
from isobar.llm.quality_classifier import classify_quality
from isobar.llm.quality_rules import judge_quality, rule_counts
from isobar.llm.sentence_pieces import PieceCodec, encode_pieces
from isobar.llm.sharding import permuted, shard_documents
from isobar.llm.token_files import read_token_files, write_token_files
from isobar.llm.tokens import TextEncoder, tokenizer_definition, tokenizer_file
from isobar.llm.url_filters import ALLOW, BLOCK, judge_urls

#: Columns beyond doc_id and text have names that the operators use themselves.
DOCS = "doc_id long, text string, part int, size string, tile string, keys string"
BYTE_BPE, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x", "y", "z") for i, t in enumerate(texts)], DOCS)


def _prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(2, 9))) for _ in range(n))


ODD = [None, "", " \n\t", "one", "One  two\nthree", _prose(1, 30_000), "same text here now", "same text here now"]


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _groups_by_force(texts, words, share, of):
    sets = []
    for text in texts:
        w = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and of * len(a & sets[j]) >= share * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("tile", [1 << 20, 500])
def test_near_duplicates_match_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", tile)  # the small one splits every group
    rng = random.Random(3)
    texts = list(ODD)
    for seed in range(12):
        base = _prose(seed, rng.randrange(5, 200)).split()
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 20)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy).title())
    for words, share in ((4, 85), (5, 80)):
        got = near_duplicate_groups(_docs(spark, texts), words, (share, 100)).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _groups_by_force(texts, words, share, 100)
    assert near_duplicate_groups(_docs(spark, []), 4, (85, 100)).count() == 0


def test_keys_of_shortened_copies_follow_the_whole_sets():
    texts = [_prose(seed, 1_000).split() for seed in range(100)]
    column = [" ".join(t[:n]) for t in texts for n in (1_000, 800)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(column))), pa.array(column)], names=["doc_id", "text"])
    sketches = pa.Table.from_batches(near_duplicates._sketcher(4)(iter([batch])))
    keys = np.array(sketches["keys"].to_pylist())
    shared = (keys[::2] == keys[1::2]).sum(axis=1)
    assert abs(shared.mean() - near_duplicates.BANDS * 0.8 ** near_duplicates.ROWS) < 1 and shared.min() > 0


def test_parts_stay_small_where_many_texts_share_a_template(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 2_000)
    largest, run = [], near_duplicates.map_arrow

    def measured(df, function, schema):
        if "part" in df.columns:
            words = F.sum(F.size(F.split("text", " ")))
            largest.append(df.groupBy("tile", "part").agg(words.alias("n")).agg(F.max("n")).first()[0])
        return run(df, function, schema)

    monkeypatch.setattr(near_duplicates, "map_arrow", measured)
    template = _prose(0, 70)
    texts = [f"{template} {_prose(seed, 30)}" for seed in range(1, 161)]
    texts += [text + " again" for text in texts[::40]]
    got = near_duplicate_groups(_docs(spark, texts), 4, (85, 100)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _groups_by_force(texts, 4, 85, 100)
    assert len(largest) == 2 and max(largest) < 3 * 2_000


def test_components_of_chain_star_and_pair(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (201, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), 200: 200, 201: 200}


def test_word_by_word_encoding_equals_the_library():
    definition = tokenizer_definition(BYTE_BPE)
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    rng, parts = random.Random(1), [" ", "  ", "\n", "\t", "\u00a0", "\u3000", "\x85", "'s", "a", "É", " the", "12", ".", "漢",
                                    "🙂", "\r\n", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(15))) for _ in range(3_000)] + [None, ""]
    ids, ends = TextEncoder(definition).encode(pa.array(texts))
    for text, start, end in zip(texts, ends, ends[1:]):
        assert ids[start:end].tolist() == library.encode(text or "", add_special_tokens=False).ids, text


def test_token_files_keep_order_and_ids(spark, tmp_path):
    definition = tokenizer_definition(BYTE_BPE)
    library = Tokenizer.from_str(definition)
    write_token_files(_docs(spark, ODD).orderBy("text"), str(tmp_path / "ids"), definition, end_id=2)
    start = 0
    for row in sorted(read_token_files(spark, str(tmp_path / "ids")).collect()):
        ids = library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    write_token_files(_docs(spark, []), str(tmp_path / "none"), definition, end_id=2)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_plan_is_best_fit_decreasing():
    rng = random.Random(5)
    counts = dict(Counter(rng.randrange(1, 101) for _ in range(2_000)))
    rooms = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= length]
        place = min(fitting, key=lambda i: rooms[i]) if fitting else len(rooms)
        if not fitting:
            rooms.append(100)
        rooms[place] -= length
    plan = best_fit_plan(counts, 100)
    last = 0
    for k, (length, first, sequence, each, _) in enumerate(plan.tolist()):
        end = plan[k + 1][1] if k + 1 < len(plan) and plan[k + 1][0] == length else counts[length]
        last = max(last, sequence + (end - first - 1) // each + 1)
    assert last == len(rooms)


def test_packed_sequences_hold_every_token_once(spark):
    got = pack_documents(_docs(spark, ODD * 3), tokenizer_definition(BYTE_BPE), 64, 2).toPandas()
    assert got.groupby("doc_id").length.sum().size == len(ODD) * 3
    for _, rows in got.sort_values("offset").groupby("sequence_id"):
        assert rows.offset.tolist() == np.cumsum([0, *rows.length])[:-1].tolist() and rows.length.sum() <= 64
    long = got[got.doc_id == 5].sort_values("piece")
    assert (long.length[1:] == 64).all() and long.start.tolist() == np.cumsum([0, *long.length])[:-1].tolist()
    assert pack_documents(_docs(spark, []), tokenizer_definition(BYTE_BPE), 64, 2).count() == 0


def test_sentence_pieces_round_trip(spark):
    codec = PieceCodec(tokenizer_file(PIECES))
    import sentencepiece
    own = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_file(PIECES))
    texts = [t for t in ODD if t] + ["a▁b  <s> é漢🙂", " x ", "   "]
    ids, ends = codec.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == own.encode(texts)
    rows = {r.doc_id: r.decoded for r in encode_pieces(_docs(spark, ODD), tokenizer_file(PIECES)).collect()}
    assert rows == {i: t or "" for i, t in enumerate(ODD)}
    assert encode_pieces(_docs(spark, ODD), tokenizer_file(PIECES)).where("restored").count() == len(ODD)
    assert encode_pieces(_docs(spark, []), tokenizer_file(PIECES)).count() == 0


@pytest.mark.parametrize("n", [1, 2, 5, 16, 17, 1000])
def test_permutation(n):
    assert sorted(permuted(np.arange(n), n, seed=9).tolist()) == list(range(n))


def test_shards_are_even_gapless_and_repeatable(spark):
    docs = _docs(spark, ODD * 5)
    first, again = (shard_documents(d, 3, 7).toPandas().sort_values("doc_id") for d in (docs, docs.repartition(7)))
    assert first.values.tolist() == again.values.tolist()
    assert sorted(first.shard.value_counts()) == [13, 13, 14]
    for _, rows in first.groupby("shard"):
        assert sorted(rows.slot) == list(range(len(rows)))
    assert first["size"].tolist()[:4] == [1, 1, 4, 4] and first.text_crc32.iloc[3] == zlib.crc32(b"one")
    assert shard_documents(_docs(spark, []), 3, 7).count() == 0


def test_url_rules(spark):
    rules = [("net/", BLOCK), ("example.net/en/", ALLOW), ("example.net/en/", ALLOW)]
    cases = {None: ("", "", None, ALLOW), "no scheme": ("", "", None, ALLOW), "http://A.NET/x?q": ("a.net", "/x", "net/", BLOCK),
             "http://a.net": ("a.net", "", None, ALLOW), "http://w.example.net/en/a#b": ("w.example.net", "/en/a", "example.net/en/", ALLOW),
             "http://planet/": ("planet", "/", None, ALLOW), "x://é.net/é/": ("é.net", "/é/", "net/", BLOCK)}
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(cases.values()))
    assert {r.verdict for r in judge_urls(pages, []).collect()} == {ALLOW}


@pytest.mark.parametrize("place_bits", [28, 61])  # with 61, windows have eight hashes, so many collide
def test_rule_counts_match_brute_force(spark, monkeypatch, place_bits):
    monkeypatch.setattr(quality_rules, "_PLACE", place_bits)
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choices(["a ", "b ", "# ", "a\n", "\n", "c\x0b"], k=rng.randrange(60))) for _ in range(60)]
    counts = {r.doc_id: r for r in rule_counts(_docs(spark, texts)).drop("text", "words").collect()}
    for i, text in enumerate(texts):
        w = _words(text)
        windows = Counter(zip(w, w[1:], w[2:]))
        inside = {k + j for k in range(len(w) - 2) if windows[tuple(w[k:k + 3])] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if _words(line)]
        assert tuple(counts[i])[1:] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                        len(lines) - len(set(lines)), len(inside)), text


def _labelled(spark):
    """Prose, prose full of marks, and prose with an insult, a third each."""
    texts = []
    for i in range(240):
        text = _prose(i, 120)
        texts.append((text, re.sub(r"(?= |$)", "%%%", text), text.replace(" ", " idiot stupid trash ", 1))[i % 3])
    return _docs(spark, ODD[:3] + texts)


def test_likelihood_and_classifier_keep_prose(spark):
    docs = _labelled(spark)
    trusted = docs.where("doc_id >= 3 and doc_id % 3 = 0").select("doc_id")
    judged = {r.doc_id: r.kept for r in judge_quality(docs, trusted, -0.5).collect()}
    scored = {r.doc_id: r.kept for r in classify_quality(docs).collect()}
    kinds = {k: [i for i in judged if i >= 3 and i % 3 == k] for k in range(3)}
    assert not any(judged[i] or scored[i] for i in range(3))
    assert all(judged[i] for i in kinds[0]) and not any(judged[i] for i in kinds[1])
    assert np.mean([scored[i] for i in kinds[0]]) > 0.95
    assert np.mean([scored[i] for i in kinds[1] + kinds[2]]) < 0.05
    none = _docs(spark, [])
    assert judge_quality(none, none.select("doc_id"), 0.0).count() == classify_quality(none).count() == 0


def test_likelihood_reads_whole_words_and_their_order(spark):
    rng, words = random.Random(4), [w for w in _prose(1, 120).split() if len(w) > 3]
    signs = [chr(0x4E00 + i) for i in range(80)]
    kinds = {"clean": [], "beginnings": [], "order": [], "signs": [], "other signs": []}
    for i in range(40):
        text = words[i:] + words[:i]
        kinds["clean"].append(" ".join(text))
        kinds["beginnings"].append(" ".join("qx" + w[-3:] for w in text))
        kinds["order"].append(" ".join(rng.sample(text, len(text))))
        kinds["signs"].append("".join(signs[i:] + signs[:i]) + "終わり")
        kinds["other signs"].append("".join(chr(ord(c) + 500) for c in signs[i:] + signs[:i]) + "終わり")
    docs = _docs(spark, [t for texts in kinds.values() for t in texts])
    trusted = docs.where("doc_id < 40 or doc_id between 120 and 159").select("doc_id")
    scores = {r.doc_id: r.score for r in judge_quality(docs, trusted, -0.5).collect()}
    clean, beginnings, order, signs, other = (np.mean([scores[40 * k + i] for i in range(40)]) for k in range(5))
    assert clean > order + 0.1 and clean > beginnings + 0.1 and signs > other + 0.1


def test_pipeline_judges_rows_without_or_with_equal_ids(spark, tmp_path):
    prose = [_prose(i, 120) for i in range(90)]
    marked = [text.replace(" ", "%%% ") for text in prose]
    ids = [None if i % 9 == 0 else i for i in range(90)]  # marked texts share the ids of the prose
    docs = spark.createDataFrame([*zip(ids, prose), *zip(ids, marked)], "doc_id long, text string")
    labels = [(i, 1, 0) for i in range(90, 95)]
    docs = docs.unionByName(spark.createDataFrame([(i, prose[i - 90]) for i, _, _ in labels], docs.schema))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for stage in (corpus_pipeline.sound_documents, corpus_pipeline.clean_documents):
        kept = [r.text for r in stage(spark, docs, str(tmp_path)).where("doc_id is null").collect()]
        assert set(prose) & set(kept), stage
    copies = spark.createDataFrame([(7, prose[0]), (7, prose[0]), (None, prose[0]), (7, prose[1]), (None, prose[2]),
                                    (None, prose[2])], docs.schema)
    kept = corpus_pipeline.distinct_documents(spark, copies, str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(7, prose[0]), (7, prose[1]), (None, prose[2])], key=str)


def test_languages_on_held_out_texts(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = train_languages(docs.where("doc_id % 3 <> 1"))
    rest = docs.where("doc_id % 3 = 1")
    right = identify_languages(rest, model).join(rest, "doc_id").where("lang_pred = lang").count()
    assert right >= 0.98 * rest.count()
    odd = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(_docs(spark, [None, "", "12 ?", "½ ² ①"]), model).collect()}
    assert set(odd.values()) == {("und", 0.0)}
    blank = train_languages(spark.createDataFrame([(1, None, "x")], "doc_id long, lang string, text string"))
    assert {r.lang_pred for r in identify_languages(_docs(spark, ODD), blank).collect()} == {"und"}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 16)))]
    rows += [(300 + i, rows[0][1]) for i in range(20)] + [(400, None), (401, [0.0] * 16), (402, [float("nan")] * 16), (403, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_vectors(table, table.where("vec_id % 50 = 0"), 5).toPandas()
    good = [r for r in rows if r[0] < 320]
    ids, vectors = np.array([r[0] for r in good]), np.array([r[1] for r in good])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query, found in got.groupby("query_id"):
        cosine = np.round(unit @ unit[query], 12)
        best = [i for i in ids[np.lexsort((ids, -cosine))] if i != query][:5]
        assert found["rank"].tolist() == [1, 2, 3, 4, 5]
        hits += len(set(best) & set(found.vec_id))
    assert got.query_id.nunique() == 7 and hits >= 0.9 * 35
    assert nearest_vectors(table.limit(0), table, 5).count() == 0


def test_pipeline_runs_whole_and_keeps_columns_of_any_name(spark, tmp_path):
    labelled = [(i, 1, 0) for i in range(60)] + [(100 + i, 0, 0) for i in range(40)]
    rows = [(i, _prose(i, 150), "kept") for i in range(60)] + [(200 + i, _prose(i, 150), "copy") for i in range(20)]
    rows += [(100 + i, _prose(i, 90).replace(" ", "%%% "), "marked") for i in range(40)] + [(900, None, None), (901, "", None)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, {corpus_pipeline.NUMBER} string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labelled, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(range(60))
    source = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = corpus_pipeline.distinct_documents(spark, source, str(tmp_path))
    assert kept.columns == source.columns and {r[2] for r in kept.collect()} == {"kept", "marked", None}
    nothing = source.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, str(tmp_path)).count() == 0
