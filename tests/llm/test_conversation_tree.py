"""The prefix tree against conversations that are rebuilt in full.  All turns are made up for the test."""

import hashlib
import random
import zlib

import pytest

from isobar.llm import conversation_tree as module
from isobar.llm.conversation_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth long, digest string, m long"


def _by_force(rows, family=5, longest=8):
    stored = {}
    for conv, turn, role, text in sorted((r for r in rows if r[0] is not None),
                                         key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        stored.setdefault(conv, []).append((role or "", text or ""))
    members = {}
    for conv, turns in stored.items():
        h = zlib.crc32(str(conv).encode()) % (longest + 1)
        rebuilt = tuple(stored.get(conv - conv % family, [])[:h] + turns[h:])
        for d in range(len(rebuilt) + 1):
            members.setdefault(rebuilt[:d], []).append((conv, len(rebuilt) == d))
    below = {node: [0, 0] for node in members}
    children = {}
    for node in members:
        if node:
            children[node[:-1]] = children.get(node[:-1], 0) + 1
    for node, convs in members.items():
        worth = (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
        for d in range(len(node) + 1):
            below[node[:d]][0] += node not in children
            below[node[:d]][1] += worth
    return sorted(
        (min(convs)[0], len(node), min(members[node[:-1]])[0] if node else -1, len(convs), children.get(node, 0), *below[node],
         hashlib.sha256(",".join(str(c) for c, end in sorted(convs) if end).encode()).hexdigest())
        for node, convs in members.items())


def _rows():
    rng = random.Random(11)
    rows = []
    for conv in [*range(0, 120), 10 ** 12 + 3, 777_771]:
        n = 150 if conv == 7 else rng.randrange(1, 14)
        texts = [rng.choice(["hi", "ça va?", "", None, "yes" * 50]) for _ in range(n)]
        if conv % 4 == 0:
            texts = ["hi"] * n
        turns = [None if i == 0 and conv % 7 == 0 else i * 3 for i in range(n)]
        rows += [(conv, t, None if conv % 11 == 0 else ("user", "assistant")[i % 2], text)
                 for i, (t, text) in enumerate(zip(turns, texts))]
    rows += [(201 + c, t, r, text) for c in range(3) for conv, t, r, text in rows if conv == 7]  # long copies
    return rows + [(None, 1, "user", "nobody's")]


def _tree(spark, rows):
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], SCHEMA).repartition(4)
    found = prefix_tree(frame).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                      "saved_tokens", "ends_sha256")
    return sorted(tuple(-1 if v is None else v for v in r) for r in found.collect())


@pytest.mark.parametrize("blocks", [(1 << 16, 1 << 12), (10, 4)])
def test_tree_equals_that_of_rebuilt_conversations(spark, monkeypatch, blocks):
    monkeypatch.setattr(module, "ID_BLOCK", blocks[0])
    monkeypatch.setattr(module, "DEPTH_BLOCK", blocks[1])
    rows = _rows()
    assert _tree(spark, rows) == _by_force(rows)


def test_conversation_split_over_tasks_and_colliding_fingerprints(spark, monkeypatch):
    honest = module._turn_maps

    def colliding(digests, seed):
        m, a = honest(digests, seed)
        return (m, a) if seed else (m * 0 + 1, a * 0)  # every turn looks alike at first

    monkeypatch.setattr(module, "_turn_maps", colliding)
    rows = [(c, i, "user", f"{i % 5}") for c in (1, 2) for i in range(600)] + [(3, 0, "user", "other")]
    assert _tree(spark, rows) == _by_force(rows)


def test_no_conversations_give_no_tree(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []
