"""The prefix tree of conversations that are rebuilt from turns of others, without rebuilding them.

Every turn stands for the map ``x -> m * x + a`` modulo 2 ** 64, with ``m`` (odd) and ``a`` from its
digest, and a run of turns for the maps applied in order.  Such products combine in any grouping and
can be undone, so the fingerprint of any rebuilt prefix follows from those of stored prefixes: the
base's head times what is left of the conversation's own prefix once its replaced turns are taken
off.  Texts are read once, to digest them.

Rebuilt conversations with equal fingerprints share a node.  That the last turns they refer to have
one digest is verified for every node, which proves whole prefixes equal, depth by depth; otherwise
the tree is built anew from other maps.

A node is named by its smallest member and its depth.  The nodes that a conversation names are the
end of its path: a chain, which hangs below a node of another chain.  Sums over subtrees run over
chains by pointer doubling, so a deep tree needs no more rounds than the logarithm of its depth,
and chains of any length are summed in blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.llm.frames import map_arrow, mix, saved

#: Conversations whose ids are joined into one text before the texts are hashed in order.
ID_BLOCK = 1 << 16
#: Depths of a chain that are summed together.
DEPTH_BLOCK = 1 << 12
_NODE = ["depth", "m", "a"]


def _inverse(m: np.ndarray) -> np.ndarray:
    """The inverses of odd numbers modulo 2 ** 64."""
    x = m * np.uint64(3) ^ np.uint64(2)
    for _ in range(4):
        x = x * (np.uint64(2) - m * x)
    return x


def _unsigned(column: pa.Array) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _turn_maps(digests: pa.Array, seed: int) -> tuple[np.ndarray, np.ndarray]:
    words = np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 4)
    return mix(words[:, 0] + np.uint64(seed)) | np.uint64(1), mix(words[:, 1] + np.uint64(seed))


def _stored_prefixes(turns: DataFrame, seed: int) -> DataFrame:
    """``(conv_id, pos, m, a, digest, bytes)``: every turn with its place, from 1, and the
    fingerprint of its conversation up to there.

    Turns are sorted over all tasks, so one conversation may be longer than a task can hold;
    tasks then differ from the truth by what came before their first conversation.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, carry = TaskContext.get().partitionId(), None, (0, np.uint64(1), np.uint64(0))
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column("conv_id").to_numpy()
            first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            if ids[0] != last:
                carry = (0, np.uint64(1), np.uint64(0))
            m, a = _turn_maps(batch.column("digest"), seed)
            # Products from the batch's start; each conversation's own is what follows its first turn.
            m, a = np.append(carry[1], m), np.append(carry[2], a)
            whole = np.cumprod(m)
            moved = np.cumsum(a * np.cumprod(_inverse(m))) * whole
            group = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(ids))))
            before_m, before_a = whole[first], moved[first]
            before_m[0], before_a[0] = 1, 0
            own_m = whole[1:] * _inverse(before_m)[group]
            own_a = moved[1:] - before_a[group] * own_m
            pos = np.arange(1, len(ids) + 1) - first[group]
            pos[group == 0] += carry[0]
            last, carry = ids[-1], (int(pos[-1]), own_m[-1], own_a[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(np.full(len(ids), part, np.int32)), pa.array(pos), _long(own_m),
                 _long(own_a), batch.column("digest"), batch.column("bytes")],
                names=["conv_id", "part", "pos", "m", "a", "digest", "bytes"])

    order = ["conv_id", F.col("turn").asc_nulls_first(), "digest"]
    shape = "conv_id long, part int, pos long, m long, a long, digest binary, bytes long"
    found = saved(map_arrow(turns.repartitionByRange(*order).sortWithinPartitions(*order), scan, shape), "prefixes")

    # At most two rows for each task: conversations that end in one task and go on in the next.
    edges = found.groupBy("part").agg(F.min("conv_id"), F.max("conv_id")).orderBy("part").collect()
    split = {b[1] for a, b in zip(edges, edges[1:]) if a[2] == b[1]}
    if not split:
        return found.drop("part")
    ends = (found.where(F.col("conv_id").isin(*split)).groupBy("conv_id", "part")
            .agg(F.max(F.struct("pos", "m", "a")).alias("end")).select("conv_id", "part", "end.*").orderBy("part").collect())
    before: dict[int, tuple[int, int, int]] = {}
    shifts = []
    for conv, part, pos, m, a in ends:
        n, first_m, first_a = before.get(conv, (0, 1, 0))
        shifts.append((conv, part, n, first_m, first_a))
        before[conv] = (n + pos, first_m * m % 2 ** 64, (first_a * m + a) % 2 ** 64)

    def shift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pos, m, a = batch.column("pos").to_numpy().copy(), *(_unsigned(batch.column(c)).copy() for c in "ma")
            ids, parts = (batch.column(c).to_numpy() for c in ("conv_id", "part"))
            for conv, part, n, first_m, first_a in shifts:
                rows = np.flatnonzero((parts == part) & (ids == conv)) if n else []
                if len(rows):
                    pos[rows] += n
                    a[rows] += np.uint64(first_a) * m[rows]
                    m[rows] *= np.uint64(first_m)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(pos), _long(m), _long(a), batch.column("digest"), batch.column("bytes")],
                names=["conv_id", "pos", "m", "a", "digest", "bytes"])

    return map_arrow(found, shift, shape.replace("part int, ", ""))


def _rebuilt_prefixes(turns: DataFrame, family: int, longest_head: int, seed: int) -> DataFrame:
    """``(conv_id, depth, m, a, m_before, a_before, digest, bytes)`` for every prefix of every
    rebuilt conversation, the empty one included."""
    stored = saved(_stored_prefixes(turns, seed), "placed")
    firsts = stored.where(F.col("pos") <= longest_head).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", "m", "a", "digest", "bytes"))).alias("turns"))
    bases = firsts.select(F.col("conv_id").alias("base"), F.col("turns").alias("base_turns"))
    none = F.struct(F.lit(0).cast("long").alias("pos"), F.lit(1).cast("long").alias("m"), F.lit(0).cast("long").alias("a"),
                    F.lit(None).cast("binary").alias("digest"), F.lit(0).cast("long").alias("bytes"))
    taken = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (longest_head + 1)
    plans = (firsts.withColumns({"taken": taken.cast("int"), "base": F.col("conv_id") - F.col("conv_id") % family})
             .join(bases, "base", "left")
             .withColumn("head", F.concat(F.array(none), F.slice(F.coalesce("base_turns", F.array().cast(firsts.schema["turns"].dataType)),
                                                                 F.lit(1), F.col("taken"))))
             .select("conv_id", "taken", "head", F.element_at("head", -1).alias("joint"),
                     F.get(F.concat(F.array(none), F.col("turns")), "taken").alias("replaced")))
    plans = saved(plans, "plans")
    heads = plans.select("conv_id", F.explode("head").alias("t")).select(
        "conv_id", F.col("t.pos").alias("depth"), "t.m", "t.a", "t.digest", "t.bytes", none["m"].alias("joint_m"),
        none["a"].alias("joint_a"), none["m"].alias("replaced_m"), none["a"].alias("replaced_a"))
    rest = stored.join(plans.drop("head"), "conv_id").where("pos > taken").select(
        "conv_id", (F.col("joint.pos") + F.col("pos") - F.col("taken")).alias("depth"), "m", "a", "digest", "bytes",
        F.col("joint.m").alias("joint_m"), F.col("joint.a").alias("joint_a"), F.col("replaced.m").alias("replaced_m"),
        F.col("replaced.a").alias("replaced_a"))

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blank = pa.scalar(bytes(32), pa.binary())
        for batch in batches:
            m, a, joint_m, joint_a, replaced_m, replaced_a = (
                _unsigned(batch.column(c)) for c in ("m", "a", "joint_m", "joint_a", "replaced_m", "replaced_a"))
            own = m * _inverse(replaced_m)
            a = joint_a * own + a - replaced_a * own
            m = joint_m * own
            last_m, last_a = _turn_maps(batch.column("digest").fill_null(blank), seed)
            back = _inverse(last_m)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("depth"), _long(m), _long(a), _long(m * back),
                 _long((a - last_a) * back), batch.column("digest"), batch.column("bytes")],
                names=["conv_id", "depth", "m", "a", "m_before", "a_before", "digest", "bytes"])

    return map_arrow(heads.unionByName(rest), combine, "conv_id long, depth long, m long, a long, m_before long, "
                                                       "a_before long, digest binary, bytes long")


def _end_hashes(prefixes: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids, ascending and joined by commas.

    A hash must see the ids in order, so all of a node's pass through one task, but as texts
    of many ids each and never held together.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *now, text in zip(*(batch.column(c).to_pylist() for c in (*_NODE, "ids"))):
                if now != node:
                    if state:
                        done.append((*node, state.hexdigest()))
                    node, state = now, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(text.encode())
            yield rows(done)
        if state:
            yield rows([(*node, state.hexdigest())])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [()] * 4
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                                          names=[*_NODE, "ends_sha256"])

    ends = prefixes.groupBy("conv_id").agg(F.max(F.struct(*_NODE)).alias("end")).select("conv_id", "end.*")
    texts = ends.groupBy(*_NODE, F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return map_arrow(texts.repartition(*_NODE).sortWithinPartitions(*_NODE, "block").select(*_NODE, "ids"), run,
                     "depth long, m long, a long, ends_sha256 string")


def _chain_totals(chains: DataFrame) -> DataFrame:
    """``chains(conv_id, above, saved, leaves)`` with the sums over all chains below added.

    In each round every chain takes the sums of those that point to it and then points twice as far up.
    """
    chains = saved(chains, "chains")
    while not chains.where("above is not null").isEmpty():
        below = (chains.where("above is not null").groupBy(F.col("above").alias("conv_id"))
                 .agg(F.sum("saved").alias("more_saved"), F.sum("leaves").alias("more_leaves")))
        further = chains.select(F.col("conv_id").alias("above"), F.col("above").alias("further"))
        chains = saved(chains.join(below, "conv_id", "left").join(further, "above", "left").select(
            "conv_id", F.col("further").alias("above"), (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"),
            (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves")), "chains")
    return chains.drop("above")


def prefix_tree(conversations: DataFrame, family: int = 5, longest_head: int = 8) -> DataFrame:
    """Every distinct prefix of the rebuilt conversations of ``(conv_id, turn, role, text)``.

    Turns are ordered by ``turn``, null first, equal ones by their content's digest; a null role or
    text is empty, and repeated rows are turns of their own.  Rows without a ``conv_id`` are left out, as
    are other columns.  A conversation ``c`` is rebuilt from the first ``h = crc32(c) % (longest_head + 1)``
    turns of conversation ``c - c % family``, fewer where that is shorter or absent, and its own turns after
    its first ``h``.

    Returns for each node ``conv_id`` (its smallest member), ``depth`` (turns), ``parent_conv_id``, ``n_convs``
    (members), ``n_children``, ``n_leaves`` (of its subtree), ``saved_tokens`` (UTF-8 bytes of the last texts in its
    subtree that members after the first need not repeat) and ``ends_sha256`` (of the ids that end there).  The
    root has depth 0; without conversations there is no node.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = saved(conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.unhex(F.sha2(F.concat_ws(":", F.octet_length(role).cast("string"), role, text), 256)).alias("digest"),
        F.octet_length(text).cast("long").alias("bytes")), "turns")
    seed = 0
    while True:
        prefixes = saved(_rebuilt_prefixes(turns, family, longest_head, seed), "rebuilt")
        nodes = saved(prefixes.groupBy(*_NODE).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"),
            F.min("m_before").alias("m_before"), F.min("a_before").alias("a_before"),
            (F.min("digest") != F.max("digest")).alias("mixed")), "nodes")
        if nodes.where("mixed").isEmpty():
            break
        seed += 1

    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("m").alias("m_before"), F.col("a").alias("a_before"),
                           F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(parents, ["depth", "m_before", "a_before"], "left").join(_end_hashes(prefixes), _NODE, "left")
    nodes = saved(nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "ends_sha256",
                               ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved")), "named")
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"))
    nodes = saved(nodes.join(children, ["conv_id", "depth"], "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "leaves": F.col("n_children").isNull().cast("long")}), "counted")

    chains = nodes.groupBy("conv_id").agg(F.min(F.struct("depth", "parent_conv_id")).alias("top"),
                                          F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
    totals = _chain_totals(chains.select("conv_id", F.col("top.parent_conv_id").alias("above"), "saved", "leaves"))
    hanging = (chains.select("conv_id", "top").join(totals, "conv_id").where("top.parent_conv_id is not null")
               .groupBy(F.col("top.parent_conv_id").alias("conv_id"), (F.col("top.depth") - 1).alias("depth"))
               .agg(F.sum("saved").alias("hanging_saved"), F.sum("leaves").alias("hanging_leaves")))
    block = F.floor(F.col("depth") / DEPTH_BLOCK).alias("block")
    nodes = nodes.join(hanging, ["conv_id", "depth"], "left").select(
        "*", block, *((F.col(c) + F.coalesce(f"hanging_{c}", F.lit(0))).alias(f"{c}_here") for c in ("saved", "leaves")))
    # From the chain's end up to the node: first the blocks below, then the node's own.
    below = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("conv_id", "block").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    blocks = (nodes.groupBy("conv_id", "block").agg(F.sum("saved_here").alias("s"), F.sum("leaves_here").alias("l"))
              .select("conv_id", "block", *(F.coalesce(F.sum(c).over(below), F.lit(0)).alias(f"{c}_below") for c in "sl")))
    return nodes.join(blocks, ["conv_id", "block"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.col("n_children").cast("long").alias("n_children"),
        (F.sum("leaves_here").over(inside) + F.col("l_below")).alias("n_leaves"),
        (F.sum("saved_here").over(inside) + F.col("s_below")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
