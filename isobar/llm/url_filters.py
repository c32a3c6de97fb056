"""Block and allow lists of hosts and paths, held as a memory-mapped array of digests.

A rule list of any practical length costs executors only the pages of one file that they
touch: 64-bit digests of all rules lie sorted at its start, and the rules' own strings
behind them settle collisions.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.frames import map_arrow
from isobar.session import scratch_path

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def rule_file(rules: Iterable[tuple[str, str]]) -> bytes:
    """The file of ``(rule, verdict)`` pairs; of a rule listed twice, a block wins.

    Layout, in 64-bit words: the number of rules, their sorted digests, the offsets of
    their strings, each one's verdict (1: block) and path length; then the strings.
    """
    verdicts: dict[bytes, bool] = {}
    for rule, verdict in rules:
        key = rule.encode()
        verdicts[key] = verdicts.get(key, False) or verdict == BLOCK
    keys = sorted(verdicts, key=lambda k: (xxhash.xxh64_intdigest(k), k))
    digests = np.array([xxhash.xxh64_intdigest(k) for k in keys], np.uint64)
    offsets = np.cumsum([0, *map(len, keys)], dtype=np.uint64)
    blocks = np.array([verdicts[k] for k in keys], np.uint64)
    paths = np.array([len(k.decode()) - k.decode().find("/") if b"/" in k else 0 for k in keys], np.uint64)
    return b"".join([np.array([len(keys)], np.uint64).tobytes(), digests.tobytes(), offsets.tobytes(),
                     blocks.tobytes(), paths.tobytes(), *keys])


class RuleArray:
    """The rules of one file, memory-mapped."""

    def __init__(self, path: str):
        self.bytes = np.memmap(path, np.uint8, "r")
        n = int(self.bytes[:8].view(np.uint64)[0])
        words = self.bytes[8:8 * (4 * n + 2)].view(np.uint64)
        self.digests, self.offsets = words[:n], words[n:2 * n + 1]
        self.blocks, paths = words[2 * n + 1:3 * n + 1], words[3 * n + 1:]
        self.strings = self.bytes[8 * (4 * n + 2):]
        self.path_lengths = np.unique(paths).tolist()

    def find(self, keys: list[bytes]) -> np.ndarray:
        """Each key's place among the rules, or -1."""
        digests = np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))
        at = np.searchsorted(self.digests, digests)
        found = np.full(len(keys), -1)
        hits = np.flatnonzero((at < len(self.digests)) & (self.digests[np.minimum(at, len(self.digests) - 1)] == digests)) \
            if len(self.digests) else []
        for i in hits:
            place = int(at[i])
            while place < len(self.digests) and self.digests[place] == digests[i]:
                if self.strings[self.offsets[place]:self.offsets[place + 1]].tobytes() == keys[i]:
                    found[i] = place
                    break
                place += 1
        return found


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages(page_id, url)``.

    A rule is a host and a path in one string, like ``example.com/ads/``.  It fits the
    host and its subdomains where the url's path starts with the rule's.  The longest rule
    that fits decides; of equally long ones, that with the longer host.  A url that no rule
    fits is allowed and has a null ``rule``.  A null url, or one without ``://``, has an
    empty host and path.  Repeated rows are judged each for itself.

    The rules pass through the driver; a hundred million take a few gigabytes.
    """
    spark = pages.sparkSession
    name = f"url-rules-{uuid.uuid4().hex[:12]}"
    _share(spark, name, rule_file(rules))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = RuleArray(SparkFiles.get(name))
        for batch in batches:
            hosts, paths = batch.column("host").to_pylist(), batch.column("path").to_pylist()
            rows, keys, ranks = [], [], []
            for row, (host, path) in enumerate(zip(hosts, paths)):
                at = 0
                while True:
                    for length in known.path_lengths:
                        if length <= len(path):
                            rows.append(row)
                            keys.append((host[at:] + path[:length]).encode())
                            ranks.append((len(host) - at + length, len(host) - at))
                    at = host.find(".", at) + 1
                    if not at:
                        break
            best: dict[int, tuple] = {}
            found = known.find(keys)
            for i in np.flatnonzero(found >= 0).tolist():
                best[rows[i]] = max(best.get(rows[i], ((0, 0),)), (ranks[i], keys[i].decode(), int(found[i])))
            chosen = [best.get(row) for row in range(len(hosts))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([c and c[1] for c in chosen], pa.string()),
                 pa.array([BLOCK if c and known.blocks[c[2]] else ALLOW for c in chosen], pa.string())],
                names=["page_id", "host", "path", "rule", "verdict"])

    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group) for group in (1, 2))
    parts = pages.select(F.col("page_id").cast("long").alias("page_id"),
                         F.translate(host, _UPPER, _LOWER).alias("host"), path.alias("path"))
    return map_arrow(parts, run, "page_id long, host string, path string, rule string, verdict string")


def _share(spark: SparkSession, name: str, content: bytes) -> None:
    """Put a file into the shared folder and let every executor fetch it from there."""
    path = f"{scratch_path(spark, 'rules')}/{name}"
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, False)
    try:
        for start in range(0, len(content), 1 << 24):
            out.write(bytearray(content[start:start + (1 << 24)]))
    finally:
        out.close()
    spark.sparkContext.addFile(path)
