"""A folder of stored tables with versioned rewrites and exactly-once appends.

Layout: ``<root>/<table>/version=<NNNNNN>-<tag>/part=<date>/*.parquet``.  A version
counts once Spark committed it (it holds a ``_SUCCESS`` marker).  It replaces the
whole table or only some partitions; then ``_kept.json`` names the folders of older versions
that still count, so readers look into the newest version alone.
Nothing is ever deleted or overwritten, so a failed rewrite leaves the table
intact and readers never see a half-written one.  Appends go into the newest version
after an anti-join on the record key restricted to the partitions the new rows
fall in: a replayed landing adds nothing, and the check does not grow with the
history.

Rows that get corrected later (a late gauge changes a city's rainfall) are merged: the
partitions they fall in are written anew.  A table has one writer at a time.
:meth:`compact` now and then gathers the small files that appends leave.

A day that loses its rows hour by hour can be split into a folder for each hour
(``part=2025-10-18T07``), which still reads as its date.  Deleting an hour then leaves
the rest of the day as it is.
"""

from __future__ import annotations

import json
import re
import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART = "part"
_VERSION = re.compile(r"^version=(\d{6})-[0-9a-f]{8}$")
_KEPT = "_kept.json"
# Older stores list what a version replaced instead of what it kept.
_REPLACED = "_replaced.json"
_NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def _folder(part: date | datetime | None) -> str:
    if isinstance(part, datetime):
        return f"{PART}={part:%Y-%m-%dT%H}"
    return f"{PART}={part.isoformat() if part else _NO_DATE}"


def _within(folder: str, parts: set[str]) -> bool:
    """Whether a folder is one of ``parts`` or an hour of one."""
    name = folder.rsplit("/", 1)[-1]
    return name in parts or name.split("T")[0] in parts


def by_hour(rows: DataFrame, time: str) -> DataFrame:
    """``rows`` with their dates split into hours of ``time``, to be written with :meth:`TableStore.rewrite_parts`."""
    return rows.withColumn(PART, F.format_string("%sT%02d", F.to_date(time).cast("string"), F.hour(time)))


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # Versions.

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf), p, jvm

    def versions(self, name: str) -> list[str]:
        fs, p, jvm = self._fs(f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        found = []
        for status in fs.listStatus(p):
            folder = status.getPath().getName()
            m = _VERSION.match(folder)
            done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if m and status.isDirectory() and fs.exists(done):
                found.append((int(m.group(1)), folder))
        return [f"{self.root}/{name}/{folder}" for _, folder in sorted(found)]

    def _listed(self, name: str) -> list[str]:
        """Folders of all versions, complete or not, newest first."""
        fs, p, _ = self._fs(f"{self.root}/{name}")
        listed = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
        return sorted((f for f in listed if _VERSION.match(f)), reverse=True)

    def current(self, name: str) -> str:
        for folder in self._listed(name):
            if self._has(f"{self.root}/{name}/{folder}/_SUCCESS"):
                return f"{self.root}/{name}/{folder}"
        raise FileNotFoundError(f"table {name} is not declared under {self.root}")

    def _next(self, name: str) -> str:
        listed = self._listed(name)
        n = int(_VERSION.match(listed[0]).group(1)) + 1 if listed else 1
        return f"{self.root}/{name}/version={n:06d}-{uuid.uuid4().hex[:8]}"

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def _read_json(self, path: str):
        fs, p, jvm = self._fs(path)
        stream = fs.open(p)
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            return json.loads("".join(iter(reader.readLine, None)))
        finally:
            stream.close()

    def _write_json(self, path: str, value) -> None:
        fs, p, _ = self._fs(path)
        out = fs.create(p, False)
        try:
            out.write(bytearray(json.dumps(value).encode("utf-8")))
        finally:
            out.close()

    def _has(self, path: str) -> bool:
        fs, p, _ = self._fs(path)
        return fs.exists(p)

    def _schema_file(self, name: str) -> str:
        return f"{self.root}/{name}/_schema.json"

    def schema(self, name: str) -> T.StructType:
        return T.StructType.fromJson(self._read_json(self._schema_file(name)))

    def _record_schema(self, name: str, schema: T.StructType) -> None:
        """Write the table's schema once; empty versions have no files to infer it from."""
        if not self._has(self._schema_file(name)):
            self._write_json(self._schema_file(name), schema.jsonValue())

    def _folders(self, name: str) -> list[str]:
        """The folders that hold the current rows, newest first."""
        fs, _, jvm = self._fs(f"{self.root}/{name}")
        replaced, found, complete = set(), [], False
        for folder in self._listed(name):
            version = f"{self.root}/{name}/{folder}"
            names = [s.getPath().getName() for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(version))]
            if "_SUCCESS" not in names:
                continue
            complete = True
            here = [f"{version}/{n}" for n in names if n.startswith(f"{PART}=")]
            if _KEPT in names:
                here += [f"{self.root}/{name}/{f}" for f in self._read_json(f"{version}/{_KEPT}")]
            found += [f for f in here if not _within(f, replaced)]
            if _REPLACED not in names:
                break
            replaced.update(self._read_json(f"{version}/{_REPLACED}"))
        if not complete:
            raise FileNotFoundError(f"table {name} is not declared under {self.root}")
        return found

    def parts(self, name: str, hours: bool = False) -> list[date | datetime | None]:
        """The partition dates that the table has, found without reading a row.

        With ``hours``, a date that is split gives the start of each of its hours instead.
        """
        values = {folder.rsplit("=", 1)[1] for folder in self._folders(name)}
        if not hours:
            values = {v if v == _NO_DATE else v.split("T")[0] for v in values}
        return [None if v == _NO_DATE else datetime.fromisoformat(v) if "T" in v else date.fromisoformat(v)
                for v in sorted(values)]

    # Reading and writing.

    def declare(self, name: str, schema: T.StructType) -> None:
        """Create the table, empty, if absent.  An existing table is not altered."""
        if self.exists(name):
            return
        fields = list(schema.fields)
        if PART not in schema.fieldNames():
            fields.append(T.StructField(PART, T.DateType()))
        full = T.StructType(fields)
        self._record_schema(name, full)
        self.spark.createDataFrame([], full).write.partitionBy(PART).parquet(self._next(name))

    def read(self, name: str, parts: list[date | datetime | None] | None = None) -> DataFrame:
        """The table's current rows, or those of the partitions ``parts``."""
        schema, folders = self.schema(name), self._folders(name)
        if parts is not None:
            wanted = {_folder(p) for p in parts}
            folders = [f for f in folders if _within(f, wanted)]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}")
                .parquet(*folders).select(*schema.fieldNames()))

    def rewrite(self, name: str, rows: DataFrame) -> str:
        """Write ``rows`` (which may read the current version) as the next version."""
        self._record_schema(name, rows.schema)
        target = self._next(name)
        rows.write.partitionBy(PART).parquet(target)
        return target

    def rewrite_parts(self, name: str, rows: DataFrame, parts: list[date | datetime | None]) -> None:
        """Make ``rows`` all that the partitions ``parts`` hold; the others are not touched."""
        if not parts:
            return
        target, replaced = self._next(name), {_folder(p) for p in parts}
        self._write_json(f"{target}/{_KEPT}", [f.removeprefix(f"{self.root}/{name}/")
                                               for f in self._folders(name) if not _within(f, replaced)])
        rows.write.mode("append").partitionBy(PART).parquet(target)

    def append(self, name: str, rows: DataFrame) -> None:
        """Add ``rows``, which must carry every stored column and none of which is stored yet."""
        rows.select(*self.schema(name).fieldNames()).write.mode("append").partitionBy(PART).parquet(self.current(name))

    def append_new(self, name: str, rows: DataFrame, key: list[str]) -> int:
        """Append the rows whose key is not stored yet; returns partitions touched.

        ``rows`` must carry the ``part`` column and every stored column.
        """
        rows = rows.persist()
        try:
            # Distinct partition dates of the new rows: bounded by the days
            # the batch spans, not by its size.
            parts = [r[0] for r in rows.select(PART).distinct().collect()]
            if not parts:
                return 0
            stored = self.read(name, parts).select(*key)
            fresh = rows.join(stored, key, "left_anti").select(*self.schema(name).fieldNames())
            fresh.write.mode("append").partitionBy(PART).parquet(self.current(name))
            return len(parts)
        finally:
            rows.unpersist()

    def merge(self, name: str, rows: DataFrame, key: list[str]) -> None:
        """Store ``rows``, each in place of the row that has its key in the same partition.

        Keys must be unique in ``rows``.  Merging the same rows again changes nothing.
        """
        rows = rows.select(*self.schema(name).fieldNames()).persist()
        try:
            # Partition dates, as many as the days that the rows span.
            parts = [r[0] for r in rows.select(PART).distinct().collect()]
            others = self.read(name, parts).join(rows.select(*key), key, "left_anti")
            self.rewrite_parts(name, others.select(*rows.columns).unionByName(rows).hint("rebalance", PART), parts)
        finally:
            rows.unpersist()

    def compact(self, name: str, parts: list[date | None] | None = None) -> None:
        """Gather the small files of the partitions ``parts``, or of the whole table in one version."""
        rows = self.read(name, parts).hint("rebalance", PART)
        if parts is None:
            self.rewrite(name, rows)
        else:
            self.rewrite_parts(name, rows, parts)
