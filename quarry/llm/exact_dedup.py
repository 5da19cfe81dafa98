"""Exact deduplication by Grace hashing: equal texts meet in buckets small enough for a hash table in memory.

Every task first groups the texts that it reads itself, so a text that fills a
third of the table leaves each task once. What is left is dealt to buckets by a
hash of the text, through Spark's shuffle files, and each bucket is grouped by an
open-addressing table that compares complete contents. Texts for which a bucket's
table has no room are dealt again, by another hash, until none are left. So
memory depends neither on the number of copies nor on how texts spread.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import scratch_path

#: Bytes of text that one hash table may hold.
TABLE_BYTES = 48 << 20
_BATCH_BYTES = 8 << 20


class ContentTable:
    """Numbers different contents from 0 in the order in which they come, by open addressing with linear probing."""

    def __init__(self, limit: int):
        self.limit, self.used = limit, 0
        self.contents: list[bytes] = []
        self.hashes: list[int] = []
        self.slots = [-1] * 1024

    def _place(self, hashed: int, content: bytes | None) -> int:
        """The slot that holds ``content``, else the free one where it belongs."""
        at = hashed % len(self.slots)
        while (i := self.slots[at]) >= 0 and not (self.hashes[i] == hashed and self.contents[i] == content):
            at = (at + 1) % len(self.slots)
        return at

    def number(self, content: bytes) -> int | None:
        """The number of ``content``, which is added if it is new; None if it is new and there is no room for it."""
        hashed = hash(content)
        at = self._place(hashed, content)
        if self.slots[at] >= 0:
            return self.slots[at]
        if self.contents and self.used + len(content) > self.limit:
            return None
        self.slots[at] = len(self.contents)
        self.contents.append(content)
        self.hashes.append(hashed)
        self.used += len(content) + 100
        if 2 * len(self.contents) > len(self.slots):
            self.slots = [-1] * (2 * len(self.slots))
            for i, h in enumerate(self.hashes):
                self.slots[self._place(h, None)] = i
        return len(self.contents) - 1


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of a few megabytes; the last column may hold long values."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + len(row[-1] or b"")
        if size > _BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _order(doc: int | None, row: int) -> tuple:
    """Of equal texts, the row for which this is greatest stays."""
    return doc is not None, doc or 0, row


_FIELDS = {"member": pa.int64(), "doc_id": pa.int64(), "row": pa.int64(), "copies": pa.int64(), "sha256": pa.binary(),
           "text": pa.binary()}
_SCHEMA = pa.schema(list(_FIELDS.items()))
_DDL = "member bigint, doc_id bigint, row bigint, copies bigint, sha256 binary, text binary"


def _group_own(limit: int):
    """Group what a task reads.

    Gives a row without text for every document, whose ``member`` is the number
    of its group, and a row with text for every group, whose ``row`` and
    ``doc_id`` are those of the document to keep.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            row = TaskContext.get().partitionId() << 36
            table, groups = ContentTable(limit), []

            def close() -> Iterator[tuple]:
                for (first, best, copies, digest), content in zip(groups, table.contents):
                    yield first, best[1] if best[0] else None, best[2], copies, digest, content

            for batch in batches:
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    content = (text.as_py() or b"").lower()  # of bytes, this changes A to Z only
                    at = table.number(content)
                    if at is None:
                        yield from close()
                        table, groups = ContentTable(limit), []
                        at = table.number(content)
                    if at == len(groups):
                        groups.append([row, _order(doc, row), 0, hashlib.sha256(content).digest()])
                    group = groups[at]
                    group[1] = max(group[1], _order(doc, row))
                    group[2] += 1
                    yield group[0], doc, row, None, group[3], None
                    row += 1
            yield from close()

        return _batches(rows(), _SCHEMA)
    return run


def _group_bucket(limit: int):
    """Group the groups in a bucket: a row without text for each that found its place, the others as they came."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            table, groups = ContentTable(limit), []
            for batch in batches:
                for member, doc, row, copies, text in zip(*(c.to_pylist() for c in batch.columns[:4]), batch.column(4)):
                    at = table.number(content := text.as_py())
                    if at is None:
                        yield member, doc, row, copies, None, content
                        continue
                    if at == len(groups):
                        groups.append([_order(doc, row), 0, []])
                    group = groups[at]
                    group[0] = max(group[0], _order(doc, row))
                    group[1] += copies
                    group[2].append(member)
            for best, copies, members in groups:
                for member in members:
                    yield member, best[1] if best[0] else None, best[2], copies, None, None

        return _batches(rows(), _SCHEMA)
    return run


def group_equal_texts(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)``, one row for every row of ``docs``.

    Texts are equal if they are so after lower-casing A to Z; null counts as
    empty. Of equal texts the row with the largest ``doc_id`` is ``kept``, and
    ``keep_id`` is its id. A missing id counts as smaller than all others, and of
    rows that share the largest id exactly one is kept. ``text_sha256`` is that of
    the lower-cased text. Other columns are not read, and an empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "exact-dedup")
    docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(
        _group_own(table_bytes), _DDL).write.parquet(f"{folder}/own")
    own = spark.read.parquet(f"{folder}/own")
    waiting, settled, level = own.filter("text is not null"), [], 0
    while size := waiting.agg(F.sum(F.octet_length("text") + 100)).first()[0]:
        buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(2 * size / table_bytes))
        waiting.select("member", "doc_id", "row", "copies", "text").repartition(
            buckets, F.xxhash64("text", F.lit(level))).mapInArrow(
            _group_bucket(table_bytes), _DDL).write.parquet(f"{folder}/level-{level}")
        done = spark.read.parquet(f"{folder}/level-{level}")
        settled.append(done.filter("text is null"))
        waiting, level = done.filter("text is not null"), level + 1
    groups = spark.createDataFrame([], _DDL) if not settled else settled[0]
    for more in settled[1:]:
        groups = groups.union(more)
    groups = groups.select("member", F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"),
                           F.col("copies").alias("group_size"))
    return own.filter("text is null").select("member", "doc_id", "row", "sha256").join(groups, "member").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"))


def drop_equal_texts(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each group of equal texts; ids must be unique."""
    kept = group_equal_texts(docs, **options).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
