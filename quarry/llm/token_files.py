"""Token ids in binary files of independent zstandard frames with a seek table.

A file holds, one after another:

1. data frames: each the ids of some whole documents as unsigned little-endian
   integers of 32 bits, compressed on its own;
2. one directory frame: for each document its id (signed 64 bits), the number
   of its data frame and the number of its ids (unsigned 32 and 64 bits), as
   three columns one after another, then the number of documents (64 bits);
3. a skippable frame with the seek table of the public seekable format of
   zstandard: compressed size, size and checksum (here the CRC-32 of the
   uncompressed bytes) of every frame before it, the number of frames, a
   descriptor byte and a magic number.

A reader fetches the end of the file, the directory frame and then only the
frames with the documents it wants. Any zstandard tool can decompress the whole.
"""

from __future__ import annotations

import posixpath
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tokens import batch_encoder, tokenizer_file

_SKIPPABLE, _SEEKABLE, _CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("crc", "<u4")])
MANIFEST = "file string, first_id bigint, documents bigint, ids bigint"


class TokenFileWriter:
    """Writes documents in the order given; ``frame_ids`` ids or a bit more go to a frame."""

    def __init__(self, out, frame_ids: int = 1 << 18, level: int = 3):
        self._out, self._frame_ids = out, frame_ids
        self._zstd = zstandard.ZstdCompressor(level=level)
        self._entries: list[tuple[int, int, int]] = []
        self._waiting: list[np.ndarray] = []
        self._waits = 0
        self._docs: list[tuple[int, int, int]] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self._docs.append((doc_id, len(self._entries), len(ids)))
        self._waiting.append(ids)
        self._waits += len(ids)
        if self._waits >= self._frame_ids:
            self._flush()

    def _frame(self, data: bytes) -> None:
        packed = self._zstd.compress(data)
        self._out.write(packed)
        self._entries.append((len(packed), len(data), zlib.crc32(data)))

    def _flush(self) -> None:
        if self._waiting:
            self._frame(np.concatenate(self._waiting).astype("<u4").tobytes())
            self._waiting, self._waits = [], 0

    def close(self) -> None:
        self._flush()
        doc, frame, count = zip(*self._docs) if self._docs else ((), (), ())
        self._frame(np.array(doc, "<i8").tobytes() + np.array(frame, "<u4").tobytes() + np.array(count, "<u8").tobytes()
                    + struct.pack("<Q", len(doc)))
        table = np.array(self._entries, _ENTRY).tobytes() + struct.pack("<IBI", len(self._entries), _CHECKSUMS, _SEEKABLE)
        self._out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)


class TokenFileReader:
    """Reads documents by id or all in order; every frame read is held against its checksum."""

    def __init__(self, source):
        """``source``: a seekable binary file."""
        self._in = source
        size = source.seek(0, 2)
        source.seek(size - 9)
        frames, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != _SEEKABLE:
            raise ValueError("the file has no seek table")
        source.seek(size - 9 - frames * _ENTRY.itemsize)
        self._table = np.frombuffer(source.read(frames * _ENTRY.itemsize), _ENTRY)
        self._at = np.concatenate([[0], np.cumsum(self._table["packed"], dtype="i8")])
        directory = self._frame(frames - 1)
        n = struct.unpack("<Q", directory[-8:])[0]
        self.doc_ids = np.frombuffer(directory, "<i8", n)
        self._frames = np.frombuffer(directory, "<u4", n, 8 * n)
        self.counts = np.frombuffer(directory, "<u8", n, 12 * n).astype("i8")
        before = np.cumsum(self.counts) - self.counts
        first = np.searchsorted(self._frames, self._frames)  # the first document of each one's frame
        self._starts = before - before[first] if n else before

    def _frame(self, k: int) -> bytes:
        self._in.seek(int(self._at[k]))
        data = zstandard.ZstdDecompressor().decompress(self._in.read(int(self._table["packed"][k])),
                                                       max_output_size=max(1, int(self._table["size"][k])))
        if zlib.crc32(data) != self._table["crc"][k]:
            raise ValueError(f"frame {k} is damaged")
        return data

    def read(self, doc_id: int) -> list[np.ndarray]:
        """The ids of each document with this id, from the frames that hold one."""
        return [np.frombuffer(self._frame(int(self._frames[i])), "<u4", self.counts[i], 4 * self._starts[i])
                for i in np.flatnonzero(self.doc_ids == doc_id)]

    def __iter__(self) -> Iterator[tuple[int, np.ndarray]]:
        held, data = -1, b""
        for i, doc in enumerate(self.doc_ids.tolist()):
            if self._frames[i] != held:
                held, data = int(self._frames[i]), self._frame(int(self._frames[i]))
            yield doc, np.frombuffer(data, "<u4", self.counts[i], 4 * self._starts[i])


def write_token_files(docs: DataFrame, folder: str, end_id: int = 0, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of every text, each followed by ``end_id``, in ascending ``doc_id`` order; return the manifest.

    ``folder`` is a path or URI that all executors can write to and that no
    other run uses. Each task writes one file for a range of ids under a name
    of its own and reports it only when complete, so files of lost or repeated
    tasks are never read. The manifest ``(file, first_id, documents, ids)`` is
    kept as Parquet in ``<folder>/manifest``. Null texts count as empty.
    """
    path = tokenizer_file(tokenizer)

    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, writer, first, docs_, ids_ = batch_encoder(path), None, None, 0, 0
        for batch in batches:
            for doc, found in zip(batch["doc_id"], encode(batch["text"])):
                if writer is None:
                    store, base = fs.FileSystem.from_uri(folder)
                    name, first = f"{uuid.uuid4().hex}.tokens.zst", doc
                    store.create_dir(base)
                    out = store.open_output_stream(posixpath.join(base, name), compression=None)
                    writer = TokenFileWriter(out)
                ids = np.append(found, np.uint32(end_id))
                writer.add(doc, ids)
                docs_, ids_ = docs_ + 1, ids_ + len(ids)
        if writer:
            writer.close()
            out.close()
            yield pd.DataFrame({"file": [name], "first_id": [first], "documents": [docs_], "ids": [ids_]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(write, MANIFEST).write.parquet(posixpath.join(folder, "manifest"))
    return docs.sparkSession.read.schema(MANIFEST).parquet(posixpath.join(folder, "manifest"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` per document, from the files' own bytes.

    ``start`` counts the ids of all documents before it, over all files.
    """
    manifest = spark.read.schema(MANIFEST).parquet(posixpath.join(folder, "manifest"))
    before = Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    files = manifest.withColumn("before", F.coalesce(F.sum("ids").over(before), F.lit(0)))
    files = files.repartition(max(manifest.count(), 1), "file")  # a given number, or Spark puts so few rows into one task

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch["file"], batch["before"]):
                with store.open_input_file(posixpath.join(base, name)) as source:
                    reader = TokenFileReader(source)
                    crc = [zlib.crc32(ids) for _, ids in reader]
                    yield pd.DataFrame({"doc_id": reader.doc_ids, "n_tokens": reader.counts, "ids_crc32": crc,
                                        "start": start + np.cumsum(reader.counts) - reader.counts})

    return files.mapInPandas(read, "doc_id bigint, n_tokens bigint, ids_crc32 bigint, start bigint").select(
        "doc_id", "start", "n_tokens", "ids_crc32")
