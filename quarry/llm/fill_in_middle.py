"""Fill-in-the-middle training texts by a piece table.

A document is a list of pieces, each a span of an immutable buffer: the text
itself or the sentinels. Cutting splits a piece, an arrangement orders pieces
anew and puts sentinels between them, and the inverse order gives the text back.
Hashes read the spans one after another, so no text is copied until it is written.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SENTINELS = PREFIX + SUFFIX + MIDDLE
#: The order of the text's parts in each form: 0 is the prefix, 1 the middle, 2 the suffix.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
_MARK = {0: (0, 3), 2: (3, 6), 1: (6, 9)}  # where the sentinel of each part lies in SENTINELS
_BATCH_BYTES = 32 << 20


@dataclass(frozen=True)
class PieceTable:
    """Spans ``(buffer, start, end)`` over immutable buffers; together they are the document."""

    buffers: tuple[bytes, ...]
    pieces: tuple[tuple[int, int, int], ...]

    @classmethod
    def of(cls, text: bytes) -> PieceTable:
        return cls((text, SENTINELS), ((0, 0, len(text)),))

    def cut(self, *places: int) -> PieceTable:
        """Split pieces at ascending places, counted in bytes from the document's start; equal places give an empty piece."""
        out, left, begin = [], list(places), 0
        for buffer, start, end in self.pieces:
            length = end - start
            while left and left[0] <= begin + length:
                at = start + left.pop(0) - begin
                out.append((buffer, start, at))
                begin, start, length = begin + at - start, at, end - at
            out.append((buffer, start, end))
            begin += length
        return PieceTable(self.buffers, tuple(out))

    def arrange(self, order: tuple[int, ...]) -> PieceTable:
        """Pieces in another order, each behind its sentinel."""
        return PieceTable(self.buffers, tuple(p for i in order for p in ((1, *_MARK[i]), self.pieces[i])))

    def restore(self, order: tuple[int, ...]) -> PieceTable:
        """Undo :meth:`arrange`: drop the sentinels and put the pieces back."""
        return PieceTable(self.buffers, tuple(self.pieces[2 * order.index(i) + 1] for i in range(len(order))))

    def spans(self) -> Iterator[memoryview]:
        return (memoryview(self.buffers[buffer])[start:end] for buffer, start, end in self.pieces)

    def text(self) -> bytes:
        return b"".join(self.spans())

    def sha256(self) -> str:
        found = hashlib.sha256()
        for span in self.spans():
            found.update(span)
        return found.hexdigest()


def unit_starts(text: bytes) -> np.ndarray:
    """Where units begin in UTF-8 text: a run of letters A to Z and a to z, or any other single character."""
    b = np.frombuffer(text, np.uint8)
    letter = (b | 32) - np.uint8(97) < 26
    begins = (b & 0xC0) != 0x80
    begins[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(begins)


def _chars(text: bytes, start: int, end: int) -> int:
    return int(np.count_nonzero((np.frombuffer(text, np.uint8)[start:end] & 0xC0) != 0x80))


def choose(doc_id: int | None, text: bytes, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20
           ) -> tuple[int, str, PieceTable]:
    """The number of units, the form and the arranged document; the same id, text and seed always give the same.

    A plain document is as it was. So are empty texts and those that hold a sentinel.
    """
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    h1, h2, h3, h4 = np.frombuffer(digest[:16], ">u4").tolist()
    starts = unit_starts(text)
    n, table = len(starts), PieceTable.of(text)
    if not text or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)) or h3 % 100 >= 100 - plain_percent:
        return n, "plain", table
    form = "spm" if h4 % 100 < spm_percent else "psm"
    places = sorted((h1 % (n + 1), h2 % (n + 1)))
    return n, form, table.cut(*(int(starts[p]) if p < n else len(text) for p in places)).arrange(ORDERS[form])


def parse(output: bytes, form: str) -> PieceTable:
    """The original document as spans of an output text, found by its sentinels."""
    if form == "plain":
        return PieceTable.of(output)
    order = ORDERS[form]
    marks = [SENTINELS[slice(*_MARK[i])] for i in order]
    second = output.index(marks[1], 3)
    third = output.index(marks[2], second + 3)
    return PieceTable.of(output).cut(3, second, second + 3, third, third + 3).restore(order)


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output, output_sha256)``, one row for every row of ``docs``.

    Prefix and middle end at places drawn by a hash of ``seed`` and ``doc_id``
    among the text's ``n`` units. ``output`` is the text itself (form ``plain``,
    with null lengths), prefix, suffix and middle (``psm``) or suffix, prefix and
    middle (``spm``), each behind its sentinel. A null text counts as empty, a
    null id as an empty one. Only ``doc_id`` and ``text`` are read.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                        ("middle_chars", pa.int64()), ("output", pa.binary()), ("output_sha256", pa.string())])

    def arranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or b""
                n, form, table = choose(doc, text, seed, plain_percent, spm_percent)
                parts = {p: i for i, p in enumerate(ORDERS.get(form, ()))}
                chars = [_chars(text, *table.pieces[2 * parts[i] + 1][1:]) if parts else None for i in (0, 1)]
                rows.append((doc, n, form, *chars, table.text(), table.sha256()))
                size += len(text)
                if size > _BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(
        arranged, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output binary, "
                  "output_sha256 string").withColumn("output", F.col("output").cast("string"))


def original_text(output: Column, form: Column) -> Column:
    """The text from which :func:`fill_in_middle` made ``output``."""
    @F.pandas_udf("binary")
    def restored(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([parse(o, f).text() for o, f in zip(outputs, forms)], dtype=object)

    return restored(output.cast("binary"), form).cast("string")
