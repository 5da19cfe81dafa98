"""Which ids of two tokenizers stand for the same bytes, counted over a corpus.

Both tokenizations of a text are cut into groups where tokens of both end. Most
groups are one token of each, which then hold the same bytes. For these a map
from the first vocabulary to the second is made beforehand, and their counts fit
in an array as long as the first vocabulary. Only other pairs of ids are
shuffled, each once per chunk of documents, so a pair that is in every text is as
cheap as any other.

Neither vocabulary has tokens that go on across the border between a word and the
white space behind it, so texts are aligned by words, and each Python worker keeps
the words that it has seen. Vocabularies without that property take whole texts.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tokens import cut_texts, gather, tokenizer_file
from quarry.session import scratch_path

_KEEP_CHARS, _KEEP = 40, 500_000
_CHUNK_LINKS = 4_000_000
#: So many texts, cut into words so many bytes at a time, and so many new words are worked on together.
_TEXTS, _BATCH_BYTES, _TOGETHER = 500, 1 << 21, 5_000
_NEW = object()
_SPACE = "▁"


def piece_file(path: str | None = None) -> str:
    """``path``, or the piece vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def byte_of_char() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones themselves, others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}


class Aligner:
    """Aligns texts of a byte-level tokenizer (``a``) and a piece model (``b``)."""

    def __init__(self, a_path: str, b_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # one task, one core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(a_path)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=b_path)
        chars, added = byte_of_char(), {i: str(t.content) for i, t in self.a.get_added_tokens_decoder().items()}
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = added[i].encode() if i in added else bytes(chars[c] for c in token)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace(_SPACE, " ").encode()
                        for i, p in enumerate(pieces)]
        self.by_words = not any(re.search(rf"[^{_SPACE}\n][{_SPACE}\n]|{_SPACE}\n", p) for p in pieces)
        self.space = self.b.piece_to_id(_SPACE)
        numbers = {b: i for i, b in reversed([*enumerate(self.b_bytes)]) if not (self.b.is_control(i) or self.b.is_unknown(i))}
        #: For each id of ``a``, the id of ``b`` with the same bytes, or -1.
        self.same = [numbers.get(b, -1) for b in self.a_bytes]
        self.known: dict[str, tuple[bytes, bytes, bytes] | None] = {}

    def _encode(self, units: list[str]) -> Iterator[tuple[str, list[int], list[int]]]:
        """Ids of both for units that begin with a space or line feed."""
        a = self.a.encode_batch_fast(units, add_special_tokens=False)
        # b puts a space before each text: it stands for the unit's own, or is dropped again
        b = self.b.encode([u[1:] if u[0] == " " else u for u in units], num_threads=1)
        for unit, x, y in zip(units, a, b):
            yield unit, x.ids, [self.space] if unit == " " else y if unit[0] == " " else y[1:]

    def _align(self, unit: str, a: list[int], b: list[int]) -> tuple[bytes, bytes, bytes] | None:
        """Counts (tokens of both, groups), links and written groups of a unit; None if either changes its bytes.

        A link between ids with the same bytes is ``-1 - a``, any other ``a << 32 | b``.
        """
        same, whole = self.same, unit.encode()
        if len(a) == len(b) and all(same[x] == y for x, y in zip(a, b)):
            if b"".join([self.a_bytes[x] for x in a]) != whole:
                return None
            return (array("q", [len(a)] * 3).tobytes(), array("q", [~x for x in a]).tobytes(),
                    ";".join([f"{x}|{y}" for x, y in zip(a, b)]).encode())
        a_bytes, b_bytes = [self.a_bytes[x] for x in a], [self.b_bytes[y] for y in b]
        if b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            return None
        links, groups = [], []
        i = j = first_i = first_j = 0
        end_a, end_b = len(a_bytes[0]), len(b_bytes[0])
        while True:
            links.append(~a[i] if same[a[i]] == b[j] else a[i] << 32 | b[j])
            step_a, step_b = end_a <= end_b, end_b <= end_a
            i, j = i + step_a, j + step_b
            if step_a and step_b:
                groups.append(f"{','.join(map(str, a[first_i:i]))}|{','.join(map(str, b[first_j:j]))}")
                if i == len(a):
                    break
                first_i, first_j = i, j
            end_a += len(a_bytes[i]) if step_a else 0
            end_b += len(b_bytes[j]) if step_b else 0
        return array("q", [len(a), len(b), len(groups)]).tobytes(), array("q", links).tobytes(), ";".join(groups).encode()

    def _aligned(self, units: list[str]) -> list[tuple[bytes, bytes, bytes] | None]:
        """Every unit aligned; only those not seen before are encoded."""
        known, found = self.known, [self.known.get(u, _NEW) for u in units]
        new = [i for i, x in enumerate(found) if x is _NEW]
        for at in range(0, len(new), _TOGETHER):
            some = new[at:at + _TOGETHER]
            for i, (u, a, b) in zip(some, self._encode([units[i] for i in some])):
                found[i] = self._align(u, a, b)
                if len(known) < _KEEP and len(u) <= _KEEP_CHARS:
                    known[u] = found[i]
        return found

    def align(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, bytes] | None]:
        """As :meth:`_align`, for whole texts with a space before each; None also for null and empty texts."""
        spaced = [" " + t if t else None for t in texts]
        for units, numbers, begins in cut_texts(spaced, words=self.by_words, size=_BATCH_BYTES):
            parts = self._aligned(units)
            kept = np.array([x is not None for x in parts], bool)
            counts, links, groups = zip(*(x or (bytes(24), b"", b"") for x in parts)) if parts else ((), (), ())
            counts = np.frombuffer(b"".join(counts), np.int64).reshape(-1, 3)
            sizes = np.fromiter(map(len, links), np.int64, len(links)) // 8
            links, at = gather(np.frombuffer(b"".join(links), np.int64), sizes, numbers)
            for first, last in zip(begins.tolist(), begins[1:].tolist()):
                own = numbers[first:last]
                if first == last or not kept[own].all():
                    yield None
                else:
                    yield counts[own].sum(axis=0), links[at[first]:at[last]], b";".join([groups[i] for i in own.tolist()])


@functools.lru_cache(maxsize=1)
def aligner(a_path: str, b_path: str) -> Aligner:
    return Aligner(a_path, b_path)


_SCHEMA = pa.schema([("chunk", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                     ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()),
                     ("links", pa.binary()), ("times", pa.binary()),
                     ("a", pa.int32()), ("b", pa.int32()), ("place", pa.int32()), ("docs", pa.int64())])
_DDL = ("chunk bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
        "links binary, times binary, a int, b int, place int, docs bigint")


def _table(**columns) -> pa.RecordBatch:
    """A batch of the given columns, the others null."""
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in _SCHEMA], schema=_SCHEMA)


def _align_chunks(a_path: str, b_path: str):
    """Align the documents of a task and number the irregular pairs of each chunk of them.

    Gives a row for every document, whose ``links`` name pairs by their number in
    the chunk or, below 0, by their id in the first vocabulary; a row for every
    irregular pair of a chunk with the number of its documents; and a row without
    ``chunk`` for every id that was linked to the one with the same bytes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(a_path, b_path)
        regular = np.zeros(len(tool.same), np.int64)
        chunk, rows, found, held = TaskContext.get().partitionId() << 32, [], [], 0

        def close() -> Iterator[pa.RecordBatch]:
            links = np.concatenate([x for x, _ in found]) if found else np.empty(0, np.int64)
            own = links < 0
            regular[:] += np.bincount(~links[own], minlength=len(regular))
            pairs, at, docs = np.unique(links[~own], return_inverse=True, return_counts=True)
            short = np.empty(len(links), np.int32)
            short[own], short[~own] = links[own], at
            ends = np.cumsum([len(x) for x, _ in found])
            columns = dict(zip(("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"), zip(*rows)))
            yield _table(chunk=np.full(len(rows), chunk), **columns, links=[x.tobytes() for x in np.split(short, ends[:-1])],
                         times=[x.astype(np.int32).tobytes() for _, x in found])
            yield _table(chunk=np.full(len(pairs), chunk), a=pairs >> 32, b=pairs & 0xFFFFFFFF, place=np.arange(len(pairs)),
                         docs=docs)

        for batch in batches:
            some = (batch.column(1).slice(at, _TEXTS).to_pylist() for at in range(0, batch.num_rows, _TEXTS))
            for doc, aligned in zip(batch.column(0).to_pylist(), itertools.chain.from_iterable(map(tool.align, some))):
                if aligned is None:
                    rows.append((doc, 0, 0, 0, 0, ""))
                    found.append((np.empty(0, np.int64), np.empty(0, np.int64)))
                else:
                    counts, links, groups = aligned
                    rows.append((doc, *counts.tolist(), len(links), hashlib.sha256(groups).hexdigest()))
                    found.append(np.unique(links, return_counts=True))
                held += len(found[-1][0]) + 50
                if held > _CHUNK_LINKS:
                    yield from close()
                    chunk, rows, found, held = chunk + 1, [], [], 0
        if rows:
            yield from close()
        seen = np.flatnonzero(regular)
        yield _table(a=seen, b=[tool.same[i] for i in seen], docs=regular[seen])
    return run


def align_tokenizers(docs: DataFrame, a_path: str | None = None, b_path: str | None = None
                     ) -> tuple[DataFrame, DataFrame]:
    """Align both tokenizations of every text; give ``(documents, pairs)``.

    ``pairs`` has ``(a, b, docs)``: linked ids and how many documents link them.
    Tokens are linked if they share a byte of the text. ``documents`` has one row
    for every row of ``docs``: ``doc_id``, the numbers ``n_a`` and ``n_b`` of
    tokens, ``n_groups`` and ``n_links``; ``n_best``, the links that no other pair
    with the same ``a`` has in more documents; ``count_sum``, the documents of each
    link's pair added up; and ``groups_sha256``, the hash of all groups written as
    ``a1,a2|b1;a3|b2,b3``. The first vocabulary is byte-level and encodes the text
    with a space before it; the second is a piece model that puts it there itself.
    Texts that are null, empty or changed by either tokenizer have no tokens:
    their numbers are 0 and the hash is ''. Only ``doc_id`` and ``text`` are read.
    """
    spark, a_path, b_path = docs.sparkSession, tokenizer_file(a_path), piece_file(b_path)
    folder = scratch_path(spark, "alignment")
    docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_align_chunks(a_path, b_path), _DDL).write.option(
        "compression", "zstd").parquet(f"{folder}/aligned")
    aligned = spark.read.parquet(f"{folder}/aligned")
    irregular = aligned.filter("place is not null").select(F.col("chunk").alias("of"), "a", "b", "place", "docs")
    irregular.groupBy("a", "b").agg(F.sum("docs").alias("docs")).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    regular = aligned.filter("chunk is null").groupBy("a", "b").agg(F.sum("docs").alias("docs"))

    # as long as the first vocabulary, however many documents there are
    tool = aligner(a_path, b_path)
    same, best = np.zeros(len(tool.same), np.int64), np.zeros(len(tool.same), np.int64)
    for frame, out in ((regular, same), (pairs.groupBy("a").agg(F.max("docs").alias("docs")), best)):
        rows = frame.toPandas()
        out[rows["a"].to_numpy(int)] = rows["docs"]
    shared = spark.sparkContext.broadcast((same, np.maximum(same, best)))

    def total(documents: pa.Table, counts: pa.Table) -> pa.Table:
        same, best = shared.value
        docs_of, top = np.zeros(counts.num_rows, np.int64), np.zeros(counts.num_rows, bool)
        place, n = counts["place"].to_numpy(), counts["docs"].to_numpy()
        docs_of[place], top[place] = n, n == best[counts["a"].to_numpy()]
        n_best, count_sum = [], []
        for links, times in zip(documents["links"], documents["times"]):
            links, times = np.frombuffer(links.as_py(), np.int32), np.frombuffer(times.as_py(), np.int32)
            own = links < 0
            ids, own_times, links, times = ~links[own], times[own], links[~own], times[~own]
            n_best.append(int(own_times[same[ids] == best[ids]].sum() + times[top[links]].sum()))
            count_sum.append(int(own_times @ same[ids] + times @ docs_of[links]))
        kept = documents.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
        return kept.append_column("n_best", pa.array(n_best, pa.int64())).append_column(
            "count_sum", pa.array(count_sum, pa.int64())).append_column("groups_sha256", documents["groups_sha256"])

    counts = irregular.drop("docs").join(pairs, ["a", "b"]).select("of", "place", "a", "docs")
    documents = aligned.filter("n_a is not null").drop("a", "b", "place", "docs").groupBy("chunk").cogroup(
        counts.groupBy("of")).applyInArrow(total, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
                                                     "n_best bigint, count_sum bigint, groups_sha256 string")
    return documents, pairs.unionByName(regular)
