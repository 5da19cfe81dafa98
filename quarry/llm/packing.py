"""Pack documents into sequences of one length by shortest-pack-first over the length histogram.

A document longer than a sequence fills whole sequences first; only what is
left over needs packing. There are at most ``length - 1`` different lengths of
such rests, so packing works on their histogram (Krell et al., 2021): from the
longest length to the shortest, each joins the pack that is filled least and
still has room, with counts in place of single documents. The outcome is a
short table of packing patterns. Documents find their place in it by their
rank among the rests of equal length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tokens import batch_encoder, tokenizer_file
from quarry.operators.ranking import running_totals

PIECE = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


def shortest_pack_first(histogram: dict[int, int], length: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Patterns ``(count, [(piece length, pieces of it in a pack), ...])`` that place every piece once.

    Piece lengths run from 1 to ``length``. Of packs with room, the one filled
    least comes first. Pieces of one length spread over the packs of a pattern
    as evenly as whole numbers allow, each pack taking what fits at most.
    """
    room: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}  # free places: patterns
    for size in sorted(histogram, reverse=True):
        left = histogram[size]
        for free in sorted((r for r in room if r >= size), reverse=True):
            patterns, room[free] = room[free], []
            while patterns and left:
                count, items = patterns.pop()
                each = min(free // size, max(1, left // count))
                used = min(count, left // each)
                if used < count:
                    patterns.append((count - used, items))
                room.setdefault(free - each * size, []).append((used, [*items, (size, each)]))
                left -= used * each
            room[free].extend(patterns)
            if not left:
                break
        if left:
            each = length // size
            if left >= each:
                room.setdefault(length - each * size, []).append((left // each, [(size, each)]))
            if left % each:
                room.setdefault(length - left % each * size, []).append((1, [(size, left % each)]))
    return [pattern for patterns in room.values() for pattern in patterns]


def pattern_slots(patterns: list[tuple[int, list[tuple[int, int]]]]) -> Iterator[tuple[int, int, int, int, int, int]]:
    """``(length, from_rank, to_rank, first_pack, offset, each)``: which packs the ranks of a length fill.

    Ranks from ``from_rank`` up to but not including ``to_rank`` go to packs
    from ``first_pack`` on, ``each`` to a pack, side by side from ``offset``.
    """
    pack, ranks = 0, {}
    for count, items in patterns:
        offset = 0
        for size, each in items:
            rank = ranks.get(size, 0)
            yield size, rank, rank + count * each, pack, offset, each
            ranks[size] = rank + count * each
            offset += size * each
        pack += count


def pack_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``start`` and a ``length`` of at most ``length``.

    Sequences of one full piece come last. The histogram has ``length`` rows at
    most, and so the driver packs it; the pattern table is bounded alike.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    full = counts.pop(length, 0)
    patterns = shortest_pack_first(counts, length)
    packs = sum(count for count, _ in patterns)
    slots = [*pattern_slots(patterns), *([(length, 0, full, packs, 0, 1)] if full else [])]
    table = pieces.sparkSession.createDataFrame(
        slots, "slot_length bigint, from_rank bigint, to_rank bigint, first_pack bigint, first_offset bigint, each bigint")
    ranked = running_totals(pieces, ["length"], [F.col("doc_id"), F.col("start")], position="__rank")
    rank = F.col("__rank") - 1
    place = rank - F.col("from_rank")
    return ranked.join(F.broadcast(table), (F.col("length") == F.col("slot_length")) & (rank >= F.col("from_rank"))
                       & (rank < F.col("to_rank"))).select(
        *pieces.columns, (F.col("first_pack") + F.floor(place / F.col("each"))).alias("sequence_id"),
        (F.col("first_offset") + place % F.col("each") * F.col("length")).alias("offset"))


def token_pieces(docs: DataFrame, length: int, end_id: int, tokenizer: str | None = None) -> DataFrame:
    """One row per piece of a document's ids: whole sequences first, then the rest. Null texts count as empty."""
    path = tokenizer_file(tokenizer)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = batch_encoder(path)
        columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
        for batch in batches:
            rows = []
            for doc, found in zip(batch["doc_id"], encode(batch["text"])):
                ids = np.append(found, np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), length):
                    piece = ids[start:start + length]
                    rows.append((doc, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            yield pd.DataFrame(rows, columns=columns)

    return docs.select("doc_id", "text").mapInPandas(cut, PIECE)


def pack_documents(docs: DataFrame, length: int = 2048, end_id: int = 1, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of ``length`` tokens.

    Returns ``(doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset)``. Every document ends with ``end_id``, so an empty or null text
    still is one token long. A repeated row is packed again.
    """
    return pack_pieces(token_pieces(docs, length, end_id, tokenizer).checkpoint(), length)
