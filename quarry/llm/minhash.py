"""Near-duplicate documents by ProbMinHash signatures, banding and verification.

ProbMinHash (Ertl, 2020) estimates the probability Jaccard similarity of
weighted sets. Every shingle is a Poisson process whose rate is its weight; each
arrival goes to a register, and a register keeps the shingle that arrives first.
A shingle stops as soon as its next arrival is later than everything kept, and
so most need only one or two arrivals.

Documents that share a band of registers are candidates. Candidates are linked
if the Jaccard similarity of their shingle sets reaches the threshold. No band
is expanded into all its pairs: first each document is held against the band's
smallest id. What is linked then needs no more comparing, and only documents
outside the band's largest class meet those of the other classes. This finds
the same classes as comparing all pairs of a band.

That second comparison first holds bitmaps of the sets against each other
(Sandes et al., 2020). Two bitmaps never differ in more bits than their sets do in
shingles, so pairs that differ in too many are no links and never leave the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import connected_components
from quarry.session import checkpoint_dir

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: 64-bit words of a set's bitmap. Sets far larger than its 1,024 bits are told apart by their shingles only.
_BITMAP_WORDS = 16


def _mix(x: np.ndarray) -> np.ndarray:
    """The finaliser of the splitmix64 generator: well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words, and where each text's begin (one more entry than texts).

    Words are lower-cased and end at white space. A shorter text is one
    shingle; one without words has none.
    """
    split = [text.lower().split() if text else [] for text in texts]
    counts = np.array([len(x) for x in split])
    flat = np.array([w for x in split for w in x] or [""], dtype=object)
    hashes = pd.util.hash_array(flat, categorize=False)[:counts.sum()]
    rolled = np.zeros(len(hashes), dtype=np.uint64)
    ends = np.cumsum(counts)
    left = np.repeat(ends, counts) - np.arange(len(hashes))  # words from here to the end of the text
    for k in range(words):
        moved = np.zeros(len(hashes), dtype=np.uint64)
        moved[:len(hashes) - k] = hashes[k:]
        rolled = rolled * _STEP + np.where(left > k, moved, np.uint64(0))
    first = np.repeat(ends - counts, counts) == np.arange(len(hashes))
    kept = (left >= words) | first
    sizes = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    return _mix(rolled[kept]), np.concatenate([[0], np.cumsum(sizes)])


def prob_minhash(items: np.ndarray, weights: np.ndarray, owner: np.ndarray, sets: int, registers: int) -> np.ndarray:
    """Signatures ``(sets, registers)`` of weighted sets; ``owner`` has the set of each item.

    An item visits every register once at most, in an order fixed by its hash,
    at the times of a Poisson process that skips registers visited before.
    ``registers`` must be a power of two. An empty set has zeros.
    """
    times = np.full(sets * registers, np.inf)
    kept = np.zeros(sets * registers, dtype=np.uint64)
    clock, place = np.zeros(len(items)), _mix(items + np.uint64(1))
    stride = _mix(items + np.uint64(2)) | np.uint64(1)
    base = owner.astype(np.int64) * registers
    for k in range(registers):
        uniform = ((_mix(items + np.uint64((k + 3) * int(_STEP) % (1 << 64))) >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)
        clock = clock - np.log(uniform) * registers / (weights * (registers - k))
        slot = base + (place & np.uint64(registers - 1)).astype(np.int64)
        np.minimum.at(times, slot, clock)
        won = times[slot] == clock
        kept[slot[won]] = items[won]
        latest = times.reshape(sets, registers).max(axis=1)
        go = clock < latest[base // registers]
        if not go.any():
            break
        items, weights, base, clock, stride = items[go], weights[go], base[go], clock[go], stride[go]
        place = place[go] + stride
    return kept.reshape(sets, registers)


def bands_of(texts: list[str | None], words: int, registers: int, rows: int) -> list[np.ndarray]:
    """Hashes of the bands of ``rows`` registers for each text; none for a text without words.

    A text has the bands of its plain set of shingles, whose registers agree as
    often as the sets are similar. One that repeats shingles also has those of
    the set weighted by ``1 + log(count)``.
    """
    hashes, at = shingles(texts, words)
    found = [np.unique(hashes[a:b], return_counts=True) for a, b in zip(at, at[1:])]

    def bands(chosen: list[int], weigh: bool) -> np.ndarray:
        owner = np.repeat(np.arange(len(chosen)), [len(found[i][0]) for i in chosen])
        counts = np.concatenate([found[i][1] for i in chosen])
        signature = prob_minhash(np.concatenate([found[i][0] for i in chosen]), 1 + np.log(counts) if weigh else np.ones(len(counts)),
                                 owner, len(chosen), registers)
        band = np.zeros((len(chosen), registers // rows), dtype=np.uint64) + np.arange(registers // rows, dtype=np.uint64)
        for r in range(rows):
            band = _mix(band * _STEP + signature[:, r::rows])
        return band.view(np.int64)

    out = [np.empty(0, np.int64)] * len(texts)
    for weigh in (False, True):
        chosen = [i for i, (_, n) in enumerate(found) if len(n) and (not weigh or n.max() > 1)]
        for i, band in zip(chosen, bands(chosen, weigh) if chosen else []):
            out[i] = np.union1d(out[i], band)
    return out


def parity_bitmap(items: np.ndarray) -> np.ndarray:
    """A set of 32-bit hashes as ``_BITMAP_WORDS`` signed words; a bit is on if an odd number of items falls on it."""
    bits = np.bincount(items % (64 * _BITMAP_WORDS), minlength=64 * _BITMAP_WORDS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8, registers: int = 64, rows: int = 4
                    ) -> DataFrame:
    """``(doc_id, class_id)``: documents of one class are linked by similarities of ``threshold`` or more.

    The class id is the smallest ``doc_id`` of the class. Equal texts, empty
    ones included, are of one class; a document with null text is alone in its
    own. Repeated rows stay repeated. Texts are told apart by their content, so
    different ones may share a ``doc_id``, and each row gets the class of its own
    text; a class without any ``doc_id`` has none either. With 16 bands of 4 registers, a pair at
    0.8 is missed with a probability of 0.0002, a more similar one less often,
    however often either text repeats a passage.
    """
    checkpoint_dir(docs.sparkSession)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.iloc[i:i + 256]
                yield pd.DataFrame({"doc_id": part["doc_id"], "copy": part["copy"],
                                    "bands": bands_of(part["text"].tolist(), words, registers, rows)})

    signed = docs.select("doc_id", F.md5("text").alias("copy"), "text").mapInPandas(
        sign, "doc_id bigint, copy string, bands array<bigint>").checkpoint()
    texts = signed.filter("copy is not null").groupBy("copy").agg(
        F.min("doc_id").alias("first"), F.any_value("bands").alias("bands"))
    # Ids follow doc_id, so a band is held against its earliest document, most often the one that others were made from.
    texts = texts.repartitionByRange("first", "copy").sortWithinPartitions("first", "copy").withColumn(
        "id", F.monotonically_increasing_id()).checkpoint()
    banded = texts.select("id", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("id").alias("a"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    banded = banded.join(heads, "band").select("band", "id", "a").checkpoint()
    members = banded.select("id").distinct()

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.iloc[i:i + 256]
                hashes, at = shingles(part["text"].tolist(), words)
                short = (hashes >> np.uint64(32)).astype("<u4")
                found = [np.unique(short[a:b]) for a, b in zip(at, at[1:])]
                yield pd.DataFrame({"id": part["id"], "items": [x.tobytes() for x in found],
                                    "size": [len(x) for x in found], "bitmap": [parity_bitmap(x) for x in found]})

    chosen = texts.select("id", "first", F.col("copy").alias("wanted")).join(members, "id")
    one_each = F.col("doc_id").eqNullSafe(F.col("first")) & (F.md5("text") == F.col("wanted"))
    items = docs.select("doc_id", "text").join(chosen, one_each).select("id", "text").dropDuplicates(["id"]).mapInPandas(sets, "id bigint, items binary, size int, bitmap array<bigint>").checkpoint()

    def linked(pairs: DataFrame) -> DataFrame:
        def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                keep = []
                for x, y in zip(batch["x"], batch["y"]):
                    x, y = np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")
                    if min(len(x), len(y)) < threshold * max(len(x), len(y)):
                        keep.append(False)
                        continue
                    both = np.concatenate([x, y])
                    both.sort()
                    shared = int((both[1:] == both[:-1]).sum())
                    keep.append(shared >= threshold * (len(both) - shared))
                yield batch.loc[keep, ["src", "dst"]]

        x = items.select(F.col("id").alias("src"), F.col("items").alias("x"))
        y = items.select(F.col("id").alias("dst"), F.col("items").alias("y"))
        return pairs.join(x, "src").join(y, "dst").mapInPandas(verify, "src bigint, dst bigint")

    tried = banded.filter("id != a").select(F.col("a").alias("src"), F.col("id").alias("dst")).distinct()
    links = linked(tried).checkpoint()
    classes = connected_components(members, links).checkpoint()
    sized = classes.join(items.select("id", "size", "bitmap"), "id")
    placed = banded.select("band", "id").join(sized, "id")
    largest = placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("band").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.count(F.lit(1)).alias("classes"))
    open_bands = placed.join(largest.filter("classes > 1"), "band")
    rest = open_bands.filter("component != main").select(
        "band", F.col("id").alias("i"), F.col("component").alias("c"), F.col("size").alias("n"), F.col("bitmap").alias("m"))
    differing = sum(F.bit_count(F.col("m")[k].bitwiseXOR(F.col("bitmap")[k])) for k in range(_BITMAP_WORDS))
    close = (F.least("n", "size") >= threshold * F.greatest("n", "size")) & (
        differing * (1 + threshold) <= (F.col("n") + F.col("size")) * (1 - threshold) + 1e-6)
    missing = rest.join(open_bands, "band").filter((F.col("c") != F.col("component")) & close).select(
        F.least("i", "id").alias("src"), F.greatest("i", "id").alias("dst")).distinct().join(
        tried, ["src", "dst"], "left_anti")
    more = linked(missing).checkpoint()
    if not more.isEmpty():
        classes = connected_components(members, links.unionByName(more))
    firsts = texts.select("copy", "id", "first")
    lowest = classes.join(firsts, "id").groupBy("component").agg(F.min("first").alias("class_id"))
    names = firsts.join(classes.join(lowest, "component").select("id", "class_id"), "id", "left").select(
        "copy", F.coalesce("class_id", "first").alias("class_id"))
    return signed.select("doc_id", "copy").join(names, "copy", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
