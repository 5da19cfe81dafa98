"""Delete runs of lines and sentences that occurred before, found by winnowing over their hashes.

Winnowing runs twice, over lines and over the sentences within them, so that a
passage is found inside longer lines too. What follows holds for both.

A gram is the shortest run of lines from a given line on that holds
``gram_words`` words. Of the grams that begin within one window (the shortest
run of lines with ``window_words`` words) the one with the smallest hash is a
fingerprint, the rightmost of equals. So a repeated line with as many words as
gram and window need always is a fingerprint in every document, and so is some
gram of every repeated run with as many words as both together.

Each fingerprint is joined with its first occurrence in the order of
``(doc_id, sentence)``, and the match extends both ways over equal sentences. The
later run is deleted. A deleted sentence always has an equal earlier one, and so
the first copy of every sentence stays. Of a passage that begins or ends within a
sentence, that sentence stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import scratch_path


#: Where a line is cut into sentences: behind their end marks, before white space that more text follows.
SENTENCE_END = r"(?<=[.!?])(?=\s+\S)|(?<=[\u3002\uff01\uff1f])(?=\s*\S)"


def sentences(line: Column) -> Column:
    """The sentences of a line; joined they give the line."""
    return F.split(line, SENTENCE_END)


def _reach(words: np.ndarray, stops: np.ndarray, least: int) -> np.ndarray:
    """For each line, one past the last line of the shortest run with ``least`` words; 0 if its text ends first.

    ``stops`` is one past the last line of the text that each line belongs to.
    """
    upto = np.concatenate([[0], np.cumsum(words)])
    end = np.searchsorted(upto, upto[:-1] + max(least, 1))
    return np.where(end <= stops, end, 0)


def line_fingerprints(hashes: np.ndarray, words: np.ndarray, gram_words: int, window_words: int,
                      sizes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Gram hashes and first lines of all window minima; hashes are 64-bit numbers, one per line.

    ``sizes`` has the numbers of lines of several texts, whose lines follow each
    other; no gram and no window leaves its text.
    """
    n = len(hashes)
    stops = np.full(n, n) if sizes is None else np.repeat(np.cumsum(sizes), sizes)
    ends, windows = _reach(words, stops, gram_words), _reach(words, stops, window_words)
    starts = np.flatnonzero((ends > 0) & (words > 0))
    if not len(starts):
        return np.empty(0, np.int64), starts
    # mix in the first line of every gram, then the second of those that have one, and so on
    grams, length = np.zeros(len(starts), np.uint64), ends[starts] - starts
    mixed = hashes.astype(np.int64).view(np.uint64)
    for place in range(int(length.max())):
        longer = np.flatnonzero(length > place)
        part = (mixed[starts[longer] + place] + np.uint64(place + 1)) * np.uint64(0x9E3779B97F4A7C15)
        grams[longer] = (grams[longer] ^ (part ^ (part >> np.uint64(29)))) * np.uint64(0xBF58476D1CE4E5B9)
    grams ^= grams >> np.uint64(32)
    # by rank, the smallest hash comes first, and of equal ones the rightmost
    rank = np.empty(len(starts) + 1, np.int64)
    order = np.lexsort((-starts, grams))
    rank[order], rank[-1] = np.arange(len(starts)), len(starts)
    upto = np.searchsorted(starts, np.where(windows[starts] > 0, windows[starts], stops[starts]))
    spans = np.stack([np.arange(len(starts)), upto], axis=1).ravel()
    best = order[np.unique(np.minimum.reduceat(rank, spans)[::2])]
    return grams[best].view(np.int64), starts[best]


def extend_matches(own: np.ndarray, other: np.ndarray, seeds: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs ``(first, end)`` of ``own`` that equal runs of ``other`` around the given pairs of lines."""
    runs, done = [], {}
    for i, j in sorted(seeds):
        if i < done.get(i - j, 0):
            continue
        n = min(len(own) - i, len(other) - j)
        differ = np.flatnonzero(own[i:i + n] != other[j:j + n])
        end = i + (int(differ[0]) if len(differ) else n)
        while i and j and own[i - 1] == other[j - 1]:
            i, j = i - 1, j - 1
        done[i - j] = end
        runs.append((i, end))
    return runs


def _fingerprints(gram_words: int, window_words: int):
    """Fingerprints of whole batches of documents: of their sentences, and of their lines where these hold several."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for by_line in (False, True):
                if by_line:
                    batch = batch.filter(pc.less(pc.list_value_length(batch["line_hashes"]), pc.list_value_length(batch["hashes"])))
                if not batch.num_rows:
                    continue
                hashes, words = (batch[c].flatten().to_numpy(zero_copy_only=False) for c in ("hashes", "words"))
                size = pc.list_value_length(batch["hashes"]).to_numpy(zero_copy_only=False)
                if by_line:
                    per_line = batch["sizes"].flatten().to_numpy(zero_copy_only=False)
                    begin = np.cumsum(per_line) - per_line
                    lines = pc.list_value_length(batch["line_hashes"]).to_numpy(zero_copy_only=False)
                    grams, at = line_fingerprints(batch["line_hashes"].flatten().to_numpy(zero_copy_only=False),
                                                  np.add.reduceat(words, begin), gram_words, window_words, lines)
                    at = begin[at]
                else:
                    grams, at = line_fingerprints(hashes, words, gram_words, window_words, size)
                ends = np.cumsum(size)
                doc = np.searchsorted(ends, at, side="right")
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(doc)), batch["own"].take(pa.array(doc)), pa.array(grams, pa.int64()),
                     pa.array(at - (ends - size)[doc], pa.int32())], names=["doc_id", "own", "gram", "line"])
    return run


#: A document: its id, and a hash of its text, as different texts may share an id.
DOCUMENT = ["doc_id", "own"]


def repeated_lines(docs: DataFrame, gram_words: int = 10, window_words: int = 10) -> DataFrame:
    """``(doc_id, own, repeated)`` for documents with repeated runs; ``repeated`` has a list for each line, with a flag for each sentence.

    Lines end at line feeds. Lines and sentences are equal if they are so without
    the white space around them. ``own`` is a hash of the text: different texts
    that share a ``doc_id`` are documents of their own, and repeated rows are one.
    """
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "lines")
    split = F.split(F.col("text"), "\n")

    def hashed(parts: Column) -> Column:
        return F.transform(parts, lambda x: F.xxhash64(F.btrim(x, F.lit(" \t\n\x0b\f\r"))))

    docs.filter("text is not null").select(
        "doc_id", F.hash("text").alias("own"), hashed(split).alias("line_hashes"), F.transform(split, sentences).alias("parts")).select(
        *DOCUMENT, "line_hashes", F.transform("parts", F.size).alias("sizes"), F.flatten("parts").alias("parts")).select(
        *DOCUMENT, "line_hashes", "sizes", hashed(F.col("parts")).alias("hashes"),
        F.transform("parts", lambda x: F.regexp_count(x, F.lit(r"\S+"))).alias("words")).write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")
    kind = docs.schema["doc_id"].dataType.simpleString()
    lines.mapInArrow(_fingerprints(gram_words, window_words), f"doc_id {kind}, own int, gram bigint, line int").write.parquet(
        f"{folder}/fingerprints")
    found = spark.read.parquet(f"{folder}/fingerprints")
    found.groupBy("gram").agg(F.min(F.struct(*DOCUMENT, "line")).alias("first"), F.count(F.lit(1)).alias("n")).filter(
        "n > 1").write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")
    # fewer than a thousand grams can be that frequent; they are looked up where they are, so no task gets all copies of one
    limit = found.count() / 1_000
    frequent, others = F.broadcast(first.filter(F.col("n") > limit)), first.filter(F.col("n") <= limit)
    later = found.join(frequent, "gram").unionByName(found.join(frequent, "gram", "left_anti").join(others, "gram")).filter(
        F.struct(*DOCUMENT, "line") != F.col("first"))
    seeds = later.groupBy(*DOCUMENT, F.col("first.doc_id").alias("earlier"), F.col("first.own").alias("earlier_own")).agg(
        F.collect_set(F.struct("line", F.col("first.line").alias("at"))).alias("seeds"))
    both = seeds.join(lines.select(F.col("doc_id").alias("earlier"), F.col("own").alias("earlier_own"), F.col("hashes").alias("other")),
                      ["earlier", "earlier_own"]).join(lines.select(*DOCUMENT, "hashes"), DOCUMENT)

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc, own, first, end) for doc, own, hashes, other, pairs in
                    zip(batch["doc_id"], batch["own"], batch["hashes"], batch["other"], batch["seeds"])
                    for first, end in extend_matches(hashes, other, [(p["line"], p["at"]) for p in pairs])]
            yield pd.DataFrame(rows, columns=[*DOCUMENT, "first", "end"])

    runs = both.mapInPandas(extend, f"doc_id {kind}, own int, first int, end int").groupBy(*DOCUMENT).agg(
        F.collect_set(F.struct("first", "end")).alias("runs"))

    @F.pandas_udf("array<array<boolean>>")
    def flags(sizes: pd.Series, runs: pd.Series) -> pd.Series:
        out = []
        for n, spans in zip(sizes, runs):
            edge = np.zeros(n.sum() + 1, dtype=int)
            for span in spans:
                edge[span["first"]] += 1
                edge[span["end"]] -= 1
            out.append([x.tolist() for x in np.split(np.cumsum(edge[:-1]) > 0, np.cumsum(n)[:-1])])
        return pd.Series(out)

    return runs.join(lines.select(*DOCUMENT, "sizes"), DOCUMENT).dropDuplicates(DOCUMENT).select(
        *DOCUMENT, flags("sizes", "runs").alias("repeated"))


def drop_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with repeated runs cut out of ``text``, and ``removed_lines``, the number of lines cut in whole or part.

    A text that only repeats earlier ones becomes empty; a null text stays null. A
    column ``removed_lines`` in ``docs`` is replaced.
    """
    flags = repeated_lines(docs, **options).withColumnsRenamed({"repeated": "__repeated", "own": "__own"})
    docs = docs.drop("removed_lines").withColumn("__own", F.hash("text"))

    def rest(line: Column, repeated: Column) -> Column:
        """What stays of a line; null if nothing does."""
        some = F.array_join(F.filter(sentences(line), lambda x, i: ~F.get(repeated, i)), "")
        return F.when(~F.exists(repeated, lambda x: x), line).when(F.exists(repeated, lambda x: ~x), some)

    kept = F.zip_with(F.split(F.col("text"), "\n"), F.col("__repeated"), rest)
    return docs.join(flags, ["doc_id", "__own"], "left").select(
        *(F.when(F.col("__repeated").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text")
          if c == "text" else F.col(c) for c in docs.columns if c != "__own"),
        F.coalesce(F.size(F.filter("__repeated", lambda x: F.exists(x, lambda y: y))), F.lit(0)).alias("removed_lines"))
