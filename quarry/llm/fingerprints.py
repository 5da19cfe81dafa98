"""Document fingerprints by winnowing, in DataFrame functions only.

Every run of ``gram`` characters is hashed. Of each ``window`` neighbouring
runs the one with the smallest hash is kept, the rightmost of equals, together
with its position. Two texts that share ``window + gram - 1`` characters in a
row therefore share a kept hash, and its positions say where (Schleimer,
Wilkerson and Aiken, 2003).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW = (1 << 32) - 1


def winnow(text: Column, gram: int = 8, window: int = 16) -> Column:
    """The fingerprint as ``array<bigint>``: hash (signed, 32 bits) times 2^32 plus 2^32 - 1 - position.

    Smaller numbers have smaller hashes or, for equal ones, later positions, so
    a window's minimum is the right choice. Positions count code points from 0.
    A text shorter than a gram is one gram, an empty or null text has none. A
    text takes about 100 bytes of memory per character while it is hashed.
    """
    grams = F.when(F.length(text) < gram, F.filter(F.array(text), lambda x: x != "")).otherwise(
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{gram}}}))."), F.lit(1)))
    marks = F.transform(F.coalesce(grams, F.array().cast("array<string>")), lambda x, i: F.shiftleft(
        F.hash(x).cast("bigint"), 32) + (F.lit(_LOW) - i))
    # An element first holds its own mark. Each step doubles the span of marks whose minimum it holds, and the last
    # takes the minimum of four such spans that together are the window.
    span, steps = 1, []
    while span * 4 < window:
        steps.append(min(span, -(-window // 4) - span))
        span += steps[-1]
    further = sorted({min(span * k, window - span) for k in (1, 2, 3)} - {0})

    def choose(kept: Column) -> Column:
        lowest = F.transform(kept, lambda x, i: F.least(x, *(F.get(kept, i + d) for d in further))) if further else kept
        return F.array_distinct(F.slice(lowest, F.lit(1), F.greatest(F.size(kept) - (window - 1), F.lit(1))))

    return F.aggregate(
        F.array(*map(F.lit, steps)).cast("array<int>"), marks,
        lambda kept, step: F.zip_with(kept, F.slice(kept, step + 1, F.size(kept)), lambda x, y: F.least(x, y)), choose)


def with_edited_fingerprint(docs: DataFrame, out: str, text: str, same: str, fingerprint: str, gram: int = 8,
                            window: int = 16) -> DataFrame:
    """Add ``out``, the fingerprint of ``text``, an edited copy of a text whose ``fingerprint`` is known.

    ``same`` names the number of characters before the first change. Windows
    that end before it choose what they chose before the edit. So only the last of them
    and what follows is hashed again; the result is that of :func:`winnow` for the whole copy.
    """
    reach = gram + window - 1  # characters of a window
    rest = docs.withColumn("__from", F.greatest(F.col(same) - reach, F.lit(0)).cast("int"))
    rest = rest.withColumn(out, winnow(F.substring(F.col(text), F.col("__from") + 1, F.length(text)), gram, window))
    # Choices never move back from one window to the next, so those before the first new one are the earlier windows'.
    met = F.array_position(fingerprint, F.get(F.col(out), F.lit(0)) - F.col("__from")).cast("int")
    earlier = F.when(F.col(same) >= reach, F.slice(fingerprint, F.lit(1), met - 1)).otherwise(F.array().cast("array<bigint>"))
    return rest.withColumn(out, F.concat(earlier, F.transform(out, lambda x: x - F.col("__from")))).drop("__from")


def fingerprint_hashes(fingerprint: Column) -> Column:
    """The distinct hashes of a fingerprint, without positions."""
    return F.array_distinct(F.transform(fingerprint, lambda x: F.shiftright(x, 32)))


def fingerprint_text(fingerprint: Column) -> Column:
    """A fingerprint as text: ``hash@position`` for each kept gram, the hash in hexadecimal."""
    return F.array_join(F.transform(fingerprint, lambda x: F.concat(
        F.hex(F.shiftright(x, 32).bitwiseAND(F.lit(_LOW))), F.lit("@"), (F.lit(_LOW) - x.bitwiseAND(F.lit(_LOW))).cast("string"))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two arrays of distinct hashes; 1 if both are empty."""
    shared = F.size(F.array_intersect(a, b))
    every = F.size(a) + F.size(b) - shared
    return F.when(every == 0, F.lit(1.0)).otherwise(shared / every)


def with_next(docs: DataFrame, own: Sequence[str], prepare: Callable[[DataFrame], DataFrame] = lambda x: x,
              parts: int | None = None) -> DataFrame:
    """Add ``next_<c>`` for each column ``c`` of ``own``: its value in the next row by ``doc_id``; after the last comes the first.

    ``prepare`` may add columns of ``own`` once the rows are dealt out, so that
    they need not be sent. Rows are dealt into ranges of ids with one shuffle; the first document of a
    range is also sent to the range before. The ranges' borders and first ids
    are all that the caller's process sees, two numbers for each of ``parts``.
    """
    spark = docs.sparkSession
    parts = parts or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)], 10 * parts)).first()[0] if parts > 1 else None
    cuts = sorted(set(cuts or []))
    bounds = F.array(*map(F.lit, cuts)).cast("array<bigint>")
    part = F.size(F.filter(bounds, lambda x: x < F.col("doc_id")))
    firsts = docs.groupBy(part.alias("part")).agg(F.min("doc_id").alias("first")).orderBy("part").collect()
    before = {row["first"]: firsts[i - 1]["part"] for i, row in enumerate(firsts)}
    guest_of = F.create_map(*(F.lit(x) for pair in before.items() for x in pair)) if before else None
    home = docs.withColumns({"part": part, "guest": F.lit(False)})
    if guest_of is None:
        return prepare(docs).withColumns({f"next_{c}": F.col(c) for c in own})
    guests = docs.filter(F.col("doc_id").isin(list(before))).withColumns(
        {"part": guest_of[F.col("doc_id")], "guest": F.lit(True)})
    order = Window.partitionBy("part").orderBy("guest", "doc_id")
    dealt = home.unionByName(guests).repartition("part")
    return prepare(dealt).withColumns({f"next_{c}": F.lead(c).over(order) for c in own}).filter(~F.col("guest"))
