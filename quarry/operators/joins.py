"""Join patterns Spark has no single operator for: closed-interval overlap joins.

Intervals are cut into fixed-width time bins; both sides are listed under
every bin they touch, joined on (key, bin), and a pair is kept only in the bin
holding the later of the two starts, so it is emitted once. Work grows with
the overlapping pairs, not with all pairs sharing a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _binned(df: DataFrame, start: str, end: str, width: float, prefix: str) -> DataFrame:
    renamed = df.select(*[F.col(c).alias(f"{prefix}{c}") for c in df.columns])
    return renamed.withColumn("__bin", F.explode(F.sequence(
        F.floor(F.col(f"{prefix}{start}") / F.lit(width)).cast("bigint"),
        F.floor(F.col(f"{prefix}{end}") / F.lit(width)).cast("bigint"))))


def interval_join(left: DataFrame, right: DataFrame, key: str | None, start: str, end: str, width: float,
                  how: str = "inner") -> DataFrame:
    """Pairs whose closed intervals [start, end] overlap (touching endpoints overlap).

    ``how`` is ``inner`` (pairs, columns prefixed ``l_`` and ``r_``), ``semi`` or
    ``anti`` (left rows with or without any overlapping right row; the left
    table needs no key of its own, a row id is added internally).
    """
    l = left.withColumn("__lid", F.monotonically_increasing_id()) if how in ("semi", "anti") else left
    lb = _binned(l, start, end, width, "l_")
    rb = _binned(right, start, end, width, "r_")
    cond = [lb["__bin"] == rb["__bin"]]
    if key:
        cond.append(lb[f"l_{key}"] == rb[f"r_{key}"])
    j = lb.join(rb, cond).drop(rb["__bin"])
    overlap = (F.col(f"l_{start}") <= F.col(f"r_{end}")) & (F.col(f"r_{start}") <= F.col(f"l_{end}"))
    home = F.floor(F.greatest(F.col(f"l_{start}"), F.col(f"r_{start}")) / F.lit(width)).cast("bigint")
    pairs = j.filter(overlap & (F.col("__bin") == home)).drop("__bin")
    if how == "inner":
        return pairs.drop("l___lid") if "l___lid" in pairs.columns else pairs
    hit = pairs.select(F.col("l___lid").alias("__lid")).distinct()
    kind = "left_semi" if how == "semi" else "left_anti"
    return l.join(hit, "__lid", kind).drop("__lid")


def range_lookup(df: DataFrame, key: str, ranges: DataFrame, start: str, end: str, value: str, least: int, most: int
                 ) -> DataFrame:
    """``df`` with ``value`` of the range that holds ``key``, both ends included; the smallest of several, null if there is none.

    Keys are whole numbers from ``least`` to ``most``, after which they begin
    again: a range whose start is greater than its end runs over that border.
    Ranges are written out key by key, so the lookup table has at most one row for
    each possible key.
    """
    spans = F.when(F.col(start) <= F.col(end), F.sequence(start, end)).otherwise(
        F.concat(F.sequence(F.col(start), F.lit(most)), F.sequence(F.lit(least), F.col(end))))
    by_key = ranges.select(F.explode(spans).alias(key), value).groupBy(key).agg(F.min(value).alias(value))
    return df.join(F.broadcast(by_key), key, "left")
