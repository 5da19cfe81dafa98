"""General table operators: sampling and batching by hash, lookups, profiles, counts and calendar features.

Randomness always comes from a hash of (seed, key), so every result is
repeatable and independent of partitioning and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.hashing import md5_int
from quarry.operators.ranking import distributed_row_number, top_k_per_group

# Lookup tables up to this many rows are broadcast; larger ones take a shuffle join.
BROADCAST_ROWS = 2_000_000


def seeded_hash(key: Column, seed: int | str = 0) -> Column:
    return md5_int(F.concat_ws("|", F.lit(str(seed)), key.cast("string")))


def sample_per_group(df: DataFrame, group: str, n: int, key: str, seed: int = 0) -> DataFrame:
    """``n`` rows per group: the smallest hashes of (seed, key), ties by key."""
    h = df.withColumn("__h", seeded_hash(F.col(key), seed))
    return top_k_per_group(h, [group], [F.col("__h"), F.col(key)], n, "__r").drop("__h", "__r")


def every_nth(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Rows whose 0-based position in the order is a multiple of ``n``."""
    ranked = distributed_row_number(df, [], order, "__pos")
    return ranked.filter((F.col("__pos") - 1) % n == 0).drop("__pos")


def assign_folds(df: DataFrame, key: str, k: int = 10, label: str | None = None, seed: int = 0) -> DataFrame:
    """Fold ids 0..k-1 dealt round-robin in hash order within each label (stratified when ``label``)."""
    h = df.withColumn("__h", seeded_hash(F.col(key), seed))
    ranked = distributed_row_number(h, [label] if label else [], [F.col("__h"), F.col(key)], "__pos")
    return ranked.withColumn("fold", ((F.col("__pos") - 1) % k).cast("int")).drop("__h", "__pos")


def shuffle_batches(df: DataFrame, key: str, size: int, epoch: int, drop_remainder: bool = False) -> DataFrame:
    """A fresh permutation per epoch (hash of epoch and key) cut into batches of ``size`` rows."""
    h = df.withColumn("__h", seeded_hash(F.col(key), f"epoch-{epoch}"))
    ranked = distributed_row_number(h, [], [F.col("__h"), F.col(key)], "__pos")
    out = ranked.withColumn("batch", ((F.col("__pos") - 1) / size).cast("bigint")).drop("__h")
    if drop_remainder:
        full = (df.count() // size)
        out = out.filter(F.col("batch") < full)
    return out.drop("__pos")


def lookup(df: DataFrame, dim: DataFrame, on: Sequence[str], ignore_case: bool = False,
           first_by: str | None = None, how: str = "left") -> DataFrame:
    """Multi-key lookup; the first dimension row per key (by ``first_by``) wins; ``matched`` flags hits."""
    keys = [F.lower(F.col(c)) if ignore_case else F.col(c) for c in on]
    d = dim.select(*[k.alias(f"__k{i}") for i, k in enumerate(keys)],
                   *[c for c in dim.columns if c not in on])
    rest = [c for c in d.columns if not c.startswith("__k")]
    if first_by:
        d = d.groupBy(*[f"__k{i}" for i in range(len(on))]).agg(
            *[F.min_by(c, F.col(first_by)).alias(c) for c in rest])
    d = d.withColumn("matched", F.lit(True))
    if d.count() <= BROADCAST_ROWS:
        d = F.broadcast(d)
    left = df.select("*", *[(F.lower(F.col(c)) if ignore_case else F.col(c)).alias(f"__k{i}")
                            for i, c in enumerate(on)])
    out = left.join(d, [f"__k{i}" for i in range(len(on))], how)
    return out.withColumn("matched", F.coalesce("matched", F.lit(False))).drop(*[f"__k{i}" for i in range(len(on))])


def pair_by_rank(left: DataFrame, right: DataFrame, group: str, order: str) -> DataFrame:
    """Pair the i-th row of each group on the left with the i-th on the right; extras are dropped."""
    lw = distributed_row_number(left, [group], [F.col(order)], "__i")
    rw = distributed_row_number(right, [group], [F.col(order)], "__i")
    r = rw.select(F.col(group), F.col("__i"), *[F.col(c).alias(f"right_{c}") for c in right.columns if c != group])
    return lw.join(r, [group, "__i"]).drop("__i")


def profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Null count, approximate distinct count and maximum per column, in one pass."""
    aggs = []
    for c in cols:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"n_{c}"), F.approx_count_distinct(c).alias(f"d_{c}"),
                 F.max(F.col(c)).cast("string").alias(f"m_{c}")]
    row = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column"), F.col(f"n_{c}").alias("nulls"), F.col(f"d_{c}").alias("distinct"),
                        F.col(f"m_{c}").alias("max")) for c in cols]
    return row.select(F.explode(F.array(*entries)).alias("p")).select("p.*")


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequencies, most frequent first (ties by value)."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.asc(col))


def histogram(df: DataFrame, col: str, lo: float, hi: float, bins: int) -> DataFrame:
    """Counts per equal-width bin 1..bins of [lo, hi); 0 below and bins + 1 at or above."""
    return df.groupBy(F.width_bucket(F.col(col), F.lit(lo), F.lit(hi), F.lit(bins)).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))


def first_per_group(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """First non-null value of every other column per group, in ``order``."""
    rest = [c for c in df.columns if c not in keys and c != order]
    return df.groupBy(*keys).agg(*[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c)
                                   for c in rest])


def vector_mean(df: DataFrame, keys: Sequence[str], vec: str) -> DataFrame:
    """Element-wise mean of an array column per group."""
    long = df.select(*keys, F.posexplode(vec).alias("__i", "__x"))
    g = long.groupBy(*keys, "__i").agg(F.avg("__x").alias("__m"))
    return g.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("__i", "__m"))).alias("__s")) \
        .select(*keys, F.transform("__s", lambda s: s["__m"]).alias("mean"))


def concat_frames(frames: dict[str, DataFrame], source_col: str | None = "source") -> DataFrame:
    """Union all by name (missing columns as null), optionally tagging each row's source."""
    out = None
    for name, df in frames.items():
        tagged = df.withColumn(source_col, F.lit(name)) if source_col else df
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def calendar_features(ts: Column, names: Sequence[str]) -> dict[str, Column]:
    """Hour, weekday (Sunday = 1) and weekday name by 1-based lookup in ``names``."""
    return {"hour": F.hour(ts), "weekday": F.dayofweek(ts),
            "weekday_name": F.element_at(F.array(*[F.lit(n) for n in names]), F.dayofweek(ts))}


MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october",
          "november", "december"]


def assemble_timestamp(year: Column, month: Column, day: Column, hour: Column | None = None) -> Column:
    """Timestamp from parts; month by number, short name or full name; invalid dates give null."""
    m = F.lower(F.trim(month.cast("string")))
    by_name = F.coalesce(*[F.when(m.isin(full, full[:3]), F.lit(i + 1)) for i, full in enumerate(MONTHS)])
    mon = F.coalesce(m.try_cast("int"), by_name)
    return F.try_make_timestamp_ntz(year.cast("int"), mon, day.cast("int"),
                                    (hour if hour is not None else F.lit(0)).cast("int"), F.lit(0), F.lit(0))


def concat_key(cols: Sequence[Column], sep: str = ",") -> Column:
    return F.concat_ws(sep, *[c.cast("string") for c in cols])
