"""Ordering helpers: top-k per group, dense numbering, running shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Best ``k`` rows of each group by ``order`` (a total order; add a key as tie-break).

    ``row_number() <= k`` is planned with a per-partition group limit before the
    shuffle, so a hot group ships at most ``k`` rows from each partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def global_top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Best ``k`` rows overall, numbered 1..k (a take-ordered plan: k rows per partition)."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w))


def number_by(df: DataFrame, order: Sequence[Column], col: str, start: int = 1) -> DataFrame:
    """Global 1-based (or ``start``-based) position in a total order.

    Spark's range-partitioned sort plus per-partition offsets would avoid the
    single window partition; callers use this only on reduced tables (one row
    per distinct key: vocabularies, movies, bands), never on raw rows.
    """
    w = Window.orderBy(*order)
    return df.withColumn(col, (F.row_number().over(w) + (start - 1)).cast("int"))


def running_totals(df: DataFrame, group: Sequence[str], order: Sequence[Column], position: str | None = None,
                   sums: dict[str, str] | None = None, num_partitions: int | None = None) -> DataFrame:
    """``row_number()`` and running sums within ``group`` by ``order``, without a one-task window.

    A plain window puts a whole group into one task, which fails when a group
    (a label, a source, the whole table) holds a large share of the rows.
    Here rows are range-partitioned on ``(group, order)`` and written to a
    reliable checkpoint together with their partition and place in it, so
    every later read sees the same placement. Each partition then numbers its
    own rows. Only the first group of a partition can have begun in an earlier
    one, so a table with one row per partition holds all the offsets.

    ``position`` names the 1-based row number; ``sums`` maps each new column to
    the column it adds up (inclusive of the row itself; nulls count as 0). Rows
    that tie on ``order`` get different positions in an arbitrary, fixed order.
    Keep ``df`` narrow: the checkpoint holds every column.
    """
    sums = sums or {}
    cols = [*(F.col(g) for g in group), *order]
    checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(num_partitions, *cols) if num_partitions else df.repartitionByRange(*cols)
    placed = (ranged.sortWithinPartitions(*cols)
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__idx", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
              .checkpoint())
    own = Window.partitionBy("__pid", *group).orderBy("__idx")
    upto = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {"__n": F.row_number().over(own).cast("bigint")}
    totals |= {f"__s{i}": F.sum(F.coalesce(F.col(c), F.lit(0))).over(upto) for i, c in enumerate(sums.values())}
    local = placed.withColumns(totals)
    key = F.struct(F.lit(0).alias("_"), *(F.col(g) for g in group))
    ends = local.groupBy("__pid").agg(F.min_by(key, "__idx").alias("first"), F.max_by(key, "__idx").alias("last"),
                                      *(F.max_by(c, "__idx").alias(c) for c in totals))
    marks = ends.select("__pid", F.col("first").alias("key"), F.lit(True).alias("begins"),
                        *(F.lit(None).cast(ends.schema[c].dataType).alias(c) for c in totals)).unionByName(
        ends.select("__pid", F.col("last").alias("key"), F.lit(False).alias("begins"), *totals))
    before = Window.partitionBy("key").orderBy("__pid").rangeBetween(Window.unboundedPreceding, -1)
    offsets = marks.withColumns({f"{c}_before": F.sum(c).over(before) for c in totals}).filter("begins").select(
        "__pid", *(f"{c}_before" for c in totals))
    joined = local.join(F.broadcast(offsets), "__pid")
    begun = F.col("__idx") == F.col("__n") - 1  # the row belongs to the first group of its partition

    def total(c: str) -> Column:
        return F.col(c) + F.when(begun, F.coalesce(F.col(f"{c}_before"), F.lit(0))).otherwise(F.lit(0))

    out = {out: total(f"__s{i}") for i, out in enumerate(sums)}
    if position:
        out[position] = total("__n").cast("bigint")
    return joined.select(*df.columns, *(value.alias(name) for name, value in out.items()))


def distributed_row_number(df: DataFrame, group: Sequence[str], order: Sequence[Column], out: str,
                           num_partitions: int | None = None) -> DataFrame:
    """1-based ``row_number()`` within ``group`` by ``order``; see :func:`running_totals`."""
    return running_totals(df, group, order, position=out, num_partitions=num_partitions)


def distributed_running_sum(df: DataFrame, order: Sequence[Column], value: str, position: str, running: str,
                            num_partitions: int | None = None) -> DataFrame:
    """Global 1-based position and running sum of ``value`` in ``order``; see :func:`running_totals`."""
    return running_totals(df, [], order, position, {running: value}, num_partitions)
