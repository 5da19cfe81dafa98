"""Latent factors of two kinds of ids, such as users and movies, from the values observed for some of their pairs."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Observed values in one partition, and the most columns whose factors are sent to every executor.
_PART_CELLS, _BROADCAST_COLUMNS = 2_000_000, 500_000


def _solve(cells: DataFrame, own: str, other: str, value: str, factors: DataFrame, rank: int, penalty: float) -> DataFrame:
    """The best factors of ``own`` for given ones of ``other``, each with its part of the cost.

    Products are summed per id before any id's rows meet, so a frequent id costs no more than others.
    """
    f, pairs = F.col("factors"), [(i, j) for i in range(rank) for j in range(i, rank)]
    sums = [F.sum(f[i] * f[j]) for i, j in pairs] + [F.sum(f[i] * F.col(value)) for i in range(rank)] + [F.sum(F.col(value) * F.col(value))]
    joined = cells.join(factors.select(F.col("id").alias(other), "factors"), other).groupBy(own).agg(F.array(*sums).alias("s"))

    @F.pandas_udf("struct<factors: array<double>, cost: double>")
    def best(sums: pd.Series) -> pd.DataFrame:
        s = np.stack(sums)
        gram = np.zeros((len(s), rank, rank))
        for k, (i, j) in enumerate(pairs):
            gram[:, i, j] = gram[:, j, i] = s[:, k]
        target = s[:, len(pairs):-1]
        found = np.linalg.solve(gram + penalty * np.eye(rank), target[..., None])[..., 0]
        return pd.DataFrame({"factors": list(found), "cost": (s[:, -1] - (target * found).sum(axis=1)) / 2})

    return joined.select(F.col(own).alias("id"), best("s").alias("b")).select("id", "b.factors", "b.cost")


def factorize(cells: DataFrame, row: str, column: str, value: str, path: str, rank: int = 10, penalty: float = 10.0,
              tolerance: float = 1e-3, seed: int = 0) -> tuple[DataFrame, DataFrame, list[float]]:
    """``(id, factors)`` of rows and of columns, and the cost after each round.

    The cost is half the squared error over the observed cells plus half of
    ``penalty`` times all squared factors. Rows and columns are solved in turn,
    which never raises it, until a round lowers it by less than ``tolerance`` of
    itself. Every round is written below ``path``.

    The values are dealt out by row once and stay where they are. A round sends
    the factors to them and gets back one line of sums per column and partition,
    so ``column`` should be the kind with fewer ids.
    """
    spark = cells.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, -(-cells.count() // _PART_CELLS))
    cells = cells.select(row, column, value).repartition(parts, row).persist()
    few = cells.select(column).distinct().count() <= _BROADCAST_COLUMNS
    start = F.array(*(F.pmod(F.xxhash64("id", F.lit(seed), F.lit(i)), F.lit(2001)) / 1000.0 - 1.0 for i in range(rank)))
    rows, costs = cells.select(F.col(row).alias("id")).distinct().withColumn("factors", start), []
    while len(costs) < 2 or costs[-2] - costs[-1] > tolerance * costs[-2]:
        found = []
        for name, own, other in (("columns", column, row), ("rows", row, column)):
            place = os.path.join(path, f"round-{len(costs)}-{name}")
            if own == column:
                known = rows.repartition(parts, "id").hint("shuffle_hash")
            else:
                known = F.broadcast(found[0]) if few else found[0]
            _solve(cells, own, other, value, known, rank, penalty).write.parquet(place)
            found.append(spark.read.parquet(place))
        columns, rows = found
        size = F.aggregate("factors", F.lit(0.0), lambda total, x: total + x * x)
        costs.append((rows.agg(F.sum("cost")).first()[0] or 0.0) + penalty / 2 * (columns.agg(F.sum(size)).first()[0] or 0.0))
    cells.unpersist()
    return rows.drop("cost"), columns.drop("cost"), costs
