"""Approximate nearest neighbours along several shifted Hilbert curves.

Each curve orders the vectors by their place on a Hilbert curve through a random
projection of a few dimensions, shifted by a random offset. The order is cut
into key windows with equally many vectors. A query meets the vectors of its own
window and of the two beside it on every curve, by their true distance.

Close vectors may lie apart on one curve, but hardly on all. How many curves and
how wide windows this takes depends on the data: unit vectors without any
structure are the worst case, and the defaults are set for them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of grid cells ``(n, dims)`` with coordinates under ``2**bits`` (Skilling, 2004)."""
    x = cells.astype(np.uint64).T.copy()
    dims, one = len(x), np.uint64(1)
    for b in range(bits - 1, 0, -1):
        low = np.uint64((1 << b) - 1)
        for i in range(dims):
            set_ = (x[i] >> np.uint64(b)) & one == one
            swap = np.where(set_, np.uint64(0), (x[0] ^ x[i]) & low)
            x[0] ^= np.where(set_, low, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> np.uint64(b)) & one == one, np.uint64((1 << b) - 1), np.uint64(0))
    x ^= turn
    keys = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(dims):
            keys = (keys << one) | ((x[i] >> np.uint64(b)) & one)
    return keys


@dataclass
class Curves:
    """Projections, offsets, scale and window borders of all curves."""

    projections: np.ndarray
    offsets: np.ndarray
    low: np.ndarray
    span: np.ndarray
    bits: int
    borders: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, curves: int, dims: int, windows: int, seed: int) -> Curves:
        rng = np.random.default_rng(seed)
        width = sample.shape[1]
        dims = min(dims, width)
        projections = np.stack([np.linalg.qr(rng.normal(size=(width, width)))[0][:, :dims] for _ in range(curves)])
        seen = np.einsum("nw,cwd->cnd", sample, projections)
        low, high = seen.min(1), seen.max(1)
        fitted = cls(projections, rng.random((curves, dims)), low, np.maximum(high - low, 1e-300), 6, [])
        at = np.linspace(0, 1, windows + 1)[1:-1]
        fitted.borders = [np.quantile(keys, at, method="lower") for keys in fitted.keys(sample)]
        return fitted

    def keys(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """The keys of all vectors on each curve. The grid is twice as wide as the data, for the offset."""
        for projection, offset, low, span in zip(self.projections, self.offsets, self.low, self.span):
            place = ((vectors @ projection - low) / span + offset) / 2
            yield hilbert_keys((np.clip(place, 0, 1 - 1e-9) * (1 << self.bits)).astype(np.int64), self.bits)

    def windows(self, vectors: np.ndarray) -> np.ndarray:
        """The window of each vector on each curve, ``(n, curves)``."""
        return np.stack([np.searchsorted(b, k, side="left") for b, k in zip(self.borders, self.keys(vectors))], axis=1)


def _nearest(group: pd.DataFrame, k: int) -> pd.DataFrame:
    asks = group["asks"].to_numpy(bool)
    vectors = np.stack(group["v"].to_numpy()).astype(float)
    ids = group["id"].to_numpy()
    rows, row_ids, out = vectors[~asks], ids[~asks], []
    known = set(row_ids.tolist())
    if len(rows):
        norms = (rows ** 2).sum(1)
        for query, query_id in zip(vectors[asks], ids[asks]):
            rough = norms - 2 * (rows @ query)
            rough[row_ids == query_id] = np.inf
            n, wanted = min(k, len(rows)), min(k, len(known) - (query_id in known))
            slack = 1e-9 * (norms.max() + query @ query)
            while True:  # an id with several vectors takes one place only, so more rows may be needed
                near = np.flatnonzero(rough <= np.partition(rough, n - 1)[n - 1] + slack)
                near = near[row_ids[near] != query_id]
                if n == len(rows) or len(np.unique(row_ids[near])) >= wanted:
                    break
                n = min(2 * n, len(rows))
            exact = np.sqrt(((rows[near] - query) ** 2).sum(1))
            best = np.lexsort((row_ids[near], exact))
            best = best[np.sort(np.unique(row_ids[near][best], return_index=True)[1])[:k]]
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": row_ids[near][best], "score": exact[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, curves: int = 16, dims: int = 8,
                       windows: int = 36, least_window: int = 300, sample_rows: int = 20_000, seed: int = 7) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest vectors found by Euclidean distance, ties by id.

    Both tables hold ``(vec_id, embedding)``; a vector with the query's own id
    is left out. Vectors that are null, zero, of another length than most, or
    hold null or non-finite numbers take no part. Tables with fewer than
    ``windows * least_window`` vectors get fewer windows, so that small ones are
    searched whole. Window borders come from a sample of about ``sample_rows``
    vectors; every vector is indexed. Of equal vectors only the ``k + 1`` with
    the smallest ids can be among the nearest, and so only they are searched.
    Repeated rows count once, and an id with several vectors by its nearest.
    """
    ok = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = vectors.filter("embedding is not null").filter(ok).select("vec_id", "embedding").dropDuplicates()
    width, total = usable.agg(F.mode(F.size("embedding"), True), F.count(F.lit(1))).first()
    schema = "query_id bigint, vec_id bigint, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    usable = usable.filter(F.size("embedding") == width)
    buckets = 1 << 20
    kept = min(buckets, -(-sample_rows * buckets // total))
    sample = usable.filter(F.pmod(F.xxhash64("vec_id"), F.lit(buckets)) < kept).select("embedding").toPandas()["embedding"]
    if not len(sample):
        sample = usable.limit(1).toPandas()["embedding"]
    windows = max(1, min(windows, total // least_window))
    index = Curves.fit(np.stack(sample.to_numpy()).astype(float), curves, dims, windows, seed)
    blocks = max(1, round(total / windows / 4000))  # of a window, so that a task holds a few thousand vectors

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                at = index.windows(np.stack(batch["v"].to_numpy()).astype(float))
                yield batch.assign(w=list(at.astype(np.int32)))

    def placed(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("v"))
        return rows.mapInPandas(place, "id bigint, v array<double>, w array<int>").select(
            "id", "v", F.posexplode("w").alias("curve", "w"))

    copies = Window.partitionBy("embedding").orderBy("vec_id")
    searched = usable.withColumn("__n", F.row_number().over(copies)).filter(F.col("__n") <= k + 1)
    rows = placed(searched).withColumns({"block": F.pmod(F.hash("id"), F.lit(blocks)), "asks": F.lit(False)})
    asking = queries.filter("embedding is not null").filter(ok).filter(F.size("embedding") == width)
    asks = placed(asking).withColumn("w", F.explode(F.sequence(F.col("w") - 1, F.col("w") + 1))).withColumns(
        {"block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), "asks": F.lit(True)}).select(rows.columns)
    found = rows.unionByName(asks).groupBy("curve", "w", "block").applyInPandas(lambda g: _nearest(g, k), schema)
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn(
        "rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
