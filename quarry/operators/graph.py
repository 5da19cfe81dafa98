"""Iterative graph algorithms on vertex and edge DataFrames.

Each iteration is a join of the edge table with the current vertex values and
a grouped aggregation (min or sum) with map-side partial aggregation, so a
vertex with a huge in-degree costs one partial value per partition, and AQE
splits skewed join partitions. Lineage is cut with reliable checkpoints in the
session's shared checkpoint folder every few iterations, so a lost executor
recomputes at most those iterations.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir

CHECKPOINT_EVERY = 4


def _fix(df: DataFrame, iteration: int) -> DataFrame:
    if iteration % CHECKPOINT_EVERY == 0:
        checkpoint_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    return df.persist()


def _partitions_for(rows: int, rows_per_partition: int = 1_000_000) -> int:
    """Partitions for a table joined in every iteration: about a million rows each."""
    return max(1, -(-rows // rows_per_partition))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)``: smallest vertex id reachable ignoring edge direction.

    Alternates large-star and small-star rounds (Kiveris et al., 2014): each
    vertex first links its larger neighbours, then its smaller ones, to the
    smallest vertex it knows. Distances to the root shrink by a constant factor
    per round, so a long chain needs few rounds. It runs until nothing changes.
    """
    checkpoint_dir(edges.sparkSession)
    links = edges.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).filter("a != b")
    links = links.distinct().checkpoint()
    mark = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        links = small.select("e.a", "e.b").filter("a != b").distinct().checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return vertices.select("id").join(links.select(F.col("a").alias("id"), F.col("b").alias("component")), "id",
                                      "left").select("id", F.coalesce("component", "id").alias("component"))


def _mix(sums: list[float | None]) -> tuple[float, float]:
    """Weights of the last two changes of step and result that leave the smallest change, by least squares."""
    aa, ab, bb, ar, br = (x or 0.0 for x in sums)
    return tuple(np.linalg.lstsq(np.array([[aa, ab], [ab, bb]]), np.array([ar, br]), rcond=None)[0].tolist())


def pagerank(vertices: DataFrame, edges: DataFrame, reset: float = 0.15, tol: float = 0.001,
             max_iter: int = 200, num_partitions: int | None = None) -> DataFrame:
    """``(id, rank)``: rank(v) = reset + (1 - reset) * sum over u->v of rank(u) / out(u), scaled to sum to |V|.

    Parallel edges count with their multiplicity; mass of vertices without
    out-edges is not redistributed. Iteration stops when the largest change is
    small enough that the distance to the fixed point is within ``tol``
    (change * d / (1 - d) <= tol for damping d), in two rounds one after the other.

    A round starts from the mix of the last three results whose changes cancel
    best (Anderson acceleration), which needs less than half of the rounds. The
    second of the two last rounds starts from the plain result of the first.

    The link table is hash-partitioned and sorted by source once and cached, and
    the rank table keeps the same partitioning by vertex id, so each iteration
    shuffles only the per-destination partial sums.
    """
    w = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult")).persist()
    n = num_partitions or _partitions_for(w.count())
    d = 1.0 - reset
    stop = tol * (1 - d) / d
    out = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    links = w.join(out, "src").select(F.col("src").alias("id"), "dst", (F.col("mult") / F.col("out")).alias("share")) \
        .repartition(n, "id").sortWithinPartitions("id").persist()
    ids = vertices.select("id").repartition(n, "id").persist()
    none = F.lit(None).cast("double")
    # of the last two rounds: results y1, y2 and their changes c1, c2
    last, ranks = None, ids.select("id", F.lit(1.0).alias("rank"), *(none.alias(c) for c in ("y1", "c1", "y2", "c2")))
    close = False
    for it in range(1, max_iter + 1):
        contrib = ranks.select("id", "rank").join(links, "id").groupBy(F.col("dst").alias("id")).agg(
            F.sum(F.col("rank") * F.col("share")).alias("s"))
        value = F.lit(reset) + F.lit(d) * F.coalesce(F.col("s"), F.lit(0.0))
        new = _fix(ranks.join(contrib, "id", "left").select("id", value.alias("y"), (value - F.col("rank")).alias("c"),
                                                            "y1", "c1", "y2", "c2"), it)
        a, b = F.col("c") - F.col("c1"), F.col("c1") - F.col("c2")
        change, *sums = new.agg(F.max(F.abs("c")), *map(F.sum, (a * a, a * b, b * b, a * F.col("c"), b * F.col("c")))).first()
        if last is not None:
            last.unpersist()
        last, was_close, close = new, close, (change or 0.0) <= stop
        if close and (was_close or not change):
            break
        first, second = (0.0, 0.0) if close else _mix(sums)
        rank = F.col("y") - F.coalesce(F.lit(first) * (F.col("y") - F.col("y1")), F.lit(0.0)) - F.coalesce(
            F.lit(second) * (F.col("y1") - F.col("y2")), F.lit(0.0))
        ranks = new.select("id", rank.alias("rank"), F.col("y").alias("y1"), F.col("c").alias("c1"), F.col("y1").alias("y2"),
                           F.col("c1").alias("c2"))
    else:
        raise RuntimeError(f"ranks still change by {change} after {max_iter} rounds; raise max_iter")
    total = last.agg(F.sum("y"), F.count(F.lit(1))).first()
    scale = (total[1] / total[0]) if total[0] else 1.0
    for table in (w, ids, links):
        table.unpersist()
    return last.select("id", (F.col("y") * F.lit(scale)).alias("rank"))


def shortest_paths(vertices: DataFrame, edges: DataFrame, source: int, weight: str = "weight",
                   max_iter: int = 100000) -> DataFrame:
    """``(id, distance)`` from ``source`` along edge directions; +Infinity when unreachable.

    Frontier Bellman-Ford: only vertices whose distance improved relax their
    out-edges in the next round; parallel edges collapse to the shortest first.
    """
    if vertices.filter(F.col("id") == source).isEmpty():
        raise ValueError(f"source vertex {source} is not in the graph")
    e = edges.groupBy("src", "dst").agg(F.min(F.col(weight).cast("double")).alias("w")).persist()
    spark = vertices.sparkSession
    dist = spark.createDataFrame([(int(source), 0.0)], "id bigint, distance double").persist()
    frontier, replaced = dist, []
    for it in range(1, max_iter + 1):
        cand = frontier.join(e, frontier["id"] == e["src"]).groupBy(F.col("dst").alias("id")).agg(
            F.min(F.col("distance") + F.col("w")).alias("c"))
        improved = cand.join(dist, "id", "left").filter(F.col("distance").isNull() | (F.col("c") < F.col("distance"))) \
            .select("id", F.col("c").alias("distance"))
        improved = _fix(improved, it)
        if not improved.count():
            break
        for table in replaced:  # this round has stored all that was worked out from them
            table.unpersist()
        replaced = [dist, frontier]
        dist = _fix(dist.join(improved.withColumnRenamed("distance", "n"), "id", "full").select(
            "id", F.coalesce("n", "distance").alias("distance")), it)
        frontier = improved
    else:
        raise RuntimeError(f"distances still shrink after {max_iter} rounds; raise max_iter")
    e.unpersist()
    return vertices.select("id").join(dist, "id", "left").select(
        "id", F.coalesce(F.col("distance"), F.lit(float("inf"))).alias("distance"))
