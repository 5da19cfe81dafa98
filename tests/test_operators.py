"""Operators against brute-force NumPy/pandas versions on small made-up tables, odd rows included."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from quarry.functions.porter import stem
from quarry.operators.graph import connected_components, pagerank, shortest_paths
from quarry.operators.ranking import distributed_row_number, distributed_running_sum
from quarry.plans.detection import _nms_image
from quarry.plans.workflow import patch_document
from quarry.session import right_sized


def test_distributed_row_number_and_running_sum(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", "c"]), rng.randint(0, 50), i) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    got = {r["id"]: r["pos"] for r in distributed_row_number(df, ["g"], [F.col("v"), F.col("id")], "pos",
                                                             num_partitions=5).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v", "id"]).sort_values(["g", "v", "id"])
    pdf["pos"] = pdf.groupby("g").cumcount() + 1
    assert got == dict(zip(pdf["id"], pdf["pos"]))
    rs = distributed_running_sum(df, [F.desc("v"), F.asc("id")], "v", "position", "cum", num_partitions=4).collect()
    pdf = pd.DataFrame(rows, columns=["g", "v", "id"]).sort_values(["v", "id"], ascending=[False, True])
    want = dict(zip(pdf["id"], pdf["v"].cumsum()))
    assert {r["id"]: r["cum"] for r in rs} == want


def test_wide_rows_are_dealt_evenly(spark):
    rows = spark.range(0, 100, 1, 8).filter("id < 50")  # in four of eight partitions
    sized = right_sized(rows, 10)
    counts = sized.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    assert len(counts) == 5 and sum(counts) == 50 and max(counts) < 20
    sized.unpersist()


def test_pagerank_and_paths_small_graph(spark):
    edges = [(1, 2, 3), (2, 3, 1), (1, 3, 5), (3, 1, 2), (3, 4, 1), (4, 4, 1), (2, 3, 1)]
    e = spark.createDataFrame(edges, "src long, dst long, weight int")
    v = spark.createDataFrame([(i,) for i in range(1, 6)], "id long")
    ranks = {r["id"]: r["rank"] for r in pagerank(v, e).collect()}
    n = 5
    out = {i: sum(1 for s, _, _ in edges if s == i) for i in range(1, 6)}
    r = {i: 1.0 for i in range(1, 6)}
    for _ in range(500):
        r = {j: 0.15 + 0.85 * sum(r[s] / out[s] for s, d, _ in edges if d == j) for j in range(1, 6)}
    tot = sum(r.values())
    for i in range(1, 6):
        assert ranks[i] == pytest.approx(r[i] * n / tot, abs=1e-3)
    dist = {r["id"]: r["distance"] for r in shortest_paths(v, e, 1).collect()}
    assert dist == {1: 0.0, 2: 3.0, 3: 4.0, 4: 5.0, 5: math.inf}
    with pytest.raises(ValueError):
        shortest_paths(v, e, 99)


def test_pagerank_settles_in_few_rounds(spark):
    rng = np.random.default_rng(4)
    src, dst = rng.integers(0, 400, 2400), (400 * rng.random(2400) ** 4).astype(int)  # few with most followers
    e = spark.createDataFrame(list(zip(src.tolist(), dst.tolist())), "src long, dst long")
    got = {r["id"]: r["rank"] for r in pagerank(spark.range(400), e, max_iter=35).collect()}
    out, want = np.bincount(src, minlength=400), np.ones(400)
    for _ in range(300):
        want = 0.15 + 0.85 * np.bincount(dst, want[src] / out[src], 400)
    assert [got[i] for i in range(400)] == pytest.approx((want * 400 / want.sum()).tolist(), abs=1e-3)


def test_porter_stems():
    cases = {"caresses": "caress", "ponies": "poni", "agreed": "agre", "hopping": "hop", "filing": "file",
             "happy": "happi", "relational": "relat", "generalizations": "gener", "oscillators": "oscil",
             "adoption": "adopt", "controll": "control", "as": "a", "": ""}
    assert {w: stem(w) for w in cases} == cases


def test_nms_keeps_best_and_drops_overlaps():
    # Made-up boxes: two near copies and one separate box.
    pdf = pd.DataFrame({"image_id": [1, 1, 1], "anchor": [0, 1, 2], "class_id": [0, 0, 3],
                        "score": [0.9, 0.8, 0.7], "y1": [0, 1, 50], "x1": [0, 1, 50], "y2": [10, 11, 60],
                        "x2": [10, 11, 60]})
    out = _nms_image(pdf, 10, 0.5)
    assert list(out["anchor"]) == [0, 2] and list(out["keep_rank"]) == [1, 2]


def test_workflow_patch_is_idempotent():
    # A made-up workflow document.
    doc = ('{"name": "w", "properties": {"variables": [{"name": "env", "value": "x"}]}, "meta": {"k": 1},'
           ' "tasks": [{"name": "a", "args": ["spark-submit", "--class", "C"]}, {"name": "b"},'
           ' {"name": "c", "args": ["spark-submit", "--job_id"]}]}')
    body, changed, added, valid, dup = patch_document(doc)
    assert (changed, added, valid, dup) == (2, True, True, False)
    again = patch_document(body)
    assert again[1] == 0 and again[0] is None
    assert '"meta"' in body
    assert patch_document('{"name": ')[3] is False


def test_row_numbers_stay_unique_with_extra_columns_and_null_groups(spark):
    n = 30000
    df = spark.range(n, numPartitions=7).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id") % 2).alias("g"), F.sha2(F.col("id").cast("string"), 256).alias("wide"))
    got = distributed_row_number(df, [], [F.col("wide")], "pos", num_partitions=9)
    assert got.select("pos").distinct().count() == n and got.agg(F.max("pos")).first()[0] == n
    per = distributed_row_number(df, ["g"], [F.col("id")], "pos", num_partitions=9).groupBy("g").agg(
        F.count("*").alias("n"), F.max("pos").alias("m"), F.countDistinct("pos").alias("d")).collect()
    assert len(per) == 3 and all(r["n"] == r["m"] == r["d"] for r in per)


def test_components_of_a_long_chain(spark):
    n = 2000
    chain = spark.range(1, n).select((F.col("id") * 7919 % n).alias("src"), ((F.col("id") + 1) * 7919 % n).alias("dst"))
    got = connected_components(spark.range(n + 2).select("id"), chain).groupBy("component").count().collect()
    assert sorted(r["count"] for r in got) == [1, 1, n]
