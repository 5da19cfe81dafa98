"""General table operators on small made-up tables."""

import pytest
from pyspark.sql import functions as F

from quarry.operators.tables import (assemble_timestamp, assign_folds, every_nth, first_per_group, histogram,
                                     lookup, pair_by_rank, profile, sample_per_group, shuffle_batches, vector_mean)


def test_sampling_folds_batches(spark):
    df = spark.createDataFrame([(i, "a" if i % 3 else "b") for i in range(60)], "id long, g string")
    s = sample_per_group(df, "g", 4, "id").groupBy("g").count().collect()
    assert sorted((r["g"], r["count"]) for r in s) == [("a", 4), ("b", 4)]
    assert [r["id"] for r in every_nth(df, [F.col("id")], 7).orderBy("id").collect()] == list(range(0, 60, 7))
    folds = assign_folds(df, "id", 5, "g").groupBy("g", "fold").count().collect()
    assert {r["count"] for r in folds} == {4, 8}
    b1 = shuffle_batches(df, "id", 16, epoch=1, drop_remainder=True)
    b2 = shuffle_batches(df, "id", 16, epoch=2)
    assert b1.count() == 48 and b2.select("batch").distinct().count() == 4
    assert [r["id"] for r in b1.orderBy("batch", "id").collect()] != [r["id"] for r in b2.orderBy("batch", "id")
                                                                      .collect()][:48]


def test_lookup_pairing_profile(spark):
    facts = spark.createDataFrame([(1, "Red"), (2, "blue"), (3, "green")], "id long, color string")
    dim = spark.createDataFrame([("red", 10, 2), ("RED", 11, 1), ("blue", 20, 1)], "color string, code int, pri int")
    got = {r["id"]: (r["code"], r["matched"]) for r in lookup(facts, dim, ["color"], True, "pri").collect()}
    assert got == {1: (11, True), 2: (20, True), 3: (None, False)}
    left = spark.createDataFrame([("f", "n2"), ("f", "n1"), ("f", "n3")], "g string, name string")
    right = spark.createDataFrame([("f", "c2"), ("f", "c1")], "g string, name string")
    pairs = sorted((r["name"], r["right_name"]) for r in pair_by_rank(left, right, "g", "name").collect())
    assert pairs == [("n1", "c1"), ("n2", "c2")]
    prof = {r["column"]: (r["nulls"], r["distinct"]) for r in profile(dim.union(
        spark.createDataFrame([(None, None, 3)], dim.schema)), ["color", "code"]).collect()}
    assert prof == {"color": (1, 3), "code": (1, 3)}


def test_counts_vectors_dates(spark):
    df = spark.createDataFrame([(1, 0.5, None, [1.0, 2.0]), (1, 1.5, "x", [3.0, 4.0]), (2, 9.0, "y", [0.0, 0.0])],
                               "k int, v double, s string, vec array<double>")
    bins = {r["bin"]: r["n"] for r in histogram(df, "v", 0.0, 2.0, 2).collect()}
    assert bins == {1: 1, 2: 1, 3: 1}
    first = {r["k"]: r["s"] for r in first_per_group(df.select("k", "v", "s"), ["k"], "v").collect()}
    assert first == {1: "x", 2: "y"}
    means = {r["k"]: r["mean"] for r in vector_mean(df, ["k"], "vec").collect()}
    assert means == {1: [2.0, 3.0], 2: [0.0, 0.0]}
    dates = spark.createDataFrame([("2025", "Mar", "4"), ("2025", "february", "30"), ("2025", "12", "1")],
                                  "y string, m string, d string")
    got = [r[0] for r in dates.select(assemble_timestamp(F.col("y"), F.col("m"), F.col("d"))).collect()]
    assert str(got[0]).startswith("2025-03-04") and got[1] is None and str(got[2]).startswith("2025-12-01")
