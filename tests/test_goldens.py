"""Operators against plain NumPy or Python on inputs made up for the test."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.functions.parse import number_or_default
from quarry.operators.graph import connected_components
from quarry.operators.joins import interval_join
from quarry.plans.code import package_usage
from quarry.plans.detection import iou_pairs
from quarry.plans.wake import label_after_event


def test_iou_by_counting_cells(spark):
    boxes = {0: (0, 0, 6, 5), 1: (2, 1, 9, 4), 2: (20, 20, 21, 22)}
    cells = {k: {(i, j) for i in range(a, c) for j in range(b, d)} for k, (a, b, c, d) in boxes.items()}
    df = spark.createDataFrame([(1, k, *map(float, v)) for k, v in boxes.items()],
                               "image_id long, anchor int, x1 double, y1 double, x2 double, y2 double")
    rows = iou_pairs(df).filter("iou > 0").collect()
    assert [r["iou"] for r in rows] == [pytest.approx(len(cells[0] & cells[1]) / len(cells[0] | cells[1]))]


def test_interval_join_matches_all_pairs(spark):
    rng = random.Random(4)
    spans = [[(i % 3, float(s), float(s + rng.randint(1, 90))) for i, s in enumerate(rng.sample(range(1000), 40))] for _ in "ab"]
    left, right = (spark.createDataFrame(x, "k int, s double, e double") for x in spans)
    meets = [[(a, b) for b in spans[1] if a[0] == b[0] and a[1] <= b[2] and b[1] <= a[2]] for a in spans[0]]
    assert interval_join(left, right, "k", "s", "e", width=64.0).count() == sum(map(len, meets))
    assert interval_join(left, right, "k", "s", "e", width=64.0, how="semi").count() == sum(map(bool, meets))
    assert interval_join(left, right, "k", "s", "e", width=64.0, how="anti").count() == sum(not m for m in meets)


def test_labels_follow_events(spark):
    events = {12, 40, 45}
    df = spark.createDataFrame([(7, s, s in events) for s in range(80)], "clip long, step int, ev boolean")
    got = {r["step"] for r in label_after_event(df, "clip", "step", "ev", 9).collect() if r["label"]}
    assert got == {s for s in range(80) if any(e < s <= e + 9 for e in events)}


def test_components_of_two_islands(spark):
    edges = spark.createDataFrame([(11, 4), (4, 9), (20, 21), (21, 21)], "src long, dst long")
    vertices = spark.createDataFrame([(i,) for i in (4, 9, 11, 20, 21, 30)], "id long")
    got = {r["id"]: r["component"] for r in connected_components(vertices, edges).collect()}
    assert got == {4: 4, 9: 4, 11: 4, 20: 20, 21: 20, 30: 30}


def test_only_decimal_text_is_a_number(spark):
    texts = {" 2.5\t": 2.5, "-.5": -0.5, "1e3": 1000.0, "7.": 7.0, "NaN": 0.0, "Infinity": 0.0, "5d": 0.0, "": 0.0, None: 0.0}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(number_or_default(F.col("t"))).collect()] == list(texts.values())


def test_a_name_without_a_dot_counts_once(spark):
    df = spark.createDataFrame([("A.java", "import Foo;"), ("B.java", "import Foo;"), ("B.java", "import a.b.C;")],
                               "file_path string, line string")
    assert {r["package"]: r["uses"] for r in package_usage(df).collect()} == {"Foo": 2, "a": 1, "a.b": 1, "a.b.C": 1}
