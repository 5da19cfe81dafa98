"""Base words against plain Python, and bias removal against NumPy."""

import numpy as np

from quarry.operators.bias import remove_bias


def test_bias_removal(spark):
    rng = np.random.default_rng(5)
    table = {i: rng.normal(size=4) for i in range(12)}
    table[6], table[7] = table[6], table[6].copy()  # a pair of equal words
    table[11] = np.zeros(4)
    rows = [(i, v.tolist()) for i, v in table.items()] + [(20, None), (21, [1.0, None, 0.0, 0.0]), (22, [float("nan")] * 4)]
    vectors = spark.createDataFrame(rows, "id long, v array<double>")
    pairs = [(0, 1), (2, 3), (6, 7), (8, 20), (9, 99)]
    both = [(a, b) for a, b in pairs if a in table and b in table]
    g = np.mean([table[b] - table[a] for a, b in both], axis=0)
    partner = {**dict(both), **{b: a for a, b in both}}
    got = {r["id"]: r for r in remove_bias(vectors, spark.createDataFrame(pairs + pairs[:1], "first long, second long"), "id", "v").collect()}
    assert set(got) == set(table)
    for i, v in table.items():
        def onto(x):
            return x @ g / (g @ g) * g
        if i in partner:
            m = (v + table[partner[i]]) / 2
            r = m - onto(m)
            away = np.linalg.norm(v - r - onto(m))
            want = r + (np.sqrt(abs(1 - r @ r)) * (onto(v) - onto(m)) / away if away > 1e-12 else 0)
        else:
            want = v - onto(v)
            assert abs(np.dot(got[i]["v"], g)) < 1e-9
        assert np.allclose(got[i]["v"], want, atol=1e-9)
        assert got[i]["bias"] is None if i == 11 else abs(got[i]["bias"] - v @ g / np.linalg.norm(v) / np.linalg.norm(g)) < 1e-9
    same = remove_bias(vectors, spark.createDataFrame([], "first long, second long"), "id", "v").collect()
    assert all(r["bias"] is None and np.array_equal(r["v"], table[r["id"]]) for r in same)
