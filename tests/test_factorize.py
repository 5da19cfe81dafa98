"""Latent factors against the cost they are to lower."""

import numpy as np

from quarry.operators import factorize as factors
from quarry.operators.factorize import factorize


def cost(cells, rows, columns, penalty):
    error = sum((v - rows[i] @ columns[j]) ** 2 for i, j, v in cells) / 2
    return error + penalty / 2 * (sum(x @ x for x in rows.values()) + sum(x @ x for x in columns.values()))


def test_cost_falls_to_an_optimum(spark, tmp_path):
    rng = np.random.default_rng(6)
    left, right = rng.normal(size=(30, 2)), rng.normal(size=(20, 2))
    cells = [(i, j, float(left[i] @ right[j])) for i in range(30) for j in range(20) if j == 0 or rng.random() < 0.6]
    df = spark.createDataFrame(cells, "u long, m long, v double").repartition(3)
    rows, columns, costs = factorize(df, "u", "m", "v", str(tmp_path / "f"), rank=3, penalty=0.5, tolerance=1e-4)
    rows, columns = ({r["id"]: np.array(r["factors"]) for r in side.collect()} for side in (rows, columns))
    assert np.isclose(cost(cells, rows, columns, 0.5), costs[-1]) and all(b <= a + 1e-9 for a, b in zip(costs, costs[1:]))
    values = np.zeros((30, 20))
    for i, j, v in cells:
        values[i, j] = v
    assert costs[-1] < 0.3 * (values ** 2).sum() / 2
    for i, own in rows.items():  # no row can do better by itself
        mine = [(columns[j], v) for k, j, v in cells if k == i]
        x, y = np.stack([c for c, _ in mine]), np.array([v for _, v in mine])
        assert np.allclose(own, np.linalg.solve(x.T @ x + 0.5 * np.eye(3), x.T @ y), atol=1e-9)


def test_values_are_not_sent_again_in_each_round(spark, tmp_path, monkeypatch):
    plans, solve = {}, factors._solve

    def watched(cells, own, *rest):
        found = solve(cells, own, *rest)
        # the plan of the stored values follows their name
        plans[own] = found._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
        return found

    monkeypatch.setattr(factors, "_solve", watched)
    cells = spark.range(400).selectExpr("id % 40 AS u", "id div 20 AS m", "cast(id % 5 AS double) AS v").cache()
    factorize(cells, "u", "m", "v", str(tmp_path / "f"), rank=2)
    assert "Exchange" not in plans["u"]
    assert plans["m"].count("Exchange") == 1 and "Exchange hashpartitioning(m" in plans["m"]
