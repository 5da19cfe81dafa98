"""Ensembles and kernel classifiers against NumPy and on the given tables."""

import math

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from quarry.operators.ensembles import adaboost, bagging, copies
from quarry.operators.kernel_svm import FeatureMap, fit_together
from quarry.plans.alarms import pollution_alarm_ensembles
from quarry.plans.spam_search import score_mail, spam_svm_search, weighted_mail


def test_bags_hold_rows_as_often_as_draws_with_replacement(spark):
    rows = spark.range(20_000)
    times = np.array([r[0] for r in rows.select(copies(1, 0, F.col("id"))).collect()])
    assert abs(times.mean() - 1) < 0.03 and abs(times.var() - 1) < 0.05 and abs((times == 0).mean() - math.exp(-1)) < 0.02
    again = np.array([r[0] for r in rows.repartition(7).orderBy("id").select(copies(1, 0, F.col("id"))).collect()])
    other = np.array([r[0] for r in rows.select(copies(1, 1, F.col("id"))).collect()])
    assert (again == times).all() and (other != times).any()


def test_boosted_stumps_learn_what_one_cannot(spark):
    rng = np.random.default_rng(2)
    x = rng.uniform(-1, 1, (600, 2))
    rows = [(i, a.tolist(), float(abs(a[0]) > 0.5)) for i, a in enumerate(x)]  # a band: no single cut finds it
    df = spark.createDataFrame(rows, "id long, x array<double>, y double").select("id", array_to_vector("x").alias("features"), "y").persist()
    stump = DecisionTreeClassifier(featuresCol="features", labelCol="y", maxDepth=1)

    def accuracy(model):
        return model.transform(df).agg(F.avg((F.col("prediction") == F.col("y")).cast("double"))).first()[0]

    boosted = adaboost(stump, df, "y", 12)
    weights, total = np.ones(len(x)), len(x)  # the weights by hand: right and wrong rows weigh the same after each round
    y = np.array([r[2] for r in rows])
    for model, vote in zip(boosted.models, boosted.weights):
        wrong = np.array([r[0] for r in model.transform(df).orderBy("id").select("prediction").collect()]) != y
        share = weights[wrong].sum() / total
        assert np.isclose(vote, math.log((1 - share) / share), rtol=1e-6)
        weights = np.where(wrong, weights / (2 * share), weights / (2 * (1 - share)))
    assert accuracy(boosted) > 0.95 > accuracy(stump.fit(df))
    deep = DecisionTreeClassifier(featuresCol="features", labelCol="y", maxDepth=10)
    assert accuracy(bagging(deep, df, ["id"], bags=5)) > 0.95


def test_alarms(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = pollution_alarm_ensembles(spark, base).toPandas()
    assert got["model"].tolist() == ["decision_tree", "random_forest", "bagging", "adaboost", "vote"]
    from quarry.plans.alarms import alarm_frames
    share = alarm_frames(spark, base).filter("split = 'test'").agg(F.avg("alarm")).first()[0]
    assert got["n_test"].nunique() == 1 and (got["test_accuracy"] > max(share, 1 - share)).all()


def test_kernel_fits_reach_the_optimum(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(80, 3))
    y = np.where((x ** 2).sum(axis=1) + rng.normal(size=80) / 3 > 2.5, 1.0, -1.0)
    dots = x @ x.T
    rows = spark.createDataFrame([(d.tolist(), float(d[i]), float(y[i]), i % 4) for i, d in enumerate(dots)],
                                 "dots array<double>, own double, y double, fold int").repartition(3).persist()
    maps = FeatureMap(dots, [None, 0.3])
    fits = [(0, 1.0, None), (1, 1.0, None), (1, 50.0, 2)]
    together = fit_together(rows, maps, fits, passes=150)
    for (i, c, fold), w in zip(fits, together):
        z, keep = maps.features(dots, np.diag(dots), i), np.arange(80) % 4 != (-1 if fold is None else fold)
        if i:  # the features give the kernel back
            assert np.allclose(z[:, :-1] @ z[:, :-1].T, np.exp(-0.3 * ((x[:, None] - x) ** 2).sum(axis=2)), atol=1e-6)

        def cost(w):
            return (w[:-1] ** 2).sum() / 2 + c * np.maximum(1 - y[keep] * (z[keep] @ w), 0).sum()

        tried, slow = w.copy(), 1e-3  # plain subgradient steps from there find nothing much better
        least = cost(w)
        for k in range(3000):
            inside = keep & (y * (z @ tried) < 1)
            tried = tried - slow / (1 + k / 50) / c * (np.r_[tried[:-1], 0] - c * (y[inside] @ z[inside]))
            least = min(least, cost(tried))
        assert cost(w) <= 1.03 * least + 0.02 * c
    assert ((maps.features(dots, np.diag(dots), 1) @ together[1] > 0) == (y > 0)).mean() > 0.9


def test_spam_search(spark, data_root, tmp_path):
    out, base = str(tmp_path / "search"), f"{data_root}/sf0.01"
    got = spam_svm_search(spark, base, out).toPandas()
    assert len(got) == 40 and got["best"].sum() == 1 and got["gamma"].isna().sum() == 4
    assert got.loc[got["best"], "mean_accuracy"].iloc[0] == got["mean_accuracy"].max() > 0.5
    scored = score_mail(weighted_mail(spark, base), f"{out}/filter").join(spark.read.parquet(f"{out}/mail").select("email_id", "y"), "email_id")
    assert scored.agg(F.avg(((F.col("score") > 0) == (F.col("y") > 0)).cast("double"))).first()[0] > 0.9
