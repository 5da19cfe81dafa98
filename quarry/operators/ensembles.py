"""Ensembles of any weighted classifier: bagging, AdaBoost and majority votes.

Models are Spark estimators fitted on the whole table. A bag draws rows with
replacement by giving each a number of copies that depends only on the row's key,
so a fit can be repeated on any cluster.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def copies(seed: int, bag: int, *key: Column) -> Column:
    """How often a bag holds a row: Poisson with mean 1, as for draws with replacement from a large table."""
    draw = F.pmod(F.xxhash64(F.lit(seed), F.lit(bag), *key), F.lit(1 << 40)) / F.lit(float(1 << 40))
    below, limits = 0.0, []
    for k in range(12):
        below += math.exp(-1) / math.factorial(k)
        limits.append(below)
    return reduce(lambda total, limit: total + (draw >= limit).cast("double"), limits, F.lit(0.0))


class Voters:
    """Fitted models that vote on classes 0 and 1; a tie gives 0."""

    def __init__(self, models: Sequence[Model], weights: Sequence[float] | None = None):
        self.models, self.weights = list(models), list(weights or [1.0] * len(models))

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` with ``prediction``: 1 if models with more than half of the weight say so."""
        kept, votes = df.columns, f"__votes_{uuid.uuid4().hex}"  # voters can be among the models
        df = df.withColumn(votes, F.lit(0.0))
        for model, weight in zip(self.models, self.weights):
            vote = F.when(F.col("prediction") == 1.0, weight).otherwise(-weight)
            df = model.transform(df).select(*kept, (F.col(votes) + vote).alias(votes))
        return df.select(*kept, (F.col(votes) > 0).cast("double").alias("prediction"))


def bagging(estimator: Estimator, train: DataFrame, key: Sequence[str], bags: int = 20, seed: int = 0, parallel: int = 4) -> Voters:
    """Fit ``estimator`` once per bag of rows drawn with replacement; ``key`` names a row."""
    def fit(bag: int) -> Model:
        drawn = train.withColumn("__copies", copies(seed, bag, *(F.col(c) for c in key))).filter("__copies > 0")
        return estimator.copy({estimator.weightCol: "__copies"}).fit(drawn)

    with ThreadPoolExecutor(parallel) as pool:
        return Voters(list(pool.map(fit, range(bags))))


def adaboost(estimator: Estimator, train: DataFrame, label: str, rounds: int = 10) -> Voters:
    """Fit ``estimator`` in ``rounds``, each time with more weight on the rows that the last model got wrong.

    A model's vote is the logarithm of its odds of being right. Fitting ends early
    after a model without errors, or one that is no better than chance. Weights
    are worked out from the models again in each pass, so cache ``train``.
    """
    models: list[Model] = []
    votes: list[float] = []
    rows = train.withColumn("__weight", F.lit(1.0))
    for _ in range(rounds):
        model = estimator.copy({estimator.weightCol: "__weight"}).fit(rows)
        judged = model.transform(rows).withColumn("__wrong", F.col("prediction") != F.col(label))
        wrong, total = judged.agg(F.sum(F.when(F.col("__wrong"), F.col("__weight")).otherwise(0.0)), F.sum("__weight")).first()
        if not total or wrong >= total / 2:
            break
        models.append(model)
        votes.append(math.log((total - wrong) / max(wrong, 1e-10 * total)))
        if not wrong:
            break
        raised = F.when(F.col("__wrong"), F.col("__weight") * (total - wrong) / wrong).otherwise(F.col("__weight"))
        rows = judged.select(*train.columns, (raised * (total / (2 * (total - wrong)))).alias("__weight"))
    return Voters(models or [model], votes or [1.0])
