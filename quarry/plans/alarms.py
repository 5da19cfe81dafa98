"""Warnings of high pollution in the next hour by a small tree and by ensembles."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ensembles import Voters, adaboost, bagging
from quarry.operators.series import time_split
from quarry.operators.stats import exact_quantiles
from quarry.plans.weather import KEYS, supervised_frames
from quarry.session import right_sized


def alarm_frames(spark: SparkSession, base: str) -> DataFrame:
    """Frames with ``alarm``: whether the next hour's pollution is above the median of the train frames."""
    frames = time_split(supervised_frames(spark, base)[0], KEYS, "ts", 0.8)
    known = frames.filter("split = 'train'").select(F.lit("y").alias("column"), F.col("y").alias("value"))
    median = exact_quantiles(known, [0.5]).select(F.col("q0").alias("median"))
    return frames.crossJoin(F.broadcast(median)).select(  # one row
        "station", "ts", "split", array_to_vector("x").alias("features"), (F.col("y") > F.col("median")).cast("double").alias("alarm"))


def pollution_alarm_ensembles(spark: SparkSession, base: str, seed: int = 7) -> DataFrame:
    """Test accuracy of a decision tree, a forest, bagging, AdaBoost and the majority of three of them."""
    frames = right_sized(alarm_frames(spark, base))
    train, test = frames.filter("split = 'train'"), frames.filter("split = 'test'")
    result = "model string, test_accuracy double, n_test bigint"
    if train.isEmpty():
        return spark.createDataFrame([], result)
    common = {"featuresCol": "features", "labelCol": "alarm", "seed": seed}
    tree = DecisionTreeClassifier(maxDepth=2, **common)
    small = tree.fit(train)
    forest = RandomForestClassifier(numTrees=100, **common).fit(train)
    boosted = adaboost(tree, train, "alarm")
    bagged = bagging(DecisionTreeClassifier(maxDepth=10, **common), train, ["station", "ts"], seed=seed)
    models = {"decision_tree": small, "random_forest": forest, "bagging": bagged, "adaboost": boosted,
              "vote": Voters([small, forest, boosted])}
    judged = test.select("features", "alarm")
    for name, model in models.items():
        judged = model.transform(judged).select(*judged.columns, F.col("prediction").alias(name))
    shares = judged.agg(F.count(F.lit(1)).alias("n_test"), *(F.avg((F.col(m) == F.col("alarm")).cast("double")).alias(m) for m in models)
                        ).first()
    frames.unpersist()
    return spark.createDataFrame([(m, shares[m], shares["n_test"]) for m in models], result)
