"""Spoken commands: how many recordings there are, their features, and a model that recognises them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import md5_bucket
from quarry.functions.sound import sound_features
from quarry.plans.media import clip_features
from quarry.session import right_sized, scratch_path
from quarry.sources.tables import read_table


def recordings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "recordings").withColumn("label", F.lower(F.trim("label")))


def recording_profile(spark: SparkSession, base: str) -> DataFrame:
    """Number, speakers and length of the recordings of each command."""
    n = F.coalesce(F.size("samples"), F.lit(0))
    seconds = F.when(F.col("rate") > 0, F.greatest(n, F.lit(0)) / F.col("rate"))
    return recordings(spark, base).withColumn("seconds", seconds).withColumn("empty", n <= 0).groupBy("label").agg(
        F.count(F.lit(1)).alias("recordings"), F.count_distinct("speaker").alias("speakers"), F.count_if("empty").alias("empty"),
        F.sum("seconds").alias("total_seconds"), F.avg("seconds").alias("mean_seconds"), F.min("seconds").alias("min_seconds"),
        F.max("seconds").alias("max_seconds"))


def audio_clip_features(spark: SparkSession, base: str) -> DataFrame:
    """MFCC and their changes over 32 frames for every recording with sound."""
    return clip_features(recordings(spark, base).filter("size(samples) > 0 and rate > 0"))


def recording_command_model(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The command heard in every recording, by a model learnt from the train recordings and saved below ``out``."""
    @F.pandas_udf("array<double>")
    def features(samples: pd.Series, rate: pd.Series) -> pd.Series:
        return pd.Series([sound_features(s, None if np.isnan(r) else int(r)) for s, r in zip(samples, rate.astype(float))])

    label = F.when(F.col("label") != "", F.col("label"))
    split = F.when(label.isNull(), "unlabelled").when(md5_bucket(F.col("recording_id").cast("string"), 5) == 0, "test").otherwise("train")
    rows = right_sized(recordings(spark, base).select(
        "recording_id", label.alias("label"), split.alias("split"), array_to_vector(features("samples", "rate")).alias("sound")), 10_000)
    train = rows.filter("split = 'train'")
    if train.isEmpty():
        return rows.select("recording_id", "label", "split", F.lit(None).cast("string").alias("predicted"))
    names = StringIndexer(inputCol="label", outputCol="y", handleInvalid="keep", stringOrderType="alphabetAsc").fit(train)
    scaler = StandardScaler(inputCol="sound", outputCol="features", withMean=True)
    learner = LogisticRegression(featuresCol="features", labelCol="y", regParam=0.1, maxIter=50, family="multinomial")
    fitted = Pipeline(stages=[scaler, learner]).fit(names.transform(train))
    path = f"{out or scratch_path(spark, 'recording_command_model')}/model"
    PipelineModel([*fitted.stages, IndexToString(inputCol="prediction", outputCol="predicted", labels=names.labels)]).save(path)
    return PipelineModel.load(path).transform(rows).select("recording_id", "label", "split", "predicted")
