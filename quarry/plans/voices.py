"""Tell by voice whether two recordings of one command come from the same speaker."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import md5_bucket
from quarry.functions.sound import pitch_course
from quarry.operators.ranking import running_totals
from quarry.plans.recordings import recordings
from quarry.session import scratch_path


def speaker_pairs(rows: DataFrame) -> DataFrame:
    """``(recording_a, recording_b, same)``: each recording with the next of its label by the same speaker and by another one.

    ``rows`` has ``recording_id``, which is unique, ``label`` and ``speaker``.
    After a label's highest id the search goes on from its lowest; recordings
    without such a partner have no pair. Rows are numbered across tasks and meet
    their neighbours by number, so no label or speaker has to fit one task.
    """
    rows, by_id = rows.select("recording_id", "label", "speaker"), [F.asc("recording_id")]
    own = running_totals(rows, ["label", "speaker"], by_id, "at").persist()
    after = own.select("label", "speaker", (F.col("at") - 1).alias("at"), F.col("recording_id").alias("next"))
    first = own.filter("at = 1").select("label", "speaker", F.col("recording_id").alias("first"))
    linked = own.join(after, ["label", "speaker", "at"], "left")
    last = linked.filter("next is null").join(first, ["label", "speaker"]).filter("first != recording_id")
    same = linked.filter("next is not null").select("recording_id", "next").unionByName(last.select("recording_id", F.col("first").alias("next")))

    # Rows of one speaker in a row form a run; the next other speaker begins the next run.
    placed = running_totals(rows, ["label"], by_id, "at")
    before = placed.select("label", (F.col("at") + 1).alias("at"), F.col("speaker").alias("before"))
    marked = placed.join(before, ["label", "at"], "left").withColumn(
        "begins", (F.col("before").isNull() | (F.col("before") != F.col("speaker"))).cast("bigint"))
    runs = running_totals(marked, ["label"], by_id, sums={"run": "begins"}).persist()
    starts = runs.filter("begins = 1").select("label", "run", F.col("recording_id").alias("start"), F.col("speaker").alias("who"))
    following = starts.select("label", (F.col("run") - 1).alias("run"), F.col("start").alias("next"))
    opening = starts.filter("run <= 2").groupBy("label").agg(
        F.min(F.struct("run", "start", "who")).alias("one"), F.max(F.when(F.col("run") == 2, F.col("start"))).alias("two"))
    linked = runs.join(following, ["label", "run"], "left")
    last = linked.filter("next is null").drop("next").join(opening, "label").select(
        "recording_id", F.when(F.col("one.who") != F.col("speaker"), F.col("one.start")).otherwise(F.col("two")).alias("next"))
    other = linked.select("recording_id", "next").unionByName(last).filter("next is not null")
    return same.withColumn("same", F.lit(True)).unionByName(other.withColumn("same", F.lit(False))).select(
        F.col("recording_id").alias("recording_a"), F.col("next").alias("recording_b"), "same")


def best_threshold(pairs: DataFrame, digits: int = 4) -> float:
    """The score from which on pairs are the same speaker's, with the fewest errors; midway between two scores.

    Scores are counted after rounding to ``digits`` places, so their number is
    bounded. Without pairs the threshold is 0.
    """
    counts = pairs.groupBy(F.round("score", digits).alias("s")).agg(
        F.count_if("same").alias("same"), F.count_if(~F.col("same")).alias("other")).orderBy("s").toPandas()
    if counts.empty:
        return 0.0
    s = counts["s"].to_numpy(float)
    below = np.r_[0, counts["same"].cumsum()]  # the same speaker's, but under the threshold
    above = np.r_[counts["other"].sum(), counts["other"].sum() - counts["other"].cumsum()]
    cuts = np.r_[s[0] - 1, (s[1:] + s[:-1]) / 2, s[-1] + 1]
    return float(cuts[(below + above).argmin()])


def recording_speaker_check(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Score and decision for pairs of recordings of one command; the threshold is learnt from train pairs and saved below ``out``.

    A speaker's voice raises or lowers the whole word. The score is minus the
    median difference, in logarithms, of the loudest frequencies over the word.
    """
    out = out or scratch_path(spark, "recording_speaker_check")

    @F.pandas_udf("array<double>")
    def course(samples: pd.Series, rate: pd.Series) -> pd.Series:
        return pd.Series([pitch_course(x, int(r)) for x, r in zip(samples, rate)])

    rows = recordings(spark, base).filter("label != '' and size(samples) > 0 and rate > 0")
    voices = rows.select("recording_id", course("samples", "rate").alias("course"))
    pairs = speaker_pairs(rows)
    for side in "ab":
        pairs = pairs.join(voices.select(F.col("recording_id").alias(f"recording_{side}"), F.col("course").alias(side)), f"recording_{side}")
    apart = F.array_sort(F.zip_with("a", "b", lambda x, y: F.abs(x - y)))
    split = F.when(md5_bucket(F.col("recording_a").cast("string"), 5) == 0, "test").otherwise("train")
    pairs.select("recording_a", "recording_b", "same", split.alias("split"), (-F.get(apart, F.floor(F.size(apart) / 2).cast("int"))).alias("score")
                 ).write.parquet(f"{out}/pairs")
    scored = spark.read.parquet(f"{out}/pairs")
    spark.createDataFrame([(best_threshold(scored.filter("split = 'train'")),)], "threshold double").write.parquet(f"{out}/model")
    threshold = spark.read.parquet(f"{out}/model").first()["threshold"]
    return scored.withColumn("predicted", F.col("score") >= threshold)
