"""Trigger-word detector scores: training labels and threshold selection.

Labels come from a range frame over step values (the 50 steps after each
annotated keyword end); the threshold sweep maps every score to the number of
candidate thresholds below it, so 1000 thresholds cost one pass and a
1000-row cumulative sum instead of 1000 scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

LABEL_SPAN = 50
SWEEP_STEPS = 1000


def steps(scores: DataFrame) -> DataFrame:
    """One row per (clip_id, step): any keyword end, the first non-null score, the device."""
    return scores.groupBy("clip_id", "step").agg(
        F.bool_or("keyword_end").alias("keyword_end"),
        F.first("score", ignorenulls=True).alias("score"),
        F.first("device", ignorenulls=True).alias("device"))


def label_after_event(df: DataFrame, key: str, step: str, event: str, span: int) -> DataFrame:
    """label = 1 when an event lies in (step - span, ..., step - 1], else 0."""
    w = Window.partitionBy(key).orderBy(step).rangeBetween(-span, -1)
    hit = F.max(F.col(event).cast("int")).over(w)
    return df.withColumn("label", F.coalesce(hit, F.lit(0)).cast("int"))


def labelled_steps(spark: SparkSession, base: str) -> DataFrame:
    return label_after_event(steps(read_table(spark, base, "wake_scores")), "clip_id", "step", "keyword_end",
                             LABEL_SPAN)


def wake_labels(spark: SparkSession, base: str) -> DataFrame:
    return labelled_steps(spark, base).select("clip_id", "step", "label")


def wake_threshold_select(spark: SparkSession, base: str, n: int = SWEEP_STEPS) -> DataFrame:
    rows = labelled_steps(spark, base).filter(F.col("score").isNotNull())
    b = rows.agg(F.min("score").alias("lo"), F.max("score").alias("hi"),
                 F.count_if(F.col("label") == 1).alias("pos")).first()
    lo, hi, pos = b["lo"], b["hi"], b["pos"]
    if lo is None:
        return spark.createDataFrame([], "epsilon double, f1 double, precision double, recall double")

    def eps(i):
        return F.lit(lo) + i.cast("double") * F.lit(hi - lo) / F.lit(float(n))

    # c = number of candidates strictly below the score (largest i with eps_i < score).
    guess = F.floor((F.col("score") - F.lit(lo)) * F.lit(float(n)) / F.lit(hi - lo)) if hi > lo else F.lit(0)
    cands = F.transform(F.sequence(guess.cast("int") - 1, guess.cast("int") + 2), lambda i: i)
    below = F.filter(cands, lambda i: (i >= 1) & (i <= n) & (eps(i) < F.col("score")))
    c = F.coalesce(F.array_max(below), F.when(guess >= n + 2, F.lit(n)), F.lit(0))
    hist = rows.groupBy(c.alias("c")).agg(F.count_if(F.col("label") == 1).alias("tp_at"),
                                          F.count_if(F.col("label") != 1).alias("fp_at")).collect()
    tp_at = [0] * (n + 2)
    fp_at = [0] * (n + 2)
    for r in hist:
        tp_at[r["c"]] += r["tp_at"]
        fp_at[r["c"]] += r["fp_at"]
    best = None
    tp = fp = 0
    results = {}
    for i in range(n, 0, -1):
        tp += tp_at[i]
        fp += fp_at[i]
        fn = pos - tp
        p = tp / (tp + fp) if tp + fp else 0.0
        r = tp / (tp + fn) if tp + fn else 0.0
        f1 = 2 * p * r / (p + r) if p + r else 0.0
        results[i] = (f1, p, r)
    for i in range(1, n + 1):
        if best is None or results[i][0] > results[best][0]:
            best = i
    f1, p, r = results[best]
    epsilon = lo + best * (hi - lo) / n
    return spark.createDataFrame([(float(epsilon), float(f1), float(p), float(r))],
                                 "epsilon double, f1 double, precision double, recall double")
