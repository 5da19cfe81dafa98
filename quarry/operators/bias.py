"""Remove an unwanted quality, given by pairs of words, from word vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.analogies import whole_vector


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, v: total + v)


def remove_bias(vectors: DataFrame, pairs: DataFrame, key: str, vector: str) -> DataFrame:
    """``(key, bias, vector)`` for every complete vector; ``pairs`` has ``first`` and ``second``, both keys of ``vectors``.

    The quality g is the mean step from the first to the second word of a pair.
    ``bias`` is the cosine of the given vector with g, null for a zero vector.
    Words in no pair lose their part along g. Those of a pair keep what they have
    in common without g, and get equal and opposite parts along g. Pairs with a
    missing or incomplete vector don't count; each word may be in one pair only.
    Without pairs, or if their steps cancel out, vectors stay as they are and
    ``bias`` is null. Only the mean step, one number per dimension, leaves the executors.
    """
    words = vectors.filter(whole_vector(F.col(vector))).select(key, F.col(vector).cast("array<double>").alias("v"))
    both = pairs.select("first", "second").distinct()
    for name in ("first", "second"):
        both = both.join(words.select(F.col(key).alias(name), F.col("v").alias(f"v_{name}")), name)
    both = both.persist()
    steps = both.select(F.posexplode(F.zip_with("v_second", "v_first", lambda b, a: b - a)).alias("at", "step"))
    g = [r["step"] for r in steps.groupBy("at").agg(F.avg("step").alias("step")).orderBy("at").collect()]
    length = sum(x * x for x in g)
    if not length:
        return words.select(key, F.lit(None).cast("double").alias("bias"), F.col("v").alias(vector))
    axis, v, other = F.array(*map(F.lit, g)), F.col("v"), F.col("other")

    def along(x: Column) -> Column:
        return _dot(x, axis) / F.lit(length)

    partners = both.select(F.col("first").alias(key), F.col("v_second").alias("other")).unionByName(
        both.select(F.col("second").alias(key), F.col("v_first").alias("other")))
    size = F.sqrt(_dot(v, v))
    rows = words.join(partners, key, "left").select(
        key, "v", F.when(size > 0, _dot(v, axis) / (size * F.lit(length ** 0.5))).alias("bias"), along(v).alias("own"),
        F.coalesce(F.zip_with(v, other, lambda a, b: (a + b) / 2), v).alias("middle"))
    rows = rows.withColumn("common", along(F.col("middle"))).withColumn(
        "rest", F.zip_with("middle", axis, lambda m, a: m - F.col("common") * a)).withColumn(
        "apart", F.sqrt(F.aggregate(F.zip_with("v", "middle", lambda a, m: (a - m) * (a - m)), F.lit(0.0), lambda t, x: t + x)))
    part = F.when(F.col("apart") > 0, F.sqrt(F.abs(1 - _dot(F.col("rest"), F.col("rest")))) * (F.col("own") - F.col("common")) / F.col("apart")
                  ).otherwise(0.0)
    return rows.withColumn("part", part).select(key, "bias", F.zip_with("rest", axis, lambda r, a: r + F.col("part") * a).alias(vector))
