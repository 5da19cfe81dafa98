"""Pictures stored as lists of pixels: palettes, training sets and class axes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.batches import pieces
from quarry.functions.hashing import md5_bucket
from quarry.functions.vectors import argmax
from quarry.operators.discriminant import discriminant_axes, group_sums
from quarry.operators.palette import palette
from quarry.operators.picture_filters import filter_features
from quarry.plans.media import (forward, load_network, prepare_image, prepare_images, save_network, score_with_network,
                                 stored_network)
from quarry.session import scratch_path
from quarry.sources.tables import read_table


def complete() -> Column:
    """Whether a picture has all its pixels, and at least one."""
    n = F.col("height").cast("bigint") * F.col("width") * F.col("channels")
    return F.coalesce((F.size("pixels") == n) & (n > 0) & ~F.exists("pixels", lambda p: p.isNull()), F.lit(False))


def image_palette_compress(spark: SparkSession, base: str, size: int = 16) -> DataFrame:
    """Every complete picture as a palette of ``size`` colours and one number per pixel."""
    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in pieces(batches):
            found = [palette(np.reshape(pixels, (-1, channels)), size) for pixels, channels in zip(batch["pixels"], batch["channels"])]
            yield pd.DataFrame({"picture_id": batch["picture_id"], "palette": [c.tolist() for c, _, _ in found],
                                "codes": [codes.astype(np.int32) for _, codes, _ in found], "mse": [mse for *_, mse in found]})

    return read_table(spark, base, "images").filter(complete()).select("picture_id", "channels", "pixels").mapInPandas(
        compress, "picture_id bigint, palette array<array<double>>, codes array<int>, mse double")


def image_batch_prepare(spark: SparkSession, base: str) -> DataFrame:
    """Every complete picture as 16 x 16 gray values, with its label as given."""
    return prepare_images(read_table(spark, base, "images").filter(complete()))


def model_batch_score(spark: SparkSession, base: str) -> DataFrame:
    """What an already trained network, sent to each executor once, sees in every complete picture."""
    network, names = stored_network(read_table(spark, base, "network_layers"))
    pictures = prepare_images(read_table(spark, base, "images").filter(complete()), size=16, crop=16)
    name = F.get(F.array(*(F.lit(n) for n in names)).cast("array<string>"), F.col("predicted"))
    return score_with_network(pictures, "picture_id", "pixels", network).withColumn("predicted", name)


# ---------------------------------------------------------------------------
# Labelled pictures for training


def fault() -> Column:
    """Why a picture can't be used for training; null if it can."""
    n = F.col("height").cast("bigint") * F.col("width") * F.col("channels")
    return F.when(F.trim(F.coalesce("label", F.lit(""))) == "", "no label").when(
        ~F.coalesce(F.col("channels").isin(1, 3), F.lit(False)), "channels").when(
        ~F.coalesce((F.size("pixels") == n) & (n > 0), F.lit(False)), "number of pixels").when(
        F.exists("pixels", lambda p: p.isNull() | (p < 0) | (p > 255)), "pixel values")


def labelled_pictures(pictures: DataFrame) -> DataFrame:
    """Usable pictures with their clean label, a split that depends on the id alone, and three values from 0 to 1 per pixel."""
    values = F.when(F.col("channels") == 1, F.flatten(F.transform("pixels", lambda p: F.array_repeat(p / 255.0, 3)))).otherwise(
        F.transform("pixels", lambda p: p / 255.0))
    split = F.when(md5_bucket(F.col("picture_id").cast("string"), 5) == 0, "test").otherwise("train")
    return pictures.filter(fault().isNull()).select("picture_id", F.lower(F.trim("label")).alias("label"), split.alias("split"),
                                                    F.col("height").cast("int"), F.col("width").cast("int"), values.alias("values"))


def channel_scaling(pictures: DataFrame) -> list[tuple[float, float]]:
    """Mean and population deviation of red, green and blue over all pixels, from sums per picture."""
    def total(channel: int, power: int) -> Column:
        own = F.filter("values", lambda v, i: i % 3 == channel)
        return F.aggregate(own, F.lit(0.0), lambda t, v: t + (v if power == 1 else v * v))

    sums = pictures.select((F.size("values") / 3).alias("n"), *(total(c, p).alias(f"s{c}{p}") for c in range(3) for p in (1, 2)))
    found = sums.agg(F.sum("n").alias("n"), *(F.sum(c).alias(c) for c in sums.columns[1:])).first()
    n = found["n"] or 1
    return [((found[f"s{c}1"] or 0) / n, max((found[f"s{c}2"] or 0) / n - ((found[f"s{c}1"] or 0) / n) ** 2, 0) ** 0.5) for c in range(3)]


def scaled(values: Column, scaling: list[tuple[float, float]]) -> Column:
    """Each channel without its mean, in deviations; 0 where all values are alike."""
    means, by = F.array(*(F.lit(m) for m, _ in scaling)), F.array(*(F.lit(1 / d if d > 1e-9 else 0.0) for _, d in scaling))
    return F.transform(values, lambda v, i: (v - F.get(means, i % 3)) * F.get(by, i % 3))


def mirrored(values: Column, width: Column) -> Column:
    """A picture with three values per pixel, left to right."""
    row = width * 3
    return F.transform(F.sequence(F.lit(0), F.size(values) - 1), lambda i: F.get(
        values, (i - i % row + (width - 1 - F.floor(i % row / 3)) * 3 + i % 3).cast("int")))


def image_training_set(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Scaled pictures, those for training also mirrored.

    Below ``out``: ``pictures`` by split, ``channels`` with the scaling, and
    ``rejected`` with the pictures that can't be used and why.
    """
    out = out or scratch_path(spark, "image_training_set")
    raw = read_table(spark, base, "images")
    raw.select("picture_id", fault().alias("reason")).filter("reason is not null").write.parquet(f"{out}/rejected")
    pictures = labelled_pictures(raw)
    scaling = channel_scaling(pictures.filter("split = 'train'"))
    spark.createDataFrame([(c, *s) for c, s in zip(("red", "green", "blue"), scaling)],
                          "channel string, mean double, deviation double").write.parquet(f"{out}/channels")
    done = pictures.withColumn("values", scaled(F.col("values"), scaling))
    both = F.when(F.col("split") == "train", F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    done.withColumn("mirrored", F.explode(both)).select(
        "picture_id", "mirrored", "label", "split", "height", "width",
        F.when(F.col("mirrored"), mirrored(F.col("values"), F.col("width"))).otherwise(F.col("values")).alias("values")
    ).write.partitionBy("split").parquet(f"{out}/pictures")
    return spark.read.parquet(f"{out}/pictures").select("picture_id", "mirrored", "label", "split", "height", "width", "values")


def quarter_colours(values: pd.Series, height: pd.Series, width: pd.Series) -> pd.Series:
    """Mean red, green and blue of each quarter of a picture, cut after half its rows and columns; 0 for an empty quarter."""
    found = []
    for v, h, w in zip(values, height, width):
        picture = np.reshape(v, (h, w, 3))
        quarters = (picture[rows, columns].reshape(-1, 3) for rows in (slice(h // 2), slice(h // 2, None))
                    for columns in (slice(w // 2), slice(w // 2, None)))
        found.append(np.concatenate([q.mean(axis=0) if len(q) else np.zeros(3) for q in quarters]))
    return pd.Series(found)


def image_class_axes(spark: SparkSession, base: str) -> DataFrame:
    """Every labelled picture's place on the two axes that best separate the labels, learnt from train pictures."""
    colours = F.pandas_udf(quarter_colours, "array<double>")
    rows = labelled_pictures(read_table(spark, base, "images")).select(
        "picture_id", "label", "split", colours("values", "height", "width").alias("x")).persist()
    found = discriminant_axes(*group_sums(rows.filter("split = 'train'"), "label", "x", 12))
    if found is None:
        return rows.select("picture_id", "label", "split", *(F.lit(None).cast("double").alias(f"axis{i}") for i in (1, 2)))
    mean, axes = found

    def place(axis: np.ndarray) -> Column:
        return sum((F.col("x")[i] - F.lit(float(m))) * F.lit(float(a)) for i, (m, a) in enumerate(zip(mean, axis)))

    return rows.select("picture_id", "label", "split", *(place(axis).alias(f"axis{i}") for i, axis in enumerate(axes.T, 1)))


#: Seven pixels in a column, and seven in a row.
LINES = {"vertical": np.ones((7, 1)), "horizontal": np.ones((1, 7))}


def image_line_features(spark: SparkSession, base: str) -> DataFrame:
    """Where every complete picture has vertical and horizontal lines, at half its size."""
    return filter_features(read_table(spark, base, "images").filter(complete()), LINES)


# ---------------------------------------------------------------------------
# A small classifier that learns from labels and from a larger network


def fit_student(x: np.ndarray, y: np.ndarray, soft: np.ndarray, hard_share: float = 0.6, rounds: int = 1_000) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias of one softmax layer.

    They minimise ``hard_share`` times the cross-entropy against the classes
    ``y`` plus the rest times the mean squared difference from ``soft``, by
    gradient descent with momentum on scaled columns. Zeros without rows.
    """
    mean, by = (x.mean(axis=0), 1 / np.maximum(x.std(axis=0), 1e-6)) if len(x) else (0, 1)
    z, hard = np.c_[(x - mean) * by, np.ones(len(x))], np.eye(soft.shape[1])[y]
    w, speed = np.zeros((z.shape[1], soft.shape[1])), 0.0
    for _ in range(rounds if len(x) else 0):
        p = z @ w
        p = np.exp(p - p.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        pull = 2 * (p - soft) / soft.shape[1]
        slope = hard_share * (p - hard) + (1 - hard_share) * p * (pull - (p * pull).sum(axis=1, keepdims=True))
        speed = 0.9 * speed - 0.1 * z.T @ slope / len(z)
        w = w + speed
    weights = w[:-1].T * by
    return weights, w[-1] - weights @ (mean * np.ones(x.shape[1]))


def image_student_model(spark: SparkSession, base: str, out: str | None = None, temperature: float = 1.5,
                        sample_rows: int = 20_000) -> DataFrame:
    """The label of every usable picture by a small network, taught by the labels and by a stored network's softened scores.

    The student sees the mean colours of a picture's quarters and has one layer.
    It is fitted on about ``sample_rows`` train pictures, chosen by a hash of
    their id, and saved below ``out`` with the test accuracy of both networks.
    If the stored network doesn't name its outputs, there is no student and
    ``predicted`` is null; without a stored network ``soft`` is null as well.
    """
    out = out or scratch_path(spark, "image_student_model")
    network, names = stored_network(read_table(spark, base, "network_layers"))
    colours = F.pandas_udf(quarter_colours, "array<double>")

    @F.pandas_udf("array<double>")
    def softened(values: pd.Series, height: pd.Series, width: pd.Series) -> pd.Series:
        if not network.value:
            return pd.Series([None] * len(values))
        *hidden, (weights, bias, _) = network.value
        x = np.stack([prepare_image(np.multiply(v, 255), h, w, 3, 16, 16) for v, h, w in zip(values, height, width)])
        return pd.Series([*forward([*hidden, (weights / temperature, bias / temperature, "softmax")], x)])

    known = F.array(*map(F.lit, names)).cast("array<string>")
    rows = labelled_pictures(read_table(spark, base, "images")).select(
        "picture_id", "label", "split", colours("values", "height", "width").alias("x"),
        softened("values", "height", "width").alias("soft")).withColumn("y", F.array_position(known, F.col("label")) - 1)
    rows.write.parquet(f"{out}/taught")
    rows = spark.read.parquet(f"{out}/taught")
    if not names:
        return rows.select("picture_id", "label", "split", "soft", F.lit(None).cast("string").alias("predicted"))
    train = rows.filter("split = 'train' and y >= 0")
    buckets = 1 << 20
    kept = min(buckets, -(-sample_rows * buckets // max(train.count(), 1)))
    sample = train.filter(F.pmod(F.xxhash64("picture_id"), F.lit(buckets)) < kept).select("x", "y", "soft").toPandas()
    student = fit_student(np.array([*sample["x"]]).reshape(-1, 12), sample["y"].to_numpy(int),
                          np.array([*sample["soft"]]).reshape(-1, len(names)))
    save_network(spark, f"{out}/student", [(*student, "softmax")])
    seen = score_with_network(rows, "picture_id", "x", load_network(spark, f"{out}/student")).select(
        "picture_id", F.get(known, F.col("predicted")).alias("predicted"))
    found = rows.join(seen, "picture_id")
    found.filter("split = 'test'").agg(*(F.avg((F.col("label") == guess).cast("double")).alias(who) for who, guess in (
        ("teacher", F.get(known, argmax(F.col("soft")))), ("student", F.col("predicted"))))).write.parquet(f"{out}/accuracy")
    return found.select("picture_id", "label", "split", "soft", "predicted")
