"""Filters over pictures: fixed ones as features, and a learnt one that removes noise.

Pictures are rows with ``height``, ``width``, ``channels`` and their values row
by row, the channels of a pixel side by side. Each is worked on by itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.batches import column_pieces


def pooled_responses(picture: np.ndarray, kernel: np.ndarray, pool: int = 2) -> np.ndarray:
    """The greatest response to ``kernel`` in each square of ``pool`` x ``pool`` pixels; 0 lies around the picture.

    ``kernel`` has odd sides and counts for every channel; rows and columns that fill no square are dropped.
    """
    plane = np.pad(picture.sum(axis=2), [(n // 2, n // 2) for n in kernel.shape])
    found = np.zeros(picture.shape[:2])
    for (i, j), weight in np.ndenumerate(kernel):
        if weight:
            found += weight * plane[i:i + found.shape[0], j:j + found.shape[1]]
    h, w = found.shape[0] // pool, found.shape[1] // pool
    return found[:h * pool, :w * pool].reshape(h, pool, w, pool).max(axis=(1, 3)) if h and w else np.zeros((h, w))


def filter_features(pictures: DataFrame, kernels: Mapping[str, np.ndarray], pool: int = 2) -> DataFrame:
    """``(picture_id, filter, height, width, responses)``: a pooled map per picture with ``pixels`` (0 to 255) and kernel."""
    def respond(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples():
                picture = np.reshape(r.pixels, (r.height, r.width, r.channels)).astype(float)
                for name, kernel in kernels.items():
                    found = pooled_responses(picture, kernel, pool) / 255
                    rows.append((r.picture_id, name, *found.shape, found.ravel()))
            yield pd.DataFrame(rows, columns=["picture_id", "filter", "height", "width", "responses"])

    return pictures.select("picture_id", "height", "width", "channels", "pixels").mapInPandas(
        respond, "picture_id bigint, filter string, height int, width int, responses array<double>")


# ---------------------------------------------------------------------------
# Noise


def surroundings(picture: np.ndarray, reach: int, rows: int = 10_000) -> Iterator[np.ndarray]:
    """The values around each value of a picture in its own channel, and a 1; about ``rows`` at a time, in order.

    Pictures are mirrored at their borders.
    """
    side = 2 * reach + 1
    padded = np.pad(picture, ((reach, reach), (reach, reach), (0, 0)), mode="symmetric")
    around = np.lib.stride_tricks.sliding_window_view(padded, (side, side), axis=(0, 1))
    step = max(1, rows // (picture.shape[1] * picture.shape[2]))
    for top in range(0, picture.shape[0], step):
        part = around[top:top + step].reshape(-1, side * side)
        yield np.c_[part, np.ones(len(part))]


def fit_denoiser(pictures: DataFrame, reach: int = 4, penalty: float = 1.0) -> np.ndarray:
    """Weights of the values around a pixel that restore ``clean`` from ``noisy`` with the smallest squared error.

    Sums of products are added up on the executors, so one number per pair of
    weights reaches the driver. The penalty pulls towards leaving pictures as
    they are, which is also the result without pictures.
    """
    size = (2 * reach + 1) ** 2 + 1

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            for r in batch.itertuples():
                shape, at = (r.height, r.width, r.channels), 0
                for x in surroundings(np.reshape(r.noisy, shape), reach):
                    total += x.T @ np.c_[x, r.clean[at:at + len(x)]]
                    at += len(x)
        yield pd.DataFrame({"at": np.arange(total.size), "value": total.ravel()})

    sums = pictures.select("height", "width", "channels", "noisy", "clean").mapInPandas(products, "at int, value double")
    total = np.zeros(size * (size + 1))
    for r in sums.groupBy("at").agg(F.sum("value").alias("value")).collect():
        total[r["at"]] = r["value"]
    total = total.reshape(size, size + 1)
    same = np.zeros(size)
    same[(size - 1) // 2] = 1
    squares = total[:, :-1]
    return same + np.linalg.solve(squares + penalty * np.eye(size), total[:, -1] - squares @ same)


def remove_noise(pictures: DataFrame, weights: np.ndarray) -> DataFrame:
    """``pictures`` with ``denoised``, what :func:`fit_denoiser` makes of ``noisy``."""
    reach = int((len(weights) - 1) ** 0.5) // 2

    @F.pandas_udf("array<double>")
    def restore(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for batch in column_pieces(batches):
            yield pd.Series([np.concatenate([x @ weights for x in surroundings(np.reshape(v, shape), reach)])
                             for v, *shape in zip(*batch)])

    return pictures.withColumn("denoised", restore("noisy", "height", "width", "channels"))


def denoise_report(pictures: DataFrame, path: str) -> DataFrame:
    """``(picture_id, noisy_mse, denoised_mse)`` of the test pictures; a filter learns from the ones with split ``train``.

    The filter is saved at ``path``/model and the restored test pictures at ``path``/denoised.
    """
    spark = pictures.sparkSession
    weights = fit_denoiser(pictures.filter("split = 'train'"))
    spark.createDataFrame([(weights.tolist(),)], "weights array<double>").write.parquet(f"{path}/model")
    saved = np.array(spark.read.parquet(f"{path}/model").first()["weights"])
    remove_noise(pictures.filter("split = 'test'"), saved).write.parquet(f"{path}/denoised")

    def error(column: str) -> Column:
        squares = F.zip_with(column, "clean", lambda a, b: (a - b) * (a - b))
        return (F.aggregate(squares, F.lit(0.0), lambda total, x: total + x) / F.size("clean")).alias(f"{column}_mse")

    return spark.read.parquet(f"{path}/denoised").select("picture_id", error("noisy"), error("denoised"))
