"""Search for the best support-vector spam filter: every kernel and penalty, cross-validated in one go."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.batches import column_pieces, pieces
from quarry.functions.hashing import md5_int
from quarry.operators.kernel_svm import FeatureMap, fit_together, kernel
from quarry.plans.email import email_split, email_tfidf
from quarry.session import scratch_path

GAMMAS = [None, *(round(0.1 * i, 1) for i in range(1, 10))]  # None: the linear kernel
PENALTIES = [1.0, 10.0, 100.0, 1000.0]


def with_dots(texts: DataFrame, landmarks: pd.DataFrame) -> DataFrame:
    """Add ``dots``, the products with each landmark, and ``own``, the squared length, to rows with ``terms`` and ``weights``.

    ``landmarks`` has (place, term, weight) for a bounded number of texts.
    """
    size = int(landmarks["place"].max()) + 1 if len(landmarks) else 1
    lists = {term: (part["place"].to_numpy(int), part["weight"].to_numpy()) for term, part in landmarks.groupby("term")}
    shared = texts.sparkSession.sparkContext.broadcast(lists)

    @F.pandas_udf("array<double>")
    def dots(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for terms, weights in column_pieces(batches, 1_000):
            out = np.zeros((len(terms), size))
            for row, text, w in zip(out, terms, weights):
                for term, weight in zip(text, w):
                    if term in shared.value:
                        places, theirs = shared.value[term]
                        row[places] += weight * theirs
            yield pd.Series(list(out))

    own = F.aggregate("weights", F.lit(0.0), lambda total, w: total + w * w)
    return texts.withColumn("dots", dots("terms", "weights")).withColumn("own", own)


def _accuracies(rows: DataFrame, maps: FeatureMap, fits: list, weights: np.ndarray) -> pd.DataFrame:
    """The share of rows in each fit's left-out fold that it labels right; no row for folds without rows."""
    shared = rows.sparkSession.sparkContext.broadcast((maps, fits, weights))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        maps, fits, weights = shared.value
        for batch in pieces(batches, 1_000):
            dots, own, y, fold = np.stack(batch["dots"]), batch["own"].to_numpy(), batch["y"].to_numpy(), batch["fold"].to_numpy()
            x = [maps.features(dots, own, i) for i in range(len(maps.gammas))]
            right = [(int((fold == f).sum()), int(((x[i][fold == f] @ w > 0) == (y[fold == f] > 0)).sum())) for (i, _, f), w in zip(fits, weights)]
            yield pd.DataFrame(right, columns=["n", "hits"]).assign(fit=range(len(fits)))[["fit", "n", "hits"]]

    found = rows.mapInPandas(judge, "fit int, n bigint, hits bigint").groupBy("fit").agg(
        F.sum("n").alias("n"), F.sum("hits").alias("hits")).filter("n > 0").toPandas()
    return found.assign(accuracy=found["hits"] / found["n"])


def save_filter(spark: SparkSession, path: str, landmarks: pd.DataFrame, maps: FeatureMap, i: int, c: float, weights: np.ndarray) -> None:
    """Write a fitted filter: its landmarks' terms, and their factors in the decision."""
    spark.createDataFrame(landmarks, "place int, term string, weight double").write.parquet(os.path.join(path, "landmarks"))
    factors = (maps.roots[i] @ weights[:-1]).tolist()
    spark.createDataFrame([(maps.gammas[i], c, factors, maps.squares.tolist(), float(weights[-1]))],
                          "gamma double, c double, factors array<double>, squares array<double>, constant double").write.parquet(
        os.path.join(path, "model"))


def score_mail(texts: DataFrame, path: str) -> DataFrame:
    """``texts`` with the saved filter's ``score``: above 0 for spam."""
    spark = texts.sparkSession
    model = spark.read.parquet(os.path.join(path, "model")).first()
    rows = with_dots(texts, spark.read.parquet(os.path.join(path, "landmarks")).toPandas())
    gamma, factors, squares, constant = model["gamma"], np.array(model["factors"]), np.array(model["squares"]), model["constant"]

    @F.pandas_udf("double")
    def score(dots: pd.Series, own: pd.Series) -> pd.Series:
        return pd.Series(kernel(np.stack(dots), own.to_numpy(), squares, gamma) @ factors + constant)

    return rows.withColumn("score", score("dots", "own")).drop("dots", "own")


def weighted_mail(spark: SparkSession, base: str) -> DataFrame:
    """``(email_id, terms, weights)``: the TF-IDF weights of each mail that has terms."""
    return email_tfidf(spark, base).groupBy("email_id").agg(F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("t")).select(
        "email_id", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"))


def spam_svm_search(spark: SparkSession, base: str, out: str | None = None, landmarks: int = 300) -> DataFrame:
    """Mean accuracy of 40 kernel and penalty settings over the folds of the train mails; the best one is refitted and saved.

    Kernels are exact with up to ``landmarks`` train mails. With more, they are
    those of each mail's projection on as many mails, which are chosen by a hash.
    """
    out = out or scratch_path(spark, "spam_svm_search")
    result = "kernel string, c double, gamma double, mean_accuracy double, std_accuracy double, best boolean"
    train = email_split(spark, base).filter("split = 'train'").join(weighted_mail(spark, base), "email_id", "left").select(
        "email_id", "fold", F.when(F.col("label") == "spam", 1.0).otherwise(-1.0).alias("y"),
        F.coalesce("terms", F.array().cast("array<string>")).alias("terms"), F.coalesce("weights", F.array().cast("array<double>")).alias("weights"))
    train.write.parquet(os.path.join(out, "mail"))
    train = spark.read.parquet(os.path.join(out, "mail"))
    if train.isEmpty():
        return spark.createDataFrame([], result)
    chosen = train.orderBy(md5_int(F.col("email_id").cast("string")), "email_id").limit(landmarks).select("email_id", "terms", "weights").toPandas()
    table = pd.DataFrame([(i, t, w) for i, (terms, weights) in enumerate(zip(chosen["terms"], chosen["weights"])) for t, w in zip(terms, weights)],
                         columns=["place", "term", "weight"]).astype({"place": int, "weight": float})
    with_dots(train, table).select("fold", "y", "dots", "own", "email_id").write.parquet(os.path.join(out, "rows"))
    rows = spark.read.parquet(os.path.join(out, "rows"))
    rows = rows.coalesce(max(1, min(rows.rdd.getNumPartitions(), rows.count() // 2_000))).persist()
    between = rows.filter(F.col("email_id").isin(chosen["email_id"].tolist())).select("email_id", "dots").toPandas().set_index("email_id")
    size = len(between["dots"].iloc[0])
    maps = FeatureMap(np.stack(between.loc[chosen["email_id"], "dots"])[:size, :size], GAMMAS)

    folds = sorted(r["fold"] for r in rows.select("fold").distinct().collect())
    fits = [(i, c, f) for i in range(len(GAMMAS)) for c in PENALTIES for f in folds]
    judged = _accuracies(rows, maps, fits, fit_together(rows, maps, fits)).set_index("fit")["accuracy"]
    settings = []
    for i, gamma in enumerate(GAMMAS):
        for c in PENALTIES:
            scores = judged[[k for k, fit in enumerate(fits) if fit[:2] == (i, c)]]
            settings.append((i, c, gamma, float(scores.mean()), float(scores.std(ddof=0))))
    best = max(range(len(settings)), key=lambda k: (round(settings[k][3], 12), settings[k][2] is None, -settings[k][1], -(settings[k][2] or 0)))
    i, c = settings[best][:2]
    save_filter(spark, os.path.join(out, "filter"), table, maps, i, c, fit_together(rows, maps, [(i, c, None)])[0])
    rows.unpersist()
    return spark.createDataFrame([("linear" if gamma is None else "rbf", c, gamma, mean, std, k == best)
                                  for k, (_, c, gamma, mean, std) in enumerate(settings)], result)
