"""Analogies between vectors: a is to b as c is to what."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_vector(vector: Column) -> Column:
    """Whether a vector exists and has no null or NaN."""
    return vector.isNotNull() & ~F.exists(vector, lambda v: v.isNull() | F.isnan(v))


def solve_analogies(vectors: DataFrame, key: str, vector: str, questions: DataFrame, question: str, block: int = 2_000) -> DataFrame:
    """``(question, answer, similarity)`` for ``questions`` with ``a``, ``b`` and ``c``, keys of ``vectors``.

    The answer is the key, other than those three, whose difference from ``c`` points
    most nearly the way from ``a`` to ``b``. Cosines equal to nine decimals tie, and
    the smallest key wins. Both results are null if one of the three has no
    complete vector, or if ``a`` and ``b`` have the same. Blocks of questions travel
    to the vectors, which are read in place, and each batch passes on its best.
    """
    words = vectors.filter(whole_vector(F.col(vector))).select(F.col(key).alias("word"), F.col(vector).cast("array<double>").alias("v"))
    asked = questions.select(question, "a", "b", "c")
    for name in "abc":
        asked = asked.join(words.select(F.col("word").alias(name), F.col("v").alias(f"v{name}")), name)
    asked = asked.filter("va != vb").withColumn("block", F.pmod(F.xxhash64(question), F.lit(max(1, -(-questions.count() // block)))))
    asked = asked.persist()
    schema, found = f"{question} bigint, word bigint, cosine double", None
    for (number,) in asked.select("block").distinct().orderBy("block").collect():
        part = asked.filter(F.col("block") == number).toPandas()
        keys = part[["a", "b", "c"]].to_numpy()
        starts, steps = np.stack(part["vc"]), np.stack(part["vb"]) - np.stack(part["va"])
        shared = vectors.sparkSession.sparkContext.broadcast((part[question].to_numpy(), keys, starts, steps / np.linalg.norm(steps, axis=1)[:, None]))

        def best(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            ids, keys, starts, steps = shared.value
            for batch in batches:
                batch = batch.sort_values("word")
                v, word = np.stack(batch["v"]), batch["word"].to_numpy()
                rows = []
                for i, own, start, step in zip(ids, keys, starts, steps):
                    away = v - start
                    length = np.sqrt((away * away).sum(axis=1))
                    fits = (length > 0) & ~np.isin(word, own)
                    if fits.any():
                        cosine = np.where(fits, away @ step / np.where(length > 0, length, 1), -2)
                        at = int(np.round(cosine, 9).argmax())  # the first of equals
                        rows.append((i, word[at], cosine[at]))
                yield pd.DataFrame(rows, columns=[question, "word", "cosine"])

        one = words.mapInPandas(best, schema)
        found = one if found is None else found.unionByName(one)
    if found is None:
        return questions.select(question, F.lit(None).cast("bigint").alias("answer"), F.lit(None).cast("double").alias("similarity"))
    top = found.groupBy(question).agg(F.max(F.struct(F.round("cosine", 9), -F.col("word"), "word", "cosine")).alias("t"))
    return questions.select(question).join(top, question, "left").select(
        question, F.col("t.word").alias("answer"), F.col("t.cosine").alias("similarity"))
