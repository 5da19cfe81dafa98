"""Books: their stories, and who wrote them."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, IndexToString, Normalizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.books import stories
from quarry.functions.hashing import md5_bucket
from quarry.operators.lexicon import bare_words


def book_stories(books: DataFrame) -> DataFrame:
    """``(book_id, story, title, text)`` for ``books`` with ``book_id`` and ``text``; stories are numbered from 1."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for book, text in zip(batch["book_id"], batch["text"]):
                found = stories(text)
                yield pd.DataFrame({"book_id": book, "story": range(1, len(found) + 1), "title": [t for t, _ in found],
                                    "text": [t for _, t in found]})

    return books.select(F.col("book_id").cast("string"), "text").mapInPandas(cut, "book_id string, story int, title string, text string")


def story_authors(texts: DataFrame, path: str, words: int = 2_000, longest: int = 4) -> DataFrame:
    """``(book_id, story, author, split, predicted)`` for stories with an ``author``, null where unknown.

    Style is how often a story uses each short word, which depends little on its
    subject: the ``words`` most common ones of up to ``longest`` letters. Stories
    of one book are all in the same split, and only those for training are
    learnt from. The model is saved at ``path``/model. Without a known author to
    learn from, ``predicted`` is null.
    """
    split = F.when(F.col("author").isNull(), "unknown").when(md5_bucket(F.col("book_id"), 5) == 0, "test").otherwise("train")
    rows = texts.select("book_id", "story", "author", split.alias("split"), F.filter(
        bare_words(F.coalesce("text", F.lit(""))), lambda w: F.length(w) <= longest).alias("words"))
    train = rows.filter("split = 'train'").persist()
    if train.filter("size(words) > 0").isEmpty():
        return rows.select("book_id", "story", "author", "split", F.lit(None).cast("string").alias("predicted"))
    names = StringIndexer(inputCol="author", outputCol="y", stringOrderType="alphabetAsc").fit(train)
    fitted = Pipeline(stages=[
        CountVectorizer(inputCol="words", outputCol="counts", vocabSize=words), Normalizer(inputCol="counts", outputCol="features"),
        LogisticRegression(labelCol="y", regParam=0.001, maxIter=50, family="multinomial")]).fit(names.transform(train))
    train.unpersist()
    PipelineModel([*fitted.stages, IndexToString(inputCol="prediction", outputCol="predicted", labels=names.labels)]).save(f"{path}/model")
    return PipelineModel.load(f"{path}/model").transform(rows).select("book_id", "story", "author", "split", "predicted")
