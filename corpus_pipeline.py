"""From raw documents to packed training sequences: five stages, each written as Parquet before the next reads it.

A stage is a function of (spark, docs, folder of tables). It works on what the
one before it kept and returns the columns of ``documents`` and ``row_id``; the
last stage returns where each document's tokens lie. The first stage sets
``row_id``, by which the others tell rows apart, as a ``doc_id`` may be missing
or stand for several texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.language_id import UNKNOWN, fit_languages, predict_languages
from quarry.llm.line_dedup import drop_repeated_lines
from quarry.llm.minhash import near_duplicates
from quarry.llm.mixing import mixed_documents
from quarry.llm.packing import pack_documents
from quarry.session import scratch_path
from quarry.sources.tables import read_table


def number_rows(docs: DataFrame) -> DataFrame:
    """Add ``row_id``: the ``doc_id`` if every row has one of its own, else the row's place in the table."""
    shared = docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null")
    return docs.withColumn("row_id", F.col("doc_id").cast("bigint") if shared.isEmpty() else F.monotonically_increasing_id())


def _by_row(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a step that tells documents apart by ``doc_id`` with ``row_id`` in its place."""
    swapped = {"doc_id": "row_id", "row_id": "doc_id"}
    done = step(docs.select(*(F.col(c).alias(swapped.get(c, c)) for c in docs.columns)))
    return done.select(*(F.col(swapped.get(c, c)).alias(c) for c in docs.columns))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or of no clear language; ``lang`` becomes what the text is written in.

    Without any labels to learn from, all documents with letters stay as they are.
    """
    model = fit_languages(docs)
    docs = number_rows(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    named = docs.withColumn("__p", predict_languages(docs, model)).filter(
        (F.col("__p.lang") != UNKNOWN) & (F.col("__p.score") >= 0.5))
    return named.withColumn("lang", F.col("__p.lang")).select(*docs.columns)


def _sized(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut repeated runs of lines; documents that hold nothing else go."""
    return _sized(_by_row(docs, lambda rows: drop_repeated_lines(rows).filter(
        (F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near-duplicates."""
    return _by_row(docs, lambda rows: rows.join(
        near_duplicates(rows).filter("doc_id = class_id").select("doc_id"), "doc_id", "left_semi"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or cut documents until sources have their share; a document may come twice."""
    return _sized(_by_row(docs, mixed_documents))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where the tokens of every document lie in sequences of 2048."""
    return pack_documents(docs)


STAGES = [("language", identify_language), ("lines", dedup_lines), ("near-duplicates", dedup_documents),
          ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
