"""Token ids of texts over a vocabulary of any size, in blocks for training language models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import distributed_row_number

PADDING, END = 0, 1
#: So many of the most frequent tokens are looked up without a shuffle; no other token can fill a task.
FREQUENT = 10_000


def spaced_tokens(text: Column) -> Column:
    """Lower-case tokens between runs of Unicode white space."""
    return F.filter(F.split(F.lower(text), r"(?U)\s+"), lambda t: t != "")


def token_vocabulary(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(id, token, count)`` for every token, numbered from 2 by falling count, ties by code point."""
    counts = docs.select(F.explode(spaced_tokens(F.col(text))).alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("count"))
    return distributed_row_number(counts, [], [F.desc("count"), F.asc("token")], "__r").select(
        (F.col("__r") + END).cast("int").alias("id"), "token", "count")


def encode_sequences(docs: DataFrame, key: str, vocabulary: DataFrame, text: str = "text", size: int = 256) -> DataFrame:
    """``(key, block, input_ids, mask, target_ids)``: blocks of ``size`` token ids, the last one padded with 0.

    ``target_ids`` holds each token's successor in the text, also across blocks,
    and 1 after the last. Texts without tokens have no rows. Keys must be unique
    and ``vocabulary`` must hold every token; other tokens are an error.
    """
    tokens = docs.select(key, F.posexplode(spaced_tokens(F.col(text))).alias("at", "token"))
    words = vocabulary.select("token", F.col("id").alias("word"))
    frequent, rare = F.broadcast(words.filter(F.col("word") < FREQUENT)), words.filter(F.col("word") >= FREQUENT)
    ids = tokens.join(frequent, "token").unionByName(tokens.join(frequent, "token", "left_anti").join(rare, "token", "left"))
    whole = ids.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("s")).select(
        key, F.transform("s", lambda x: F.coalesce(x["word"], F.raise_error(F.lit("a token is missing in the vocabulary"))
                                                   .cast("int"))).alias("ids"))
    whole = whole.withColumn("next", F.concat(F.slice("ids", 2, F.size("ids")), F.array(F.lit(END))))
    blocks = whole.select(key, "ids", "next", F.explode(F.sequence(F.lit(0), F.floor((F.size("ids") - 1) / size).cast("int"))).alias("block"))

    def cut(ids: Column) -> Column:
        part = F.slice(ids, F.col("block") * size + 1, F.lit(size))
        return F.concat(part, F.array_repeat(F.lit(PADDING), F.lit(size) - F.size(part)))

    return blocks.select(key, "block", cut(F.col("ids")).alias("input_ids"),
                         F.transform(cut(F.col("ids")), lambda x: (x != PADDING).cast("int")).alias("mask"),
                         cut(F.col("next")).alias("target_ids"))
