"""Mix sources to target weights in equal blocks of words.

Each source is one stream of words: its documents in a seeded order. The
stream is cut into equal blocks, and a source takes as many blocks, from the
front and going round again when it needs repeats, as Sainte-Laguë
apportionment gives it: the block with the number k of a source with target t
has the quotient t / (2k - 1), and blocks go out by the highest quotients.

Counting a source's quotients above a bound needs no ranking of the blocks.
With ``shards`` even bounds, block k of a source falls into shard
ceil(shards * (k - 1/2) * block / t), so every shard holds whole numbers of
blocks in nearly the target proportions, whatever the number of blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import running_totals

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``(source, source_size, target)`` from one row ``(source, source_size)`` per source.

    Sources in code-point order, null last, get ``weights`` in turn. Together
    they receive ``share`` times all words in proportion to the weights, but no
    source more than ``most`` times its own size; the excess goes to the others
    by weight. That is target = min(most * size, level * weight) for one level,
    the largest of (total - caps of the first k) / (weights of the rest) over
    the sources in order of cap / weight.
    """
    if not 0 <= share <= most:
        raise ValueError("share must lie between 0 and most")
    numbered = running_totals(sizes, [], [F.col("source").asc_nulls_last()], position="__at")
    turn = F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                        (F.pmod(F.col("__at") - 1, F.lit(len(weights))) + 1).cast("int"))
    weighed = numbered.withColumns({"__w": turn, "__cap": F.col("source_size") * F.lit(float(most))})
    run = running_totals(weighed, [], [F.col("__cap") / F.col("__w"), F.col("__at")], sums={"__caps": "__cap", "__ws": "__w"})
    words, weight = weighed.agg(F.sum("source_size"), F.sum("__w")).first()
    left = F.lit(weight) - (F.col("__ws") - F.col("__w"))  # weights of this source and those after it
    above = F.lit(float((words or 0) * share)) - (F.col("__caps") - F.col("__cap"))
    level = run.agg(F.max(above / left)).first()[0]
    return weighed.select("source", "source_size",
                          F.least(F.col("__cap"), F.lit(level).cast("double") * F.col("__w")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                block: int = 4, shards: int = 64, seed: int = 0) -> DataFrame:
    """``(doc_id, source, size, source_size, target, taken, shard)``: how many words the mix takes of each document.

    A document is taken whole as often as its source goes round completely,
    and once more if it lies within the last round; only the documents at the
    end of that round are cut. ``taken`` counts repeats and is at most ``most``
    times the size, rounded up. ``shard`` is that of the document's first block
    (from 1; null if nothing is taken). Null and blank texts have size 0 and
    take no part. Repeated rows count as often as they occur, and reruns agree:
    the order within a source is a hash of ``seed`` and the document's id.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    placed = running_totals(sized, ["source"], [F.xxhash64(F.lit(seed), F.col("doc_id")), F.col("doc_id")],
                            sums={"__end": "size"}).checkpoint()
    targets = source_targets(placed.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    quota = F.least(F.floor(F.col("target") / block + 0.5) * block,
                    F.floor(F.col("source_size") * F.lit(float(most)))).cast("bigint")
    rounds = F.when(F.col("source_size") > 0, F.floor(quota / F.col("source_size"))).otherwise(0).cast("bigint")
    joined = placed.withColumnRenamed("source", "__source").join(
        targets, F.col("__source").eqNullSafe(F.col("source"))).withColumns({"__quota": quota, "__rounds": rounds})
    start = F.col("__end") - F.col("size")
    last = F.col("__quota") - F.col("__rounds") * F.col("source_size")
    taken = F.col("__rounds") * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), last - start))
    shard = F.ceil(shards * (F.floor(start / block) + 0.5) * block / F.col("target"))
    return joined.withColumn("taken", taken.cast("bigint")).select(
        "doc_id", "source", "size", "source_size", "target", "taken",
        F.when(F.col("taken") > 0, F.least(F.greatest(shard, F.lit(1)), F.lit(shards))).cast("int").alias("shard"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix with the columns of ``docs``: whole copies first, then the words of a cut one.

    A document taken c times in full gives c equal rows. A cut document keeps
    its text up to the end of its last word taken. Repeated rows of a document
    are added up first.
    """
    plan = mix_sources(docs, **options).groupBy("doc_id").agg(F.max("size").alias("size"), F.sum("taken").alias("taken"))
    copies = F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int")))
    rows = plan.filter("taken > 0").withColumn("__copy", copies).select(
        "doc_id", (F.col("taken") - (F.col("__copy") - 1) * F.col("size")).cast("int").alias("__words"),
        (F.col("taken") < F.col("__copy") * F.col("size")).alias("__cut"))
    words = F.regexp_extract_all(F.col("text"), F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    return docs.dropDuplicates(["doc_id"]).join(rows, "doc_id").withColumn(
        "text", F.when(F.col("__cut"), F.array_join(F.slice(words, F.lit(1), F.col("__words")), "")).otherwise(
            F.col("text"))).select(*docs.columns)
