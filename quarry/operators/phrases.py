"""Known phrases in texts: the leftmost, and of those the longest, found by joining runs of words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def words(text: Column) -> Column:
    """The pieces of a text between spaces."""
    return F.filter(F.split(text, " "), lambda w: w != "")


def phrase_table(pairs: DataFrame, slot: str, value: str) -> DataFrame:
    """``(phrase, length, slot, value)``: one row per value; those equal but for case are one, under the first slot name."""
    parts = words(F.col(value))
    keyed = pairs.filter(F.col(slot).isNotNull() & (F.size(parts) > 0)).select(
        F.lower(F.array_join(parts, " ")).alias("phrase"), F.size(parts).alias("length"), F.col(slot).alias("slot"),
        F.col(value).alias("value"))
    return keyed.groupBy("phrase", "length").agg(F.min("slot").alias("slot"), F.min("value").alias("value"))


def fill_slots(texts: DataFrame, keys: Sequence[str], text: str, phrases: DataFrame) -> DataFrame:
    """``(*keys, slots, template)``: the value found for each slot, and the text with ``$slot`` in place of values.

    From left to right, the phrase with most words that begins at a word is taken,
    and the search goes on behind it. A later value of a slot replaces an earlier
    one. ``keys`` must name a text. Every run of words is looked up in ``phrases``
    by a join, so both tables may be of any size. A null text has no slots and a
    null template.
    """
    longest = phrases.agg(F.max("length")).first()[0] or 0
    parts = texts.select(*keys, words(F.col(text)).alias("w"))
    if longest:
        runs = parts.select(*keys, F.posexplode("w").alias("at", "_"), "w").select(
            *keys, "at", F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), F.size("w") - F.col("at")))).alias("length"), "w"
        ).select(*keys, "at", "length", F.lower(F.array_join(F.slice("w", F.col("at") + 1, F.col("length")), " ")).alias("phrase"))
        found = runs.join(phrases, ["phrase", "length"]).groupBy(*keys, "at").agg(
            F.max(F.struct("length", "slot", "value")).alias("m")).groupBy(*keys).agg(
            F.sort_array(F.collect_list(F.struct("at", "m.length", "m.slot", "m.value"))).alias("m"))
        parts = parts.join(found, list(keys), "left")
    else:
        parts = parts.withColumn("m", F.lit(None).cast("array<struct<at:int,length:int,slot:string,value:string>>"))
    start = F.struct(F.lit(0).alias("end"), F.slice("m", 1, 0).alias("taken"))
    taken = F.aggregate("m", start, lambda state, x: F.when(x["at"] < state["end"], state).otherwise(
        F.struct((x["at"] + x["length"]).alias("end"), F.concat(state["taken"], F.array(x)).alias("taken"))))["taken"]
    done = parts.withColumn("t", F.coalesce(taken, F.slice("m", 1, 0), F.expr(
        "cast(array() as array<struct<at:int,length:int,slot:string,value:string>>)")))
    last = F.filter("t", lambda x, i: ~F.exists(F.slice("t", i + 2, F.size("t")), lambda y: y["slot"] == x["slot"]))
    kept = F.transform("w", lambda w, i: F.when(F.exists("t", lambda x: x["at"] == i), F.concat(
        F.lit("$"), F.filter("t", lambda x: x["at"] == i)[0]["slot"])).when(
        ~F.exists("t", lambda x: (x["at"] < i) & (i < x["at"] + x["length"])), w))
    return done.select(*keys, F.map_from_entries(F.transform(last, lambda x: F.struct(x["slot"], x["value"]))).alias("slots"),
                       F.array_join(kept, " ").alias("template"))
