"""What users tell a shop assistant: known slot values, and birth dates with the period of the year they fall in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import month_number, typed_date
from quarry.operators.joins import range_lookup
from quarry.operators.phrases import fill_slots, phrase_table
from quarry.sources.tables import read_table


def turns(spark: SparkSession, base: str) -> DataFrame:
    """One row per turn; repeated turns are copies."""
    return read_table(spark, base, "chat_turns").dropDuplicates(["chat_id", "turn_no"])


def chat_options(spark: SparkSession, base: str) -> DataFrame:
    """The different values that the assistant can be asked for, over all chats."""
    return read_table(spark, base, "chat_turns").filter("options is not null").select(F.explode("options").alias("o")).select(
        "o.*").distinct()


def chat_slot_values(spark: SparkSession, base: str) -> DataFrame:
    """The slot values in every user turn, and the turn with placeholders for them."""
    said = turns(spark, base).filter("role = 'user'").select("chat_id", "turn_no", "text")
    return fill_slots(said, ["chat_id", "turn_no"], "text", phrase_table(chat_options(spark, base), "slot", "value"))


def day_of_year(month: Column, day: Column) -> Column:
    """A number that grows with the day in any year, 29 February included."""
    return month * 100 + day


def chat_birth_periods(spark: SparkSession, base: str) -> DataFrame:
    """Each user's date of birth, and the named period of the year that holds it."""

    def number(typed: str) -> Column:
        """A day such as ``3 May`` or ``May 3``."""
        parts = F.split(F.trim(F.regexp_replace(typed, r"\s+", " ")), " ")
        month = F.coalesce(month_number(F.get(parts, 0)), month_number(F.get(parts, 1)))
        return day_of_year(month, F.coalesce(F.get(parts, 0).try_cast("int"), F.get(parts, 1).try_cast("int")))

    periods = chat_options(spark, base).filter("value is not null").select(
        "value", number("start_day").alias("start"), number("end_day").alias("end")).filter("start is not null and end is not null")
    born = turns(spark, base).filter("turn_no = 0").select("chat_id", typed_date(F.col("born")).alias("born_on"))
    day = day_of_year(F.month("born_on"), F.day("born_on"))
    return range_lookup(born.withColumn("day", day), "day", periods, "start", "end", "value", 101, 1231).select(
        "chat_id", "born_on", F.col("value").alias("period"))
