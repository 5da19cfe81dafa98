"""Dialogue state tracking on a stream: slots filled turn by turn, latest value winning.

Slot values are found in user turns by patterns. Each user turn gives the slots
filled after it and the next one still missing, or ``complete``; the turn after
that starts with empty slots. Turns may arrive in any order and more than once.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import scratch_path
from quarry.streaming.runner import SnapshotTable, run_by_key, stream_table

# Slot name and the pattern whose first group is the value, in the order they are asked for.
DEFAULT_SLOTS = [
    ("name", r"(?i)\bmy name is ([a-z]+)"),
    ("email", r"(?i)([^\s@]+@[^\s@]+\.[a-z]+)"),
    ("date", r"(?i)\b(\d{4}-\d{2}-\d{2})\b"),
    ("quantity", r"(?<![\w-])(\d+)(?![\w-])"),
]

_OUT = T.StructType([
    T.StructField("conv_id", T.LongType()), T.StructField("turn", T.LongType()),
    T.StructField("slots", T.MapType(T.StringType(), T.StringType())), T.StructField("next_slot", T.StringType()),
])


def extracted(rows: DataFrame, slots=DEFAULT_SLOTS) -> DataFrame:
    """User turns with ``found``: slot -> value for every slot pattern matching the text.

    Of several texts for one turn the last in alphabetical order counts.
    """
    user = rows.filter((F.lower(F.trim("role")) == "user") & F.col("turn").isNotNull()).groupBy(
        "conv_id", "turn").agg(F.coalesce(F.max("text"), F.lit("")).alias("text"))
    pairs = [F.struct(F.lit(name).alias("k"), F.regexp_extract("text", pat, 1).alias("v")) for name, pat in slots]
    found = F.map_from_entries(F.filter(F.array(*pairs), lambda p: F.length(p["v"]) > 0))
    return user.select("conv_id", "turn", found.alias("found"))


def tracked_turns(rows: DataFrame, slots=DEFAULT_SLOTS) -> DataFrame:
    """``(conv_id, turn, slots, next_slot)`` for every user turn of a table of turns."""
    required = [name for name, _ in slots]

    def follow(turns: pd.DataFrame) -> pd.DataFrame:
        turns, filled, out = turns.sort_values("turn"), {}, []
        for found in turns["found"]:
            filled = {**filled, **dict(found)}
            missing = [name for name in required if name not in filled]
            out.append((filled, missing[0] if missing else "complete"))
            filled = filled if missing else {}
        return turns[["conv_id", "turn"]].assign(slots=[x for x, _ in out], next_slot=[x for _, x in out])

    return extracted(rows, slots).groupBy("conv_id").applyInPandas(follow, _OUT)


def track_slots(spark: SparkSession, source: str, turns: str, tracked: str, checkpoint: str, slots=DEFAULT_SLOTS
                ) -> SnapshotTable:
    """Keep all turns under ``turns`` and what ``tracked_turns`` makes of them under ``tracked``."""
    rows = stream_table(spark, source).select("conv_id", "turn", "role", "text")
    return run_by_key(rows, "conv_id", lambda x: tracked_turns(x, slots), turns, tracked, checkpoint)


def dialogue_slot_tracking(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    work = work or scratch_path(spark, "dialogue_slot_tracking")
    table = track_slots(spark, os.path.join(base, "conversations.parquet"), os.path.join(work, "turns"),
                        os.path.join(work, "tracked"), os.path.join(work, "checkpoint"))
    tracked = table.latest()
    return spark.createDataFrame([], _OUT) if tracked is None else tracked
