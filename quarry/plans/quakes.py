"""Earthquake feed: latest version per event, map markers and magnitude bands.

The feed is polled repeatedly, so an event appears in several versions; the
version with the largest ``updated`` wins. ``max_by`` keeps that choice a
partial aggregation (one small struct per event per partition before the
shuffle) rather than a sort of every version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parse import band, number_or_default
from quarry.operators.ranking import distributed_row_number
from quarry.sources.tables import read_table

# Magnitude band edges (strict upper bounds) and their names.
BAND_EDGES = [1.0, 3.0, 5.0]
BAND_NAMES = ["lt1", "lt3", "lt5", "ge5"]
# Marker colours for magnitude below 1, 3, 5 and otherwise.
MARKER_COLORS = ["bo", "go", "yo", "ro"]
MARKER_SCALE = 2.5


def latest_versions(quakes: DataFrame) -> DataFrame:
    """One row per event_code: the version with the largest ``updated``."""
    cols = quakes.columns
    latest = quakes.groupBy("event_code").agg(F.max_by(F.struct(*cols), F.col("updated")).alias("r"))
    return latest.select("r.*")


def markers(quakes: DataFrame) -> DataFrame:
    ev = latest_versions(quakes).withColumn("magnitude", number_or_default(F.col("mag"), 0.0))
    ev = ev.filter(F.col("magnitude") > 0)
    ev = ev.select("event_code", "time", "latitude", "longitude", "magnitude",
                   band(F.col("magnitude"), BAND_EDGES, MARKER_COLORS).alias("color"),
                   (F.col("magnitude") * MARKER_SCALE).alias("marker_size"))
    ranked = distributed_row_number(ev, [], [F.desc("magnitude"), F.asc("event_code")], "draw_order")
    return ranked.withColumn("draw_order", F.col("draw_order").cast("int"))


def quake_feed_markers(spark: SparkSession, base: str) -> DataFrame:
    return markers(read_table(spark, base, "quakes"))


def quake_magnitude_bands(spark: SparkSession, base: str) -> DataFrame:
    ev = latest_versions(read_table(spark, base, "quakes"))
    mag = number_or_default(F.col("mag"), 0.0)
    return ev.groupBy(band(mag, BAND_EDGES, BAND_NAMES).alias("band"), "status").agg(
        F.count(F.lit(1)).alias("events"), F.avg("depth").alias("mean_depth"))
