"""What raw tables hold before any cleaning."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from quarry.sources.tables import read_table

RAW_TABLES = ["ratings", "taxi_trips", "weather_hourly", "quakes", "card_customers", "emails", "people", "follows"]


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """``(table, column, rows, missing, distinct, max)``: one row per column; null and NaN are missing, ``max`` is for numbers."""
    found, entries = [F.count(F.lit(1)).alias("rows")], []
    for i, f in enumerate(df.schema):
        value = F.col(f"`{f.name}`")
        known = F.when(~F.isnan(value), value) if isinstance(f.dataType, (FloatType, DoubleType)) else value
        largest = F.max(known).cast("double") if isinstance(f.dataType, NumericType) else F.max(F.lit(None).cast("double"))
        found += [F.count(known).alias(f"n{i}"), F.count_distinct(known).alias(f"d{i}"), largest.alias(f"m{i}")]
        entries.append(F.struct(F.lit(table).alias("table"), F.lit(f.name).alias("column"), F.col("rows"),
                                (F.col("rows") - F.col(f"n{i}")).alias("missing"), F.col(f"d{i}").alias("distinct"), F.col(f"m{i}").alias("max")))
    return df.agg(*found).select(F.inline(F.array(*entries)))


def raw_tables_profile(spark: SparkSession, base: str) -> DataFrame:
    """Missing values, exact number of different values and maximum of every column of the raw tables."""
    return reduce(DataFrame.unionByName, (column_profile(read_table(spark, base, t), t) for t in RAW_TABLES))
