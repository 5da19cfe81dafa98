"""Access to a folder of Parquet tables, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


def table_schema(spark: SparkSession, base: str, name: str):
    return read_table(spark, base, name).schema
