"""Portable, repeatable hashing for splits and samples.

A row's bucket must not depend on partitioning, task retries or the engine, so
splits hash the *value* with MD5 and read the first 15 hex digits (60 bits) as
a non-negative integer. DuckDB and Python compute the same number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamps are hashed in this text layout (microsecond precision).
TS_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def md5_int(text: Column) -> Column:
    """First 15 hex digits of MD5(text) as a bigint (0 <= H < 2**60)."""
    return F.conv(F.substring(F.md5(text.cast("string")), 1, 15), 16, 10).cast("bigint")


def ts_text(ts: Column) -> Column:
    return F.date_format(ts, TS_TEXT_FORMAT)


def md5_bucket(text: Column, n: int) -> Column:
    """Bucket in [0, n) of a text value; equal texts always share a bucket."""
    return F.pmod(md5_int(text), F.lit(n))
