"""Source-code analytics over a table of lines: import usage by package prefix and grep.

An import line names a dotted package; usage is counted for the name and for
every prefix ending before one of its dots, so ``java.util.List`` also counts
``java`` and ``java.util``. Explode-then-aggregate keeps this one shuffle with
map-side partial counts, which absorbs a package imported far more than the
rest.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ranking import global_top_k
from quarry.session import scratch_path
from quarry.sources.tables import read_table

IMPORT_KEYWORD = "import"


def imported_name(line: Column, keyword: str = IMPORT_KEYWORD) -> Column:
    """Text after the first keyword up to the next ';', trimmed; null when there is no ';' or name."""
    after = F.substring(line, len(keyword) + 1, 1 << 30)
    pos = F.instr(after, ";")
    name = F.when(pos > 0, F.regexp_replace(F.substring(after, 1, pos - 1), r"^\s+|\s+$", ""))
    return F.when(line.startswith(keyword) & (F.length(name) > 0), name)


def dotted_prefixes(name: Column) -> Column:
    """The name plus each prefix that ends just before a '.', except a '.' in first position."""
    parts = F.split(name, r"\.", -1)
    lengths = F.when(F.size(parts) > 1, F.sequence(F.lit(1), F.size(parts) - 1))  # else it would count down
    prefixes = F.transform(lengths, lambda k: F.array_join(F.slice(parts, 1, k), "."))
    prefixes = F.filter(F.coalesce(prefixes, F.array().cast("array<string>")), lambda p: F.length(p) > 0)
    return F.concat(prefixes, F.array(name))


def package_usage(lines: DataFrame) -> DataFrame:
    """``(package, uses, files, depth)`` for every name or prefix imported at least once."""
    named = lines.select("file_path", imported_name(F.col("line")).alias("name")).filter(F.col("name").isNotNull())
    exploded = named.select("file_path", F.explode(dotted_prefixes(F.col("name"))).alias("package"))
    per_file = exploded.groupBy("package", "file_path").agg(F.count(F.lit(1)).alias("n"))
    usage = per_file.groupBy("package").agg(F.sum("n").cast("bigint").alias("uses"),
                                            F.count(F.lit(1)).cast("bigint").alias("files"))
    depth = (F.length("package") - F.length(F.regexp_replace("package", r"\.", "")) + 1).cast("int")
    return usage.withColumn("depth", depth)


def java_package_usage_all(spark: SparkSession, base: str) -> DataFrame:
    return package_usage(read_table(spark, base, "code_lines"))


def top_packages(lines: DataFrame, k: int = 5) -> DataFrame:
    usage = package_usage(lines).select("package", "uses")
    top = global_top_k(usage, [F.desc("uses"), F.asc("package")], k)
    return top.select(F.col("rank").cast("int"), "package", "uses")


def java_package_counts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Top five packages, also written as tab-separated text lines."""
    top = top_packages(read_table(spark, base, "code_lines"), 5).cache()
    out = out or scratch_path(spark, "java_package_counts")
    top.select(F.concat_ws("\t", F.col("rank").cast("string"), "package", F.col("uses").cast("string"))) \
        .coalesce(1).write.mode("overwrite").text(os.path.join(out, "top"))
    return top


def grep_lines(lines: DataFrame, term: str, mode: str = "contains") -> DataFrame:
    """Lines containing ``term`` case-insensitively, or starting with it exactly (``mode='prefix'``)."""
    if mode == "prefix":
        cond = F.col("line").startswith(term)
    elif mode == "contains":
        cond = F.contains(F.lower(F.col("line")), F.lit(term.lower()))
    else:
        raise ValueError(f"unknown grep mode {mode!r}")
    return lines.filter(cond).select("file_path", "line_no", "line")


def code_grep(spark: SparkSession, base: str, term: str = "Import", mode: str = "contains") -> DataFrame:
    return grep_lines(read_table(spark, base, "code_lines"), term, mode)
