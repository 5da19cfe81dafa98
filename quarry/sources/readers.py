"""Readers and writers for the file layouts ML data arrives in, all as Spark scans.

Delimited text with options and typed defaults, line files labelled by their
name, whole-file JSON documents chosen by name, XML records, labelled media
files, word-vector and vocabulary files, and ordered delimited exports.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | str | None = None, sep: str = ",",
                   header: bool = True, encoding: str = "UTF-8", quote: str | None = '"') -> DataFrame:
    """CSV, TSV or space-separated files; ``quote=None`` turns quoting off. ``latin-1`` means ISO-8859-1."""
    encoding = {"latin-1": "ISO-8859-1", "latin1": "ISO-8859-1"}.get(encoding.lower(), encoding)
    reader = spark.read.option("sep", sep).option("header", header).option("encoding", encoding)
    reader = reader.option("quote", quote if quote is not None else "\u0000")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_with_defaults(spark: SparkSession, path: str, schema: T.StructType, defaults: Mapping[str, object],
                       sep: str = ",") -> DataFrame:
    """Headerless sharded CSV; an empty field takes its column's typed default."""
    df = spark.read.schema(schema).option("sep", sep).option("header", False).csv(path)
    return df.select(*[F.coalesce(F.col(f.name), F.lit(defaults[f.name]).cast(f.dataType)).alias(f.name)
                       if f.name in defaults else F.col(f.name) for f in schema.fields])


def read_lines(spark: SparkSession, path: str, label_from_name: bool = False) -> DataFrame:
    """One row per line with its file name; optionally ``label`` = the file name without extension."""
    df = spark.read.text(path).select(F.col("value").alias("line"), F.col("_metadata.file_name").alias("file_name"))
    if label_from_name:
        df = df.withColumn("label", F.regexp_replace("file_name", r"\.[^.]*$", ""))
    return df


def read_json_docs(spark: SparkSession, folder: str, schema: T.StructType, name_glob: str = "*.json") -> DataFrame:
    """Whole-file JSON documents chosen by name: ``(path, body, doc)``; ``doc`` is null for invalid JSON."""
    raw = spark.read.option("wholetext", True).option("pathGlobFilter", name_glob) \
        .option("recursiveFileLookup", True).text(folder)
    body = F.col("value")
    return raw.select(F.col("_metadata.file_path").alias("path"), body.alias("body"),
                      F.when(F.try_parse_json(body).isNotNull(), F.from_json(body, schema)).alias("doc"))


def read_xml(spark: SparkSession, path: str, row_tag: str, schema: T.StructType | None = None) -> DataFrame:
    """Records held as child elements or attributes (attributes appear as ``_name`` columns)."""
    reader = spark.read.format("xml").option("rowTag", row_tag)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_xml(df: DataFrame, path: str, row_tag: str, root_tag: str = "rows") -> None:
    df.write.format("xml").option("rowTag", row_tag).option("rootTag", root_tag).mode("overwrite").save(path)


def read_labeled_files(spark: SparkSession, root: str, glob: str = "*", label_regex: str = r"([^/]+)/[^/]+$",
                       manifest: DataFrame | None = None) -> DataFrame:
    """Binary files with a label from the path (by default the parent folder) or from a manifest of paths."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True) \
        .load(root).select("path", "content", "length")
    if manifest is not None:
        return files.join(manifest, "path")
    return files.withColumn("label", F.regexp_extract("path", label_regex, 1))


def read_vectors(spark: SparkSession, path: str, sep: str = " ") -> DataFrame:
    """``word v1 ... vd`` lines to ``(word, vector array<double>)``."""
    parts = F.split(F.trim(F.col("value")), sep)
    return spark.read.text(path).filter(F.length(F.trim("value")) > 0).select(
        parts[0].alias("word"),
        F.transform(F.slice(parts, 2, F.size(parts) - 1), lambda x: x.cast("double")).alias("vector"))


def read_vocab(spark: SparkSession, path: str, sep: str = r"\s+") -> DataFrame:
    """``id name`` lookup lines to ``(id int, name string)``."""
    parts = F.split(F.trim(F.col("value")), sep, 2)
    return spark.read.text(path).filter(F.length(F.trim("value")) > 0).select(
        parts[0].cast("int").alias("id"), parts[1].alias("name"))


def sql_source(spark: SparkSession, query: str, views: Mapping[str, DataFrame]) -> DataFrame:
    """A SELECT (with CTEs, expressions, filters) over DataFrames registered under the given names."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def write_delimited(df: DataFrame, path: str, columns: Sequence[str], sep: str = ",", header: bool = False,
                    partition_by: Sequence[str] = ()) -> None:
    """Sharded delimited text in a fixed column order (partition columns become folders)."""
    df.select(*columns, *partition_by).write.mode("overwrite").option("sep", sep).option("header", header) \
        .partitionBy(*partition_by).csv(path)
