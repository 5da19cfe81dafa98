"""The follow graph: vertex table with defaults, degrees, triplets, messages, ranking and paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.graph import connected_components, pagerank, shortest_paths
from quarry.operators.ranking import global_top_k
from quarry.sources.tables import read_table

# Attributes given to an edge endpoint that has no row in people.
DEFAULT_NAME = "John Doe"
DEFAULT_ROLE = "Missing"


def load(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "people"), read_table(spark, base, "follows")


def vertices_with_defaults(people: DataFrame, follows: DataFrame) -> DataFrame:
    known = people.select(F.col("person_id").alias("id"), "name", "role", "age", F.lit(False).alias("missing"))
    ends = follows.select(F.col("src").alias("id")).unionByName(follows.select(F.col("dst").alias("id"))).distinct()
    unknown = ends.join(people.select(F.col("person_id").alias("id")), "id", "left_anti").select(
        "id", F.lit(DEFAULT_NAME).alias("name"), F.lit(DEFAULT_ROLE).alias("role"),
        F.lit(None).cast("int").alias("age"), F.lit(True).alias("missing"))
    return known.unionByName(unknown)


def graph_vertices_with_defaults(spark: SparkSession, base: str) -> DataFrame:
    return vertices_with_defaults(*load(spark, base))


def graph_in_degrees(spark: SparkSession, base: str) -> DataFrame:
    follows = read_table(spark, base, "follows")
    return follows.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def triplets(people: DataFrame, follows: DataFrame) -> DataFrame:
    v = vertices_with_defaults(people, follows)
    s = v.select(F.col("id").alias("src"), F.col("name").alias("src_name"), F.col("role").alias("src_role"))
    d = v.select(F.col("id").alias("dst"), F.col("name").alias("dst_name"), F.col("role").alias("dst_role"))
    t = follows.join(s, "src", "left").join(d, "dst", "left")
    fact = F.concat(F.col("src_name"), F.lit(" is the "), F.col("relation"), F.lit(" of "), F.col("dst_name"))
    return t.select("src", "dst", "relation", "weight", "src_name", "src_role", "dst_name", "dst_role",
                    fact.alias("fact"))


def graph_triplets(spark: SparkSession, base: str) -> DataFrame:
    return triplets(*load(spark, base))


def graph_older_followers(spark: SparkSession, base: str) -> DataFrame:
    """Messages from older followers: count and mean sender age per receiving person."""
    people, follows = load(spark, base)
    ages = people.filter(F.col("age").isNotNull()).select("person_id", "age")
    m = follows.select("src", "dst") \
        .join(ages.select(F.col("person_id").alias("src"), F.col("age").alias("src_age")), "src") \
        .join(ages.select(F.col("person_id").alias("dst"), F.col("age").alias("dst_age")), "dst") \
        .filter(F.col("src_age") > F.col("dst_age"))
    return m.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("count"),
                                                   F.avg("src_age").alias("mean_age"))


def graph_top_followed(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    people, follows = load(spark, base)
    pairs = follows.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    counts = pairs.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("followers"))
    top = global_top_k(counts, [F.desc("followers"), F.asc("id")], k)
    names = vertices_with_defaults(people, follows).select("id", "name")
    return top.join(names, "id", "left").select(F.col("rank").cast("int"), "id", "name", "followers")


def graph_relation_counts(spark: SparkSession, base: str) -> DataFrame:
    people, follows = load(spark, base)
    v = vertices_with_defaults(people, follows)
    t = follows.join(v.select(F.col("id").alias("src"), F.col("role").alias("src_role")), "src", "left") \
        .join(v.select(F.col("id").alias("dst"), F.col("role").alias("dst_role")), "dst", "left")
    return t.groupBy("relation", "src_role", "dst_role").agg(
        F.count(F.lit(1)).alias("edges"), F.count_distinct("src", "dst").alias("distinct_pairs"),
        F.avg("weight").alias("mean_weight"))


def graph_connected_components(spark: SparkSession, base: str) -> DataFrame:
    people, follows = load(spark, base)
    return connected_components(vertices_with_defaults(people, follows).select("id"), follows)


def graph_pagerank(spark: SparkSession, base: str, reset: float = 0.15, tol: float = 0.001) -> DataFrame:
    people, follows = load(spark, base)
    return pagerank(vertices_with_defaults(people, follows).select("id"), follows, reset, tol)


def graph_shortest_paths(spark: SparkSession, base: str, source: int = 1) -> DataFrame:
    people, follows = load(spark, base)
    return shortest_paths(vertices_with_defaults(people, follows).select("id"), follows, source)
