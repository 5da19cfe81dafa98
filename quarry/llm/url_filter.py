"""Judge URLs by rules on host and path, and the rest by boosted trees on lexical features.

URLs that a rule decides are the labelled examples. The trees see only how a URL
is written: lengths, depth, digits, entropy, parameters and how often URLs with
the same top-level domain or first folder were blocked.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

ALLOW, BLOCK = "allow", "block"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A to Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule ``(host, path, verdict)`` for a URL as ``struct<rule, verdict>``, or null.

    A rule fits its host and all subdomains, if the path starts with its own.
    """
    chosen = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        chosen = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
                        ).otherwise(chosen)
    return chosen


@F.pandas_udf(ArrayType(DoubleType()))
def lexical_features(url: pd.Series, host: pd.Series, path: pd.Series) -> pd.Series:
    """Lengths, depth, shares of digits and signs, entropy, parameters, labels of the host; zeros for null."""
    rows = []
    for whole, name, folder in zip(url, host, path):
        whole = whole or ""
        n = max(len(whole), 1)
        counts = Counter(whole).values()
        query = whole.partition("?")[2].partition("#")[0]
        rows.append([float(x) for x in (
            len(whole), len(name), len(folder), sum(1 for x in folder.split("/") if x), name.count("."),
            sum(c.isdigit() for c in whole) / n, sum(c.isdigit() for c in name) / max(len(name), 1),
            sum(not c.isalnum() for c in whole) / n, -sum(c / n * math.log2(c / n) for c in counts),
            sum(1 for x in query.split("&") if x), len(query), "#" in whole, name.count("-"),
            whole[:6].lower() == "https:", max(map(len, name.split("."))))])
    return pd.Series(rows)


def _suffixes(host: Column, path: Column) -> dict[str, Column]:
    return {"domain": F.substring_index(host, ".", -1), "folder": F.coalesce(F.get(F.split(path, "/"), F.lit(1)), F.lit(""))}


def block_rates(labelled: DataFrame, kind: str, overall: float) -> DataFrame:
    """``(kind, kind_rate)``: the share of blocked URLs for every value of ``kind``, drawn slightly to the ``overall`` share."""
    return labelled.groupBy(kind).agg(((F.sum("__y") + overall) / (F.count("__y") + 1)).alias(f"{kind}_rate"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], sample_rows: int = 20_000, trees: int = 20) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` to rows with a ``url``; columns of these names are replaced.

    The trees are fitted on about ``sample_rows`` URLs that rules decide, chosen
    by a hash of the URL. Every top-level domain and first folder has a block
    rate of its own, counted over all URLs that rules decide; new ones get the
    overall rate. If the rules decide no URL, or all alike, that verdict (or
    ``allow``) stands for the rest. Rules always win; ``block_score`` is the
    trees' probability, for every row.
    """
    pages = pages.drop("host", "path", "rule", "verdict", "block_score")
    judged = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    judged = judged.withColumn("__rule", matching_rule(F.col("host"), F.col("path"), rules))
    labelled = judged.filter("__rule is not null").withColumn("__y", (F.col("__rule.verdict") == BLOCK).cast("double"))
    n, blocked = labelled.agg(F.count("__y"), F.sum("__y")).first()
    if not n or blocked in (0, n):
        score = F.lit(1.0 if n and blocked == n else 0.0)
    else:
        kinds = {f"__{name}": key for name, key in _suffixes(F.col("host"), F.col("path")).items()}
        judged, labelled = judged.withColumns(kinds), labelled.withColumns(kinds)
        for kind in kinds:
            rates = block_rates(labelled, kind, blocked / n)
            judged, labelled = judged.join(rates, kind, "left"), labelled.join(rates, kind, "left")
        rate = [F.coalesce(f"{kind}_rate", F.lit(blocked / n)) for kind in kinds]
        features = array_to_vector(F.concat(lexical_features("url", "host", "path"), F.array(*rate)))
        buckets = 1 << 20
        kept = min(buckets, -(-sample_rows * buckets // n))
        sample = labelled.filter(F.pmod(F.xxhash64("url"), F.lit(buckets)) < kept).select("__y", features.alias("__x")).cache()
        model = GBTClassifier(featuresCol="__x", labelCol="__y", maxIter=trees, maxDepth=4, seed=1).fit(sample)
        model.setPredictionCol("__p").setRawPredictionCol("__raw").setProbabilityCol("__prob")
        sample.unpersist()
        judged = model.transform(judged.withColumn("__x", features))
        score = vector_to_array("__prob")[1]
    return judged.withColumn("block_score", score).select(
        *pages.columns, "host", "path", F.col("__rule.rule").alias("rule"),
        F.coalesce("__rule.verdict", F.when(F.col("block_score") > 0.5, BLOCK).otherwise(ALLOW)).alias("verdict"),
        "block_score")
