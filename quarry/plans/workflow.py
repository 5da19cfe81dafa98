"""Scheduler workflow documents: flatten tasks for audit, and bulk-patch a job-id argument.

Documents are read with their declared shape through ``from_json`` (JVM), and
validity is decided by ``try_parse_json``. The patch itself must keep every
undeclared field and value order, so it edits the parsed JSON tree of each
document in an Arrow-batched pandas UDF; only changed documents are written.
"""

from __future__ import annotations

import json
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import scratch_path
from quarry.sources.tables import read_table

DECLARED_SHAPE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("properties", T.StructType([
        T.StructField("variables", T.ArrayType(T.StructType([
            T.StructField("name", T.StringType()), T.StructField("value", T.StringType())]))),
        T.StructField("schedule", T.StringType()),
    ])),
    T.StructField("tasks", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()), T.StructField("type", T.StringType()),
        T.StructField("args", T.ArrayType(T.StringType())), T.StructField("retries", T.IntegerType()),
    ]))),
])

MARKER = "spark-submit"
JOB_KEY = "--job_id"
JOB_VALUE = "{{job_id}}"
VARIABLE = "job_id"
VARIABLE_VALUE = "${JOB_ID}"


def parsed(docs: DataFrame) -> DataFrame:
    """Documents with ``valid`` (body is JSON) and ``doc`` (the declared fields)."""
    return docs.withColumn("valid", F.try_parse_json(F.col("body")).isNotNull()) \
        .withColumn("doc", F.from_json(F.col("body"), DECLARED_SHAPE))


def workflow_tasks(spark: SparkSession, base: str) -> DataFrame:
    p = parsed(read_table(spark, base, "workflow_docs")).filter("valid")
    t = p.select("path", F.col("doc.name").alias("workflow"), F.posexplode("doc.tasks").alias("task_no", "t"))
    return t.select("path", "workflow", F.col("task_no").cast("int"), F.col("t.name").alias("task"),
                    F.col("t.type").alias("type"), F.col("t.args").alias("args"),
                    F.when(F.col("t.args").isNotNull(), F.size("t.args")).cast("int").alias("n_args"),
                    F.col("t.retries").cast("int").alias("retries"),
                    F.coalesce(F.array_contains("t.args", MARKER), F.lit(False)).alias("has_marker"))


def patch_document(body: str, marker: str = MARKER, key: str = JOB_KEY, value: str = JOB_VALUE,
                   variable: str = VARIABLE, variable_value: str = VARIABLE_VALUE) -> tuple:
    """(patched body or None, tasks changed, variable added, valid, variable declared more than once)."""
    try:
        doc = json.loads(body)
    except (ValueError, TypeError):
        return None, 0, False, False, False
    if not isinstance(doc, dict):
        return None, 0, False, False, False
    changed = 0
    for task in doc.get("tasks") or []:
        args = task.get("args") if isinstance(task, dict) else None
        if isinstance(args, list) and marker in args and not (key in args and value in args):
            args.extend([key, value])
            changed += 1
    props = doc.get("properties")
    variables = props.get("variables") if isinstance(props, dict) else None
    names = [v.get("name") for v in variables or [] if isinstance(v, dict)]
    duplicated = names.count(variable) > 1
    added = False
    if changed and variable not in names:
        if not isinstance(props, dict):
            props = doc["properties"] = {}
        if not isinstance(props.get("variables"), list):
            props["variables"] = []
        props["variables"].append({"name": variable, "value": variable_value})
        added = True
    patched = json.dumps(doc, ensure_ascii=False, indent=2) if changed else None
    return patched, changed, added, True, duplicated


PATCH_RESULT = T.StructType([
    T.StructField("patched", T.StringType()), T.StructField("tasks_changed", T.IntegerType()),
    T.StructField("variable_added", T.BooleanType()), T.StructField("valid", T.BooleanType()),
    T.StructField("duplicate_variable", T.BooleanType()),
])


@F.pandas_udf(PATCH_RESULT)
def patch_bodies(bodies: pd.Series) -> pd.DataFrame:
    rows = [patch_document(b) for b in bodies]
    return pd.DataFrame(rows, columns=["patched", "tasks_changed", "variable_added", "valid", "duplicate_variable"])


def patch_workflows(docs: DataFrame) -> DataFrame:
    return docs.select("path", patch_bodies(F.col("body")).alias("r")).select("path", "r.*")


def workflow_patch(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Patch every workflow; write changed documents, quarantined paths and duplicate-variable flags."""
    result = patch_workflows(read_table(spark, base, "workflow_docs")).cache()
    out = out or scratch_path(spark, "workflow_patch")
    changed = result.filter(F.col("tasks_changed") > 0).select(
        "path", F.col("patched").alias("body"), "tasks_changed", "variable_added")
    changed.write.mode("overwrite").parquet(os.path.join(out, "changed"))
    result.filter(~F.col("valid")).select("path").write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    result.filter("duplicate_variable").select("path").write.mode("overwrite").parquet(
        os.path.join(out, "duplicate_variable"))
    written = spark.read.parquet(os.path.join(out, "changed"))
    spark.createDataFrame([(written.count(),)], "changed_files bigint").write.mode("overwrite").json(
        os.path.join(out, "report"))
    return written
