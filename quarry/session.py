"""Session construction and the shared scratch/checkpoint location.

Jobs that cut lineage (iterative graph and model fits) or that keep durable
state (streams, written training sets) need a folder every executor can see.
On a cluster that folder is the session's ``spark.checkpoint.dir``; only a
local session without the setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_spark(master: str | None = None, app: str = "quarry", **conf: str) -> SparkSession:
    """Build (or reuse) a session with the settings every job here assumes."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**_DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset on a
    local master (tests, laptops) a private temporary folder is created and
    recorded in the session; on a cluster the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="quarry-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder under the checkpoint location."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


#: Rows of about a page of text or a thousand numbers, and of a few dozen to a hundred numbers, that suit one partition.
TEXT_ROWS, VECTOR_ROWS = 4_000, 20_000


def right_sized(df, rows_per_partition: int = 250_000):
    """Cache ``df`` for an iterative fit with partitions sized to the data.

    Iterative MLlib fits launch one job per iteration; on modest inputs the
    per-task overhead dominates, on large ones parallelism matters. The row
    count sets the partition count: about ``rows_per_partition`` rows each,
    fewer the wider they are. More than one partition are dealt out anew, so
    the joins and sorts before them keep all their tasks.
    """
    import math

    parts = max(1, math.ceil(df.count() / rows_per_partition))
    sized = df.coalesce(1) if parts == 1 else df.repartition(parts)
    return sized.cache()
