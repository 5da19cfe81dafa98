"""Job-level laws on the given tables, and every job over the odd tables (nulls, repeats, repeated keys)."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.catalog import JOBS
from quarry.plans import email, wake


def test_every_job_runs_on_odd_tables(spark, data_root):
    base = os.path.join(data_root, "odd")
    failures = {}
    for name, job in JOBS.items():
        try:
            job(spark, base).collect()
        except Exception as exc:  # collect every failing job, then report them together
            failures[name] = f"{type(exc).__name__}: {str(exc)[:300]}"
    assert not failures, failures


def test_threshold_sweep_matches_brute_force(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    got = wake.wake_threshold_select(spark, base).first()
    rows = wake.labelled_steps(spark, base).filter(F.col("score").isNotNull()).select("score", "label").toPandas()
    s, y = rows["score"].to_numpy(), rows["label"].to_numpy()
    lo, hi = s.min(), s.max()
    best = None
    for i in range(1, 1001):
        e = lo + i * (hi - lo) / 1000
        p = s > e
        tp, fp, fn = int(((p) & (y == 1)).sum()), int(((p) & (y == 0)).sum()), int(((~p) & (y == 1)).sum())
        pr = tp / (tp + fp) if tp + fp else 0.0
        rc = tp / (tp + fn) if tp + fn else 0.0
        f1 = 2 * pr * rc / (pr + rc) if pr + rc else 0.0
        if best is None or f1 > best[0]:
            best = (f1, e)
    assert got["f1"] == pytest.approx(best[0]) and got["epsilon"] == pytest.approx(best[1])


def test_email_split_keeps_class_shares(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    s = email.email_split(spark, base).toPandas()
    for label, g in s.groupby("label"):
        assert (g["split"] == "train").sum() == int(np.ceil(0.8 * len(g)))
