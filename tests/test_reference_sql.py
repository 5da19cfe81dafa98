"""Every job with reference SQL returns exactly what DuckDB computes over the same tables."""

import os

import pytest

from oracle import compare, duckdb_result, spark_pdf
from quarry.catalog import JOBS
from quarry.plans import sql as reference_sql

NAMES = reference_sql.names()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, name):
    base = os.path.join(data_root, "sf0.001")
    got = spark_pdf(JOBS[name](spark, base))
    want = duckdb_result(reference_sql.load(name), base)
    assert compare(got, want) is None, compare(got, want)


@pytest.mark.parametrize("name", ["taxi_training_set", "java_package_usage_all",
                                  "graph_connected_components", "email_tfidf",
                                  ])
def test_matches_reference_sql_larger(spark, data_root, name):
    base = os.path.join(data_root, "sf0.01")
    got = spark_pdf(JOBS[name](spark, base))
    want = duckdb_result(reference_sql.load(name), base)
    assert compare(got, want) is None, compare(got, want)
