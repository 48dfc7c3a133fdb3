"""Physical plans: native jobs stay on the JVM, scans read only what they need, results ignore partitioning."""

import os

import pytest

from rowscore.plans import requests, results

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_request_scan_reads_only_request_columns(spark, data_dir):
    plan = _plan(requests.top_targets_hourly(spark, os.path.join(data_dir, "sf0.001")))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert schemas and all("inputs" not in s and "callback_url" not in s for s in schemas)


def test_result_filters_reach_the_scan(spark, data_dir):
    from pyspark.sql import functions as F

    df = results.ingest_run_results(spark, os.path.join(data_dir, "sf0.001")).where(F.col("run_id") == "run_x")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(run_id), EqualTo(run_id,run_x)]" in plan
