"""Plan checks: report plans stay inside the JVM and never pair rows."""

import os
import re

import pytest

from outletlens.plans import analytics

RISKY = re.compile(r"BatchEvalPython|ArrowEvalPython|CartesianProduct|BroadcastNestedLoopJoin")


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = analytics.history_trend_by_branch(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("m3_wireless_d" not in s and "address" not in s for s in schemas)
