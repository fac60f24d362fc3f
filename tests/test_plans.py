"""Plan shape: filters reach the scan, no Python outside the page parse, no global windows."""

from __future__ import annotations

import re

import pytest

from docketflow import entrypoints as ep

TABLE_JOBS = [
    "flat_file", "flat_file_legacy", "county_summary", "weekly_judgments", "final_judgment", "row_ordinals",
    "defendant_info", "lawyers_by_party", "case_outcome_status", "carry_forward_events", "filing_windows",
    "repeat_eviction_addresses", "hearing_summary", "document_types",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_table_jobs_stay_in_the_jvm(spark, sf001, name):
    plan = _plan(getattr(ep, name)(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_windows_are_partitioned(spark, sf001, name):
    plan = _plan(getattr(ep, name)(spark, sf001))
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert re.search(r"\], \[[^\]]+\], \[", line), line


def test_snapshot_filter_reaches_the_scan(spark, sf001):
    plan = _plan(ep.flat_file(spark, sf001))
    scans = [l for l in plan.splitlines() if "FileScan parquet" in l]
    assert scans and all("snapshot_date" in l and "PushedFilters: [" in l for l in scans)


def test_only_the_parse_runs_python(spark, sf001):
    plan = _plan(ep.extract_case_events(spark, sf001))
    assert plan.count("MapInArrow") == 1 or plan.count("PythonMapInArrow") == 1
    assert "BatchEvalPython" not in plan


def test_flat_file_reads_each_child_table_once(spark, sf001):
    plan = _plan(ep.flat_file(spark, sf001))
    scans = [l for l in plan.splitlines() if "FileScan parquet" in l]
    for table, times in (("judgments", 1), ("case_events", 1), ("case_overviews", 1), ("lawyers", 1)):
        assert sum(f"{table}.parquet" in l for l in scans) == times, table
