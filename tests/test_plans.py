"""Plan shape: no Python UDFs, no Cartesian products, filters and pruning reach the scan."""

from __future__ import annotations

import pytest

from vitalgrid import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    jobs.state_topic_average, jobs.top_states_by_accounts, jobs.state_customer_indicator,
    jobs.state_risk_profile, jobs.customer_risk_by_state, jobs.account_risk,
    jobs.market_top_states, jobs.top_states_windowed, jobs.state_year_trend,
    jobs.column_profile, jobs.question_summary, jobs.fact_rejects,
])
def test_no_python_or_cartesian_operators(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_year_filter_prunes_fact_partitions(spark, sf001):
    plan = _plan(jobs.stratum_breakdown(spark, sf001))
    assert "PartitionFilters: [isnotnull(YearStart" in plan and "= 2023" in plan


def test_profile_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.value_checks(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    schema = scan.split("ReadSchema: struct<", 1)[1].rsplit(">", 1)[0]
    data = [f.split(":")[0] for f in schema.split(",") if not f.startswith("_tmp_metadata")]
    assert sorted(data) == ["DataValue", "YearStart"]
