"""Physical plans of the main jobs: no Python in the hot path, a bounded
number of shuffles, no single-partition windows over the data, and scans
that read only the needed columns."""

from __future__ import annotations

import os
from daybook.jobs import quality as JQ
from daybook.jobs import report as J
from helpers import data_dir


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(plan: str) -> int:
    return sum(1 for line in plan.splitlines() if "Exchange hashpartitioning" in line or "Exchange rangepartitioning" in line)


def test_daily_report_plan(spark):
    plan = executed_plan(J.daily_report(spark, os.path.join(data_dir(), "sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan
    assert shuffles(plan) <= 2
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    read_schema = scan.split("ReadSchema: ")[1]
    for unused in ("EndPrice", "TradeCount", "source_key", "ingested_at"):
        assert unused not in read_schema
    assert "IsNotNull(ISIN)" in scan and "IsNotNull(Date)" in scan


def test_top_movers_limit_is_applied_before_the_shuffle(spark):
    plan = executed_plan(J.top_daily_movers(spark, os.path.join(data_dir(), "sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_activity_and_quality_plans_stay_in_the_jvm(spark):
    tables = os.path.join(data_dir(), "sf0.01")
    for job in (JQ.instrument_activity, JQ.trading_sessions, JQ.bar_quality_audit, JQ.approx_distinct_instruments):
        plan = executed_plan(job(spark, tables))
        assert "EvalPython" not in plan and "SinglePartition" not in plan


def test_restating_reads_the_bars_once(spark):
    plan = executed_plan(JQ.restate_late_dates(spark, os.path.join(data_dir(), "sf0.01")))
    final = plan.split("== Initial Plan ==")[0]
    assert sum("FileScan parquet" in line and "/bars.parquet" in line for line in final.splitlines()) == 1
