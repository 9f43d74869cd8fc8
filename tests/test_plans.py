"""Plan shape: no Python in the hot path, map-side top-one, pushed-down scans."""

from syncframe.jobs import common, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_entries_dedup_limits_before_the_shuffle(spark, sf_mid):
    plan = _plan(common.current_time_entries(spark, sf_mid))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_reports_run_without_python_udfs(spark, sf_mid):
    for job in (reports.hours_by_person_project, reports.daily_hours_by_user, reports.hours_by_tag):
        plan = _plan(job(spark, sf_mid))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_report_scan_reads_only_needed_columns(spark, sf_mid):
    plan = _plan(reports.hours_by_person_project(spark, sf_mid))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line and "timeInterval" in line]
    assert scans and all("description" not in line for line in scans)
