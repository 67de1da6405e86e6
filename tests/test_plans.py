"""Physical-plan properties: pruned scans, pushed filters, group-limited top-K, no row-at-a-time Python."""

from recspark.plans import serving, telemetry


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cascade_uses_group_limit_and_no_python_rows(spark, tiny):
    plan = _plan(serving.cold_start_cascade(spark, tiny))
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan


def test_log_scan_reads_only_needed_columns_with_pushed_filters(spark, tiny):
    plan = _plan(telemetry.served_from_counts(spark, tiny))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scans
    for line in scans:
        assert "ReadSchema: struct<request_id:string,served_from:string>" in line
        assert "IsNotNull(served_from)" in line
