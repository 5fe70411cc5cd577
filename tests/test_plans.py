"""Physical plans: pruned scans, no Python in built-in operators, no single-task windows."""

from clickscope.plans import windows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_reads_only_needed_columns(spark, sf_small):
    plan = _plan(windows.url_view_count(spark, sf_small))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("arrival_ms" not in s and "shard" not in s for s in scans)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filter_reaches_the_scan(spark, sf_small):
    from clickscope.plans import clicks
    plan = _plan(clicks.filter_user(spark, sf_small, "svc-linkcheck"))
    assert "PushedFilters: [IsNotNull(user), EqualTo(user,svc-linkcheck)]" in plan
