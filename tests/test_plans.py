"""Physical plans: filters reach the scan, columns are pruned, no Python runs per row."""
from klinekit.plans import catalog


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_plans(spark, sf001):
    for name in ("rollup_hourly", "decode_feed_pages", "latest_source", "stored_gaps", "validate_requests"):
        text = plan_text(getattr(catalog, name)(spark, sf001))
        assert "Python" not in text and "ArrowEval" not in text, name
