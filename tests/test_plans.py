"""Physical-plan properties the jobs are designed to have."""

from tidings.plans import labels


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_bounded(spark, sf001):
    plan = _plan(labels.top_k_labels(spark, sf001))
    assert "TakeOrderedAndProject" in plan
