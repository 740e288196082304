"""Physical plans: no quadratic joins, no Python in the outlier path, pruned scans."""

import os

from farspark.plans import point_jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_neighbor_plan_has_no_nested_loop_or_python(spark, data_dir):
    p = plan(point_jobs.neighbor_counts(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in p


def test_grid_scan_reads_only_needed_columns(spark, data_dir):
    p = plan(point_jobs.approx_outlier_counts(spark, os.path.join(data_dir, "sf0.001")))
    assert "loaded_at" not in p and "batch_tag" not in p
    assert "CartesianProduct" not in p and "Python" not in p
