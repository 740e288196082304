"""The whole-job reports from raw point files and their side outputs."""

import os
from farspark.plans import point_jobs


def test_radius_summary_is_at_most_four_times_single_pass(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    core = {r.set_id: r.radius for r in point_jobs.radius_outlier_summary(spark, folder).collect()}
    single = {r.set_id: r.radius for r in point_jobs.kcenter_radius(spark, folder).collect()}
    assert core.keys() == single.keys()
    for s in core:
        assert core[s] <= 4 * single[s] + 1e-9 and single[s] <= 2 * core[s] + 1e-9
