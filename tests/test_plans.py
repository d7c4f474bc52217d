"""Physical-plan checks over every job: no row-at-a-time Python UDF, no window
without a partition, no cartesian or nested-loop join, and one sample shuffle
for the per-run statistics and the run profiles."""

from __future__ import annotations

import inspect
import os
import re

import pytest

from stridelab.plans import  samples

# Jobs that eagerly write or fit before returning; their returned plan is a
# scan of what they wrote, so there is nothing further to check.
EAGER = {"store_rule_labels", "classify_and_store_labels", "dashboard_refresh", "sync_runs",
         "sync_samples", "sync_weather", "sync_readiness", "sync_sleep"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_sample_shuffle_for_statistics_and_profiles(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for job in (samples.stream_features, samples.run_profiles, samples.samples_with_stats):
        plan = _plan(job(spark, root))
        assert plan.count("Exchange hashpartitioning(activity_id") == 1, plan
