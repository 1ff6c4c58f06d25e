"""Helpers for overriding Spark configuration and running jobs concurrently."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from askalike.operators.blocking import TILE_SETTING
from askalike.operators.boosting import TASK_PAIRS_SETTING
from askalike.operators.groups import GROUP_SETTING
from askalike.operators.lookup import BROADCAST_SETTING

# Thresholds low enough that small test datasets exercise the large-table code paths.
LARGE_TABLE_LIMITS = {
    BROADCAST_SETTING: "600",
    TILE_SETTING: "4",
    GROUP_SETTING: "6",
    TASK_PAIRS_SETTING: "6",
}


@contextmanager
def session_settings(spark, values: dict[str, str]):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(request, run_job) -> dict[str, Future]:
    """Call ``run_job`` concurrently with the ``name`` parameter of each selected test that uses the requesting fixture.

    Spark planning and scheduling dominate the runtime of small jobs, so this saves minutes.
    """
    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_job, name)
            for name in [test.callspec.params["name"] for test in selected_tests]
        }
