"""Helpers for running many Spark jobs on small test tables."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

# Disable automatic broadcast joins and partition coalescing so small tables run like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def run_selected_jobs(request, spark, data_dir: str) -> dict[Callable, Future]:
    """Return a (schema, rows) future for each `job` whose test uses the requesting fixture.

    Jobs run concurrently because query planning dominates their runtime. A job's exception is
    raised in its own test.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]

    def run_job(job: Callable):
        result_df = job(spark, data_dir)
        return result_df.schema, result_df.collect()

    with ThreadPoolExecutor(6) as pool:
        jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
        return {job: pool.submit(run_job, job) for job in jobs}
