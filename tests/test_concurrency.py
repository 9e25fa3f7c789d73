from functools import partial
from threading import Barrier

import pytest

from starmart.concurrency import run_concurrently


def test_actions_run_concurrently_and_preserve_result_order(spark):
    start_barrier = Barrier(3, timeout=60)

    def count_rows(num_rows):
        start_barrier.wait()
        return spark.range(num_rows).count()

    assert run_concurrently(
        spark, [partial(count_rows, num_rows) for num_rows in (30, 10, 20)]
    ) == [30, 10, 20]


def test_failed_action_cancels_jobs_of_other_actions(spark):
    start_barrier = Barrier(2, timeout=60)
    results = []

    def fail():
        start_barrier.wait()
        raise OSError("disk full")

    def run_long_job():
        start_barrier.wait()
        results.append(
            spark.range(0, 10**11, 1, 2).selectExpr("max(xxhash64(id))").collect()
        )

    with pytest.raises(OSError, match="disk full"):
        run_concurrently(spark, [fail, run_long_job])

    assert results == []
    assert spark.range(3).count() == 3
