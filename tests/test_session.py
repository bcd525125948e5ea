from functools import partial
from threading import Barrier

import pytest

from parcelworth.session import run_concurrently


def test_local_properties_are_inherited_but_isolated_per_action(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def set_and_read(value: str) -> tuple[str, str]:
        sc.setLocalProperty("own", value)
        barrier.wait()
        return sc.getLocalProperty("inherited"), sc.getLocalProperty("own")

    sc.setLocalProperty("inherited", "yes")
    results = run_concurrently(
        spark, partial(set_and_read, "a"), partial(set_and_read, "b")
    )
    assert results == [("yes", "a"), ("yes", "b")]


def test_action_exception_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
