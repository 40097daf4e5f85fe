"""Concurrent actions are isolated from each other."""

from functools import partial
from threading import Barrier

from tillbook.session import run_concurrently


def test_concurrent_actions_inherit_isolated_local_properties(spark):
    sc = spark.sparkContext
    write_barrier = Barrier(2, timeout=60)

    def set_owner(name: str) -> tuple[str, str]:
        inherited = sc.getLocalProperty("tillbook.owner")
        sc.setLocalProperty("tillbook.owner", name)
        write_barrier.wait()
        return inherited, sc.getLocalProperty("tillbook.owner")

    sc.setLocalProperty("tillbook.owner", "caller")
    try:
        results = run_concurrently(
            spark, partial(set_owner, "first"), partial(set_owner, "second")
        )
        assert results == [("caller", "first"), ("caller", "second")]
        assert sc.getLocalProperty("tillbook.owner") == "caller"
    finally:
        sc.setLocalProperty("tillbook.owner", None)
