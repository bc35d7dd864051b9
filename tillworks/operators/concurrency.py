"""Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    items: Iterable[Item], action: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Run ``action`` on each item in a thread pool and return the results keyed by item.

    If an action fails, the others still finish before its error is raised. The actions inherit the
    caller's job group and tags, so cancelling by group or tag also cancels them.
    """
    inherit_context = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor() as pool:
        futures = {item: pool.submit(inherit_context(action), item) for item in items}
    return {item: future.result() for item, future in futures.items()}
