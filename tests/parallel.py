"""Run a module's slow test cases concurrently, since one Spark job on small tables leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

_NUM_WORKERS = 4


@contextmanager
def run_ahead(
    request: pytest.FixtureRequest, work: Callable, *names: str
) -> Iterator[Callable]:
    """Submit ``work`` to a thread pool for each selected test in the module that uses the requesting fixture.

    ``work`` receives the values of the test parameters listed in ``names``. Yields a function that takes
    the same arguments, blocks until that case completes, and returns its result or raises its exception.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    cases = [
        tuple(map(test.callspec.getparam, names))
        for test in tests
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(
        _NUM_WORKERS, initializer=SparkSession.builder.getOrCreate
    )
    try:
        futures = {case: pool.submit(work, *case) for case in cases}
        yield lambda *case: futures.pop(case).result()
    finally:
        pool.shutdown(cancel_futures=True)
