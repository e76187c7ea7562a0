"""Run parametrised test cases concurrently, since a single small Spark job leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.java_gateway import ensure_callback_server_started

CONCURRENT_CASES = 5


def precompute_results(
    request: pytest.FixtureRequest, compute: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``compute(name)`` for each selected test that uses the calling fixture, and yield the futures by name."""
    # Streaming queries start the Py4J callback server lazily, which is not thread-safe, so start it up front.
    ensure_callback_server_started(
        request.getfixturevalue("spark").sparkContext._gateway
    )
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(CONCURRENT_CASES)
    yield {name: pool.submit(compute, name) for name in names}
    pool.shutdown(cancel_futures=True)
