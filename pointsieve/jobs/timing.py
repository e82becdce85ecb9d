"""Logging how long the steps of a job take."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

logger = logging.getLogger("pointsieve")


@contextmanager
def timed(step: str) -> Iterator[None]:
    """Log the wall-clock time of a block. It has to contain an action for that to mean much."""
    start = time.perf_counter()
    yield
    logger.info("%s took %.0f ms", step, 1000 * (time.perf_counter() - start))
