"""Publishing all marts of a refresh at once.

Every refresh writes its marts under a number of its own; a final row naming
that number publishes them together. Readers resolve the newest published number,
so they see the marts of one refresh only, also while the next one is written
and after it has failed. A refresh that failed leaves its number to the next one.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import marts as M
from tidewater.plans.jobs import DEFAULT_MARTS, MartBuilder
from tidewater.streaming.batches import BatchLog


def publish_marts(
    staged: DataFrame, root: str, as_of: dt.datetime, lookback_days: int = M.DEFAULT_LOOKBACK_DAYS, marts: dict[str, MartBuilder] | None = None,
) -> int | None:
    """Build every mart from the staged rows in the lookback window and publish them together.

    Returns the refresh's number, or ``None`` for an empty window, which leaves the
    published marts in place. One refresh runs at a time.
    """
    log = BatchLog(staged.sparkSession, root)
    window = M.lookback(staged, as_of, lookback_days).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if window.isEmpty():
            return None
        last = log.latest()
        number = 0 if last is None else last + 1
        for name, build in (marts or DEFAULT_MARTS).items():
            log.write(build(window), name, number)
        log.commit(number)
        return number
    finally:
        window.unpersist()


def published_marts(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """The marts ``names`` as one refresh published them.

    The number is looked up once for all of them. Raises ``LookupError`` before
    anything is published.
    """
    log = BatchLog(spark, root)
    number = log.latest()
    if number is None:
        raise LookupError(f"no marts are published in {root}")
    return [log.read(name, number) for name in names]
