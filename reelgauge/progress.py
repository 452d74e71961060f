"""Progress logging for long-running loads."""

import logging
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


@contextmanager
def reporting_progress(
    spark: SparkSession, job: str, every_seconds: float = 30
) -> Iterator[None]:
    """Periodically log task progress for the application's active stages while the block runs."""
    tracker = spark.sparkContext.statusTracker()
    start_time = time.monotonic()
    stop_event = threading.Event()

    def log_progress() -> None:
        while not stop_event.wait(every_seconds):
            stages = list(
                filter(None, map(tracker.getStageInfo, tracker.getActiveStageIds()))
            )
            completed = sum(stage.numCompletedTasks for stage in stages)
            total = sum(stage.numTasks for stage in stages)
            elapsed = time.monotonic() - start_time
            log.info(
                "%s: %d of %d current tasks done after %d seconds",
                job,
                completed,
                total,
                elapsed,
            )

    reporter_thread = threading.Thread(target=log_progress, daemon=True)
    reporter_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        reporter_thread.join()
