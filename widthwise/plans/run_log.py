"""Per-run logging in the format that ``widthwise.operations.run_logs`` analyses."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from widthwise.operators.layers import RunStamp
from widthwise.sources import storage

log = logging.getLogger(__name__)


class RunLog:
    """Forwards stage messages to ``logging`` and buffers them for the run's log file."""

    def __init__(self, spark: SparkSession, stamp: RunStamp):
        self.spark, self.stamp = spark, stamp
        self.entries: list[str] = []

    def info(self, message: str) -> None:
        self._add(logging.INFO, message)

    @contextmanager
    def saved_to(self, log_dir: str | None) -> Iterator[None]:
        """Write the log file when the block exits, including the error if it raises."""
        try:
            yield
        except Exception as error:
            self._add(logging.ERROR, f"run failed: {error}")
            raise
        finally:
            if log_dir:
                self._save(log_dir)

    def _save(self, log_dir: str) -> None:
        """Write the log file. Write errors must not fail a completed load, as a retry would export twice."""
        file_name = f"{datetime.now(UTC):%Y%m%d-%H%M%S-%f}-{self.stamp.run_id}.log"
        try:
            storage.create_text_atomically(
                self.spark, f"{log_dir}/{file_name}", "".join(self.entries)
            )
        except (OSError, Py4JError, PySparkException):
            log.exception(
                "%s: the log cannot be saved to %s", self.stamp.run_id, log_dir
            )

    def _add(self, level: int, message: str) -> None:
        log.log(level, "%s: %s", self.stamp.run_id, message)
        now = datetime.now(UTC)
        timestamp = f"{now:%Y-%m-%d %H:%M:%S},{now.microsecond // 1000:03d}"
        self.entries.append(
            f"{timestamp} - {logging.getLevelName(level)} - {message}\n"
        )
