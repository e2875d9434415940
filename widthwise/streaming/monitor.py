"""Collect validation and latency metrics for each micro-batch of the feed.

Counts are collected as observed metrics, without a shuffle or state. They are saved before Spark commits the batch,
so every non-empty batch has exactly one row, no matter when the process stops. Batch duration is only known after
the commit. A listener records it, and it stays null if the process crashes between those two steps.
"""

import json
import threading
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, isnull, when
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from widthwise.functions.verdicts import REACTION_COLUMN
from widthwise.layout import LOAD, REJECT, REPORT, Catalog
from widthwise.sources import storage
from widthwise.sources.feed import Feed
from widthwise.streaming.job import StreamJob

_FINAL_EVENTS_TIMEOUT_SECONDS = 120
_COUNTS_SCHEMA = (
    "batch_no bigint, started_at timestamp_ntz, lines bigint, unread_count bigint, "
    "load_count bigint, report_count bigint, reject_count bigint, oldest timestamp_ntz, newest timestamp_ntz"
)
_DURATIONS_SCHEMA = "batch_no bigint, duration_ms bigint"


def _save(spark: SparkSession, folder: str, batch_no: int, metrics: dict) -> None:
    if not storage.exists(spark, path := f"{folder}/{batch_no}.json"):
        storage.create_text_atomically(
            spark, path, json.dumps({"batch_no": batch_no} | metrics)
        )


def _read_saved_metrics(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("pathGlobFilter", "*.json")
        .json([folder] * storage.exists(spark, folder))
    )


class _Recorder(StreamingQueryListener):
    """Saves batch durations to ``folder`` for the query whose observation is named after that path."""

    def __init__(self, spark: SparkSession, folder: str):
        self._session, self._folder = spark, folder
        self._ended_runs = set()
        self._changed = threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if (metrics := progress.observedMetrics.get(self._folder)) and metrics["lines"]:
            _save(
                self._session,
                self._folder,
                progress.batchId,
                {"duration_ms": progress.batchDuration},
            )

    def onQueryTerminated(self, event) -> None:
        with self._changed:
            self._ended_runs.add(str(event.runId))
            self._changed.notify_all()

    def await_end(self, query: StreamingQuery) -> None:
        with self._changed:
            if not self._changed.wait_for(
                lambda: query.runId in self._ended_runs, _FINAL_EVENTS_TIMEOUT_SECONDS
            ):
                raise TimeoutError("Spark did not deliver the stream's last events")


class FeedMonitor(StreamJob):
    """Records one row of metrics per micro-batch without storing the feed data."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str, catalog: Catalog):
        super().__init__(spark, root, catalog)
        self._counts = f"{root}/batches"
        self._durations = f"{root}/durations"
        self._recorder = _Recorder(spark, self._durations)

    def transform(self, feed: Feed) -> DataFrame:
        lines = feed.all_lines().with_verdict()
        verdict = when(lines.is_known(), col(REACTION_COLUMN)).alias(REACTION_COLUMN)
        return lines.frame.select("received_at", verdict).observe(
            self._durations, count("*").alias("lines")
        )

    def write(self, batch_df: DataFrame, batch_no: int) -> bool:
        started_at = datetime.now(UTC).replace(tzinfo=None).isoformat()
        metrics = Observation()
        counts = (
            count("*").alias("lines"),
            count_if(isnull(REACTION_COLUMN)).alias("unread_count"),
        )
        verdicts = (
            expr(f"count_if({REACTION_COLUMN} = '{v}') AS {v.lower()}_count")
            for v in (LOAD, REPORT, REJECT)
        )
        time_bounds = (
            expr(f"replace(string({agg_func}(received_at)), ' ', 'T') AS {name}")
            for agg_func, name in (("min", "oldest"), ("max", "newest"))
        )
        batch_df.observe(metrics, *counts, *verdicts, *time_bounds).write.format(
            "noop"
        ).mode("overwrite").save()
        if metrics.get.get("lines"):
            _save(
                self.spark,
                self._counts,
                batch_no,
                {"started_at": started_at} | metrics.get,
            )
        return True

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Register the listener and start the query. Call ``finish`` to stop both."""
        self.spark.streams.addListener(self._recorder)
        return super().start(source, interval)

    def finish(self, query: StreamingQuery) -> None:
        query.stop()
        self._recorder.await_end(query)
        self.spark.streams.removeListener(self._recorder)

    def catch_up(self, source: DataFrame) -> None:
        query = self.start(source)
        try:
            query.awaitTermination()
        finally:
            self.finish(query)

    def read(self) -> DataFrame:
        """Return each batch's counts, ``oldest`` and ``newest`` line timestamps, and latency metrics.

        ``lag_seconds`` is the age of the oldest line when the batch started. ``late_seconds`` is how far that line
        trails the newest line of earlier batches, i.e. the delay that a watermark would have had to allow.
        """
        counts = _read_saved_metrics(self.spark, self._counts, _COUNTS_SCHEMA)
        durations = _read_saved_metrics(self.spark, self._durations, _DURATIONS_SCHEMA)
        batches = counts.join(durations, "batch_no", "left")
        # The unpartitioned window stays small because there is only one row per batch.
        previous_max_sql = "max(newest) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        return batches.selectExpr(
            "*",
            "timestampdiff(SECOND, oldest, started_at) AS lag_seconds",
            f"greatest(timestampdiff(SECOND, oldest, {previous_max_sql}), 0) AS late_seconds",
        )
