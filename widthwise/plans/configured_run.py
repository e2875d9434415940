"""Config-driven pipeline that loads text files into bronze, silver, gold and a document collection.

The input is read once, and each subsequent layer is built from the previous persisted layer.
"""

import logging
import threading
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, Observation, SparkSession

from widthwise.concurrency import run_concurrently
from widthwise.layout import LayoutError, Mode, RecordType
from widthwise.operators import layers
from widthwise.operators.documents import to_documents
from widthwise.operators.layers import RunStamp
from widthwise.operators.slicing import column_names
from widthwise.plans.run_log import RunLog
from widthwise.sources import storage
from widthwise.sources.collection import Collection
from widthwise.sources.layout_files import load_layout, load_lenient_type
from widthwise.sources.run_configs import ConfigError, RunConfig, load_config
from widthwise.sources.text_files import UnreadableFileError, scan_lines

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunOptions:
    """Run options that are not part of the config file.

    If ``base`` is set, every path in the config is resolved under that directory. ``lenient`` skips
    unparseable rules, as legacy loads did, instead of rejecting their layout. ``line_numbers`` adds
    the exact ``line_no`` to each audit row, regardless of how the input files were split.
    """

    base: str | None = None
    mode: Mode = Mode.DOCUMENTED
    record_type: str | None = None
    charset: str = "UTF-8"
    lenient: bool = False
    line_numbers: bool = False


@dataclass(frozen=True)
class RunResult:
    run_id: str
    config: RunConfig
    record_type: RecordType
    load_count: int
    report_count: int
    reject_count: int
    violations: int
    documents: int


class CachedLayoutReader:
    """Thread-safe cache that reads each layout file once across concurrent runs."""

    def __init__(self, spark: SparkSession, options: RunOptions):
        self.spark, self.options = spark, options
        self._locks, self._read_once = defaultdict(threading.Lock), cache(self._read)

    def record_type(self, path: str) -> RecordType:
        with self._locks[path]:
            return self._read_once(path)

    def _read(self, path: str) -> RecordType:
        if self.options.lenient:
            return load_lenient_type(self.spark, path, self.options.record_type)
        return load_layout(self.spark, path).record_type(self.options.record_type)


class ConfiguredRun:
    """A single pipeline run. The constructor loads and validates the config and layout without reading data."""

    def __init__(
        self,
        spark: SparkSession,
        config_path: str,
        layouts: CachedLayoutReader,
        stamp: RunStamp,
    ):
        self.spark = spark
        self.options = layouts.options
        self.stamp = stamp
        self.log = RunLog(spark, stamp)
        self.log.info(f"run started: {config_path}")
        try:
            self.config = load_config(spark, config_path, self.options.base)
            self.record_type = layouts.record_type(self.config.file_layout_path)
        except (ConfigError, LayoutError, UnreadableFileError) as error:
            raise ConfigError(f"{config_path} is unusable: {error}") from error
        self.log.info(f"layout read: {self.config.file_layout_path}")

    def execute(self, collection: Collection | None) -> RunResult:
        with self.log.saved_to(self.config.log_path):
            bronze_df, counts = self._write_bronze()
            jobs = [
                partial(self._serve, bronze_df, collection),
                partial(self._write_audit, bronze_df),
            ]
            exported_count, _ = run_concurrently(self.spark, jobs)
            self.log.info("run ended")
        return RunResult(
            self.stamp.run_id,
            self.config,
            self.record_type,
            **counts,
            documents=exported_count,
        )

    def _write_bronze(self) -> tuple[DataFrame, dict[str, int]]:
        for field in self.record_type.fields:
            self.log.info(f"checking {field.name} as {field.rule}")
        path = self.config.input_file_path
        options = self.options
        lines = scan_lines(
            self.spark, path, options.charset, places=options.line_numbers
        )
        validated_df = layers.bronze(lines, self.record_type, self.stamp, options.mode)
        observation = Observation()
        observed_df = validated_df.observe(observation, *layers.verdict_counts())
        bronze_df = storage.write_layer(observed_df, self.config.bronze_path)
        self.log.info(f"bronze written: {self.config.bronze_path} {observation.get}")
        return bronze_df, observation.get

    def _write_audit(self, bronze_df: DataFrame) -> None:
        if not self.options.line_numbers:
            storage.overwrite(
                layers.audit_trail(bronze_df, "_source_file", "_run_id"),
                self.config.audit_path,
            )
            return
        with storage.releasing_steps(self.spark):
            storage.overwrite(
                layers.audit_trail_with_line_numbers(bronze_df, "_run_id"),
                self.config.audit_path,
            )

    def _serve(self, bronze_df: DataFrame, collection: Collection | None) -> int:
        columns, date_fields = (
            column_names(self.record_type.names),
            self.config.date_columns,
        )
        if date_fields is None:
            date_fields = self.record_type.date_fields
        date_columns = [columns[name] for name in date_fields if name in columns]

        cleaned_df = layers.silver(bronze_df, date_columns, self.options.mode)
        silver_df = storage.write_layer(cleaned_df, self.config.silver_path)
        self.log.info(f"silver written: {self.config.silver_path}")
        gold_df = storage.write_layer(layers.gold(silver_df), self.config.gold_path)
        self.log.info(f"gold written: {self.config.gold_path}")
        if collection is None:
            return 0
        exported_count = collection.append(to_documents(gold_df, columns), self.stamp)
        self.log.info(f"export finished: {exported_count} documents sent")
        return exported_count


def run_pipeline(
    spark: SparkSession,
    config_path: str,
    collection: Collection | None = None,
    options: RunOptions = RunOptions(),
    stamp: RunStamp | None = None,
) -> RunResult:
    """Run the pipeline for one config file: overwrite its three layers and append gold to the collection.

    An invalid or unreadable config or layout raises ``ConfigError`` before any data is read or written.
    """
    return ConfiguredRun(
        spark, config_path, CachedLayoutReader(spark, options), stamp or RunStamp()
    ).execute(collection)


def run_configs(
    spark: SparkSession,
    config_paths: Iterable[str],
    collection: Collection | None = None,
    options: RunOptions = RunOptions(),
    on_success: Callable[[RunResult], RunResult] = lambda result: result,
) -> dict[str, RunResult | Exception]:
    """Run multiple config files concurrently and return the result or exception for each.

    Failures are logged and do not stop other runs; a ``ConfigError`` means no data was touched.
    Runs that share a directory execute in input order. ``on_success`` is called with each result
    before a later run can overwrite its layers, and returns the outcome to record.
    """
    layouts = CachedLayoutReader(spark, options)

    def prepare(path: str) -> ConfiguredRun | ConfigError:
        try:
            return ConfiguredRun(spark, path, layouts, RunStamp())
        except ConfigError as error:
            log.error("%s", error)
            return error

    def execute(path: str, run: ConfiguredRun) -> RunResult | Exception:
        try:
            return on_success(run.execute(collection))
        except Exception as error:
            log.error("%s failed: %s", path, error)
            return error

    paths = list(config_paths)
    outcomes = dict(
        zip(paths, run_concurrently(spark, [partial(prepare, path) for path in paths]))
    )
    pending = [
        (path, run) for path, run in outcomes.items() if isinstance(run, ConfiguredRun)
    ]
    while pending:
        ready = {
            path: partial(execute, path, run)
            for i, (path, run) in enumerate(pending)
            if not any(
                run.config.interferes_with(earlier_run.config)
                for _, earlier_run in pending[:i]
            )
        }
        outcomes.update(zip(ready, run_concurrently(spark, ready.values())))
        pending = [(path, run) for path, run in pending if path not in ready]
    return outcomes
