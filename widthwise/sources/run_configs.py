"""Load and validate run configuration files, which define a job's input, layout and output paths."""

from __future__ import annotations

import logging
import posixpath
import re
from dataclasses import dataclass
from itertools import permutations, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, try_variant_get, when

from widthwise.functions.json_text import parse_json_object
from widthwise.functions.text import all_non_empty
from widthwise.sources.layout_files import parse_layouts
from widthwise.sources.tables import read_table
from widthwise.sources.text_files import read_json_documents

log = logging.getLogger(__name__)

CONFIG_SCHEMA = """STRUCT<
    input_file_path: STRING, file_layout_path: STRING,
    output_paths: STRUCT<bronze: STRING, silver: STRING, gold: STRING>,
    date_columns: ARRAY<STRING>, spark_config: STRUCT<app_name: STRING>,
    log_bucket: STRING, log_path: STRING>"""

# Required path fields, mapped to their keys in the config file.
_PATH_FIELDS = {
    "input_file_path": "input_file_path",
    "file_layout_path": "file_layout_path",
    "bronze_path": "output_paths.bronze",
    "silver_path": "output_paths.silver",
    "gold_path": "output_paths.gold",
}


class ConfigError(ValueError):
    """Raised when a run configuration is invalid."""


def _contains_path(parent: str, path: str) -> bool:
    return f"{path}/".startswith(f"{parent}/")


@dataclass(frozen=True)
class RunConfig:
    """Settings for one run. If ``date_columns`` is ``None``, the fields with a date rule are used.

    Outputs are fully overwritten, so an output path must not contain an input or another output.
    """

    input_file_path: str
    file_layout_path: str
    bronze_path: str
    silver_path: str
    gold_path: str
    date_columns: list[str] | None = None
    log_path: str | None = None

    def __post_init__(self) -> None:
        for output, other in [
            *permutations(self.outputs, 2),
            *product(self.outputs, self.inputs),
        ]:
            if _contains_path(output, other):
                raise ConfigError(f"writing {output} would replace {other}")

    @property
    def audit_path(self) -> str:
        return f"{self.bronze_path}_audit"

    @property
    def inputs(self) -> list[str]:
        return [self.input_file_path, self.file_layout_path]

    @property
    def outputs(self) -> list[str]:
        return [self.bronze_path, self.audit_path, self.silver_path, self.gold_path]

    def interferes_with(self, other: RunConfig) -> bool:
        """Return whether either run would overwrite an input or output of the other."""
        return any(
            _contains_path(output, path)
            for writer, affected in ((self, other), (other, self))
            for output, path in product(
                writer.outputs, affected.inputs + affected.outputs
            )
        )


def locate(path: str, base_dir: str | None) -> str:
    """Resolve a configured path. If ``base_dir`` is given, even absolute paths and URIs resolve under it."""
    if base_dir is None:
        return path.rstrip("/")
    relative = posixpath.normpath(re.sub(r"^([A-Za-z][A-Za-z0-9+.-]*:)?/+", "", path))
    if relative.split("/")[0] in (".", ".."):
        raise ConfigError(f"{path!r} does not lie below the base folder")
    return f"{base_dir.rstrip('/')}/{relative}"


def load_config(
    spark: SparkSession, path: str, base_dir: str | None = None
) -> RunConfig:
    """Read one configuration file. Its ``spark_config`` is ignored because the caller owns the session."""
    columns = [*_PATH_FIELDS.values(), "date_columns", "log_bucket", "log_path"]
    config, *extra_configs = (
        read_json_documents(spark, path, CONFIG_SCHEMA).select(*columns).take(2)
    )
    if extra_configs:
        raise ConfigError(f"{path} names more than one file")
    *paths, date_columns, log_bucket, log_path = config
    if missing := [
        key for key, value in zip(_PATH_FIELDS.values(), paths) if not value
    ]:
        raise ConfigError(f"{path} lacks {', '.join(missing)}")
    if log_path:
        try:
            log_path = locate(
                f"gs://{log_bucket}/{log_path}" if log_bucket else log_path, base_dir
            )
        except ConfigError as error:
            log.warning("%s runs without a log file: %s", path, error)
            log_path = None
    return RunConfig(
        *(locate(raw_path, base_dir) for raw_path in paths), date_columns, log_path
    )


def parse_configs(run_configs: DataFrame) -> DataFrame:
    """Parse ``json_text`` into config columns. Unparseable rows get null values and are flagged ``unreadable``."""
    config = try_variant_get(parse_json_object("json_text"), "$", CONFIG_SCHEMA)
    return run_configs.withColumn("config", config).selectExpr(
        "config_id",
        "file_path",
        *(f"config.{key} AS {name}" for name, key in _PATH_FIELDS.items()),
        "config.date_columns",
        "config.spark_config.app_name",
        "config IS NULL AS unreadable",
    )


def check_configs(run_configs: DataFrame, layout_files: DataFrame) -> DataFrame:
    """Return each parsed configuration with its first validation failure, if any, in ``problem``."""
    parsed = parse_configs(run_configs)
    layouts = (
        parse_layouts(layout_files)
        .groupBy(col("file_path").alias("file_layout_path"))
        .agg(expr("bool_or(size(problems) = 0) AS sound"))
    )
    problem = (
        when(col("unreadable"), "unreadable")
        .when(~all_non_empty(*_PATH_FIELDS), "incomplete")
        .when(col("sound").isNull(), "no_layout")
        .when(~col("sound"), "bad_layout")
    )
    config_columns = [name for name in parsed.columns if name != "unreadable"]
    joined = parsed.join(layouts, "file_layout_path", "left")
    return joined.select(*config_columns, problem.alias("problem"))


def read_run_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and validate the configurations in the data directory. Unreadable ones are also logged."""
    run_configs = read_table(spark, data_dir, "run_configs")
    for (path,) in (
        parse_configs(run_configs)
        .where("unreadable")
        .select("file_path")
        .toLocalIterator()
    ):
        log.error("%s is empty or does not hold one JSON object", path)
    return check_configs(run_configs, read_table(spark, data_dir, "layout_files"))
