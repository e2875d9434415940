"""Utilities for directories and small files on any file system that Spark supports."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StructType

# Suffix of the temporary file used during an atomic write.
TEMP_SUFFIX = ".draft"

_scratch_lock = threading.Lock()

# Stored as a Spark local property so that threads and streams started by a job inherit it.
_STEP_SCOPE_KEY = "widthwise.stepScope"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, target = _resolve_hadoop_path(spark, path)
    return file_system.exists(target)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a Hadoop glob."""
    file_system, target = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(target))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, so readers unaware of Spark's defaults resolve the same location."""
    file_system, target = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(target).toString()


def file_size(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of a file, given its URI from ``DataFrame.inputFiles``."""
    file_system, target = _resolve_hadoop_path(spark, unquote(uri))
    return file_system.getFileStatus(target).getLen()


def folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``, or 0 if it does not exist."""
    file_system, target = _resolve_hadoop_path(spark, folder)
    return (
        file_system.getContentSummary(target).getLength()
        if file_system.exists(target)
        else 0
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, target = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(target):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(target)
    )


def read_text(spark: SparkSession, path: str) -> str:
    file_system, target = _resolve_hadoop_path(spark, path)
    stream = file_system.open(target)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    file_system, target = _resolve_hadoop_path(spark, path)
    temp_path = target.suffix(f".{uuid.uuid4().hex}{TEMP_SUFFIX}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(target) or not file_system.rename(temp_path, target):
        file_system.delete(temp_path, False)
        raise FileExistsError(path)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``, which is accessible to all executors.

    The setting is optional only for local sessions, which fall back to a temporary directory
    that is deleted on process exit.
    """
    sc = spark.sparkContext
    with _scratch_lock:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            temp_dir = tempfile.mkdtemp(prefix="widthwise-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            sc.setCheckpointDir(f"file://{temp_dir}")
            root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def new_step_path(spark: SparkSession) -> str:
    """Return a unique shared path for an intermediate result, cleaned up by an enclosing ``releasing_steps``."""
    scope_dir = spark.sparkContext.getLocalProperty(_STEP_SCOPE_KEY)
    return (
        f"{scope_dir}/{uuid.uuid4().hex[:12]}"
        if scope_dir
        else new_scratch_path(spark, "step")
    )


@contextmanager
def releasing_steps(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate results in a new scratch directory and delete it on exit.

    Intermediate results may contain personal data. Anything derived from them must be written inside the block.
    """
    sc = spark.sparkContext
    scope_dir = new_scratch_path(spark, "steps")
    outer_scope_dir = sc.getLocalProperty(_STEP_SCOPE_KEY)
    sc.setLocalProperty(_STEP_SCOPE_KEY, scope_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_STEP_SCOPE_KEY, outer_scope_dir)
        file_system, target = _resolve_hadoop_path(spark, scope_dir)
        file_system.delete(target, True)


def keeps_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a ``job(spark, ...)`` to materialize its result and delete its intermediate results."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        result_path = new_step_path(spark)
        with releasing_steps(spark):
            return write_layer(job(spark, *args, **kwargs), result_path)

    return wrapper


def overwrite(
    frame: DataFrame,
    path: str,
    format: str = "parquet",
    partition_by: tuple[str, ...] = (),
) -> None:
    """Overwrite everything at ``path``, including partitions for which ``frame`` has no rows."""
    options = {"partitionOverwriteMode": "static", "ignoreNullFields": "false"}
    frame.write.save(path, format, "overwrite", list(partition_by) or None, **options)


def overwrite_partitions(
    frame: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``frame``. Writes to disjoint partitions may run concurrently."""
    frame.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", list(partition_by)
    )


def merge_schemas(schemas: Iterable[StructType]) -> StructType:
    """Merge schemas by case-insensitive column name. Matching columns must have the same type."""
    columns = {}
    for column in (column for schema in schemas for column in schema.toNullable()):
        existing = columns.setdefault(column.name.lower(), column)
        if existing.dataType != column.dataType:
            raise ValueError(
                f"column {column.name} is stored as {existing.dataType.simpleString()}"
            )
    return StructType(list(columns.values()))


def overwrite_groups(
    dfs: Sequence[DataFrame], path: str, partition_by: tuple[str, ...] = ()
) -> StructType:
    """Overwrite ``path`` with ``dfs``, writing each with its own schema, and return the merged schema."""
    overwrite(dfs[0], path, "parquet", partition_by)
    for df in dfs[1:]:
        df.write.parquet(path, "append", list(partition_by) or None)
    return merge_schemas(df.schema for df in dfs)


def observe_distinct_values(
    frame: DataFrame, column: Column | str
) -> tuple[DataFrame, Callable[[], set]]:
    """Observe the distinct values of a low-cardinality column.

    Returns the observed DataFrame and a function that gets the values once that DataFrame has been written.
    """
    observation = Observation()
    observed_df = frame.observe(observation, collect_set(column).alias("found"))
    return observed_df, lambda: set(observation.get.get("found") or ())


def write_layer(
    frame: DataFrame,
    path: str,
    format: str = "parquet",
    partition_by: tuple[str, ...] = (),
) -> DataFrame:
    """Overwrite the table at ``path``, so reruns are idempotent, and read it back."""
    overwrite(frame, path, format, partition_by)
    return frame.sparkSession.read.load(path, format, frame.schema)


def materialize(frame: DataFrame) -> DataFrame:
    """Compute a DataFrame once and store it in the shared scratch directory, so it survives executor loss."""
    return write_layer(frame, new_step_path(frame.sparkSession))


def materialize_with_metric(frame: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with an aggregate metric observed during the write."""
    observation = Observation()
    materialized_df = materialize(frame.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"] or 0
