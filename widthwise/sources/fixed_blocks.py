"""Data source for mainframe-style files of fixed-length records with no line terminators.

Record offsets are computed from the record width, so files of any size can be split across tasks without
scanning for boundaries, and no byte is treated as a delimiter. Small files are packed into the same partition.
Files are opened with ``pyarrow.fs``, which supports local and mounted directories, HDFS, S3 and Cloud Storage.
"""

import json
import re
import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from widthwise.sources import storage

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_SPLIT_BYTES = 2 * 1024 * 1024
MAX_SPLIT_BYTES = 128 * 1024 * 1024
_BATCH_BYTES = 2 * 1024 * 1024


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(uri)


def _list_visible_files(uri: str) -> list[fs.FileInfo]:
    """Return the file at ``uri``, or list a directory recursively, skipping names starting with ``.`` or ``_``."""
    file_system, root = open_file_system(uri)
    if (info := file_system.get_file_info(root)).is_file:
        return [info]
    entries = file_system.get_file_info(fs.FileSelector(root, recursive=True))
    visible = (
        info
        for info in entries
        if info.is_file and not re.search("(?:^|/)[._]", info.path[len(root) :])
    )
    return sorted(visible, key=lambda info: info.path)


class _BlockReader(DataSourceReader):
    def __init__(self, options: Mapping[str, str]):
        self.widths = (
            json.loads(options["widths"])
            if "widths" in options
            else {options["path"]: int(options["width"])}
        )
        self.split_bytes = int(options.get("splitBytes", 0))
        self.min_tasks = int(options.get("minTasks", 1))
        self.remainders = options.get("remainders", "false") == "true"
        if any(width < 1 for width in self.widths.values()):
            raise ValueError("a record must have at least one byte")

    def partitions(self) -> list[InputPartition]:
        """Plan the input partitions, each a list of ``(uri, path, width, start, end)`` file splits, in bytes."""
        byte_ranges = []
        for uri, width in self.widths.items():
            for info in _list_visible_files(uri):
                aligned_size = info.size // width * width
                byte_ranges.append(
                    (
                        uri,
                        info.path,
                        width,
                        *(
                            (aligned_size, info.size)
                            if self.remainders
                            else (0, aligned_size)
                        ),
                    )
                )
        bytes_per_task = (
            sum(end - start for *_, start, end in byte_ranges) // self.min_tasks
        )
        target_bytes = self.split_bytes or min(
            max(bytes_per_task, MIN_SPLIT_BYTES), MAX_SPLIT_BYTES
        )
        task_splits, free_bytes = [[]], target_bytes
        for uri, path, width, start, end in byte_ranges:
            while start < end:
                if free_bytes <= 0:
                    task_splits.append([])
                    free_bytes = target_bytes
                size = min(-(-free_bytes // width) * width, end - start)
                task_splits[-1].append((uri, path, width, start, start + size))
                start, free_bytes = start + size, free_bytes - size
        return list(map(InputPartition, task_splits))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for uri, path, width, split_start, split_end in partition.value:
            batch_bytes = max(_BATCH_BYTES // width, 1) * width
            with open_file_system(uri)[0].open_input_file(path) as file:
                for start in range(split_start, split_end, batch_bytes):
                    read_size = min(batch_bytes, split_end - start)
                    if len(data := file.read_at(read_size, start)) < read_size:
                        raise OSError(f"{path} has shrunk since it was listed")
                    bounds = np.append(
                        np.arange(0, read_size, width), read_size
                    ).astype(np.int32)
                    offsets, buffers = start + bounds[:-1].astype(np.int64), [
                        None,
                        *map(pa.py_buffer, (bounds, data)),
                    ]
                    yield pa.record_batch(
                        {
                            "source_file": pa.repeat(path, len(offsets)),
                            "record_no": offsets // width + 1,
                            "byte_offset": offsets,
                            "record": pa.Array.from_buffers(
                                pa.binary(), len(offsets), buffers
                            ),
                        }
                    )


class FixedBlocksDataSource(DataSource):
    """Usage after registration: ``spark.read.format("fixed_blocks").option("width", 196).load(path)``."""

    @classmethod
    def name(cls) -> str:
        return "fixed_blocks"

    def schema(self) -> str:
        return "source_file string, record_no bigint, byte_offset bigint, record binary"

    def reader(self, schema) -> DataSourceReader:
        return _BlockReader(self.options)


@contextmanager
def _use_active_session(spark: SparkSession) -> Iterator[None]:
    """Temporarily make ``spark`` the thread's active session.

    Spark resolves data source names in the active session, even when registering the source in another one.
    """
    session_class = getattr(spark._jvm, "org.apache.spark.sql.classic.SparkSession")
    previous_session = session_class.getActiveSession()
    session_class.setActiveSession(spark._jsparkSession)
    try:
        yield
    finally:
        if previous_session.isDefined():
            session_class.setActiveSession(previous_session.get())
        else:
            session_class.clearActiveSession()


def read_fixed_blocks(
    spark: SparkSession,
    widths: Mapping[str, int],
    remainders: bool = False,
    split_bytes: int | None = None,
) -> DataFrame:
    """Read each complete ``record`` with its ``source_file``, 1-based ``record_no`` and 0-based ``byte_offset``.

    ``widths`` maps each file or directory to its record width in bytes. If ``remainders`` is set, read only
    the truncated records at the ends of files instead.
    """
    with _use_active_session(spark):
        spark.dataSource.register(FixedBlocksDataSource)
        return spark.read.load(
            format=FixedBlocksDataSource.name(),
            widths=json.dumps(
                {
                    storage.qualify_path(spark, path): width
                    for path, width in widths.items()
                }
            ),
            remainders=remainders,
            splitBytes=split_bytes or 0,
            minTasks=spark.sparkContext.defaultParallelism,
        )
