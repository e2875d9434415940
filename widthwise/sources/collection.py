"""Document collection sinks: a database written from the executors, or a Parquet-backed substitute.

Both accept a DataFrame with a ``json_text`` column and raise if an export fails.
"""

import hashlib
import json
import sys
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass
from datetime import UTC
from functools import partial
from typing import Any, Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, sha2

from widthwise.functions.text import literal
from widthwise.operators import documents as document_rows
from widthwise.operators.layers import RunStamp
from widthwise.operators.lookup import LookupTable
from widthwise.sources.batch_table import REWRITE_MARKER, BatchTable, HashBucketing
from widthwise.sources.storage import releasing_steps
from widthwise.sources.tables import SCHEMAS

# Pickle the writer functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OpenCollection = Callable[[], AbstractContextManager[Any]]


class Collection(Protocol):
    def append(self, documents_df: DataFrame, stamp: RunStamp) -> int:
        """Append all documents and return the number written."""

    def upsert(
        self, documents_df: DataFrame, key_fields: Sequence[str], stamp: RunStamp
    ) -> int:
        """Upsert documents, replacing all with the same string key values, and return the number written.

        The input documents must have complete and unique keys.
        """


class FolderCollection:
    """A Parquet-backed collection. Each run's export is applied exactly once, even if retried.

    Only documents imported with ``adopt`` have a ``doc_id``. Additional input columns, such as
    ``line_id``, are stored alongside the document.
    """

    STANDING = "standing"

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path)

    def adopt(self, existing_df: DataFrame) -> None:
        """Import the documents of an existing collection, preserving their IDs and timestamps."""
        self.table.append(existing_df, self.STANDING)

    def read(self) -> DataFrame:
        """Read all documents. The ``batch`` column identifies each one's export, or its bucket after an upsert."""
        return self.table.read(if_new=SCHEMAS["member_documents"]).drop(
            "_key", "_digest"
        )

    def append(self, documents_df: DataFrame, stamp: RunStamp) -> int:
        observation = Observation()
        observed_df = _to_export_format(documents_df, stamp).observe(
            observation, expr("count(*) AS documents")
        )
        return (
            observation.get["documents"]
            if self.table.append(observed_df, stamp.run_id)
            else 0
        )

    def upsert(
        self, documents_df: DataFrame, key_fields: Sequence[str], stamp: RunStamp
    ) -> int:
        """Upsert documents, rewriting only the buckets that contain changes.

        The first upsert stores each document's key and digest and buckets the table by key, so
        later upserts do not reparse stored documents. A previously exported document is skipped if
        it is unchanged and the only one with its key. A no-op upsert leaves no files, not even a
        commit marker, so it is evaluated again if rerun.
        """
        if not self.table.needs(stamp.run_id):
            return 0
        scheme = (
            "keys"
            + hashlib.sha256(json.dumps(list(key_fields)).encode()).hexdigest()[:12]
        )
        bucketing = HashBucketing(self.table, ["_key"], scheme)
        batches = self.table.batches()

        def read_existing(buckets: list[str] | None) -> DataFrame:
            def read_batches(has_key: bool) -> DataFrame:
                names = batches if buckets is None else buckets
                selected = [
                    name
                    for name in names
                    if (name.startswith(scheme) and REWRITE_MARKER in name) == has_key
                ]
                return self.table.read(selected, SCHEMAS["member_documents"]).drop(
                    "batch"
                )

            return _with_key(read_batches(False), key_fields).unionByName(
                read_batches(True), allowMissingColumns=True
            )

        with releasing_steps(self.table.spark):
            updates_df, buckets = bucketing.stored(
                _with_key(_to_export_format(documents_df, stamp), key_fields)
            )
            if set(batches) - {self.STANDING}:
                digests_df = (
                    read_existing(buckets)
                    .groupBy("_key")
                    .agg(
                        F.max("_digest").alias("_digest"),
                        expr("count(*) = 1 AND count(doc_id) = 0 AS sole"),
                    )
                )
                updates_df, buckets = bucketing.stored(
                    updates_df.join(
                        digests_df.where("sole"), ["_key", "_digest"], "left_anti"
                    )
                )
            if buckets == []:
                return 0
            retained_df = LookupTable(updates_df.select("_key"), ["_key"]).join(
                read_existing(buckets), ["doc_id", "_digest"], "left_anti"
            )
            bucketing.rewrite(
                updates_df.unionByName(retained_df, allowMissingColumns=True),
                stamp.run_id,
                buckets,
            )
            return updates_df.count()


def _with_key(documents_df: DataFrame, key_fields: Sequence[str]) -> DataFrame:
    """Add ``_digest`` and ``_key``. Documents with an incomplete key use their digest as the key."""
    key_values_sql = (
        f"array({', '.join(f'entries[{literal(name)}]' for name in key_fields)})"
    )
    hashed_df = document_rows.with_entries(documents_df).withColumn(
        "_digest", sha2("json_text", 256)
    )
    key = expr(
        f"IF(exists({key_values_sql}, text -> text IS NULL), _digest, to_json({key_values_sql}))"
    )
    return hashed_df.withColumn("_key", key).drop("entries")


def _to_export_format(documents_df: DataFrame, stamp: RunStamp) -> DataFrame:
    utc_time = stamp.started_at.astimezone(UTC).replace(tzinfo=None)
    return documents_df.selectExpr(
        "bigint(NULL) AS doc_id", f"TIMESTAMP_NTZ '{utc_time}' AS inserted_at", "*"
    )


@dataclass(frozen=True)
class ClientCollection:
    """A collection accessed through a MongoDB-style client with ``insert_many`` and ``delete_many``.

    Each task with documents calls ``open_collection`` once and writes bounded batches. A retried
    task resends its batches, so ``append`` has at-least-once semantics. ``upsert`` inserts each document
    under a new ``_id`` before deleting others with the same key, so a failure can leave a duplicate,
    which the retry removes, but never loses a document.
    """

    open_collection: OpenCollection
    batch_size: int = 1000

    def append(self, documents_df: DataFrame, stamp: RunStamp | None = None) -> int:
        return self._send(documents_df, key_fields=())

    def upsert(
        self,
        documents_df: DataFrame,
        key_fields: Sequence[str],
        stamp: RunStamp | None = None,
    ) -> int:
        # Concurrent attempts of the same task could delete each other's inserts.
        if (
            documents_df.sparkSession.conf.get("spark.speculation", "false").lower()
            == "true"
        ):
            raise RuntimeError(
                "an upsert through a client can lose documents under spark.speculation"
            )
        return self._send(documents_df, key_fields)

    def _send(self, documents_df: DataFrame, key_fields: Sequence[str]) -> int:
        write_fn = partial(
            _upsert_partition, self.open_collection, self.batch_size, key_fields
        )
        counts_df = documents_df.select("json_text").mapInArrow(write_fn, "sent bigint")
        observation = Observation()
        # Do not add a shuffle after this: losing an executor's shuffle output would rerun its
        # completed tasks and resend their documents.
        counts_df.observe(observation, expr("sum(sent) AS sent")).write.format(
            "noop"
        ).mode("append").save()
        return observation.get["sent"] or 0


def _replace_documents(
    client: Any, documents: list[dict], key_fields: Sequence[str]
) -> None:
    new_ids = [uuid.uuid4().hex for _ in documents]
    client.insert_many(
        [document | {"_id": new_id} for document, new_id in zip(documents, new_ids)]
    )
    key_filters = [
        {name: document[name] for name in key_fields} for document in documents
    ]
    client.delete_many({"$or": key_filters, "_id": {"$nin": new_ids}})


def _upsert_partition(
    open_collection: OpenCollection,
    batch_size: int,
    key_fields: Sequence[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    with ExitStack() as stack:
        client = None
        for batch in batches:
            for start in range(0, batch.num_rows, batch_size):
                json_texts = batch["json_text"].slice(start, batch_size).to_pylist()
                documents = [json.loads(text) for text in json_texts]
                if client is None:
                    client = stack.enter_context(open_collection())
                if key_fields:
                    _replace_documents(client, documents, key_fields)
                else:
                    client.insert_many(documents)
            yield pa.record_batch({"sent": [batch.num_rows]})


def write_documents(
    table: DataFrame, open_collection: OpenCollection, batch_size: int = 1000
) -> int:
    """Append every row of a table to a collection, one document per row, from the executors."""
    return ClientCollection(open_collection, batch_size).append(
        document_rows.to_documents(table)
    )


@contextmanager
def _open_mongodb(uri: str, database: str, name: str) -> Iterator[Any]:
    try:
        from pymongo import MongoClient
    except ImportError as error:
        raise ImportError(
            "exporting to MongoDB needs pymongo on every executor"
        ) from error
    with MongoClient(uri) as client:
        yield client[database][name]


def mongodb_collection(uri: str, database: str, name: str) -> ClientCollection:
    return ClientCollection(partial(_open_mongodb, uri, database, name))
