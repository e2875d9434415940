"""Small lookup tables derived from layouts and broadcast to the executors."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_constant_table(
    spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from ``rows`` with a broadcast hint.

    Callers derive the rows from a layout catalog, whose size is validated on load. Converting
    through Arrow embeds them in the query plan, so reading them needs no Python worker.
    """
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return broadcast(spark.createDataFrame(arrow_table, schema))
