"""PCA whitening: centre embeddings and project them onto their principal components with unit variance.

Tasks sum the vectors slice by slice (exactly, for integers or with a ``QuantizationGrid``), then sum the outer
products of the centred vectors. Only these partial sums are shuffled, and only one covariance matrix is collected,
with its dimension capped by ``max_dimensions``. Its eigenvectors are computed in single precision and refined to
double precision (see ``eigen``).

Vectors that are null, empty, or contain a null or non-finite element are dropped, as are vectors that do not have
the most common length (ties go to the greater length). Zero-variance components whiten to 0, and repeated
eigenvalues get an arbitrary orthonormal basis that is the same for all rows. Duplicate rows each count in the fit
and get the same result. An empty table yields no rows, and output columns overwrite columns of the same name.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    desc,
    get,
    lit,
    posexplode,
    size,
)
from pyspark.sql.types import IntegralType

from widthwise.llm.columns import (
    apply_arrow_udf,
    map_arrow_slices,
    make_struct_array,
    with_fields,
)
from widthwise.llm.eigen import eigen_decomposition
from widthwise.llm.tables import read_table
from widthwise.llm.totals import summed
from widthwise.sources import storage

MAX_DIMENSIONS = 4096
REPORTED_COMPONENTS = 8
CENTRE_FILE = "_centre.json"
# Each task emits a full scatter matrix. This many vectors per matrix row keeps it small relative to the task's input.
_VECTORS_PER_ROW = 64
_MAX_TASKS = 1_000_000
_DECIMAL_PRECISION = 38


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes each element ``c`` to the integer ``floor(steps * c) + origin``, so that sums are exact.

    Vectors that would overflow a long are dropped.
    """

    steps: int = 1024
    origin: int = 100_000

    @property
    def reach(self) -> float:
        return float(2**63 // self.steps - abs(self.origin))


@dataclass(frozen=True)
class CentreStats:
    """The count and per-dimension ``sums`` of the fitted vectors, after any quantization."""

    n: int
    sums: list[int] | list[float]
    grid: QuantizationGrid | None = None

    @property
    def is_exact(self) -> bool:
        return all(isinstance(total, int) for total in self.sums)

    def subtracted(self, vectors: np.ndarray) -> np.ndarray:
        """Subtract the mean, integer part first, so that large integers are centred without losing precision."""
        quotients, remainders = self._split()
        centred = vectors - np.array(quotients, float)
        centred -= np.array(remainders, float) / self.n
        return centred

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """Return the exact sum of ``(n * element - total) ** 2`` for each integer vector, as a Python integer.

        After subtracting the integer part of the mean, only three terms per vector need more than 64 bits.
        """
        quotients, remainders = self._split()
        max_residual = max(
            int(vectors.max()) - min(quotients), max(quotients) - int(vectors.min())
        )
        dtype = (
            np.int64
            if len(quotients) * max_residual * max(max_residual, self.n) < 2**63
            else object
        )
        residuals = vectors.astype(dtype, copy=False) - np.array(quotients, dtype)
        squared_norms = (residuals * residuals).sum(axis=1).astype(object)
        cross_terms = (residuals @ np.array(remainders, dtype)).astype(object)
        return (
            self.n**2 * squared_norms
            - 2 * self.n * cross_terms
            + sum(remainder**2 for remainder in remainders)
        )

    def _split(self) -> tuple[list[int], list]:
        quotients = (
            [total // self.n for total in self.sums]
            if self.is_exact
            else [0] * len(self.sums)
        )
        return quotients, [
            total - self.n * quotient for total, quotient in zip(self.sums, quotients)
        ]


@dataclass(frozen=True)
class WhiteningModel:
    """The ``centre`` of the fitted vectors and their leading principal ``components``, one per matrix column.

    ``variances`` holds the components' eigenvalues, with values within rounding error of zero set to 0.
    """

    centre: CentreStats
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        return self.variances / (self.total_variance or 1)

    @property
    def projection(self) -> np.ndarray:
        return self.components / np.sqrt(
            np.where(self.variances > 0, self.variances, np.inf)
        )


def _to_matrix(vectors: pa.ListArray, grid: QuantizationGrid | None) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    if grid:
        return (
            np.floor(np.multiply(matrix, grid.steps, dtype=float)).astype(np.int64)
            + grid.origin
        )
    return matrix.astype(np.int64 if matrix.dtype.kind == "i" else float, copy=False)


def _compute_partial_sums(
    vectors: pa.ListArray, grid: QuantizationGrid | None
) -> Iterator[pa.RecordBatch]:
    """Yield a slice's count and sum per vector length and position. Longs are summed as 32-bit halves to stay exact."""
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        matrix = _to_matrix(vectors.filter(lengths == length), grid)
        if matrix.dtype.kind == "f":
            totals = matrix.sum(axis=0)
        else:
            high, low = (
                half.sum(axis=0).astype(object)
                for half in (matrix >> 32, matrix & 0xFFFFFFFF)
            )
            totals = pa.array(
                ((high << 32) + low).tolist(), pa.decimal128(_DECIMAL_PRECISION)
            )
        key_columns = {
            "dimensions": np.full(length, length),
            "place": np.arange(length, dtype=np.int32),
        }
        yield pa.record_batch(
            key_columns | {"n": np.full(length, len(matrix)), "total": totals}
        )


def _compute_scatter_matrix(vectors: pa.ListArray, shared: Broadcast) -> np.ndarray:
    centre, projection = shared.value
    centred = centre.subtracted(_to_matrix(vectors, centre.grid))
    centred = centred if projection is None else centred @ projection
    return np.triu(centred.T @ centred)


def _project_vectors(
    vectors: pa.ListArray, shared: Broadcast, is_exact: bool
) -> pa.StructArray:
    centre, projection = shared.value
    matrix = _to_matrix(vectors, centre.grid)
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * projection.shape[1]
    fields = {
        "whitened": pa.ListArray.from_arrays(
            offsets, (centre.subtracted(matrix) @ projection).ravel()
        )
    }
    if is_exact:
        deviations = centre.deviations(matrix)
        fields["deviation"] = pa.array(
            np.where(deviations < 10**_DECIMAL_PRECISION, deviations, None).tolist(),
            pa.decimal128(_DECIMAL_PRECISION),
        )
    return make_struct_array(**fields)


def _is_integral(df: DataFrame, column: str, grid: QuantizationGrid | None) -> bool:
    return grid is not None or isinstance(
        df.schema[column].dataType.elementType, IntegralType
    )


def _is_valid_vector(vector: Column, grid: QuantizationGrid | None) -> Column:
    """Check that a vector is non-empty and that all its elements are non-null, finite and in range.

    Relies on NaN sorting above infinity, and on ``array_contains`` returning null when it finds no match in an
    array that contains a null.
    """
    values = vector.cast("array<double>")
    limit = grid.reach if grid else float("inf")
    return (
        (array_max(values) < limit)
        & (array_min(values) > -limit)
        & ~array_contains(values, limit)
    )


def _filter_valid_vectors(df: DataFrame, column: str, centre: CentreStats) -> DataFrame:
    return df.where(
        (size(column) == len(centre.sums)) & _is_valid_vector(col(column), centre.grid)
    )


def _compute_centre(
    df: DataFrame, column: str, grid: QuantizationGrid | None, max_dimensions: int
) -> CentreStats:
    is_exact = _is_integral(df, column, grid)
    schema = f"dimensions int, place int, n long, total {f'decimal({_DECIMAL_PRECISION}, 0)' if is_exact else 'double'}"
    vectors = df.where(_is_valid_vector(col(column), grid)).select(column)
    dimension_stats = (
        map_arrow_slices(vectors, partial(_compute_partial_sums, grid=grid), schema)
        .groupBy("dimensions", "place")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        .orderBy(desc("n"), desc("dimensions"), "place")
        .take(max_dimensions)
    )
    if not dimension_stats:
        return CentreStats(0, [], grid)
    if (dimensions := dimension_stats[0].dimensions) > max_dimensions:
        raise ValueError(
            f"the vectors have {dimensions} dimensions, over max_dimensions"
        )
    return CentreStats(
        dimension_stats[0].n,
        [
            int(row.total) if is_exact else row.total
            for row in dimension_stats[:dimensions]
        ],
        grid,
    )


def _compute_covariance(
    df: DataFrame,
    column: str,
    centre: CentreStats,
    projection: np.ndarray | None = None,
) -> np.ndarray:
    shared = df.sparkSession.sparkContext.broadcast((centre, projection))
    dimensions = len(centre.sums) if projection is None else projection.shape[1]
    n_partitions = max(
        centre.n // (_VECTORS_PER_ROW * dimensions),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    vectors = (
        _filter_valid_vectors(df, column, centre)
        .select(column)
        .coalesce(min(n_partitions, _MAX_TASKS))
    )
    upper_triangle = summed(
        vectors,
        partial(_compute_scatter_matrix, shared=shared),
        np.zeros((dimensions, dimensions)),
    )
    return (upper_triangle + np.triu(upper_triangle, 1).T) / centre.n


def fit_whitening(
    df: DataFrame,
    column: str = "embedding",
    components: int | None = None,
    max_dimensions: int = MAX_DIMENSIONS,
    grid: QuantizationGrid | None = None,
) -> WhiteningModel:
    """Fit the leading ``components`` (all by default) using the population covariance of all valid vectors."""
    centre = _compute_centre(df, column, grid, max_dimensions)
    if not centre.n:
        return WhiteningModel(centre, np.zeros((0, 0)), np.zeros(0), 0.0)
    covariance = _compute_covariance(df, column, centre)
    variances, eigenvectors = eigen_decomposition(covariance)
    variances[variances <= len(covariance) * np.finfo(float).eps * variances[0]] = 0
    return WhiteningModel(
        centre,
        eigenvectors[:, :components],
        variances[:components],
        float(np.trace(covariance)),
    )


def save_whitening(spark: SparkSession, model: WhiteningModel, model_dir: str) -> None:
    """Save a model losslessly so later vectors, such as queries, get the same transform. ``model_dir`` must not exist."""
    vectors = pa.array(
        list(np.ascontiguousarray(model.components.T)), pa.list_(pa.float64())
    )
    components = pa.table(
        {
            "component": np.arange(len(vectors)) + 1,
            "variance": model.variances,
            "vector": vectors,
        }
    )
    spark.createDataFrame(components).write.parquet(model_dir)
    metadata = asdict(model.centre) | {"total_variance": model.total_variance}
    storage.create_text_atomically(
        spark, f"{model_dir}/{CENTRE_FILE}", json.dumps(metadata)
    )


def load_whitening(spark: SparkSession, model_dir: str) -> WhiteningModel:
    """Load a model saved by ``save_whitening``."""
    if not storage.exists(spark, f"{model_dir}/{CENTRE_FILE}"):
        raise FileNotFoundError(f"{model_dir} is missing or unfinished")
    metadata = json.loads(storage.read_text(spark, f"{model_dir}/{CENTRE_FILE}"))
    centre = CentreStats(
        metadata["n"],
        metadata["sums"],
        metadata["grid"] and QuantizationGrid(**metadata["grid"]),
    )
    table = spark.read.parquet(model_dir).toArrow().sort_by("component")
    vectors = (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), len(centre.sums))
    )
    return WhiteningModel(
        centre, vectors.T, table["variance"].to_numpy(), metadata["total_variance"]
    )


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Filter to rows with a valid vector of the model's dimension and add a ``whitened`` array column.

    Integer or quantized vectors also get an exact ``deviation``: the squared distance from the mean, times the
    square of the fitted count. It is a decimal, and is null if it exceeds 38 digits.
    """
    shared = df.sparkSession.sparkContext.broadcast((model.centre, model.projection))
    is_exact = model.centre.is_exact and _is_integral(df, column, model.centre.grid)
    schema = (
        f"whitened array<double>, deviation decimal({_DECIMAL_PRECISION}, 0)"
        if is_exact
        else "whitened array<double>"
    )
    output_struct = apply_arrow_udf(
        partial(_project_vectors, shared=shared, is_exact=is_exact), schema, col(column)
    )
    return with_fields(_filter_valid_vectors(df, column, model.centre), output_struct)


def identity_error(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> float:
    """Whiten the fitted rows and return the maximum absolute difference between their covariance and the identity.

    Zero-variance components are compared with 0 instead of 1.
    """
    if not model.centre.n:
        return 0.0
    covariance = _compute_covariance(df, column, model.centre, model.projection)
    return float(np.abs(covariance - np.diag(model.variances > 0)).max())


def whitening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ``whitened`` value and ``explained`` variance ratio for each embedding and leading component.

    Elements are quantized with the default ``QuantizationGrid``. ``deviation`` is the exact squared distance from the
    mean, times the square of the count ``n``. If it overflows a long it is null, and only ``deviation_decimal`` has it.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    model = fit_whitening(
        embeddings, components=REPORTED_COMPONENTS, grid=QuantizationGrid()
    )
    return (
        whiten(embeddings, model)
        .select(
            "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            lit(model.centre.n).cast("long").alias("n"),
            col("deviation").try_cast("long").alias("deviation"),
            "whitened",
            get(
                lit(model.explained.tolist()).cast("array<double>"), col("place")
            ).alias("explained"),
            lit(identity_error(embeddings, model)).alias("identity_error"),
            col("deviation").alias("deviation_decimal"),
        )
    )
