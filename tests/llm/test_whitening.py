import math

import numpy as np
import pytest

from tests.llm.corpus import collect_sorted, with_conflicting_columns
from widthwise.llm.eigen import (
    eigen_decomposition,
    refinement_step,
    single_precision_eigenvectors,
)
from widthwise.llm.tables import SCHEMAS, read_table
from widthwise.llm.totals import summed
from widthwise.llm.whitening import (
    CentreStats,
    QuantizationGrid,
    fit_whitening,
    identity_error,
    load_whitening,
    save_whitening,
    whiten,
    whitening_report,
)

SPECTRA = {
    "apart": np.linspace(1, 2, 40),
    "closer than single precision": np.r_[
        1 + 1e-9 * np.arange(6), 3 + 1e-7 * np.arange(6), 5, 7
    ],
    "clusters in a cluster": 1 + np.r_[0, 1e-11, 2e-11, 1e-6, 1e-6 + 1e-11, 1],
    "nearly lost in rounding": 1 + np.r_[0, 1e-15, 1e-14, 1e-13, 3e-13, 1e-12, 1],
    "equal": np.r_[[2.0] * 9, [1.0] * 9, [0.0] * 9],
    "all equal": np.ones(12),
    "graded": 1e150 * 10.0 ** -np.arange(0, 20, 0.25),
    "none": np.zeros(3),
}


def make_matrix_with_spectrum(eigenvalues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    basis = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(eigenvalues), len(eigenvalues)))
    ).Q
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2, basis


def embeddings(spark, vectors, ids=None):
    rows = list(zip(ids or range(len(vectors)), vectors))
    return with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMAS["embeddings"]).repartition(3)
    )


def assert_matches_reference(rows: list, vectors: dict[int, list[float]]) -> None:
    quantized = [
        [math.floor(1024 * x) + 100_000 for x in vector] for vector in vectors.values()
    ]
    n = len(quantized)
    sums = list(map(sum, zip(*quantized)))
    centred = np.array(quantized) - np.array(sums) / n
    eigenvalues, basis = np.linalg.eigh(centred.T @ centred / n)
    whitened = (centred @ basis / np.sqrt(eigenvalues))[:, ::-1][:, :8]

    rows = sorted(rows, key=lambda row: (row.vec_id, row.component))
    assert [row[:4] for row in rows] == [
        (
            vec_id,
            component,
            n,
            sum((n * x - total) ** 2 for x, total in zip(vector, sums)),
        )
        for vec_id, vector in zip(vectors, quantized)
        for component in range(1, whitened.shape[1] + 1)
    ]
    actual = np.array([row.whitened for row in rows]).reshape(whitened.shape)
    assert actual == pytest.approx(
        whitened * np.sign((actual * whitened).sum(axis=0)), abs=1e-9
    )
    assert [row.explained for row in rows] == pytest.approx(
        np.tile(eigenvalues[::-1][:8] / eigenvalues.sum(), n), rel=1e-12
    )
    (error,) = {row.identity_error for row in rows}
    assert error < 1e-12


@pytest.mark.parametrize("name", SPECTRA)
def test_refinement_reaches_double_precision(name):
    matrix, _ = make_matrix_with_spectrum(SPECTRA[name])
    eigenvalues, eigenvectors = eigen_decomposition(matrix)
    tolerance = 1e-13 * SPECTRA[name].max()
    assert eigenvalues == pytest.approx(
        np.sort(SPECTRA[name])[::-1], abs=tolerance, rel=0
    )
    assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() <= tolerance
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(len(matrix))).max() < 1e-14


def test_clustered_eigenvalues_require_subspace_solves():
    matrix, basis = make_matrix_with_spectrum(SPECTRA["closer than single precision"])

    def max_alignment_error(eigenvectors: np.ndarray) -> float:
        return np.abs(np.abs(basis.T @ eigenvectors) - np.eye(len(basis))).max()

    refined = single_precision_eigenvectors(matrix)
    for _ in range(5):
        refined = refinement_step(matrix, refined)[0]
    assert (
        max_alignment_error(refined) > 0.1
        and max_alignment_error(eigen_decomposition(matrix)[1][:, ::-1]) < 1e-5
    )


def test_drops_invalid_vectors_and_counts_duplicates(spark, tmp_path):
    valid = np.random.default_rng(2).normal(size=(40, 5)).astype(np.float32).tolist()
    valid += [valid[0]] * 20
    invalid = [
        None,
        [],
        [1.0],
        *([0.0, 1.0, x, 2.0, 3.0] for x in (None, math.nan, math.inf, -math.inf, 1e30)),
    ]
    embeddings(spark, valid + invalid).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_matches_reference(
        whitening_report(spark, str(tmp_path)).collect(), dict(enumerate(valid))
    )

    df = embeddings(spark, valid + invalid[:-1])
    model = fit_whitening(df)
    whitened = collect_sorted(whiten(df, model), "vec_id")
    assert np.cov(
        [row.whitened for row in whitened], rowvar=False, ddof=0
    ) == pytest.approx(np.eye(5), abs=1e-12)
    assert (
        identity_error(df, model) < 1e-12
        and whitened[0].kept == "theirs"
        and len(whitened) == 60
    )
    with pytest.raises(ValueError, match="max_dimensions"):
        fit_whitening(df, max_dimensions=4)


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([None], []),
        ([[1.0, 2.0]] * 2, [(1, 0, 0.0, 0.0)] * 2 + [(2, 0, 0.0, 0.0)] * 2),
        ([[0.0], [2.0**30]], [(1, None, -1.0, 1.0), (1, None, 1.0, 1.0)]),
    ],
)
def test_report_handles_empty_input_zero_variance_and_deviation_overflow(
    spark, tmp_path, vectors, expected
):
    embeddings(spark, vectors, [None] * len(vectors)).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    report_df = whitening_report(spark, str(tmp_path)).orderBy("component", "whitened")
    assert (
        list(
            map(
                tuple,
                report_df.select(
                    "component", "deviation", "whitened", "explained"
                ).collect(),
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("n", "spread"), [(7, 3000), (10**12, 3000), (10**12, 2**40), (3, 2**63)]
)
def test_deviations_are_exact_for_any_count_and_spread(n, spread):
    vectors = np.random.default_rng(3).integers(-spread, spread, (20, 16))
    sums = [n * x + dim * n // 17 for dim, x in enumerate(vectors[0].tolist())]
    expected = [
        sum((n * x - total) ** 2 for x, total in zip(vector, sums))
        for vector in vectors.tolist()
    ]
    assert CentreStats(n, sums).deviations(vectors).tolist() == expected


def test_sums_and_deviations_stay_exact_beyond_int64_range(spark):
    vectors = [[2**62 + i * 2**33, -(2**62) - i] for i in range(12)]
    df = spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, embedding array<long>"
    ).coalesce(2)
    model = fit_whitening(df)
    sums = list(map(sum, zip(*vectors)))
    expected = [
        sum((12 * x - total) ** 2 for x, total in zip(vector, sums))
        for vector in vectors
    ]
    assert model.centre.sums == sums and min(expected) > 2**63
    assert [
        row.deviation for row in collect_sorted(whiten(df, model), "vec_id")
    ] == expected


@pytest.mark.parametrize(
    ("n", "grid"), [(30, None), (30, QuantizationGrid()), (0, None)]
)
def test_loaded_model_matches_original_on_unseen_vectors(spark, tmp_path, n, grid):
    vectors = np.random.default_rng(4).normal(size=(35, 6)).tolist()
    model = fit_whitening(embeddings(spark, vectors[:n]), components=4, grid=grid)
    holdout = vectors[30:]
    save_whitening(spark, model, f"{tmp_path}/model")
    loaded = load_whitening(spark, f"{tmp_path}/model")
    assert (
        loaded.centre == model.centre
        and loaded.centre.is_exact == model.centre.is_exact
    )
    assert np.array_equal(loaded.projection, model.projection) and np.array_equal(
        loaded.explained, model.explained
    )
    actual, expected = (
        collect_sorted(whiten(embeddings(spark, holdout), m), "vec_id")
        for m in (loaded, model)
    )
    assert np.array([row.whitened for row in actual]) == pytest.approx(
        np.array([row.whitened for row in expected])
    )
    assert len(actual) == (5 if n else 0)
    with pytest.raises(FileNotFoundError, match="unfinished"):
        load_whitening(spark, str(tmp_path))


def test_small_partitions_of_wide_vectors_are_coalesced_to_one_per_core(
    spark, monkeypatch
):
    def summed_spy(df, *args):
        partition_counts.append(df.rdd.getNumPartitions())
        return summed(df, *args)

    partition_counts = []
    num_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr("widthwise.llm.whitening.summed", summed_spy)
    vectors = (
        np.random.default_rng(5).normal(size=(200, 50)).astype(np.float32).tolist()
    )
    model = fit_whitening(embeddings(spark, vectors).repartition(3 * num_cores))
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(vectors, rowvar=False, ddof=0))[::-1]
    )
    assert partition_counts == [num_cores]


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    vectors = dict(
        collect_sorted(read_table(spark, sample_dir, "embeddings"), "vec_id")
    )
    assert_matches_reference(whitening_report(spark, sample_dir).collect(), vectors)
