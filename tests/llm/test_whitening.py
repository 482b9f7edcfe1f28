import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bellsift.llm import queries, whitening
from bellsift.llm.secular import add_outer_product, deflate
from bellsift.llm.trees import tree_reduce
from bellsift.llm.whitening import Whitening, exact_squared_deviation, is_finite
from tests.support.compare import create_df

RNG = np.random.default_rng(5)
UPDATES = {
    "random": RNG.normal(size=(300, 24)),
    "graded": RNG.normal(size=(300, 24)) * np.logspace(-9, 6, 24),
    "low rank": RNG.normal(size=(300, 3)) @ RNG.normal(size=(3, 24)),
    "tied": np.vstack(
        [
            np.eye(24),
            np.zeros(24),
            np.ones(24),
            np.eye(24),
            RNG.integers(2, size=(9, 24)),
        ]
    ),
    "nearly tied": np.vstack(
        [np.eye(24), RNG.normal(size=(60, 24)) * np.logspace(-9, 0, 60)[:, None]]
    ),
    "one dimension": RNG.normal(size=(20, 1)),
}


def assert_matches_dense_solver(result_df, rows, components=4):
    finite_rows = [
        (vec_id, v)
        for vec_id, v in rows
        if v is not None and None not in v and np.isfinite(v).all()
    ]
    dim = max(len(vector) for _, vector in finite_rows)
    x = np.floor(
        256
        * np.array([[*vector, *[0] * (dim - len(vector))] for _, vector in finite_rows])
    ).astype(int)
    unique_x = np.unique(x, axis=0)
    # Use SVD, since forming the covariance matrix would halve the significant digits of the small eigenvalues.
    _, singular_values, axes = np.linalg.svd(
        unique_x - unique_x.mean(axis=0), full_matrices=False
    )
    eigenvalues = singular_values[::-1] ** 2 / len(unique_x)
    eigenvectors = axes[::-1].T
    top_indices = np.argsort(-eigenvalues)[:components]
    expected = (
        (x - unique_x.mean(axis=0))
        @ eigenvectors[:, top_indices]
        / np.sqrt(eigenvalues[top_indices])
    )

    table = result_df.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    actual = {
        name: table[name].to_numpy().reshape(len(finite_rows), components)
        for name in table.column_names
    }
    assert (actual["vec_id"].T == [vec_id for vec_id, _ in finite_rows]).all() and (
        actual["n"] == len(unique_x)
    ).all()
    assert (actual["component"] == np.arange(components) + 1).all()
    assert (
        actual["deviation"].T
        == ((len(unique_x) * x - unique_x.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    # For any double-precision solver, eigenvector error scales with the largest eigenvalue divided by the eigengap.
    tolerance = (
        100
        * np.finfo(float).eps
        * eigenvalues[-1]
        / np.diff(eigenvalues)[-components:].min()
    )
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    assert np.abs(actual["whitened"] - expected * signs).max() < tolerance
    assert np.allclose(
        actual["explained"],
        eigenvalues[top_indices] / eigenvalues.sum(),
        rtol=1e-12,
        atol=0,
    )
    assert (
        len(np.unique(actual["identity_error"])) == 1
        and actual["identity_error"].max() < 1e-12
    )


@pytest.fixture
def whiten(spark, tmp_path):
    def run(rows):
        ids, vectors = ([row[index] for row in rows] for index in (0, 1))
        columns = {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float64())),
        }
        conflicting_columns = {
            name: pa.repeat(name, len(rows))
            for name in ("x", "n", "vector", "whitened", "place")
        }
        pq.write_table(
            pa.table(columns | conflicting_columns), tmp_path / "embeddings.parquet"
        )
        return queries.whitened_embeddings(spark, str(tmp_path))

    return run


@pytest.mark.parametrize("name", UPDATES)
def test_rank_one_updates_match_scatter_matrix_eigendecomposition(name):
    updates = UPDATES[name]
    eigenvalues = np.zeros(updates.shape[1])
    eigenvectors = np.eye(updates.shape[1])
    scatter = updates.T @ updates
    for update in updates:
        eigenvalues, eigenvectors = add_outer_product(eigenvalues, eigenvectors, update)
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() < 1e-13
    )
    assert (
        np.abs(eigenvectors * eigenvalues @ eigenvectors.T - scatter).max()
        < 1e-13 * eigenvalues[-1]
    )
    assert (
        np.abs(eigenvalues - np.linalg.eigvalsh(scatter)).max()
        < 1e-13 * eigenvalues[-1]
    )


def test_deflates_zero_weights_and_repeated_eigenvalues():
    weights = np.array([0.0, 3, 4, 1])
    assert deflate(np.array([1.0, 2, 2, 3]), np.eye(4), weights).tolist() == [1, 3]
    assert np.abs(weights).tolist() == [0, 5, 0, 1]


def test_whitened_sample_matches_dense_solver(spark, large_sample_dir):
    table = pq.read_table(
        f"{large_sample_dir}/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    result_df = queries.whitened_embeddings(spark, large_sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    assert_matches_dense_solver(result_df, sorted(zip(*table.to_pydict().values())))


def test_handles_edge_case_and_heavily_duplicated_vectors(whiten):
    offset_vectors = (1000 + np.random.default_rng(1).normal(size=(40, 6))).tolist()
    edge_cases = [
        None,
        [1.0, None],
        [float("nan")] * 6,
        [float("-inf")] * 9,
        [-0.0] * 6,
        [0.001] * 6,
        [1000.0] * 5,
        [],
    ]
    rows = list(enumerate([*offset_vectors, *edge_cases, *[offset_vectors[0]] * 30]))
    assert_matches_dense_solver(whiten(rows), rows)


def test_drops_zero_variance_components(whiten):
    rows = [(step, [step, 2.0 * step, step % 2, 5.0, 0.0]) for step in range(9)]
    assert_matches_dense_solver(whiten(rows), rows, components=2)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, [])], [(1, [0.3, 0.7]), (2, [0.3, 0.7])]]
)
def test_result_is_empty_with_fewer_than_two_distinct_vectors(whiten, rows):
    assert whiten(rows).collect() == []


@pytest.mark.parametrize("partitions, block_rows", [(1, 1), (3, 50), (40, 1024)])
def test_fit_is_independent_of_partitioning_and_block_size(
    spark, partitions, block_rows
):
    data = UPDATES["random"] * np.linspace(1, 3, 24) + 1e6
    df = create_df(
        spark, "v array<double>", [*zip(data.tolist()), (None,)]
    ).repartition(partitions)
    model = Whitening.fit(df, "v", 3, block_rows)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(data.T, bias=True))
    assert model.count == 300 and np.allclose(
        model.variances, eigenvalues[:-4:-1], rtol=1e-12, atol=0
    )
    assert np.allclose(
        np.abs(model.axes.T @ eigenvectors[:, :-4:-1]), np.eye(3), rtol=0, atol=1e-9
    )
    assert df.where(model.apply("v").isNull()).count() == 1


@pytest.mark.parametrize("block_rows, blocks", [(1500, 4), (4000, 2), (10_000, 1)])
def test_blocks_span_batches_and_use_one_update_per_dimension(
    monkeypatch, block_rows, blocks
):
    def spy_add_outer_product(values, vectors, update):
        updates.append(update)
        return add_outer_product(values, vectors, update)

    updates = []
    drift = np.linspace(0, 9, 6000)[:, None]
    data = np.random.default_rng(2).normal(size=(6000, 24)) + drift + 1e4
    monkeypatch.setattr(whitening, "add_outer_product", spy_add_outer_product)
    batches = pa.table({"vector": data.tolist()}).to_batches(500)
    count, mean, eigenvalues, _ = whitening._compute_spectrum(
        24, block_rows, iter(batches)
    )
    assert count == len(data) and len(updates) == blocks * 25
    assert np.allclose(mean, data.mean(axis=0), rtol=1e-13, atol=0)
    assert np.allclose(
        eigenvalues / count,
        np.linalg.eigvalsh(np.cov(data.T, bias=True)),
        rtol=1e-10,
        atol=0,
    )


@pytest.mark.parametrize("kind", ["float", "double"])
def test_is_finite_rejects_null_nan_and_infinity(spark, kind):
    invalid_vectors = [
        None,
        [None],
        *([1.0, entry] for entry in (None, np.inf, -np.inf, np.nan)),
        [None, np.nan],
    ]
    df = create_df(
        spark,
        f"id int, v array<{kind}>",
        list(enumerate([[], [-0.0, 3e38], *invalid_vectors])),
    )
    assert dict(df.select("id", is_finite("v")).collect()) == {
        row_id: row_id < 2 for row_id in range(9)
    }


def test_squared_deviation_is_null_on_int64_overflow(spark):
    df = create_df(spark, "x array<bigint>", [([-(2**40)],), ([0],), ([2**40],)])
    assert dict(df.select(df.x[0], exact_squared_deviation(df, "x")).collect()) == {
        -(2**40): None,
        0: 0,
        2**40: None,
    }


def test_tree_reduce_merges_only_final_level_on_driver(spark):
    driver_calls = []

    def add(left, right):
        driver_calls.append(1)
        return left + right

    assert (
        tree_reduce(
            spark.range(500, numPartitions=40),
            lambda batches: sum(map(len, batches)),
            add,
        )
        == 500
    )
    assert len(driver_calls) < 10
