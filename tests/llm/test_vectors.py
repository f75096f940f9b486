"""Test embedding deduplication and top-k search against brute-force all-pairs comparisons."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import queries, queries_sql
from marquee.llm.embedding_dedup import _Screen, cluster_embeddings
from marquee.llm.kernels.binary_codes import Quantizer, l2_normalize_rows
from marquee.llm.kernels.branch_and_bound import find_top_k_matches
from marquee.llm.top_k import nearest_by_inner_product
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, create_dataframe, to_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"
DIMENSION = 24
INVALID_EMBEDDINGS = [
    None,
    *[[invalid] + [1.0] * (DIMENSION - 1) for invalid in (None, math.nan, -math.inf)],
]


def _vectors_with_cosine_similarity(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalize_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    """Write a synthetic embeddings table and return its parent directory.

    The table contains similarity chains just above and below the threshold, many exact and near
    duplicates, and invalid or zero vectors.
    """
    rng = np.random.default_rng(0)
    data_dir = tmp_path_factory.mktemp("vectors")
    base = l2_normalize_rows(rng.normal(size=(40, DIMENSION)))
    neighbors = _vectors_with_cosine_similarity(base, 0.9301, rng)
    duplicates = np.repeat(base[:1], 40, axis=0)
    vector_groups = [
        base,
        3 * neighbors,
        _vectors_with_cosine_similarity(neighbors, 0.9301, rng),
        _vectors_with_cosine_similarity(base, 0.9299, rng),
    ]
    vectors = np.vstack(
        [
            *vector_groups,
            duplicates,
            _vectors_with_cosine_similarity(duplicates, 0.965, rng),
        ]
    ).tolist()
    rows = [
        (vector, 1)
        for vector in [*vectors, *INVALID_EMBEDDINGS * 2, *[[0.0] * DIMENSION] * 12]
    ]
    rows += [(vector, label) for vector in vectors[::20] for label in (2, None)]
    ids = (20 * rng.permutation(len(rows)) - 200).tolist()
    df = create_dataframe(
        spark, EMBEDDINGS_SCHEMA, [(vec_id, *row) for vec_id, row in zip(ids, rows)]
    )
    df = with_conflicting_columns(df, "vector", "node", "id", "score")
    df.write.parquet(f"{data_dir}/embeddings.parquet")
    return str(data_dir)


def _run_duckdb_query(statement: str, parquet_path: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW embeddings AS FROM '{parquet_path}'")
        return pa.table(connection.sql(statement).arrow())


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.embedding_duplicates, queries_sql.EMBEDDING_DUPLICATES),
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
    ],
    ids=["duplicates", "nearest"],
)
class TestAgainstSql:

    def test_on_the_sample_table(self, spark, sample_dir, query, statement):
        expected = _run_duckdb_query(statement, f"{sample_dir}/embeddings.parquet")
        assert_same_rows(query(spark, sample_dir), expected)


def test_quantizer_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(1)
    x = np.eye(DIMENSION)[:1]
    y = _vectors_with_cosine_similarity(x, 0.8, rng)
    errors = []
    margins = []
    for quantizer in (Quantizer(DIMENSION, seed) for seed in range(1000)):
        codes, factors = quantizer.encode(x)
        errors.append(
            (quantizer.estimators(codes, factors) @ quantizer.rotate(y).T).item() - 0.8
        )
        margins.append(quantizer.margins(factors, 0.8, risk=0.05).item())
    assert abs(np.mean(errors)) < 3 * np.std(errors) / math.sqrt(len(errors))
    assert 0 < np.mean(np.less(errors, np.negative(margins))) < 0.05


@pytest.mark.parametrize("rows", [10, 10**5, 10**7, 10**10])
def test_lsh_banding_bounds_false_negative_rate_and_replication(rows):
    n_bands, n_hyperplanes = _Screen(0.93, 1e-6, 0, 4096).banding(rows)
    assert (1 - (1 - math.acos(0.93) / math.pi) ** n_hyperplanes) ** n_bands <= 1e-6
    assert n_bands * math.ceil(rows / 2**n_hyperplanes / 4096) <= 250


def test_clustering_groups_duplicate_rows_and_separates_different_dimensions(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [1.0, 0.0, 0.0], 0), (3, [], 0)]
    rows += [(4, [1e-30, 1e-32], 0), (4, [0.0, 3e38], 0)]
    assert to_sorted_rows(
        cluster_embeddings(create_dataframe(spark, EMBEDDINGS_SCHEMA, rows))
    ) == [
        *[(1, 2, 1, True)] * 2,
        (2, 0, 2, True),
        (3, 0, 3, True),
        (4, 0, 4, True),
        (4, 2, 1, False),
    ]


@settings(deadline=None, max_examples=30)
@given(
    st.integers(1, 30),
    st.sampled_from([2, 1000]),
    st.integers(1, 5000),
    st.integers(1, 12),
)
def test_branch_and_bound_matches_brute_force_top_k(
    dimension, max_magnitude, n_vectors, k
):
    int_vectors = np.random.default_rng(n_vectors).integers(
        -max_magnitude, max_magnitude, (n_vectors, dimension)
    )
    ids = np.arange(n_vectors)
    vectors = int_vectors.astype(float)
    expected = []
    for query_id in range(0, n_vectors, 100):
        scores = int_vectors @ int_vectors[query_id]
        order = np.argsort(-scores, kind="stable")
        expected += [
            [query_id, neighbor_id, scores[neighbor_id]]
            for neighbor_id in order[order != query_id][:k]
        ]
    batches = [
        (ids[indices], vectors[indices])
        for indices in np.split(np.arange(len(ids)), [1, 3, 200])
    ]
    actual = find_top_k_matches(ids[::100], vectors[::100], batches, k)
    assert actual.T.tolist() == expected


def test_scores_are_exact_for_large_short_and_duplicate_vectors(spark):
    large_value = 2.0**20
    query_df = create_dataframe(
        spark, EMBEDDINGS_SCHEMA, [(0, [large_value, 1 / 1024], 0)] * 2
    )
    vectors = [
        [large_value, 0.0],
        [large_value, 3 / 1024],
        [large_value],
        [3e38, 0.0],
        [-3e38, 0.0],
        [],
        [0.0, -1e-9],
    ]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors, 1)]
    result_df = nearest_by_inner_product(
        query_df,
        create_dataframe(spark, EMBEDDINGS_SCHEMA, [*rows * 2, (None, [1.0], 0)]),
    )
    assert [row[2:] for row in to_sorted_rows(result_df)] == [
        (4, 2**63 - 1),
        (2, 2**60 + 3),
        (1, 2**60),
        (3, 2**60),
        (6, 0),
        (7, -1),
        (5, -(2**63)),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = create_dataframe(spark, EMBEDDINGS_SCHEMA, [])
    single_row_df = create_dataframe(spark, EMBEDDINGS_SCHEMA, [(0, [1.0], 0)])
    assert cluster_embeddings(empty_df).isEmpty()
    for inputs in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert nearest_by_inner_product(*inputs).collect() == []
