"""Tests for the grid order join, checked against a brute-force pairwise comparison."""

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import embedding_duplicates
from shelfcast.llm.embedding_duplicates import GridOrderConfig, embedding_groups
from tests.llm.helpers import find_connected_components, with_conflicting_columns

NAN, INF = float("nan"), float("inf")


def embeddings(spark, ids, vectors, labels):
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
        "label": pa.array(labels, pa.int32()),
    }
    return with_conflicting_columns(spark.createDataFrame(pa.table(columns)))


@pytest.mark.parametrize(
    "grid", [GridOrderConfig(0.93, 3, 40), GridOrderConfig(0.99, 12, 700)]
)
def test_degrees_and_components_match_brute_force(scattered, grid):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1_500, 10)) * np.geomspace(1, 0.2, 10)
    vectors[:400] = vectors[0] + rng.normal(0, 0.02, (400, 10))
    vectors[400:600] = vectors[400]
    labels = np.where(rng.random(1_500) < 0.8, 7, rng.integers(0, 60, 1_500))
    ids = rng.permutation(1_500)

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= grid.threshold) & (
        labels[:, None] == labels
    )
    roots = find_connected_components(ids, ids[np.argwhere(adjacency)])
    degrees = adjacency.sum(axis=1) - 1
    expected = [(n, degree, roots[n], roots[n] == n) for n, degree in zip(ids, degrees)]
    result_df = embedding_groups(
        embeddings(scattered, ids, list(vectors), labels), grid
    )
    assert sorted(result_df.collect()) == sorted(expected)


def test_embedding_groups_handles_edge_cases(spark):
    cases = [
        ((1, [3, 4], 0), (4, 1)),
        ((2, [3e200, 4e200], 0), (4, 1)),
        ((3, [3e-200, 4.1e-200], 0), (4, 1)),
        ((4, [3, 4], 0), (4, 1)),
        ((4, [3, 4], 0), (4, 1)),
        ((5, [3, 4], 1), (0, 5)),
        ((6, [3, 4, 0], 0), (0, 6)),
        ((7, [-3, -4], 0), (0, 7)),
        ((8, [3, 4], None), (0, 8)),
        ((9, [3, 4], None), (0, 9)),
        ((None, [3, 4], 0), (0, None)),
        ((10, [1] * 3_000, 0), (1, 10)),
        ((11, [1] * 2_900 + [0] * 100, 0), (1, 10)),
        ((12, [1] * 1_500 + [-1] * 1_500, 0), (0, 12)),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [3, None],
        [NAN, 4],
        [INF, 4],
        [3, -INF],
    ] * 2
    cases += [((n, vector, 0), (0, n)) for n, vector in enumerate(invalid_vectors, 20)]
    actual = embedding_groups(
        embeddings(spark, *zip(*(row for row, _ in cases)))
    ).collect()
    expected = [(row[0], degree, root, root == row[0]) for row, (degree, root) in cases]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_principal_axes_match_svd_of_full_dataset(spark):
    vectors = np.random.default_rng(1).normal(1, [1, 5, 0.1, 2], (500, 4))
    embeddings_df = embeddings(spark, range(500), list(vectors), [0] * 500).repartition(
        3
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = np.linalg.svd(unit_vectors - unit_vectors.mean(axis=0)).Vh[:2]
    cosines = expected @ embedding_duplicates.principal_axes(embeddings_df, 2)
    assert np.abs(cosines) == pytest.approx(np.eye(2), abs=1e-9)


def test_candidate_pairs_exclude_distant_and_cross_label_blocks(spark):
    blocks_df = spark.range(300).selectExpr(
        "id block", "id DIV 100 `group`", "array(id * 0.3D) place"
    )
    pairs = embedding_duplicates.candidate_block_pairs(
        blocks_df, GridOrderConfig(0.93, axes=1)
    ).collect()
    adjacent_pairs = [(n, n + 1) for n in range(299) if n % 100 != 99]
    assert sorted(pairs) == sorted([(n, n) for n in range(300)] + adjacent_pairs)


def test_candidate_pairs_exclude_distant_intervals():
    coordinates = np.linspace(0, 100, 4_096)[:, None]
    row_range = range(4_096)
    pairs = list(
        embedding_duplicates.candidate_interval_pairs(
            coordinates, row_range, row_range, epsilon_squared=1
        )
    )
    assert len(pairs) == 16 + 15 and all(
        b.start - a.start in (0, 256) for a, b in pairs
    )
