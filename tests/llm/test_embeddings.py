"""Tests for binary-code similarity search against a brute-force all-pairs comparison."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from recenso.llm.binary_codes import fit_binary_encoder, learn_rotation, l2_normalize
from recenso.llm.embeddings import cluster_embeddings
from recenso.llm.jobs import embedding_near_duplicates
from recenso.session import summary_frame
from tests.llm.corpora import CLASHING_COLUMNS, connected_components, read_table_rows
from tests.support import assert_same_rows, collect_rows


def make_vectors_df(spark, rows):
    df = summary_frame(
        spark, rows, "vec_id long, embedding array<float>, label int"
    ).repartition(3)
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def brute_force_duplicates(rows):
    vectors = l2_normalize(np.array([row[1] for row in rows], float))
    labels = np.array([row[2] for row in rows])
    adjacency = (
        (vectors @ vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    cluster_ids = [
        rows[root][0]
        for root in connected_components(len(rows), np.argwhere(adjacency).tolist())
    ]
    return [
        (row[0], int(degree), cluster_id, cluster_id == row[0])
        for row, degree, cluster_id in zip(rows, adjacency.sum(axis=1), cluster_ids)
    ]


def make_vector_clusters(dimensions, shift):
    """Generate clusters with cosine similarities on both sides of the threshold.

    One cluster holds a third of all rows, and some vectors are exact duplicates.
    """
    rng = np.random.default_rng(dimensions)
    centroids = l2_normalize(rng.standard_normal((300, dimensions)) + shift)
    cluster_ids = np.r_[np.zeros(500, int), rng.integers(300, size=1000)]
    vectors = centroids[cluster_ids] + l2_normalize(
        rng.standard_normal((1500, dimensions))
    ) * rng.uniform(0.05, 0.2, (1500, 1))
    vectors[1400:] = vectors[rng.integers(10, size=100)]
    return list(
        zip(
            range(1500),
            vectors.astype(np.float32).tolist(),
            (rng.random(1500) < 0.1).astype(int).tolist(),
        )
    )


@pytest.mark.parametrize(
    ("dimensions", "shift"),
    [(64, 0), (200, 2), (5, 0)],
    ids=["even", "lopsided", "few"],
)
def test_search_has_high_recall_without_duplicate_pairs(spark, dimensions, shift):
    rows = make_vector_clusters(dimensions, shift)
    actual = np.array(
        sorted(
            collect_rows(
                cluster_embeddings(
                    make_vectors_df(spark, rows), sample_size=500, block_rows=128
                )
            )
        )
    )
    expected = np.array(brute_force_duplicates(rows))
    assert (actual[:, 1] <= expected[:, 1]).all()
    assert actual[:, 1].sum() >= 0.999 * expected[:, 1].sum()
    assert actual[500:1400, 1].sum() >= 0.995 * expected[500:1400, 1].sum()
    assert np.mean(actual[:, 2:] == expected[:, 2:]) >= 0.995


def test_sample_matches_brute_force(spark, sample):
    rows = sorted(read_table_rows(sample, "embeddings", "vec_id", "embedding", "label"))
    assert_same_rows(
        embedding_near_duplicates(spark, sample), brute_force_duplicates(rows)
    )


@pytest.mark.usefixtures("cluster_plans")
def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    singletons = [(100 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    singletons += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    transitive_matches = [
        (3, [3e38, 0.0], 1),
        (2, [1.0, 0.15], 1),
        (4, [1e-30, 3e-31], 1),
    ]
    duplicates = [
        (9, [0.0, 1.0], 1),
        (9, [0.0, 1.0], 1),
        (None, [0.0, 2.0], 1),
        (None, None, 1),
    ]
    expected = [(row[0], 0, row[0], True) for row in singletons] + [
        (3, 1, 2, False),
        (2, 2, 2, True),
        (4, 1, 2, False),
    ]
    expected += [
        (9, 2, 9, True),
        (9, 2, 9, True),
        (None, 2, 9, False),
        (None, 0, None, False),
    ]
    assert_same_rows(
        cluster_embeddings(
            make_vectors_df(spark, singletons + transitive_matches + duplicates)
        ),
        expected,
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, 1)], [(1, [2.0], 1)]], ids=["none", "unusable", "single"]
)
def test_handles_tables_without_candidate_pairs(spark, rows):
    assert_same_rows(
        cluster_embeddings(make_vectors_df(spark, rows)), [(1, 0, 1, True)] * len(rows)
    )


def test_learned_rotation_is_orthogonal_and_reduces_quantisation_error():
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((2000, 16)) * np.linspace(3, 0.1, 16)
    rotation = learn_rotation(vectors, rng)
    assert np.allclose(rotation @ rotation.T, np.eye(16))
    assert np.abs(vectors @ rotation).mean() > 1.1 * np.abs(vectors).mean()


def test_binary_code_bits_are_balanced():
    vectors = np.random.default_rng(0).standard_normal((4000, 64)) + 0.4
    keys = fit_binary_encoder(vectors, key_bits=16, min_cosine=0.98, recall=0.99).keys(
        vectors
    )
    assert (
        np.abs((keys[..., None] >> np.arange(16) & 1).mean(axis=0) - 0.5).max() < 0.05
    )
