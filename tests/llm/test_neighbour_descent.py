"""Tests for near-duplicate embedding detection against a brute-force all-pairs reference."""

import math

import numpy as np
from pyspark.sql import functions as F

from plotworth.llm import queries
from plotworth.llm.neighbour_descent import TILE_SIZE, DescentConfig, link_embeddings
from tests.llm.support import smallest_reachable
from tests.support.rows import assert_rows_match, make_df

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute_force_embedding_dedup(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    roots = smallest_reachable(
        len(unit_vectors), lambda node: np.flatnonzero(adjacency[node]).tolist()
    )
    return [
        {
            "vec_id": node,
            "n_links": adjacency[node].sum(),
            "component_id": root,
            "kept": node == root,
        }
        for node, root in enumerate(roots)
    ]


def table(spark, vectors, labels):
    return make_df(
        spark, SCHEMA, list(zip(range(len(labels)), vectors.tolist(), labels.tolist()))
    )


def test_matches_brute_force_on_pairs_chains_duplicates_and_dense_cluster(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((800, 32))
    angles = np.arange(20)[:, None] * 0.15
    vector_groups = [
        base_vectors,
        base_vectors[:150] * 3
        + rng.standard_normal((150, 32)) * rng.uniform(0.1, 0.8, (150, 1)),
        base_vectors[200] + rng.standard_normal((TILE_SIZE + 100, 32)) * 0.09,
        base_vectors[202] + rng.standard_normal((15, 32)) * 0.05,
        np.cos(angles) * base_vectors[300] + np.sin(angles) * base_vectors[302],
        np.repeat(base_vectors[[0, 200, 400]], 30, axis=0),
    ]
    vectors = rng.permutation(np.concatenate(vector_groups)).astype(np.float32)
    labels = (rng.random(len(vectors)) < 0.05).astype(int)
    result_df, recall = link_embeddings(table(spark, vectors, labels))
    assert_rows_match(result_df, brute_force_embedding_dedup(vectors, labels), "vec_id")
    assert recall == 1


def test_single_edge_merges_large_clusters(spark):
    # Each label has two clusters 0.45 radians apart on a circle, connected only by an edge between their outliers.
    angles = np.tile([0.0] * 600 + [0.13, 0.32] + [0.45] * 600 + [2.0] * 40, 3)[:, None]
    noise = np.random.default_rng(3).standard_normal((len(angles), 32)) * 0.001
    vectors = (
        np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1] + noise
    ).astype(np.float32)
    labels = np.repeat(np.arange(3), len(angles) // 3)
    expected = brute_force_embedding_dedup(vectors, labels)
    assert sum(row["kept"] for row in expected) == 6
    assert_rows_match(
        link_embeddings(table(spark, vectors, labels)).vectors, expected, "vec_id"
    )


def test_audit_reports_recall_of_truncated_search(spark):
    rng = np.random.default_rng(2)
    vectors = (
        np.tile(rng.standard_normal((900, 32)), (2, 1))
        + rng.standard_normal((1800, 32)) * 0.11
    ).astype("f")
    labels = np.zeros(1800, int)
    result_df, recall = link_embeddings(
        table(spark, vectors, labels),
        descent=DescentConfig(n_projections=1, max_rounds=1),
    )
    n_true_links = sum(
        row["n_links"] for row in brute_force_embedding_dedup(vectors, labels)
    )
    assert 0.3 < recall < 0.95 and math.isclose(
        recall, result_df.agg(F.sum("n_links")).first()[0] / n_true_links
    )


def test_audit_samples_every_hundredth_id_and_returns_none_without_links(
    spark, monkeypatch
):
    monkeypatch.setattr("plotworth.llm.neighbour_descent.AUDIT_BLOCK", 2)
    vectors = np.random.default_rng(4).standard_normal((202, 32))
    labels = np.zeros(202, int)
    config = DescentConfig(audit_size=1, max_rounds=1)
    assert link_embeddings(table(spark, vectors, labels), descent=config).recall is None
    vectors[201] = 2 * vectors[200]
    assert link_embeddings(table(spark, vectors, labels), descent=config).recall == 1


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (None, [1.0, 2.0], 1),
        (22, [1.0, 2.0, 0.0], 1),
    ]
    rows += [
        (31, [1.0, 2.0], 1),
        (31, [1.0, 2.0], 1),
        (30, [1e30, 2e30], 1),
        (32, [-1.0, -2.0], 1),
    ]
    actual = link_embeddings(
        make_df(spark, SCHEMA, rows).withColumn("node", F.lit("mine"))
    ).vectors.collect()
    assert len(actual) == len(rows)
    assert sorted(row for row in actual if row.n_links) == [
        (30, 2, 30, True),
        (31, 2, 30, False),
        (31, 2, 30, False),
    ]
    assert all(
        row.kept and row.component_id == row.vec_id for row in actual if not row.n_links
    )


def test_empty_input_returns_no_rows(spark):
    assert link_embeddings(make_df(spark, SCHEMA, [])).vectors.count() == 0


def test_similar_embeddings_query_matches_all_pairs_link_counts(
    spark, data_dir, text_sql
):
    expected = text_sql(
        """SELECT a.vec_id, count(b.vec_id) AS n_links FROM embeddings a LEFT JOIN embeddings b
        ON a.label = b.label AND a.vec_id != b.vec_id AND list_cosine_similarity(a.embedding, b.embedding) >= 0.98
        GROUP BY ALL"""
    )
    assert_rows_match(queries.similar_embeddings(spark, data_dir), expected, "vec_id")
