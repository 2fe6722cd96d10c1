"""Tests for the Jaccard shingle join against a brute-force all-pairs reference."""

import random

import pytest
from pyspark.sql import functions as F

from plotworth import files, staging
from plotworth.llm import jaccard, queries
from plotworth.llm.jaccard import drop_near_duplicates, jaccard_groups, jaccard_join
from plotworth.llm.sql import SIMILAR_DOCUMENTS_SQL
from tests.llm.support import (
    FORCE_SHUFFLE_CONF,
    make_documents_df,
    random_words,
    random_text,
    smallest_reachable,
)
from tests.support.rows import assert_rows_match


def brute_force_jaccard_dedup(texts, shingle_size, threshold_percent):
    def build_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = list(map(build_shingles, texts))
    adjacency = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if j != i
            and left
            and 100 * len(left & right) >= threshold_percent * len(left | right)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    return [
        {
            "doc_id": i,
            "n_shingles": len(shingle_sets[i]),
            "component_id": root,
            "n_links": len(adjacency[i]),
            "kept": root == i,
        }
        for i, root in enumerate(smallest_reachable(len(texts), adjacency.__getitem__))
    ]


def make_near_duplicate_corpus():
    """Build exact duplicates, a near-duplicate cluster, a sliding-window chain, footer-heavy texts, and edge cases."""
    rng = random.Random(7)
    base_words = random_words(1, 90)
    chain_words = random_words(2, 200)
    footer = random_text(3, 30)
    texts = [random_text(4, 40)] * 60 + [
        " ".join(chain_words[start : start + 80]) for start in range(0, 120, 4)
    ]
    for seed in range(120):
        edited = list(base_words)
        for word in random_words(f"edit {seed}", rng.randint(0, 3), 1):
            edited[rng.randrange(len(edited))] = word
        texts.append(" ".join(edited[: rng.randint(80, 90)]))
    texts += [
        f"{random_text(f'body {seed}', seed % 7)}\n{footer}" for seed in range(60)
    ]
    texts += [
        None,
        "",
        " \n\t",
        "",
        "one",
        "ONE",
        "one two",
        "one  Two",
        "É a b",
        "é a b",
    ]
    texts += [
        "a a a a a a a",
        "a a a a a",
        random_text(5, 20_000),
        random_text(5, 19_000),
        random_text(5, 12_000),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "block_rows"), [(4, 85, 16), (5, 80, 512)]
)
def test_jaccard_join_matches_brute_force(spark, configure, width, percent, block_rows):
    configure(FORCE_SHUFFLE_CONF if block_rows == 16 else {})
    texts = make_near_duplicate_corpus()
    result_df = jaccard_join(
        make_documents_df(spark, texts), width, percent / 100, block_rows
    )
    assert_rows_match(
        result_df, brute_force_jaccard_dedup(texts, width, percent), "doc_id"
    )


def test_jaccard_groups_matches_brute_force(spark, configure, monkeypatch):
    configure(FORCE_SHUFFLE_CONF)
    monkeypatch.setattr(jaccard, "DIRECT_PARTS", 1)
    texts = make_near_duplicate_corpus()
    expected = brute_force_jaccard_dedup(texts, 5, 80)
    for row in expected:
        row["linked"] = row.pop("n_links") > 0
    assert_rows_match(
        jaccard_groups(make_documents_df(spark, texts), block_rows=8),
        expected,
        "doc_id",
    )


def test_dense_near_duplicate_cluster_uses_few_tiles_per_row(spark, monkeypatch):
    tile_row_counts = []
    original_links_in = jaccard._GramMatrix._links_in

    def links_in_spy(gram_matrix, tiles):
        links_df = original_links_in(gram_matrix, tiles)
        tile_row_counts.append(links_df.count())
        return links_df

    monkeypatch.setattr(jaccard._GramMatrix, "_links_in", links_in_spy)
    # Every first and last word is shared with other texts, so no texts are merged before tiling.
    text_expr = f"concat_ws(' ', id % 60, '{random_text(1, 60)}', id div 60) AS text"
    result_df = jaccard_groups(
        spark.range(3600).selectExpr("id AS doc_id", text_expr), block_rows=16
    )
    assert result_df.groupBy("component_id", "linked").count().collect() == [
        (0, True, 3600)
    ]
    assert sum(tile_row_counts) < 3 * 3600


def test_documents_differing_only_by_unique_token_skip_pairwise_comparison(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", f"concat('{random_text(1, 40)} ', id) AS text"
    )
    result_df = (
        jaccard_join(docs_df, block_rows=2).groupBy("component_id", "n_links").count()
    )
    assert result_df.collect() == [(0, 29_999, 30_000)]


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        random_text(1, 20),
        random_text(1, 17),
        random_text(2, 19),
        random_text(2, 16),
    ]
    result_df = jaccard_join(make_documents_df(spark, texts), 1, 0.85)
    assert [row.component_id for row in result_df.orderBy("doc_id").collect()] == [
        0,
        0,
        2,
        3,
    ]


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(1, 50)
    other_text = random_text(2, 50)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (None, text),
        (8, other_text),
        (8, other_text),
        (9, None),
        (10, None),
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"kept": F.lit("mine"), "size": F.lit(1), "n_links": F.lit(None)}
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row.doc_id or 0, row.kept) for row in deduplicated_df.collect()) == [
        (n, "mine") for n in (0, 3, 8, 9, 10)
    ]


def test_jaccard_groups_deletes_only_intermediate_files(spark):
    def list_staging_dirs():
        return {
            entry.path
            for entry in files.glob_files(
                spark, f"{staging.get_staging_dir(spark)}/{{rdd,staged}}-*"
            )
        }

    docs_df = staging.checkpointed(
        make_documents_df(
            spark,
            [
                random_text(1, 50),
                random_text(1, 49),
                random_text(1, 48),
                random_text(2, 50),
            ],
        )
    )
    initial_dirs = list_staging_dirs()
    result_df = jaccard_groups(docs_df)
    assert len(list_staging_dirs() - initial_dirs) == 1
    assert [row.component_id for row in result_df.orderBy("doc_id").collect()] == [
        0,
        0,
        0,
        3,
    ]
    assert docs_df.count() == 4


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_similar_documents_query_matches_sql(spark, data_dir, text_sql):
    assert_rows_match(
        queries.similar_documents(spark, data_dir),
        text_sql(SIMILAR_DOCUMENTS_SQL),
        "doc_id",
    )
