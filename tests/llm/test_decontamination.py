"""Tests for benchmark decontamination, checked against a dynamic programming edit distance."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plotworth.llm import queries
from plotworth.llm.decontamination import (
    drop_contaminated,
    find_benchmark_items,
    myers_distance,
)
from tests.llm.support import make_documents_df, random_text
from tests.support.rows import make_df, index_by_key

ITEM_SCHEMA = "item_id bigint, text string"


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for pattern_symbol in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, symbol in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (symbol != pattern_symbol),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row), row.index(min(row))


@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=90))
def test_myers_distance_matches_reference_edit_distance(pattern, text):
    assert myers_distance(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("item_block_bytes", [1 << 20, 400])
def test_finds_all_matches_within_max_edit_distance(spark, item_block_bytes):
    # Use a small vocabulary and apply random edits to the copied items to produce many near misses.
    rng, vocabulary = random.Random(2), list("abcdef")
    items = [rng.choices(vocabulary, k=size) for size in (8, 9, 10, 14, 15, 23, 40, 70)]
    texts = []
    for _ in range(200):
        mutated = list(rng.choice(items))
        for _ in range(rng.randint(0, len(mutated) // 3)):
            position = rng.randrange(len(mutated))
            mutated[position : position + rng.randint(0, 1)] = rng.choices(
                vocabulary, k=rng.randint(0, 1)
            )
        texts.append(
            [
                *rng.choices(vocabulary, k=rng.choice([0, 30])),
                *mutated,
                *rng.choices(vocabulary, k=2),
            ]
        )

    benchmark_df = make_df(spark, ITEM_SCHEMA, list(enumerate(map(" ".join, items))))
    result_df = find_benchmark_items(
        make_documents_df(spark, map(" ".join, texts)),
        benchmark_df,
        item_block_bytes=item_block_bytes,
    )
    for row in result_df.collect():
        best_matches = [
            (item_id, *reference_edit_distance(item, texts[row.doc_id]))
            for item_id, item in enumerate(items)
        ]
        assert row.matches == [
            match for match in best_matches if match[1] <= len(items[match[0]]) // 5
        ]
        assert row.contaminated == bool(row.matches)


def test_drop_contaminated_handles_edge_cases(spark):
    item = random_text(1, 20)
    benchmark_df = make_df(
        spark,
        ITEM_SCHEMA,
        [
            (1, item),
            (1, item),
            (None, random_text(2, 20)),
            (2, "Yes."),
            (3, None),
            (4, "?"),
        ],
    )
    clean = [None, "", "?", "yes and no", random_text(1, 12), random_text(3, 50_000)]
    reformatted = item.upper().replace(" ", ",\n")
    contaminated = [
        "YES",
        f"{random_text(3, 50_000)} «{reformatted}»",
        random_text(2, 18),
        f"{item} " * 2000,
    ]
    docs_df = make_documents_df(spark, clean + contaminated).withColumns(
        {"matches": F.lit("mine"), "row": F.lit(1)}
    )
    assert (
        drop_contaminated(docs_df, benchmark_df).collect()
        == docs_df.filter(F.col("doc_id") < len(clean)).collect()
    )
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(
        clean + contaminated
    )
    assert drop_contaminated(docs_df.limit(0), benchmark_df).count() == 0


def test_finds_short_items_and_unsegmented_scripts_within_text(spark):
    # The questions and their modified copies are synthetic test data.
    items = [
        "Which river crosses Plotworth?",
        "哪一条河流从北向南穿过这座古老的城市",
        "of the",
        "城市",
        "สวัสดีครับ",
    ]
    texts = [
        f"{random_text(1, 30)} which river crosses Plotworth {random_text(2, 30)}",
        "They asked—which river crosses Plotworth—and left",
        "老师问哪一条河流从北向南穿过这座古老的城市然后离开了",
        "老师问哪一条河流从东向南穿过这座古老的城市然后离开了",
        "Which road crosses Plotworth, north of the 城市? สวัสดีครับทุกคน",
    ]
    result_df = find_benchmark_items(
        make_documents_df(spark, texts),
        make_df(spark, ITEM_SCHEMA, list(enumerate(items))),
    )
    matches = [row.matches for row in result_df.orderBy("doc_id").collect()]
    assert matches == [[(0, 0, 34)], [(0, 0, 6)], [(1, 0, 21)], [(1, 1, 21)], []]


def test_benchmark_leaks_finds_all_verbatim_items_with_few_extra_matches(
    spark, data_dir, text_sql
):
    rows = index_by_key(queries.benchmark_leaks(spark, data_dir), "doc_id")
    matched_pairs = {
        (doc_id, match["item_id"])
        for doc_id, row in rows.items()
        for match in row["matches"]
    }
    verbatim = text_sql(
        "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    )
    assert matched_pairs >= {tuple(row.values()) for row in verbatim} and len(
        matched_pairs
    ) <= 1.1 * len(verbatim)
