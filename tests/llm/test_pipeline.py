"""Tests for the pipeline on a synthetic corpus with one type of data quality issue injected per stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import make_documents_df, random_text
from tests.support.rows import to_multiset, make_df, index_by_key

FOOTER = "Subscribe to our letter for more stories like this"
ITEM = random_text("item", 30)
CLEAN, TOXIC = range(100), range(100, 130)
COPY, NEAR_COPY, LEAK, ONLY_FOOTER, NULL, EMPTY = range(130, 136)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = [
        f"{random_text(n, 60)}\n{random_text(n + 0.5, 60)}"
        + f"\n{FOOTER}" * (n % 10 == 0)
        for n in CLEAN
    ]
    texts += [f"{random_text(n, 60)} you idiot, you clown" for n in TOXIC]
    texts += [
        texts[1],
        f"{texts[2]} and more",
        f"{random_text(LEAK, 60)} {ITEM}",
        FOOTER,
        None,
        "",
    ]
    doc_rows = [
        (n, text, "en", f"source {n % 3}", text and len(text) or 0)
        for n, text in enumerate(texts)
    ]
    tables = {
        "documents": make_df(
            spark,
            "doc_id bigint, text string, lang string, source string, n_chars bigint",
            doc_rows,
        ),
        "labels": make_df(
            spark,
            "doc_id bigint, toxic int",
            [(n, int(n in TOXIC)) for n in range(0, 130, 2)],
        ),
        "benchmark": make_df(spark, "item_id bigint, text string", [(0, ITEM)]),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.withColumn("dropped_lines", F.lit("mine")).write.parquet(
            f"{path}/{name}.parquet"
        )
    return str(path)


def test_each_stage_removes_only_expected_documents(spark, folder, tmp_path):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, folder).write.parquet(f"{tmp_path}/{name}")
        input_df = docs_df
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids[name] = (
            index_by_key(input_df, "doc_id").keys()
            - index_by_key(docs_df, "doc_id").keys()
        )
    assert list(dropped_ids.values()) == [
        set(TOXIC),
        {ONLY_FOOTER},
        {COPY, NEAR_COPY},
        {LEAK},
    ]
    assert docs_df.filter(F.col("text").contains(FOOTER)).count() == 1
    assert docs_df.filter("n_chars != length(text)").isEmpty()

    mixed_df = corpus_pipeline.mix_sources(spark, docs_df, folder)
    counts = [
        count for _, count in sorted(mixed_df.groupBy("source").count().collect())
    ]
    assert counts == pytest.approx([62.5, 25, 12.5], abs=1)
    assert to_multiset(corpus_pipeline.run(spark, folder)) == to_multiset(mixed_df)


def test_removes_long_recurring_line_from_short_non_duplicate_document(spark, folder):
    passage = random_text(1, 60)
    body_a = random_text(2, 90)
    body_b = random_text(3, 90)
    docs_df = make_documents_df(spark, [f"{body_a}\n{passage}", f"{body_b}\n{passage}"])
    cleaned_df = corpus_pipeline.remove_recurring_lines(spark, docs_df, folder)
    assert sorted(cleaned_df.collect()) == [(0, f"{body_a}\n{passage}"), (1, body_b)]


def test_deduplicates_shared_lines_when_line_removal_splits_near_duplicate_group(
    spark, folder
):
    article = random_text(1, 400)
    passage = random_text(2, 40)
    suffix_a = random_text(3, 20)
    suffix_b = random_text(4, 20)
    source_text = f"{random_text(5, 400)}\n{article}"
    docs_df = make_documents_df(
        spark,
        [
            source_text,
            f"{article}\n{passage}\n{suffix_a}",
            f"{article}\n{passage}\n{suffix_b}",
        ],
    )
    cleaned_df = corpus_pipeline.remove_recurring_lines(spark, docs_df, folder)
    assert sorted(cleaned_df.collect()) == [
        (0, source_text),
        (1, f"{passage}\n{suffix_a}"),
        (2, suffix_b),
    ]


def test_every_stage_handles_empty_input(spark, folder):
    empty_df = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert [
        stage(spark, empty_df, folder).count() for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5
