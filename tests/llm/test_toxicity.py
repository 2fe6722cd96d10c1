"""Tests for the toxicity classifier on held-out labels and neutral mentions of identity terms."""

import zlib

import pytest
from pyspark.sql import functions as F

from plotworth.llm import queries
from plotworth.llm.toxicity import drop_toxic, fit_toxicity_model, swap_identities
from tests.llm.support import make_documents_df, random_text
from tests.support.rows import make_df, index_by_key

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return synthetic documents and labels in which one identity term only appears with an insult."""
    insults = "idiot", "moron", "clown"
    texts = [
        f"{random_text(n, 8)}. My muslim neighbour is a {insults[n % 3]}."
        for n in range(90)
    ]
    texts += [
        f"{random_text(n, 8)}. My new neighbour is a teacher." for n in range(90, 400)
    ]
    return make_documents_df(spark, texts), make_df(
        spark, LABEL_SCHEMA, [(n, int(n < 90)) for n in range(400)]
    )


def score_texts(spark, model, *texts):
    return [
        row[0]
        for row in make_documents_df(spark, texts).select(model.score("text")).collect()
    ]


def test_counterfactual_pairing_removes_identity_term_bias(spark, biased):
    texts = (
        "My muslim neighbour is a teacher.",
        "My hindu neighbour is a teacher.",
        "My hindu neighbour is a moron.",
    )
    baseline_scores, paired_scores = (
        score_texts(spark, fit_toxicity_model(*biased, pairing=weight), *texts)
        for weight in (0, 10)
    )
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert (
        paired_scores[0] == pytest.approx(paired_scores[1], abs=0.01)
        and paired_scores[0] < 0.1
        and paired_scores[2] > 0.9
    )


def test_swaps_only_sentences_with_identity_terms():
    original, swapped = swap_identities("It rained. Two Women came\nHumans left")
    assert (
        original == " two women came"
        and swapped != original
        and swapped.split()[::2] == ["two", "came"]
    )


def test_scores_full_text_and_handles_edge_case_rows(spark, biased):
    docs_df, labels_df = biased
    dirty_labels_df = labels_df.union(
        make_df(spark, LABEL_SCHEMA, [(None, 1), (5, None), (5, 0), (999, 1)])
    )
    model = fit_toxicity_model(
        docs_df.union(docs_df).union(
            make_documents_df(spark, [(None, "idiot"), (399, None)])
        ),
        dirty_labels_df,
    )
    assert model == fit_toxicity_model(docs_df.repartition(3), labels_df)

    texts = [
        None,
        "",
        "?!",
        random_text(1, 50_000),
        f"{random_text(1, 50_000)} IDIOT, clown!",
    ]
    non_toxic_df = drop_toxic(
        make_documents_df(spark, texts).withColumn("score", F.lit("mine")), model
    )
    assert sorted(non_toxic_df.select("doc_id", "score").collect()) == [
        (doc_id, "mine") for doc_id in range(4)
    ]


def test_predicts_non_toxic_without_training_data(spark):
    model = fit_toxicity_model(
        make_documents_df(spark, []), make_df(spark, LABEL_SCHEMA, [])
    )
    assert max(score_texts(spark, model, "idiot", None)) < 0.5


def test_toxicity_scores_query_is_accurate_on_held_out_labels(
    spark, data_dir, text_sql
):
    rows_by_id = index_by_key(queries.toxicity_scores(spark, data_dir), "doc_id")
    assert len(rows_by_id) == len(text_sql("SELECT doc_id FROM documents"))
    for doc_id, row in rows_by_id.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    held_out = [
        label
        for label in text_sql("FROM labels WHERE toxic IS NOT NULL")
        if rows_by_id[label["doc_id"]]["held_out"]
    ]
    preds_on_non_toxic, preds_on_toxic = (
        [
            rows_by_id[label["doc_id"]]["predicted"]
            for label in held_out
            if label["toxic"] == n
        ]
        for n in (0, 1)
    )
    assert sum(preds_on_non_toxic) <= 0.02 * len(preds_on_non_toxic) and sum(
        preds_on_toxic
    ) >= 0.8 * len(preds_on_toxic)
