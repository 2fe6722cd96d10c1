"""Tests for Stupid Backoff scores, checked against a recursive reference implementation."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from plotworth.llm import queries
from plotworth.llm.backoff import compute_backoff_scores
from plotworth.llm.sql import LANGUAGE_MODEL_SCORES_SQL
from tests.llm.support import make_documents_df
from tests.support.rows import assert_rows_match


def reference_backoff_scores(texts, order, is_training_doc):
    doc_words = [tuple((text or "").lower().split()) for text in texts]
    doc_counts = [
        Counter(
            w[i : i + n]
            for n in range(order + 1)
            for i in range(len(w) + 1 - max(n, 1))
        )
        for w in doc_words
    ]
    corpus_counts = sum(
        (ngrams for doc_id, ngrams in enumerate(doc_counts) if is_training_doc(doc_id)),
        Counter(),
    )

    def score(ngram, counts):
        if not ngram:
            return 1 / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score(ngram[1:], counts)
        )

    for doc_id, words in enumerate(doc_words):
        counts = (
            corpus_counts - doc_counts[doc_id]
            if is_training_doc(doc_id)
            else corpus_counts
        )
        log_scores = [
            math.log10(score(words[max(0, end - order) : end], counts))
            for end in range(1, len(words) + 1)
        ]
        perplexity = 10 ** (-sum(log_scores) / len(log_scores)) if log_scores else None
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "log_score": float(sum(log_scores)),
            "perplexity": perplexity,
        }


@pytest.mark.parametrize(("order", "n_counted"), [(3, 1000), (4, 40), (1, 0)])
def test_scores_match_reference_across_corpus_splits(spark, order, n_counted):
    rng = random.Random(order)
    vocabulary = ["the"] * 10 + [f"W{i}" for i in range(20)]
    texts = [" ".join(rng.choices(vocabulary, k=size)) for size in [*range(60), 20_000]]
    texts += [None, " \n", "never seen", texts[30], texts[30]]
    docs_df = make_documents_df(spark, texts).withColumn(
        "counted", F.lit("a column of the user's")
    )
    scores_df = compute_backoff_scores(
        docs_df, order, counted=F.col("doc_id") < n_counted, block_bytes=500
    )
    assert_rows_match(
        scores_df,
        reference_backoff_scores(texts, order, lambda doc_id: doc_id < n_counted),
        "doc_id",
    )


def test_duplicate_rows_match_each_other_and_empty_input_has_no_scores(spark):
    rows = compute_backoff_scores(
        make_documents_df(spark, [(None, "a b c d")] * 2)
    ).collect()
    assert [(row.doc_id, row.n_matched) for row in rows] == [(None, [0, 1, 1, 2])] * 2
    assert compute_backoff_scores(make_documents_df(spark, [])).count() == 0


def test_language_model_scores_match_reference_sql(spark, data_dir, text_sql):
    assert_rows_match(
        queries.language_model_scores(spark, data_dir),
        text_sql(LANGUAGE_MODEL_SCORES_SQL),
        "doc_id",
    )
