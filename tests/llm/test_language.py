"""Tests for cross-parsing language identification against a substring-search reference and held-out documents."""

import zlib

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plotworth.llm import queries
from plotworth.llm.language import (
    CHUNK_BYTES,
    CrossParser,
    fit_references,
    identify_languages,
    normalize_texts,
    split_into_chunks,
)
from tests.llm.support import make_documents_df
from tests.support.rows import make_df, index_by_key

SAMPLES = {
    "en": "The house stands on the hill, and the garden behind the house is full of old trees.",
    "fr": "La maison est sur la colline, et le jardin derrière la maison est plein de vieux arbres.",
    "ru": "Дом стоит на холме, а сад за домом полон старых деревьев.",
}


def reference_phrase_count(text, reference):
    count = 0
    while text:
        length = max(
            n for n in range(1, len(text) + 1) if n == 1 or text[:n] in reference
        )
        count, text = count + 1, text[length:]
    return count


@settings(deadline=None)
@given(
    st.text("abc ", min_size=1, max_size=60),
    st.lists(st.text("abcdé ", max_size=300), min_size=1, max_size=3),
)
def test_cross_parser_finds_longest_matching_phrases(reference, texts):
    offsets, content = normalize_texts(pa.array([text * 3 for text in texts]))
    expected = [
        reference_phrase_count(
            content[chunk_start : min(chunk_start + CHUNK_BYTES, text_end)].tobytes(),
            reference.encode(),
        )
        for text_start, text_end in zip(offsets, offsets[1:])
        for chunk_start in range(text_start, text_end, CHUNK_BYTES)
    ]
    assert (
        CrossParser(reference.encode())
        .count_phrases(split_into_chunks(offsets, content)[1])
        .tolist()
        == expected
    )


def test_identify_languages_handles_edge_cases_ties_and_long_texts(spark):
    training_rows = [
        *SAMPLES.items(),
        *SAMPLES.items(),
        ("en-US", SAMPLES["en"]),
        (None, "x"),
        ("xx", None),
        ("yy", "12"),
    ]
    references = fit_references(
        make_df(spark, "lang string, text string", training_rows)
    )
    assert references.keys() == {*SAMPLES, "en-US"}

    texts = [
        None,
        "",
        "12 — 34",
        "СТАРЫХ деревьев",
        "the old garden",
        "the hill " * 2000 + "le jardin " * 30_000,
    ]
    predictions = identify_languages(
        make_documents_df(spark, texts).withColumn("score", F.lit("mine")), references
    ).collect()
    assert [row.lang_pred for row in predictions] == [
        "und",
        "und",
        "und",
        "ru",
        "en",
        "fr",
    ]
    assert [round(row.score, 3) for row in predictions] == [0, 0, 0, 1, 0.5, 1]


def test_language_is_undetermined_without_training_data(spark):
    references = fit_references(make_df(spark, "lang string, text string", []))
    assert (
        identify_languages(make_documents_df(spark, ["words"]), references)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(make_documents_df(spark, []), references).count() == 0


def test_document_languages_query_is_accurate_on_held_out_documents(
    spark, data_dir, text_sql
):
    rows_by_id = index_by_key(queries.document_languages(spark, data_dir), "doc_id")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in rows_by_id.items()
    )
    labels = text_sql(
        "SELECT doc_id, lang FROM documents WHERE lang IS NOT NULL AND text IS NOT NULL"
    )
    is_correct = [
        rows_by_id[label["doc_id"]]["lang_pred"] == label["lang"]
        for label in labels
        if rows_by_id[label["doc_id"]]["held_out"]
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
