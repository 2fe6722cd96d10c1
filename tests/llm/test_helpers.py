"""Tests for tokenization, block-level counting, and connected components."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from plotworth.llm.blocks import Blocks, _pack_blocks, build_count_table, join_counts
from plotworth.llm.components import connected_components
from plotworth.llm.words import (
    factorize_hashes,
    hash_strings,
    apply_text_udf,
    split_normalised_words,
    iter_text_slices,
    split_words,
)
from tests.llm.support import make_documents_df, random_words, smallest_reachable
from tests.support.rows import make_df

TEXTS = st.lists(
    st.none() | st.text("aB é\N{NO-BREAK SPACE}\t\n\v\f\r\x1c\x00.", max_size=12),
    max_size=6,
)


def tokenize_with_regex(texts):
    return [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]


def hashes_of(words):
    return hash_strings(pa.array(words, pa.string())).tolist()


def group_by_text(words, values):
    return [values[start:end] for start, end in zip(words.offsets, words.offsets[1:])]


@settings(deadline=None)
@given(TEXTS)
def test_split_words_splits_on_ascii_whitespace_only(texts):
    sliced = pa.array(["before", *texts, "after"], pa.string())[1:-1]
    words = split_words(sliced)
    assert group_by_text(words, words.hashes.tolist()) == list(
        map(hashes_of, tokenize_with_regex(texts))
    )
    assert words.containing(b"a.").tolist() == [
        bool({*word} & {*"a."})
        for tokens in tokenize_with_regex(texts)
        for word in tokens
    ]
    assert [
        text
        for text_slice in iter_text_slices(sliced, 8)
        for text in sliced[text_slice].to_pylist()
    ] == texts


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_ngram_hashes_map_one_to_one_to_ngrams(texts, n):
    words = split_words(pa.array(texts, pa.string()))
    ngrams = [
        tuple(tokens[max(0, end - n) : end])
        for tokens in tokenize_with_regex(texts)
        for end in range(1, len(tokens) + 1)
    ]
    hashes = words.ngrams(n).tolist()
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_word_hash_depends_on_every_byte():
    words = {
        "x" * prefix_len + char + "x" * suffix_len
        for prefix_len in range(40)
        for suffix_len in range(10)
        for char in "xy\0"
    }
    assert len(set(hashes_of([*words, ""]))) == len(words) + 1


@given(st.lists(st.integers(0, 20) | st.integers(0, 2**64 - 1)))
def test_factorize_hashes_distinguishes_close_values(values):
    uniques, codes = factorize_hashes(np.array(values, np.uint64))
    assert uniques.tolist() == sorted(set(values)) and uniques[codes].tolist() == values


def test_split_normalised_words_lowercases_and_strips_punctuation():
    texts = pa.array(["skipped", "«ÉTÉ»,well-known — 42!", None, "..."])[1:]
    words = split_normalised_words(texts)
    assert group_by_text(words, words.vocabulary.take(words.ids).to_pylist()) == [
        ["été", "well", "known", "42"],
        [],
        [],
    ]


def test_blocks_get_corpus_counts_with_single_key_shuffle(spark):
    texts = [
        " ".join(["the", *random_words(seed, 30, 2)] * 2) for seed in range(200)
    ] + [None, ""]

    def count_words(docs):
        return np.unique(split_words(docs["text"]).hashes, return_counts=True)

    def to_word_count_table(_, docs, counts):
        first_indices = np.unique(split_words(docs["text"]).hashes, return_index=True)[
            1
        ]
        tokens = pa.array(
            " ".join(docs["text"].drop_null().to_pylist()).split(), pa.string()
        )
        return pa.table({"word": tokens.take(first_indices), "n": counts})

    blocks = Blocks(make_documents_df(spark, texts), block_bytes=2000)
    result_df = blocks.with_counts(
        [blocks.corpus_counts(count_words)],
        to_word_count_table,
        "word string, n bigint",
    )
    assert blocks.table.count() > 20
    assert set(result_df.collect()) == set(
        Counter(" ".join(filter(None, texts)).split()).items()
    )

    exploded_df = blocks.explode(count_words)
    joined_df = join_counts(exploded_df, build_count_table(exploded_df))
    joined_df.collect()
    assert "ReusedExchange" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    ids = rng.sample(range(900), 900)
    edges = [*zip(ids[:300], ids[1:300]), *((ids[300], leaf) for leaf in ids[300:600])]
    edges += [tuple(rng.choices(ids[600:], k=2)) for _ in range(200)]
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
        adjacency[dst].append(src)
    expected = {
        (node, root)
        for node, root in enumerate(smallest_reachable(900, adjacency.__getitem__))
        if node != root
    }
    actual = connected_components(
        make_df(spark, "node bigint, root bigint", [*edges, (None, 1)])
    ).collect()
    assert sorted(actual) == sorted(expected)


def test_long_chain_forms_single_component(spark):
    result_df = connected_components(
        spark.range(50_000).selectExpr("id + 1 AS node", "id AS root")
    )
    assert result_df.groupBy("root").count().collect() == [(0, 50_000)]


def test_text_udf_handles_batches_of_empty_strings_or_invalid_utf8(spark):
    # The second text is deliberately not UTF-8.
    for text_expr, n_words in ("''", 0), ("string(x'6f6bff20c3206f6b')", 2):
        docs_df = spark.range(2).selectExpr(f"{text_expr} AS text")
        word_count_col = apply_text_udf(
            lambda texts: pa.array(split_normalised_words(texts).sizes),
            "bigint",
            "text",
        )
        assert docs_df.select(word_count_col).collect() == [(n_words,)] * 2


def test_pack_blocks_releases_memory_before_each_batch(monkeypatch):
    release_calls = []
    batch = pa.record_batch({"text": ["one two"]})
    monkeypatch.setattr(
        "plotworth.llm.blocks.release_memory", lambda: release_calls.append(True)
    )
    assert [len(release_calls) for _ in _pack_blocks(100, iter([batch, batch]))] == [
        1,
        2,
    ]
