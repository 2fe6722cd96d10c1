"""Tests for recurring line removal against a pure-Python implementation of line templates."""

import math
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from plotworth import files, staging
from plotworth.llm import queries
from plotworth.llm.jaccard import jaccard_groups
from plotworth.llm.line_templates import drop_recurring_lines
from tests.llm.support import (
    FORCE_SHUFFLE_CONF,
    make_documents_df,
    random_words,
    random_text,
)
from tests.support.rows import assert_rows_match


def reference_line_templates(texts_by_id, count_copies=False):
    """Yield the expected row for each document after removing recurring lines with the default rules."""
    dedup_keys = {
        doc_id: doc_id if count_copies else text for doc_id, text in texts_by_id.items()
    }
    lines = []
    support = defaultdict(set)
    docs_by_template = defaultdict(dict)
    for doc_id, text in sorted(texts_by_id.items()):
        for line_number, line in enumerate((text or "").split("\n"), 1):
            tokens = line.encode().split()
            masked = [b"" if re.search(b"[0-9@]", token) else token for token in tokens]
            tokens = masked if 2 * masked.count(b"") <= len(tokens) else tokens
            keys = [
                (len(tokens), *tokens[:2], position, token)
                for position, token in enumerate(tokens)
            ]
            lines += [(doc_id, line_number, keys)] * bool(keys)
            for key in keys:
                support[key].add(doc_id)

    def extract_template(keys):
        min_tokens = min(len(keys), max(math.ceil(len(keys) * 7 / 10), 4))
        min_support = sorted(len(support[key]) for key in keys)[-min_tokens]
        return tuple(key for key in keys if len(support[key]) >= min_support)

    for doc_id, _, keys in lines:
        docs_by_template[extract_template(keys)].setdefault(dedup_keys[doc_id])
    dropped = defaultdict(list)
    for doc_id, line_number, keys in lines:
        first_doc, *other_docs = docs_by_template[extract_template(keys)]
        if (
            len(other_docs) * len(extract_template(keys)) >= 16
            and dedup_keys[doc_id] != first_doc
        ):
            dropped[doc_id].append(line_number)
    for doc_id, text in texts_by_id.items():
        cleaned_text = text and "\n".join(
            line
            for n, line in enumerate(text.split("\n"), 1)
            if n not in dropped[doc_id]
        )
        yield {"doc_id": doc_id, "text": cleaned_text, "dropped_lines": dropped[doc_id]}


def dropped_lines(docs_df, **options):
    return [
        row.dropped_lines
        for row in drop_recurring_lines(docs_df, **options).orderBy("doc_id").collect()
    ]


def test_lines_differing_in_variable_fields_share_template(spark):
    texts = [
        f"{random_text(n, 12)}\nPosted by {name} on 2024-01-0{n} in the local news\n\n{n} {n + 1} {n + 2}\nPosted by {name}"
        for n, name in enumerate(random_words(0, 6))
    ]
    assert dropped_lines(make_documents_df(spark, texts)) == [[]] + [[2]] * 5
    assert dropped_lines(make_documents_df(spark, texts), keep_first=False) == [[2]] * 6


def test_grouping_preserves_lines_shared_only_by_near_duplicates(spark):
    passage = random_text(1, 60)
    article = "\n".join(random_text(seed, 60) for seed in range(2, 6))
    texts = [
        f"{passage}\n{random_text(6, 400)}",
        f"{article}\n{passage}",
        f"{article}\n{passage}\nOne more line.",
    ]
    assert dropped_lines(make_documents_df(spark, texts)) == [[], [5], [1, 2, 3, 4, 5]]
    assert dropped_lines(
        make_documents_df(spark, texts), near_copies=jaccard_groups
    ) == [[], [5], [5]]


def test_grouping_avoids_extra_corpus_checkpoint_and_cleans_up(spark, configure):
    configure(FORCE_SHUFFLE_CONF)
    footer = random_text(1, 20)
    article = random_text(2, 300)
    texts = [
        f"{random_text(3, 300)}\n{footer}",
        f"{article}\n{footer}",
        f"{article}\n{footer}\nEnd.",
        (None, random_text(4, 9)),
    ]
    docs_df = make_documents_df(spark, texts)
    calls = []

    def list_checkpoints():
        return {
            entry.path
            for entry in files.glob_files(
                spark, f"{staging.get_staging_dir(spark)}/rdd-*"
            )
        }

    def jaccard_groups_spy(df):
        calls.append(
            (
                list_checkpoints() - initial_checkpoints,
                df.select("doc_id", "text").collect(),
            )
        )
        return jaccard_groups(df)

    initial_checkpoints = list_checkpoints()
    assert dropped_lines(docs_df, near_copies=jaccard_groups_spy) == [[], [], [2], [2]]
    (first_call_checkpoints, _), (second_call_checkpoints, regrouped_rows) = calls
    assert not first_call_checkpoints and second_call_checkpoints - list_checkpoints()
    assert sorted(regrouped_rows) == [(1, article), (2, f"{article}\nEnd.")]


def test_grouping_runs_once_when_group_members_are_unchanged(spark):
    footer = random_text(1, 20)
    article = random_text(2, 300)
    calls = []
    texts = [
        f"{random_text(3, 60)}\n{footer}",
        f"{random_text(4, 60)}\n{footer}",
        article,
        f"{article}\nEnd.",
    ]

    def jaccard_groups_spy(df):
        calls.append(df)
        return jaccard_groups(df)

    assert dropped_lines(
        make_documents_df(spark, texts), near_copies=jaccard_groups_spy
    ) == [[], [2], [], []]
    assert len(calls) == 1


def test_skewed_line_prefix_matches_reference_with_small_blocks(spark, configure):
    configure(FORCE_SHUFFLE_CONF)
    rng = random.Random(3)

    def make_line():
        return " ".join(
            [
                "log",
                "of",
                *rng.choices(
                    ["a", "a", "a", "b", "c", "7", "x@y"], k=rng.choice([0, 3, 8])
                ),
            ]
        )

    texts = [
        "\n".join(make_line() for _ in range(rng.randint(1, 4))) for _ in range(300)
    ]
    texts += [
        None,
        "",
        "\n \n",
        texts[5],
        f"{texts[6]}\r\n",
        "\n".join(make_line() for _ in range(5000)),
    ]
    result_df = drop_recurring_lines(make_documents_df(spark, texts), block_bytes=600)
    assert_rows_match(
        result_df, reference_line_templates(dict(enumerate(texts))), "doc_id"
    )


def test_preserves_duplicate_texts_duplicate_rows_and_extra_columns(spark):
    text = random_text(1, 30)
    docs_df = make_documents_df(
        spark, [(1, text), (1, text), (2, text), (None, f"{text}\nend")]
    )
    result_df = drop_recurring_lines(
        docs_df.withColumns({"block": F.array(F.lit(7)), "dropped_lines": F.lit("old")})
    )
    assert result_df.orderBy("doc_id").collect() == [
        (None, "end", [7], [1]),
        *((n, text, [7], []) for n in (1, 1, 2)),
    ]
    assert dropped_lines(make_documents_df(spark, [])) == [] and dropped_lines(
        make_documents_df(spark, [None])
    ) == [[]]


def test_recurring_lines_query_drops_lines_from_later_duplicates(spark, tmp_path):
    text = f"{random_text(1, 60)}\n{random_text(2, 20)}"
    make_documents_df(spark, [text] * 3).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.texts_without_recurring_lines(spark, str(tmp_path)).select(
        "doc_id", "text", "dropped_lines"
    )
    assert sorted(result_df.collect()) == [
        (0, text, []),
        (1, "", [1, 2]),
        (2, "", [1, 2]),
    ]


def test_recurring_lines_query_matches_reference(spark, data_dir, text_sql):
    texts_by_id = {row["doc_id"]: row["text"] for row in text_sql("FROM documents")}
    expected = reference_line_templates(texts_by_id, count_copies=True)
    assert_rows_match(
        queries.texts_without_recurring_lines(spark, data_dir), expected, "doc_id"
    )
