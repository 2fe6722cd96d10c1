"""Tests for source mix targets against iterative redistribution, and for pivotal rounding invariants."""

import math
import random
from collections import defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from plotworth.llm import mixing, queries
from tests.llm.support import FORCE_SHUFFLE_CONF
from tests.support.rows import to_multiset, make_df, collect_dicts

SCHEMA = "doc_id bigint, source string, text string"


def assert_mix_matches_targets(rows):
    """Assert that targets match iterative redistribution and are met to within half of each source's largest document."""
    by_source = defaultdict(list)
    for row in rows:
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        capped_targets = {
            source: 3 * sizes[source]
            for source in uncapped_weights
            if allocations[source] > 3 * sizes[source]
        }
        targets |= capped_targets or allocations
        if not capped_targets:
            break
    for source, source_rows in by_source.items():
        assert (
            abs(sum(row["taken"] for row in source_rows) - targets[source])
            <= max(row["size"] for row in source_rows) / 2 + 1e-6
        )
        for row in source_rows:
            rate = targets[source] / sizes[source] if row["size"] else 0
            assert (row["source_size"], row["target"]) == (
                sizes[source],
                pytest.approx(targets[source]),
            )
            assert (
                row["copies"] in (math.floor(rate), math.ceil(rate))
                and row["taken"] == row["copies"] * row["size"]
            )


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    sources = ["big"] * 4000 + ["Zed"] * 30 + ["é"] * 700
    sources += ["\N{GRINNING FACE}"] * 500 + ["\uff21"] * 900 + [None] * 600
    rows = [
        (doc_id, source, "word\t" * rng.choice([1, 5, 40]))
        for doc_id, source in enumerate(sources)
    ]
    return make_df(
        spark,
        SCHEMA,
        [*rows, (-1, "empty", None), (-2, "big", " "), (None, "é", "word " * 20_000)],
    )


def test_mix_meets_targets_regardless_of_partitioning(docs, configure):
    baseline_rows = collect_dicts(queries.plan_weighted_mix(docs))
    assert_mix_matches_targets(baseline_rows)
    configure(FORCE_SHUFFLE_CONF)
    repartitioned_plan_df = queries.plan_weighted_mix(docs.repartition(5))
    assert to_multiset(repartitioned_plan_df) == to_multiset(baseline_rows)
    assert (
        "Python"
        not in repartitioned_plan_df._jdf.queryExecution().executedPlan().toString()
    )


def test_sampling_probability_is_independent_of_document_length(spark, docs):
    sizes_df = mixing.measure_documents(docs.filter("source = 'big'"))
    plan_df = mixing.plan_mix(
        sizes_df,
        make_df(spark, "source string, weight int", [("big", 1)]),
        share=0.3,
        fan_in=8,
    )
    sampling_rates = (
        plan_df.filter("size > 0").groupBy("size").agg(F.avg("copies")).collect()
    )
    assert [rate for _, rate in sampling_rates] == pytest.approx([0.3] * 3, abs=0.04)


def test_apply_mix_replicates_duplicate_rows_equally(spark):
    docs_df = make_df(
        spark, SCHEMA, [(1, "a", "x y")] * 2 + [(2, "b", "x y z w")]
    ).withColumn("unit", F.lit("mine"))
    plan_df = mixing.plan_mix(
        mixing.measure_documents(docs_df),
        make_df(spark, "source string, weight int", [("a", 1)]),
    )
    assert sorted(mixing.apply_mix(docs_df, plan_df).collect()) == [
        (1, "a", "x y", "mine", copy_number) for copy_number in (1, 1, 2, 2)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_samples_nothing_when_input_has_no_words(spark, rows):
    assert [
        row.taken
        for row in queries.plan_weighted_mix(make_df(spark, SCHEMA, rows)).collect()
    ] == [0] * len(rows)


def test_source_mix_query_covers_all_documents(spark, data_dir, text_sql):
    rows = collect_dicts(queries.source_mix(spark, data_dir))
    expected_sizes = {
        row["doc_id"]: len((row["text"] or "").encode().split())
        for row in text_sql("FROM documents")
    }
    assert {row["doc_id"]: row["size"] for row in rows} == expected_sizes
    assert_mix_matches_targets(rows)
