"""A toxicity classifier trained to be invariant to the identity group a sentence mentions.

Toxic texts often mention identity groups, so a naive classifier learns to flag the identity terms themselves.
To counter this, the identity terms in each labelled sentence are swapped and the squared logit difference is
added to the loss (counterfactual logit pairing, Garg et al., 2019).

The model is a sparse logistic regression on words and word prefixes. Spark draws a bounded sample of the
labelled documents, selects the terms associated with toxicity and extracts their features. Only that small
feature matrix is collected to the driver for fitting. Scoring is a single scan over the full texts.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotworth.functions.batches import nest, unnest
from plotworth.llm.words import (
    NormalisedWords,
    count_index_pairs,
    apply_text_udf,
    split_normalised_words,
    iter_text_slices,
)
from plotworth.session import ship_package
from plotworth.staging import materialize_with_metrics, with_merge_hint

# Identity terms by category. Terms are only swapped within a category, so sentences stay grammatical.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("straight", "gay", "lesbian", "bisexual", "transgender", "queer"),
    (
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "latino",
        "mexican",
        "chinese",
        "indian",
        "european",
    ),
    ("men", "women", "boys", "girls", "immigrants", "refugees", "foreigners"),
    ("man", "woman", "boy", "girl", "immigrant", "refugee", "foreigner"),
    ("young", "elderly", "blind", "deaf", "disabled"),
)
PREFIX_LENGTHS = range(4, 9)
# Term counts are normalised by the text's word count plus this smoothing constant.
SMOOTHING_WORDS = 200
# Value of the binary presence feature, on the same scale as the frequency features.
PRESENCE_FEATURE_VALUE = 0.5

_IDENTITY_REPLACEMENTS = {
    term: [other for other in category if other != term]
    for category in IDENTITY_TERMS
    for term in category
}
_IDENTITY_REGEX = re.compile(rf"\b(?:{'|'.join(_IDENTITY_REPLACEMENTS)})\b")
_SENTENCE_REGEX = re.compile(r"[^.!?\n]+")
_SPARSE_VECTOR_TYPE = "array<struct<term: int, value: float>>"
_EXAMPLES_SCHEMA = f"toxic int, whole {_SPARSE_VECTOR_TYPE}, original {_SPARSE_VECTOR_TYPE}, swapped {_SPARSE_VECTOR_TYPE}"


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression with (frequency, presence) weights per term. A trailing `*` marks a prefix term."""

    terms: tuple[str, ...]
    weights: tuple[tuple[float, float], ...]
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null and empty texts score as texts with no known terms."""
        return apply_text_udf(self._probabilities, "double", text)

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            _sigmoid(
                _extract_features(texts, self.terms).times(np.ravel(self.weights))
                + self.bias
            )
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 256,
    pairing: float = 10.0,
    l1_penalty: float = 0.1,
) -> ToxicityModel:
    """Fit a model on a hash-based sample of up to `max_examples` docs (doc_id, text) with labels (doc_id, toxic).

    `pairing` scales the counterfactual penalty and `l1_penalty` the L1 regularisation. Weights are non-negative.
    Null labels are ignored, and a document is toxic if any of its labels is. Rows are deduplicated by doc_id,
    keeping the lexicographically greatest text. If either class has no examples, every text gets the same score.
    """
    ship_package(docs.sparkSession)
    doc_labels = (
        labels.dropna(subset="toxic")
        .groupBy("doc_id")
        .agg(F.max((F.col("toxic") > 0).cast("int")).alias("toxic"))
    )
    doc_labels = doc_labels.join(
        with_merge_hint(docs.select("doc_id").distinct()), "doc_id", "left_semi"
    )
    sampled_labels = F.broadcast(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "toxic")
    )
    sample = sample.agg(F.make_valid_utf8(F.max("text")).alias("text"))
    sample, metrics = materialize_with_metrics(
        sample, n_all=F.count("*"), n_toxic=F.count_if(F.col("toxic") == 1)
    )

    terms = _select_discriminative_terms(
        sample, metrics["n_toxic"] / max(metrics["n_all"], 1), max_terms
    )
    examples = sample.mapInArrow(
        partial(_build_training_examples, terms), _EXAMPLES_SCHEMA
    ).toArrow()
    weights, bias = _minimise_loss(examples, 2 * len(terms), pairing, l1_penalty)
    # Round so that the model does not depend on floating-point summation order.
    nonzero_weights = {
        term: tuple(pair)
        for term, pair in zip(terms, weights.round(6).reshape(-1, 2).tolist())
        if any(pair)
    }
    return ToxicityModel(
        tuple(nonzero_weights), tuple(nonzero_weights.values()), round(bias, 6)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` (text, ...) that score below the threshold, unchanged."""
    return docs.filter(model.score("text") < threshold)


def swap_identities(text: str | None) -> tuple[str, str]:
    """Return the lowercased sentences that contain identity terms, and a copy with those terms swapped."""
    sentences = ". ".join(
        filter(_IDENTITY_REGEX.search, _SENTENCE_REGEX.findall((text or "").lower()))
    )
    choose = random.Random(sentences).choice
    return sentences, _IDENTITY_REGEX.sub(
        lambda match: choose(_IDENTITY_REPLACEMENTS[match[0]]), sentences
    )


class _SparseMatrix(NamedTuple):
    """A sparse document-term matrix in coordinate (COO) format."""

    n_rows: int
    row: np.ndarray
    term: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.term], self.n_rows)

    def transposed_times(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(self.term, self.value * row_weights[self.row], n_columns)

    def to_arrow(self) -> pa.Array:
        entries = pa.record_batch(
            {"term": self.term.astype(np.int32), "value": self.value.astype(np.float32)}
        )
        return nest(self.row, entries.to_struct_array(), self.n_rows)

    @classmethod
    def from_arrow(cls, vectors: pa.ChunkedArray) -> _SparseMatrix:
        row, entries = unnest(vectors.combine_chunks())
        return cls(
            len(vectors), row, *(field.to_numpy() for field in entries.flatten())
        )


def _expand_with_prefixes(vocabulary: pa.Array) -> pa.Array:
    """Return the vocabulary followed by one block of prefixes per length, with nulls where a word is too short."""
    length = pc.utf8_length(vocabulary)
    prefixes = (
        pc.if_else(
            pc.greater_equal(length, n),
            pc.utf8_replace_slice(vocabulary, n, 1 << 30, "*"),
            None,
        )
        for n in PREFIX_LENGTHS
    )
    return pa.concat_arrays([vocabulary, *prefixes])


def _build_term_matrix(words: NormalisedWords, term_ids: pa.Array) -> _SparseMatrix:
    """Compute log-scaled term frequencies. `term_ids` aligns with `_expand_with_prefixes`; null ids are skipped."""
    rows, terms = [], []
    for word_to_term in np.split(
        term_ids.fill_null(-1).to_numpy(), len(PREFIX_LENGTHS) + 1
    ):
        term = word_to_term[words.ids]
        rows.append(words.owner[term >= 0])
        terms.append(term[term >= 0])
    row, term, count = count_index_pairs(np.concatenate(rows), np.concatenate(terms))
    frequency = count * SMOOTHING_WORDS / (words.sizes[row] + SMOOTHING_WORDS)
    return _SparseMatrix(len(words.sizes), row, term, np.log1p(frequency))


def _extract_features(texts: pa.Array, terms: Sequence[str]) -> _SparseMatrix:
    """Extract frequency and presence features per term. Presence is not diluted by surrounding non-toxic text."""
    words = split_normalised_words(texts)
    n_rows, row, term, value = _build_term_matrix(
        words,
        pc.index_in(
            _expand_with_prefixes(words.vocabulary), pa.array(terms, pa.string())
        ),
    )
    values = np.column_stack([value, np.full(len(value), PRESENCE_FEATURE_VALUE)])
    return _SparseMatrix(
        n_rows, row.repeat(2), (2 * term[:, None] + [0, 1]).ravel(), values.ravel()
    )


def _compute_term_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"]):
            words = split_normalised_words(batch["text"][text_slice])
            encoded = _expand_with_prefixes(words.vocabulary).dictionary_encode()
            _, row, term, value = _build_term_matrix(words, encoded.indices)
            toxic = batch["toxic"][text_slice].to_numpy()[row]
            contributions = {
                "in_toxic": value * toxic,
                "in_harmless": value * (1 - toxic),
                "n_toxic": toxic,
            }
            n_terms = len(encoded.dictionary)
            sums = {
                name: np.bincount(term, values, n_terms).astype(float)
                for name, values in contributions.items()
            }
            yield pa.record_batch({"term": encoded.dictionary, **sums})


def _select_discriminative_terms(
    sample: DataFrame, toxic_fraction: float, max_terms: int
) -> list[str]:
    """Select the terms most overrepresented in toxic texts, ranked by log-likelihood ratio."""
    if not 0 < toxic_fraction < 1:
        return []
    sums = sample.mapInArrow(
        _compute_term_sums,
        "term string, in_toxic double, in_harmless double, n_toxic double",
    )
    sums = sums.groupBy("term").sum().toDF(*sums.columns)
    total_frequency = F.col("in_toxic") + F.col("in_harmless")

    def compute_class_llr(column: str, class_prior: float) -> Column:
        return F.zeroifnull(
            F.col(column) * F.ln(F.col(column) / (total_frequency * class_prior))
        )

    llr = F.round(
        compute_class_llr("in_toxic", toxic_fraction)
        + compute_class_llr("in_harmless", 1 - toxic_fraction),
        6,
    )
    candidates = sums.filter(
        (F.col("n_toxic") > 1) & (F.col("in_toxic") > total_frequency * toxic_fraction)
    )
    return [
        row.term
        for row in candidates.orderBy(llr.desc(), "term").limit(max_terms).collect()
    ]


def _build_training_examples(
    terms: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"]):
            texts = batch["text"][text_slice]
            has_identity = pc.match_substring_regex(
                texts, _IDENTITY_REGEX.pattern, ignore_case=True
            ).to_pylist()
            pairs = (
                swap_identities(text.as_py() if matched else None)
                for text, matched in zip(texts, has_identity)
            )
            variants = texts, *map(pa.array, zip(*pairs))
            matrices = (
                _extract_features(variant, terms).to_arrow() for variant in variants
            )
            yield pa.record_batch(
                [batch["toxic"][text_slice], *matrices],
                ["toxic", "whole", "original", "swapped"],
            )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _minimise_loss(
    examples: pa.Table,
    n_features: int,
    pairing: float,
    l1_penalty: float,
    n_steps: int = 600,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to minimise log loss + pairing / 2 * squared logit differences + l1_penalty * sum(weights).

    Uses accelerated projected gradient descent, with per-coordinate step sizes derived from a curvature bound.
    One non-toxic pseudo-example with no terms is added, so the bias favours non-toxic on small samples.
    """
    features, original, swapped = (
        _SparseMatrix.from_arrow(examples[name])
        for name in ("whole", "original", "swapped")
    )
    diff = _SparseMatrix(
        features.n_rows,
        *map(np.append, original[1:], swapped._replace(value=-swapped.value)[1:]),
    )
    toxic = examples["toxic"].to_numpy()

    ones = np.ones(n_features)
    abs_diff = diff._replace(value=np.abs(diff.value))
    row_sums = features.times(ones) + 1
    curvature = features.transposed_times(row_sums, n_features) / 4
    curvature += pairing * abs_diff.transposed_times(abs_diff.times(ones), n_features)
    curvature = np.append(curvature, row_sums.sum() / 4) + 0.25

    params = lookahead = np.zeros(n_features + 1)
    for step in range(n_steps):
        weights, bias = lookahead[:-1], lookahead[-1]
        error = _sigmoid(features.times(weights) + bias) - toxic
        gradient = features.transposed_times(error, n_features) + float(l1_penalty)
        gradient += pairing * diff.transposed_times(diff.times(weights), n_features)
        next_params = (
            lookahead - np.append(gradient, error.sum() + _sigmoid(bias)) / curvature
        )
        next_params[:-1] = np.maximum(next_params[:-1], 0)
        params, lookahead = next_params, next_params + step / (step + 3) * (
            next_params - params
        )
    return params[:-1], float(params[-1])
