"""Score documents with a stupid-backoff n-gram model trained on the same corpus (Brants et al., 2007).

    S(word | context) = count(context word) / count(context)    if that n-gram was seen,
                        alpha * S(word | shorter context)       otherwise.

The model is fully distributed. For each order, the exploded n-grams are aggregated into a hash-partitioned
count table, which is joined back to them. The log scores are then summed per document.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotworth.llm.blocks import BLOCK_BYTES, Blocks, build_count_table, join_counts
from plotworth.llm.words import (
    HashedWords,
    combine_hashes,
    factorize_hashes,
    split_words,
)
from plotworth.staging import checkpointed

_SCORES_SCHEMA = (
    "doc_id bigint, n_words bigint, log_score double, n_matched array<bigint>"
)
# Key of the empty n-gram. It sorts first, and its count is the total word count.
_EMPTY_NGRAM = np.zeros(1, np.uint64)


def compute_backoff_scores(
    docs: DataFrame,
    order: int = 3,
    alpha: float = 0.4,
    counted: Column | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each document (doc_id, text) using counts from all other rows, optionally filtered by `counted`.

    Scoring is leave-one-out: a document's own n-grams are excluded, or even gibberish would score perfectly.
    Duplicate texts and rows still count towards each other. Text is split on ASCII whitespace, with A-Z
    lowercased. Leading words use whatever context is available, and an unseen word scores alpha / (total words).

    Returns one row per input row: doc_id, n_words, log_score (the sum of log10 S), n_matched (the number of words
    whose longest matching n-gram has length 0, 1, ... `order`) and perplexity (10 to the negative mean log score;
    S is not normalised, so use it only for ranking). A document with no words has log_score 0 and null perplexity.
    Other input columns are ignored.
    """
    if order < 1 or not 0 < alpha <= 1:
        raise ValueError("order must be at least 1, and alpha above 0 and at most 1")
    is_counted = F.lit(True) if counted is None else counted.eqNullSafe(True)
    blocks = Blocks(
        docs.select(
            F.col("doc_id").cast("bigint"), "text", is_counted.alias("counted")
        ),
        block_bytes,
    )

    counts = {}
    for n in range(order, 0, -1):
        ngrams = blocks.explode(partial(_ngram_counts, n))
        counts[n] = checkpointed(join_counts(ngrams, build_count_table(ngrams)))
    scores = blocks.with_counts(
        [counts[n] for n in sorted(counts)], partial(_sum_scores, alpha), _SCORES_SCHEMA
    )
    return scores.withColumn(
        "perplexity", F.pow(F.lit(10), -F.try_divide("log_score", "n_words"))
    )


def _tokenize_with_counted_mask(docs: pa.RecordBatch) -> tuple[HashedWords, np.ndarray]:
    words = split_words(pc.ascii_lower(docs["text"]))
    return words, docs["counted"].to_numpy(zero_copy_only=False)[words.owner]


def _distinct_ngrams(
    words: HashedWords, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each n-gram's last word index, the distinct n-gram hashes, and the inverse indices into those hashes."""
    end_idx = np.flatnonzero(words.position >= n - 1)
    return end_idx, *factorize_hashes(words.ngrams(n)[end_idx])


def _ngram_counts(n: int, docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words, counted = _tokenize_with_counted_mask(docs)
    end_idx, ngrams, ngram_idx = _distinct_ngrams(words, n)
    counts = np.bincount(ngram_idx[counted[end_idx]], minlength=len(ngrams))
    return (
        (np.append(_EMPTY_NGRAM, ngrams), np.append(counts.sum(), counts))
        if n == 1
        else (ngrams, counts)
    )


def _sum_scores(
    alpha: float,
    _: pa.Scalar,
    docs: pa.RecordBatch,
    unigrams: np.ndarray,
    *longer: np.ndarray,
) -> pa.Table:
    words, counted = _tokenize_with_counted_mask(docs)
    context_counts = np.maximum(unigrams[0] - counted * words.sizes[words.owner], 1)
    score = 1 / context_counts
    matched_order = np.zeros(len(context_counts), np.int64)
    for n, totals in enumerate((unigrams[1:], *longer), 1):
        end_idx, _, ngram_idx = _distinct_ngrams(words, n)
        _, doc_ngram_idx = factorize_hashes(
            combine_hashes(words.owner[end_idx], ngram_idx)
        )
        other_doc_counts = np.zeros(len(score), np.int64)
        other_doc_counts[end_idx] = (
            totals[ngram_idx]
            - counted[end_idx] * np.bincount(doc_ngram_idx)[doc_ngram_idx]
        )
        seen = (other_doc_counts > 0) & (context_counts > 0)
        score[end_idx] *= alpha
        score[seen], matched_order[seen] = (
            other_doc_counts[seen] / context_counts[seen],
            n,
        )
        context_counts = np.roll(other_doc_counts, 1)

    n_bins = len(longer) + 2
    n_matched = np.bincount(
        words.owner * n_bins + matched_order, minlength=len(docs) * n_bins
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_words": words.sizes,
            "log_score": np.bincount(words.owner, np.log10(score), len(docs)).astype(
                np.float64
            ),
            "n_matched": pa.FixedSizeListArray.from_arrays(n_matched, n_bins).cast(
                pa.list_(pa.int64())
            ),
        }
    )
