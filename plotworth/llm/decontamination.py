"""Detect benchmark items in documents, allowing for word substitutions, insertions and deletions.

An item that allows k word edits is split into k + 1 pieces; by the pigeonhole principle, any such match
contains at least one piece unchanged. The text around each exact hit is verified with the bit-parallel edit
distance of Myers (1999). Documents are only scanned, never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotworth.llm.words import (
    NormalisedWords,
    HashedWords,
    expand_counts,
    apply_text_udf,
    split_normalised_words,
    sum_segments,
)
from plotworth.staging import checkpointed, materialize_with_metrics

# Approximate size of a block of benchmark items. Each block requires one scan of the documents.
ITEM_BLOCK_BYTES = 16 << 20

_MATCHES_SCHEMA = "array<struct<item_id: bigint, distance: int, last_word: bigint>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "distance": pa.int32(), "last_word": pa.int64()})
)
_PREFILTER_BITS = 22
_ITEM_OVERHEAD_BYTES = 32
# Matches a character from a script written without spaces, or a non-ASCII space, punctuation mark or symbol.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\x{30FC}\p{Bopomofo}\p{Yi}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}"
    r"\p{Tai_Le}\p{New_Tai_Lue}\p{Tai_Tham}\p{Tai_Viet}\p{Javanese}\p{Balinese}]|[^\x00-\x7F\pL\pM\pN\pC]"
)
# An ideograph carries roughly as much information as this many letters.
_IDEOGRAPH_CHARS = 3


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 8,
    item_block_bytes: int = ITEM_BLOCK_BYTES,
    min_chars: int = 20,
) -> DataFrame:
    """Match `docs` (text, ...) against `benchmark` (item_id, text), adding `matches` and `contaminated` to every row.

    Matching ignores case and punctuation; in scripts written without spaces, each character is a word. An item
    of n words matches a span of text within floor(error_rate * n) word edits, or must match exactly if n is below
    `min_words`. Texts and items that are null or have no words never match. Items are deduplicated.

    An item with fewer than `min_words` words as written and fewer than `min_chars` letters and digits (an ideograph
    counts as three) can occur by chance, so it only matches a text that has no other words.

    `matches` is sorted by item_id and holds each item's minimum edit distance and the 1-based word position at which
    the first such match ends. Existing columns with these two names are overwritten; all others are preserved.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items = benchmark.select(
        F.col("item_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    items = items.dropna(subset="text").distinct()
    items, metrics = materialize_with_metrics(
        items, n_bytes=F.sum(F.octet_length("text") + _ITEM_OVERHEAD_BYTES)
    )
    n_blocks = (metrics["n_bytes"] or 0) // item_block_bytes + 1

    docs = docs.withColumn("matches", F.array().cast(_MATCHES_SCHEMA))
    for block_id in range(n_blocks):
        # Checkpoint the previous scan to release its broadcast, so only one item block is in memory at a time.
        docs = checkpointed(docs) if block_id else docs
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_id
        )
        block_matches = _match_items(block_items, error_rate, min_words, min_chars)
        docs = docs.withColumn(
            "matches", F.sort_array(F.concat("matches", block_matches))
        )
    return docs.withColumn("contaminated", F.size("matches") > 0)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 8,
    min_chars: int = 20,
) -> DataFrame:
    """Return the rows in which `find_benchmark_items` finds no match, with the input columns unchanged."""
    packed_docs = docs.select("text", F.struct("*").alias("row"))
    flagged_docs = find_benchmark_items(
        packed_docs, benchmark, error_rate, min_words, min_chars=min_chars
    )
    return flagged_docs.filter(~F.col("contaminated")).select("row.*")


def _match_items(
    items: DataFrame, error_rate: float, min_words: int, min_chars: int
) -> Column:
    index = items.sparkSession.sparkContext.broadcast(
        PieceIndex(items.toArrow(), error_rate, min_words, min_chars)
    )
    return apply_text_udf(
        lambda texts: index.value.search(texts), _MATCHES_SCHEMA, "text"
    )


def _tokenize(texts: pa.Array) -> NormalisedWords:
    return split_normalised_words(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    )


def myers_distance(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to any span of `text`, and that span's exclusive end offset."""
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_bits = symbol_masks.get(symbol, 0) | v_neg
        diag_zero = ((match_bits & v_pos) + v_pos ^ v_pos) | match_bits
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = diag_zero & v_pos
        distance += bool(h_pos & last_bit) - bool(h_neg & last_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = diag_zero & h_pos << 1 & full_mask
        if distance < best[0]:
            best = distance, end
    return best


class PieceIndex:
    """A sorted index of piece hashes for one block of benchmark items."""

    def __init__(
        self, items: pa.Table, error_rate: float, min_words: int, min_chars: int
    ):
        texts = items["text"].combine_chunks()
        words = _tokenize(texts)
        self.item_ids = items["item_id"].combine_chunks()
        self.words = words.hashes
        self.offsets = words.offsets
        expanded_vocab = pc.replace_substring_regex(
            words.vocabulary, r"\p{Han}", "x" * _IDEOGRAPH_CHARS
        )
        n_chars = sum_segments(
            pc.utf8_length(expanded_vocab).to_numpy()[words.ids], words.offsets
        )
        self.sizes = words.sizes
        self.stands_alone = (split_normalised_words(texts).sizes < min_words) & (
            n_chars < min_chars
        )
        exact_only = self.stands_alone | (self.sizes < min_words)
        self.budget = np.where(
            exact_only, 0, np.floor(self.sizes * error_rate + 1e-9)
        ).astype(np.int64)

        item_idx, piece_idx = expand_counts(
            np.where(self.sizes > 0, self.budget + 1, 0)
        )
        start, end = (
            self.sizes[item_idx] * (piece_idx + step) // (self.budget[item_idx] + 1)
            for step in (0, 1)
        )
        self.lengths = np.unique(end - start).tolist()
        hashes = np.zeros(len(item_idx), np.uint64)
        for length in self.lengths:
            length_mask = end - start == length
            hashes[length_mask] = words.ngrams(length)[
                (self.offsets[item_idx] + end - 1)[length_mask]
            ]
        order = np.argsort(hashes)
        self.pieces = hashes[order]
        self.item_of_piece = item_idx[order]
        self.end_of_piece = end[order]
        self.sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self.sieve[hashes >> 64 - _PREFILTER_BITS] = True

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of matches for each text."""
        words = _tokenize(texts)
        matches = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), hits in groupby(
            self._hits(words).tolist(), lambda hit: hit[:2]
        ):
            pattern = self.words[
                self.offsets[item_idx] : self.offsets[item_idx + 1]
            ].tolist()
            tokens = words.hashes[words.offsets[text_idx] : words.offsets[text_idx + 1]]
            max_edits = int(self.budget[item_idx])
            candidates = []
            for low, high in _merge_windows(
                [start for *_, start in hits], max_edits, len(pattern) + max_edits
            ):
                distance, end = myers_distance(pattern, tokens[low:high].tolist())
                candidates.append((distance, low + end))
            if min(candidates)[0] <= max_edits:
                matches[text_idx].append(
                    (self.item_ids[item_idx].as_py(), *min(candidates))
                )
        return pa.array(matches, _MATCHES_ARROW_TYPE)

    def _hits(self, words: HashedWords) -> np.ndarray:
        """Return sorted, distinct (text index, item index, implied item start) rows for the exact piece matches."""
        hits = [np.zeros((0, 3), np.int64)]
        for length in self.lengths:
            ngrams = words.ngrams(length)
            word_idx = np.flatnonzero(self.sieve[ngrams >> 64 - _PREFILTER_BITS])
            left, right = (
                np.searchsorted(self.pieces, ngrams[word_idx], side)
                for side in ("left", "right")
            )
            hit_idx, offset = expand_counts(right - left)
            word_idx, piece_idx = word_idx[hit_idx], left[hit_idx] + offset
            text_idx = words.owner[word_idx]
            item_idx = self.item_of_piece[piece_idx]
            eligible = ~self.stands_alone[item_idx] | (
                words.sizes[text_idx] == self.sizes[item_idx]
            )
            hits.append(
                np.column_stack(
                    [
                        text_idx,
                        item_idx,
                        words.position[word_idx] + 1 - self.end_of_piece[piece_idx],
                    ]
                )[eligible]
            )
        return np.unique(np.concatenate(hits), axis=0)


def _merge_windows(
    starts: list[int], before: int, after: int
) -> Iterator[tuple[int, int]]:
    """Yield the windows around sorted start offsets, merging overlaps so that no word is verified twice."""
    low, high = starts[0] - before, starts[0] + after
    for start in starts:
        if start - before > high:
            yield max(low, 0), high
            low = start - before
        high = start + after
    yield max(low, 0), high
