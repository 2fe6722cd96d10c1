"""Identify languages by cross-parsing (Ziv and Merhav, 1993).

Each language has a reference text, stored as a suffix automaton. A document is greedily split into the longest
phrases that occur in the reference: the matching language needs few phrases, while others need many. Encoding
a phrase costs log2(reference length) bits, which normalizes for references of different lengths. The language
with the fewest bits per byte is predicted.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plotworth.llm.words import (
    expand_counts,
    apply_text_udf,
    prefix_sums,
    get_text_buffers,
)
from plotworth.staging import checkpointed, prepare_lookup

UNDETERMINED = "und"
# Parsing is vectorized over chunks of this many bytes, so a phrase also ends at a chunk boundary.
CHUNK_BYTES = 256
# References are built from excerpts of up to this many characters, so that they sample many documents.
EXCERPT_CHARS = 120

# Translation table that maps every non-letter ASCII character to a space.
_LETTER_BYTES = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, bits_per_byte: double>"


def fit_references(
    docs: DataFrame,
    max_documents: int = 500,
    bytes_per_language: int = 96 << 10,
    total_bytes: int = 512 << 10,
) -> dict[str, bytes]:
    """Build a reference text per language from the labelled documents (text, lang) that contain a letter.

    Up to `max_documents` distinct texts per language are sampled by hash. Their excerpts are capped at
    `bytes_per_language` for each language and at `total_bytes` across all languages.
    """
    labelled = docs.select("lang", F.make_valid_utf8("text").alias("text")).dropna()
    labelled = labelled.filter(F.col("text").rlike(r"\p{L}")).withColumn(
        "draw", F.xxhash64("text")
    )
    sample_keys = checkpointed(labelled.select("lang", "draw").distinct())
    lang_counts = prepare_lookup(sample_keys.groupBy("lang").count())
    # Prefilter to the smallest hashes, so no language sends more than a few times its sample size to one task.
    candidates = sample_keys.join(lang_counts, "lang").filter(
        (F.col("draw") / 2.0**64 + 0.5) * F.col("count") <= 2 * max_documents + 50
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample_keys = prepare_lookup(
        candidates.select("lang", "draw", rank.alias("rank")).filter(
            F.col("rank") <= max_documents
        )
    )
    n_languages = lang_counts.count()
    budget = min(bytes_per_language, total_bytes // max(n_languages, 1))
    if budget < 4 * EXCERPT_CHARS + 1:
        raise ValueError(
            f"{n_languages} languages leave only {budget} bytes of reference text for each"
        )

    excerpt = F.explode(
        F.regexp_extract_all(
            "text", F.lit(rf"\p{{L}}[^\n]{{0,{EXCERPT_CHARS - 1}}}"), 0
        )
    )
    excerpts = (
        labelled.join(sample_keys, ["lang", "draw"])
        .select("lang", "draw", excerpt.alias("excerpt"))
        .distinct()
    )
    excerpts = excerpts.groupBy("lang", "excerpt").count()
    # Take frequent excerpts first, so boilerplate shared by all languages (such as a footer) favours none of them.
    lang_window = Window.partitionBy("lang").orderBy(
        F.desc("count"), F.xxhash64("excerpt"), "excerpt"
    )
    excerpts = excerpts.withColumn(
        "n_bytes", F.sum(F.octet_length("excerpt") + 1).over(lang_window)
    )
    references = {}
    for row in sorted(
        excerpts.filter(F.col("n_bytes") <= budget)
        .select("lang", "n_bytes", "excerpt")
        .collect()
    ):
        references.setdefault(row.lang, []).append(row.excerpt)
    return {
        lang: normalize_texts(pa.array([" ".join(parts)]))[1].tobytes()
        for lang, parts in references.items()
    }


def identify_languages(docs: DataFrame, references: Mapping[str, bytes]) -> DataFrame:
    """Add lang_pred, score and bits_per_byte to every row of `docs` (text, ...), overwriting them if they exist.

    `score` is the predicted language's likelihood, normalized over all languages; ties go to the first language by
    name. Texts that are null or have no letters get `und` with score 0, as do all texts if `references` is empty.
    """
    broadcast_refs = docs.sparkSession.sparkContext.broadcast(
        dict(sorted(references.items()))
    )
    predictions = docs.withColumn(
        "lang_pred",
        apply_text_udf(
            lambda texts: _predict(broadcast_refs.value, texts),
            _PREDICTION_SCHEMA,
            "text",
        ),
    )
    return predictions.withColumns(
        {
            name: F.col("lang_pred")[name]
            for name in ("lang_pred", "score", "bits_per_byte")
        }
    )


def normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts, collapse each run of ASCII non-letters to one space, and return the offsets and bytes."""
    offsets, content = get_text_buffers(pc.utf8_lower(texts))
    content = np.frombuffer(content.translate(_LETTER_BYTES), np.uint8)
    follows_letter = np.roll(content, 1) != ord(" ")
    follows_letter[offsets[offsets < len(content)]] = False
    keep_mask = (content != ord(" ")) | follows_letter
    return prefix_sums(keep_mask)[offsets], content[keep_mask]


def build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Build the transitions of an automaton accepting the substrings of `text` from state 0 (Blumer et al., 1985)."""
    transitions = [{}]
    suffix_link = [-1]
    length = [0]
    last = 0
    for symbol in text:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        length.append(length[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol], state = last, suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[last] = transitions[state][symbol]
        if length[target] > length[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_link.append(suffix_link[target])
            length.append(length[state] + 1)
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol], state = clone, suffix_link[state]
    return transitions


class CrossParser:
    """A suffix automaton stored as a transition table, where a failed transition starts the next phrase.

    The first `width` rows represent the first byte of a phrase, so counting visits to them counts the phrases.
    Column 0 is for bytes missing from the reference, and column 1 is for padding, which leads to the last row.
    """

    def __init__(self, reference: bytes):
        transitions = build_suffix_automaton(reference)
        alphabet = sorted(set(reference))
        self.width = width = len(alphabet) + 2
        self.column = np.zeros(256, np.uint8)
        self.column[[0, *alphabet]] = range(1, width)
        table = np.tile(
            np.arange(width, dtype=np.int32), (width + len(transitions) + 1, 1)
        )
        triples = (
            (state, *edge)
            for state, edges in enumerate(transitions)
            for edge in edges.items()
        )
        state, symbol, target = np.fromiter(triples, (np.int32, 3)).T
        table[width + state, self.column[symbol]] = width + target
        table[2:width] = table[table[width, 2:]]
        table[:, 1] = len(table) - 1
        table *= width
        self.table = table.ravel()

    def count_phrases(self, matrix: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of a zero-padded byte matrix."""
        state, n_phrases = np.zeros((2, matrix.shape[1]), np.int32)
        for symbols in matrix:
            state = self.table.take(state + self.column.take(symbols))
            n_phrases += state < self.width**2
        return n_phrases


@lru_cache(maxsize=1)
def _get_parsers(references: tuple[bytes, ...]) -> list[CrossParser]:
    """Build the parsers once per Python worker, since their tables are hundreds of times larger than the texts."""
    return [CrossParser(reference) for reference in references]


def split_into_chunks(
    offsets: np.ndarray, content: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index of each chunk, and a zero-padded matrix with one chunk per column."""
    sizes = np.diff(offsets)
    text_idx, chunk_idx = expand_counts(-(-sizes // CHUNK_BYTES))
    matrix = np.zeros((len(text_idx), CHUNK_BYTES), np.uint8)
    matrix[
        np.arange(CHUNK_BYTES) < (sizes[text_idx] - chunk_idx * CHUNK_BYTES)[:, None]
    ] = content
    return text_idx, np.ascontiguousarray(matrix.T)


def _predict(references: Mapping[str, bytes], texts: pa.Array) -> pa.Array:
    offsets, content = normalize_texts(texts)
    text_idx, matrix = split_into_chunks(offsets, content)
    bits = np.zeros((max(len(references), 1), len(texts)))
    for lang_bits, parser, reference in zip(
        bits, _get_parsers(tuple(references.values())), references.values()
    ):
        lang_bits += np.bincount(
            text_idx, parser.count_phrases(matrix), len(texts)
        ) * np.log2(max(len(reference), 256))

    can_classify = pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(
        zero_copy_only=False
    ) & bool(references)
    fields = {
        "lang_pred": pa.array([UNDETERMINED, *references]).take(
            can_classify * (bits.argmin(0) + 1)
        ),
        "score": can_classify / np.exp2(bits.min(0) - bits).sum(0),
        "bits_per_byte": pa.array(
            bits.min(0) / np.maximum(np.diff(offsets), 1), mask=~can_classify
        ),
    }
    return pa.record_batch(fields).to_struct_array()
