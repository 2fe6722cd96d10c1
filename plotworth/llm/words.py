"""Tokenize an Arrow batch of texts into words and word n-grams, stored as flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from plotworth.session import ship_package

# Approximate bytes of text processed at a time in Python, regardless of Spark's batch size.
SLICE_BYTES = 2 << 20

# Keeps word bytes (ASCII letters, digits and all non-ASCII bytes) and maps the rest to spaces.
_WORD_BYTE_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)
_NON_WHITESPACE_TABLE = bytes(not bytes([code]).isspace() for code in range(256))
# Spans up to this length use vectorised hashing in 8-byte chunks. Longer spans are rare and hashed individually.
_SHORT_SPAN_BYTES = 32
# The multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_A, _MIX_B = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


@dataclass(frozen=True)
class HashedWords:
    """Flattened 64-bit word hashes for a batch of texts. Text i maps to `hashes[offsets[i]:offsets[i + 1]]`."""

    offsets: np.ndarray
    hashes: np.ndarray

    @cached_property
    def sizes(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    @cached_property
    def position(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self.hashes)) - self.offsets[self.owner]

    def ngrams(self, n: int) -> np.ndarray:
        """Hash the n-gram ending at each word. N-grams are truncated at the start of a text."""
        ngram_hashes = self.hashes
        starts = self.offsets[:-1][self.sizes > 0]
        for _ in range(n - 1):
            ngram_hashes = combine_hashes(np.roll(ngram_hashes, 1), self.hashes)
            ngram_hashes[starts] = self.hashes[starts]
        return ngram_hashes


@dataclass(frozen=True)
class RawWords(HashedWords):
    """Hashed words with their starting byte offsets in the concatenated text buffer."""

    content: bytes
    starts: np.ndarray

    def containing(self, characters: bytes) -> np.ndarray:
        """Return a mask of the words that contain any of the given non-whitespace ASCII characters."""
        byte_mask = np.frombuffer(
            self.content.translate(bytes(code in characters for code in range(256))),
            bool,
        )
        word_mask = np.zeros(len(self.starts), bool)
        word_mask[
            np.searchsorted(self.starts, np.flatnonzero(byte_mask), "right") - 1
        ] = True
        return word_mask


@dataclass(frozen=True)
class NormalisedWords(HashedWords):
    """Hashed words that are also dictionary-encoded as `ids` into a `vocabulary`."""

    ids: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> RawWords:
    """Split texts on ASCII whitespace without normalising. Null texts produce no words."""
    offsets, content = get_text_buffers(texts)
    is_word_byte = np.frombuffer(content.translate(_NON_WHITESPACE_TABLE), bool)
    is_boundary = np.ones(len(content) + 1, bool)
    np.not_equal(is_word_byte[1:], is_word_byte[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_spans = np.flatnonzero(is_word_byte[boundaries[:-1]])
    starts = boundaries[word_spans]
    return RawWords(
        np.searchsorted(starts, offsets),
        _hash_spans(content, starts, boundaries[word_spans + 1]),
        content,
        starts,
    )


def split_normalised_words(texts: pa.Array) -> NormalisedWords:
    """Split texts into lowercase alphanumeric words, stripping punctuation. Null texts produce no words."""
    offsets, content = get_text_buffers(texts)
    delimited = pa.StringArray.from_buffers(
        len(texts), *map(pa.py_buffer, (offsets, content.translate(_WORD_BYTE_TABLE)))
    )
    tokens = pc.ascii_split_whitespace(delimited)
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = pc.replace_substring_regex(
        pc.utf8_lower(encoded.dictionary), r"[^\pL\pM\pN]", ""
    )
    is_nonempty = (pc.binary_length(vocabulary).to_numpy() > 0)[
        encoded.indices.to_numpy()
    ]
    ids = encoded.indices.to_numpy()[is_nonempty]
    return NormalisedWords(
        prefix_sums(is_nonempty)[tokens.offsets.to_numpy()],
        hash_strings(vocabulary)[ids],
        ids,
        vocabulary,
    )


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, bytes]:
    """Return the byte offsets and concatenated UTF-8 bytes of the texts. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.string())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return offsets - offsets[0], content[offsets[0] : offsets[-1]].to_pybytes()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string. Nulls are treated as empty."""
    offsets, content = get_text_buffers(strings)
    return _hash_spans(content, offsets[:-1], offsets[1:])


def _hash_spans(content: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    uint64_windows = np.ndarray(len(content) + 1, "<u8", content + bytes(8), strides=1)
    lengths = ends - starts

    def read_chunk(spans: np.ndarray | slice, offset: int) -> np.ndarray:
        excess_bits = 8 * np.maximum(offset + 8 - lengths[spans], 0)
        return uint64_windows[starts[spans] + offset] << excess_bits.astype(np.uint64)

    hashes = combine_hashes(lengths + 1, read_chunk(slice(None), 0))
    remaining = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_SPAN_BYTES, 8):
        hashes[remaining] = combine_hashes(
            hashes[remaining], read_chunk(remaining, offset)
        )
        remaining = remaining[lengths[remaining] > offset + 8]
    for span in remaining.tolist():
        hashes[span] = xxhash.xxh3_64_intdigest(content[starts[span] : ends[span]])
    return hashes


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of integers."""
    mixed = first.astype(np.uint64, copy=False) * _GOLDEN + second.astype(
        np.uint64, copy=False
    )
    for shift, factor in ((30, _MIX_A), (27, _MIX_B)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= factor
    return mixed ^ (mixed >> np.uint64(31))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return cumulative sums with a leading zero. Sums of hashes wrap around on overflow."""
    return np.cumulative_sum(values, include_initial=True)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values between each pair of consecutive offsets."""
    return np.diff(prefix_sums(values)[offsets])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index i repeated `counts[i]` times, and the zero-based position of each repeat."""
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) - prefix_sums(counts)[index]


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Argsort hashes faster than `np.argsort` by packing their indices into the low bits before a plain sort."""
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and each input hash's index into them."""
    order = argsort_hashes(hashes)
    run_offsets = find_run_offsets(hashes[order])
    inverse = np.empty(len(hashes), np.int64)
    inverse[order] = np.repeat(np.arange(len(run_offsets) - 1), np.diff(run_offsets))
    return hashes[order[run_offsets[:-1]]], inverse


def count_index_pairs(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, column) index pairs in ascending order, with their counts."""
    packed_pairs = np.sort(rows.astype(np.int64) << 32 | columns)
    run_offsets = find_run_offsets(packed_pairs)
    distinct = packed_pairs[run_offsets[:-1]]
    return distinct >> 32, distinct & 0xFFFFFFFF, np.diff(run_offsets)


def iter_text_slices(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over slices of about `n_bytes` each. Texts are never split, so a long text makes its slice larger."""
    starts = prefix_sums(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    bounds = find_run_offsets(starts // n_bytes).tolist()
    return map(slice, bounds, bounds[1:])


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Spark reuses workers, which would otherwise stay at peak memory usage."""
    for pool in pa.default_memory_pool(), pa.system_memory_pool():
        pool.release_unused()


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, one slice at a time. Invalid UTF-8 bytes are replaced."""

    def process_batch(texts: pa.Array) -> pa.Array:
        release_memory()
        return pa.concat_arrays(
            [func(texts[text_slice]) for text_slice in iter_text_slices(texts)]
        )

    ship_package(SparkSession.active())
    # Mark the UDF nondeterministic so the optimiser does not evaluate it twice when its result is filtered on.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(
        F.make_valid_utf8(text)
    )
