"""Count keys, such as n-grams, across a corpus and join the counts back to the documents.

One row per word would shuffle ten times the corpus size and cause skew on frequent words. Instead,
documents are packed into blocks of a few megabytes. Each block is exploded into its distinct keys,
which are shuffled as one row per hash shard. The shards are aggregated into a count table, the table
is joined to the exploded keys, and the counts are regrouped by block. Even a hot key is shuffled only
once per block, and a task holds one block or one shard at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plotworth.llm.words import (
    argsort_hashes,
    release_memory,
    find_run_offsets,
    prefix_sums,
    iter_text_slices,
    sum_segments,
)
from plotworth.session import ship_package
from plotworth.staging import checkpointed, materialize_with_metrics

BLOCK_BYTES = 2 << 20
# Bytes of input text per shard. A shard holds about one key per word of that text.
SHARD_BYTES = 6 << 20
# The high bits of a hash select its shard; this many low bytes identify the key within the shard.
# Hash collisions within a shard affect about one in 250 million keys.
KEY_BYTES = 6
# Nearly all counts fit in one byte. This sentinel marks a count stored in `large_counts` instead.
_COUNT_OVERFLOW = 255

_COUNTS_SCHEMA = "counts binary, large_counts array<bigint>"
_EXPLODED_SCHEMA = f"shard int, block bigint, keys binary, {_COUNTS_SCHEMA}"
_COUNT_TABLE_SCHEMA = f"shard int, keys binary, {_COUNTS_SCHEMA}"
_JOINED_SCHEMA = f"block bigint, shard int, {_COUNTS_SCHEMA}"

# Maps a block's rows to its distinct 64-bit keys, sorted ascending, and their block-local counts.
KeyExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


class Blocks:
    """A DataFrame with a `text` column, packed into numbered blocks in the shared directory."""

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        spark = docs.sparkSession
        ship_package(spark)
        packed = docs.mapInArrow(
            partial(_pack_blocks, block_bytes), "n_bytes bigint, rows binary"
        )
        packed, metrics = materialize_with_metrics(
            packed.withColumn("block", F.monotonically_increasing_id()),
            n_bytes=F.sum("n_bytes"),
        )
        self.table = packed.select("block", "rows")
        # Use several shards per partition so that hash partitioning distributes them evenly.
        min_shards = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.n_shards = max(min_shards, (metrics["n_bytes"] or 0) // SHARD_BYTES)

    def explode(self, keys_of: KeyExtractor) -> DataFrame:
        """Return each block's keys and local counts, as one row per block and shard."""
        return self.table.mapInArrow(
            partial(_explode_to_shards, keys_of, self.n_shards), _EXPLODED_SCHEMA
        )

    def corpus_counts(self, keys_of: KeyExtractor) -> DataFrame:
        """Return the corpus-wide count of every key in each block, for use with `with_counts`."""
        exploded = self.explode(keys_of)
        return checkpointed(join_counts(exploded, build_count_table(exploded)))

    def with_counts(
        self, counts: Sequence[DataFrame], finish: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Call `finish(block, rows, *arrays)` on each block, with one key-ordered array per DataFrame in `counts`."""
        tagged = (df.withColumn("kind", F.lit(kind)) for kind, df in enumerate(counts))
        return self.apply(
            reduce(DataFrame.union, tagged),
            partial(_apply_with_counts, finish, len(counts)),
            schema,
        )

    def apply(
        self,
        notes: DataFrame,
        finish: Callable[..., pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup the blocks with `notes` on the `block` column and call `finish(block, rows, notes)` per group."""

        def process_block(packed: pa.Table, block_notes: pa.Table) -> pa.Table:
            return finish(
                packed["block"][0], _unpack_block(packed["rows"][0]), block_notes
            )

        return (
            self.table.groupBy("block")
            .cogroup(notes.groupBy("block"))
            .applyInArrow(process_block, schema)
        )


def build_count_table(exploded: DataFrame) -> DataFrame:
    """Return, per shard, the keys that occur in multiple blocks, sorted ascending, with their total counts."""
    return exploded.groupBy("shard").applyInArrow(
        _sum_shard_counts, _COUNT_TABLE_SCHEMA
    )


def join_counts(exploded: DataFrame, table: DataFrame) -> DataFrame:
    """Replace local counts with totals from `table`. Unmatched keys occur in one block and keep their local count."""
    return (
        exploded.groupBy("shard")
        .cogroup(table.groupBy("shard"))
        .applyInArrow(_lookup_counts, _JOINED_SCHEMA)
    )


def _pack_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        release_memory()
        for row_slice in iter_text_slices(batch["text"], block_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
                stream.write_batch(batch[row_slice])
            yield pa.record_batch(
                {
                    "n_bytes": [batch["text"][row_slice].nbytes],
                    "rows": [sink.getvalue().to_pybytes()],
                }
            )


def _unpack_block(rows: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        rows.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _explode_to_shards(
    keys_of: KeyExtractor, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, rows in zip(batch["block"], batch["rows"]):
            keys, counts = keys_of(_unpack_block(rows))
            shard = ((keys >> 32) * n_shards >> 32).astype(np.int32)
            offsets = find_run_offsets(shard).astype(np.int32)
            yield pa.record_batch(
                {
                    "shard": shard[offsets[:-1]],
                    "block": pa.repeat(block, len(offsets) - 1),
                    "keys": _write_keys(offsets, keys),
                    **_write_counts(offsets, counts),
                }
            )


def _sum_shard_counts(shard: pa.Table) -> pa.Table:
    keys = _read_keys(shard)
    order = argsort_hashes(keys << 64 - 8 * KEY_BYTES)
    run_offsets = find_run_offsets(keys[order])
    in_multiple_blocks = np.diff(run_offsets) > 1
    offsets = np.array([0, in_multiple_blocks.sum()], np.int32)
    return pa.table(
        {
            "shard": shard["shard"][:1],
            "keys": _write_keys(
                offsets, keys[order[run_offsets[:-1][in_multiple_blocks]]]
            ),
            **_write_counts(
                offsets,
                sum_segments(_read_counts(shard)[order], run_offsets)[
                    in_multiple_blocks
                ],
            ),
        }
    )


def _lookup_counts(shard: pa.Table, table: pa.Table) -> pa.Table:
    match_idx = pc.index_in(_read_keys(shard), pa.array(_read_keys(table)))
    counts = pc.coalesce(
        pc.take(_read_counts(table), match_idx), pa.array(_read_counts(shard))
    )
    offsets = prefix_sums(pc.binary_length(shard["counts"]).to_numpy()).astype(np.int32)
    return pa.table(
        {
            "block": shard["block"],
            "shard": shard["shard"],
            **_write_counts(offsets, counts.to_numpy()),
        }
    )


def _apply_with_counts(
    finish: Callable,
    n_kinds: int,
    block: pa.Scalar,
    rows: pa.RecordBatch,
    notes: pa.Table,
) -> pa.Table:
    counts_by_kind = (
        notes.filter(pc.equal(notes["kind"], kind)).sort_by("shard")
        for kind in range(n_kinds)
    )
    return finish(block, rows, *map(_read_counts, counts_by_kind))


def _to_binary_array(offsets: np.ndarray, data: bytes) -> pa.Array:
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _write_keys(offsets: np.ndarray, keys: np.ndarray) -> pa.Array:
    low_bytes = (
        keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].tobytes()
    )
    return _to_binary_array(offsets * KEY_BYTES, low_bytes)


def _read_keys(rows: pa.Table) -> np.ndarray:
    low_bytes = np.frombuffer(b"".join(rows["keys"].to_numpy()), np.uint8).reshape(
        -1, KEY_BYTES
    )
    keys = np.zeros((len(low_bytes), 8), np.uint8)
    keys[:, :KEY_BYTES] = low_bytes
    return keys.view("<u8").ravel()


def _write_counts(offsets: np.ndarray, counts: np.ndarray) -> dict[str, pa.Array]:
    large_idx = np.flatnonzero(counts >= _COUNT_OVERFLOW)
    return {
        "counts": _to_binary_array(
            offsets, np.minimum(counts, _COUNT_OVERFLOW).astype(np.uint8).tobytes()
        ),
        "large_counts": pa.ListArray.from_arrays(
            np.searchsorted(large_idx, offsets).astype(np.int32), counts[large_idx]
        ),
    }


def _read_counts(rows: pa.Table) -> np.ndarray:
    counts = np.frombuffer(b"".join(rows["counts"].to_numpy()), np.uint8).astype(
        np.int64
    )
    counts[counts == _COUNT_OVERFLOW] = pc.list_flatten(rows["large_counts"]).to_numpy()
    return counts
