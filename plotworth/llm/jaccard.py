"""An exact Jaccard self-join on word shingles, as a blocked product of the incidence matrix with its transpose.

The matrix has one row per deduplicated document and one column per shingle; the product holds all pairwise
overlaps. At threshold t, a row of size n needs an overlap of ceil(t n), which prunes most of the product:

1. Singleton filter: a column with one entry adds to no overlap. A row left with too few columns cannot link.
2. Prefix filter: with the rarest columns first, two linked rows share one of their first n - ceil(t n) + 1.
3. Length filter: the sizes of two linked rows are within a factor t of each other.

Rows that share prefix columns are grouped into blocks of bounded size. Only the tiles of the product
that pass filters 2 and 3 are computed, each in one task and with only its candidate rows.
A tile returns one row per input row, so pairs in a large near-duplicate group are counted, not materialized.

When only the groups are needed, counting those pairs is skipped too. Each block of a large group is first multiplied
with its parent in a tree. The rows this connects form a cluster (the `crowd` column), whose internal tiles are pruned.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotworth.functions.batches import nest, unnest
from plotworth.llm.blocks import Blocks
from plotworth.llm.components import (
    TILE_SUMMARY_SCHEMA,
    connected_components,
    summarise_tile,
)
from plotworth.llm.words import (
    combine_hashes,
    count_index_pairs,
    factorize_hashes,
    find_run_offsets,
    prefix_sums,
    split_words,
    sum_segments,
)
from plotworth.staging import (
    checkpointed,
    prepare_lookup,
    materialize_with_metrics,
    stage_with_cleanup,
    with_merge_hint,
)

# Target rows and entries per matrix block, and the number of columns multiplied in each step of a tile.
BLOCK_ROWS = 512
BLOCK_ENTRIES = 1 << 19
STEP_COLUMNS = 4096
# Number of children per block in the tree that connects a large group.
FAN_OUT = 16
# Up to this many blocks per anchor, multiplying all pairs is cheaper than a second pass. Does not affect results.
DIRECT_PARTS = 16

_ROWS_SCHEMA = (
    "doc_id bigint, size bigint, digest binary, columns array<bigint>, n_leading int"
)
# A cluster is identified by its smallest row ID; this sentinel marks unclustered rows.
_NO_CLUSTER = -1


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link the documents (doc_id, text) whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than `shingle_words` is a single
    shingle; a null or blank text has none and is never linked. The threshold is applied with integer arithmetic.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest doc_id in the connected component),
    n_links (other directly linked rows, including duplicate texts and rows) and kept (doc_id equals component_id).
    Linked rows that share a doc_id share a component. A row with a null doc_id is never linked and always kept.
    Other columns are ignored.
    """
    return _similarity_join(
        docs, shingle_words, threshold, block_rows, _GramMatrix.all_links
    )


def jaccard_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the result of `jaccard_join` with a `linked` flag (n_links > 0) in place of the link counts.

    The components are still exact, but a group of mutually similar documents takes only linear work.
    Only the result is left in the shared directory, so a job can call this repeatedly.
    """
    joined = stage_with_cleanup(
        partial(
            _similarity_join,
            docs,
            shingle_words,
            threshold,
            block_rows,
            _GramMatrix.spanning_links,
        )
    )
    return joined.withColumn("linked", F.col("n_links") > 0).drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row with the smallest doc_id from each `jaccard_groups` component, preserving all columns.

    Rows that share a doc_id count as one document: if any is a near duplicate of another document, all are dropped,
    and if they duplicate each other, one is kept. Rows without links, text or doc_id pass through unchanged.
    """
    linked = jaccard_groups(docs, shingle_words, threshold).filter("linked")
    keep_flags = linked.groupBy("doc_id").agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    keep_flags, metrics = materialize_with_metrics(
        keep_flags.filter("NOT kept OR n_rows > 1"), n_repeated=F.count_if("kept")
    )
    deduplicated = docs.join(
        prepare_lookup(keep_flags.select("doc_id")), "doc_id", "left_anti"
    )
    if metrics["n_repeated"]:
        duplicate_rows = docs.join(
            prepare_lookup(keep_flags.filter("kept").select("doc_id")),
            "doc_id",
            "left_semi",
        )
        deduplicated = deduplicated.union(duplicate_rows.dropDuplicates(["doc_id"]))
    return deduplicated.to(docs.schema)


def _similarity_join(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    block_rows: int,
    links_of: Callable[[_GramMatrix], DataFrame],
) -> DataFrame:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and a shingle needs at least one word"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    blocks = Blocks(docs.select(F.col("doc_id").cast("bigint"), "text"))
    doc_freqs = blocks.corpus_counts(partial(_document_frequencies, shingle_words))
    rows = checkpointed(
        blocks.with_counts(
            [doc_freqs],
            partial(_build_matrix_rows, shingle_words, min_similarity),
            _ROWS_SCHEMA,
        )
    )

    matrix = _deduplicate_rows(rows.filter("n_leading > 0"))
    links = links_of(_GramMatrix(matrix, min_similarity, block_rows)).drop("row")

    duplicate_links = matrix.select(
        "digest", "node", (F.col("copies") - 1).alias("n_links")
    )
    link_counts = (
        duplicate_links.unionByName(links.drop("root"))
        .groupBy("digest", "node")
        .agg(F.sum("n_links").alias("n_links"))
    )
    link_counts = link_counts.join(
        prepare_lookup(connected_components(links)), "node", "left"
    )
    component_id = F.coalesce("root", "node", "doc_id")
    return (
        rows.select("doc_id", "size", "digest")
        .join(prepare_lookup(link_counts), "digest", "left")
        .select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            component_id.alias("component_id"),
            F.zeroifnull("n_links").alias("n_links"),
            component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        )
    )


def _build_incidence_matrix(
    shingle_words: int, docs: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct shingles and the row and column indices of its incidence matrix entries."""
    words = split_words(pc.ascii_lower(docs["text"]))
    is_complete = (
        words.position + 1 >= np.minimum(words.sizes, shingle_words)[words.owner]
    )
    shingles, column = factorize_hashes(words.ngrams(shingle_words)[is_complete])
    return shingles, *count_index_pairs(words.owner[is_complete], column)[:2]


def _document_frequencies(
    shingle_words: int, docs: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    shingles, _, column = _build_incidence_matrix(shingle_words, docs)
    return shingles, np.bincount(column)


def _build_matrix_rows(
    shingle_words: int,
    least: Fraction,
    _: pa.Scalar,
    docs: pa.RecordBatch,
    holders: np.ndarray,
) -> pa.Table:
    """Return each document's shingle count and, if it can link, its shared columns (rarest first) and a digest.

    Documents with the same digest link to each other and have identical overlaps with all other documents. They
    are duplicates, or differ only in a few shingles that no other document contains, such as a timestamp.
    """
    shingles, row, column = _build_incidence_matrix(shingle_words, docs)
    size = np.bincount(row, minlength=len(docs))
    is_shared = holders[column] > 1
    n_shared, (p, q) = (
        np.bincount(row[is_shared], minlength=len(docs)),
        least.as_integer_ratio(),
    )
    prefix_length = n_shared - (size * p + q - 1) // q + 1
    can_link = (
        (size > 0)
        & (prefix_length > 0)
        & docs["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    )

    can_ignore_singletons = n_shared * q >= (2 * size - n_shared) * p
    entries = np.where(can_ignore_singletons[row] & ~is_shared, 1, shingles[column])
    hash_sums = [
        sum_segments(hashes, prefix_sums(size))
        for hashes in (entries, combine_hashes(entries, entries >> 32))
    ]
    digest = pa.array(
        np.column_stack(hash_sums).view("S16").ravel(), pa.binary(16), mask=~can_link
    )
    row, column = (index[is_shared & can_link[row]] for index in (row, column))
    order = np.lexsort((holders[column], row))
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "size": size,
            "digest": digest.cast(pa.binary()),
            "columns": nest(
                row, pa.array(shingles[column[order]].view(np.int64)), len(docs)
            ),
            "n_leading": np.where(can_link, prefix_length, 0).astype(np.int32),
        }
    )


def _deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate by digest, adding a unique `row` ID, the smallest doc_id as `node` and the count as `copies`."""
    first_values = (
        F.first(name).alias(name) for name in ("size", "columns", "n_leading")
    )
    distinct_rows = rows.groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies"), *first_values
    )
    return checkpointed(
        distinct_rows.withColumn("row", F.monotonically_increasing_id())
    )


class _GramMatrix:
    """The product of a `_deduplicate_rows` matrix with its transpose. Links are summarised per tile and row."""

    def __init__(self, matrix: DataFrame, least: Fraction, block_rows: int):
        self.matrix = matrix
        self.least = least
        self.block_rows = block_rows
        prefixes = matrix.select(
            "row",
            "size",
            F.explode(F.slice("columns", 1, F.col("n_leading"))).alias("column"),
        )
        anchors = prefixes.groupBy("column").agg(
            F.min("row").alias("anchor"), F.count("*").alias("n_rows")
        )
        self.leading = checkpointed(
            prefixes.join(
                prepare_lookup(anchors.filter("n_rows > 1").drop("n_rows")), "column"
            )
        )
        # Rows are grouped by anchor: the smallest row ID with which they share a prefix column.
        rows = self.leading.groupBy("row", "size").agg(F.min("anchor").alias("anchor"))
        self.rows = checkpointed(rows).withColumn(
            "crowd", F.lit(_NO_CLUSTER).cast("bigint")
        )

    def all_links(self) -> DataFrame:
        """Compute every link exactly once."""
        return self._links_in(self._open_tiles(self._blocks(self.rows)))

    def spanning_links(self) -> DataFrame:
        """Compute enough links to preserve the connected components; some may be counted twice."""
        blocks, metrics = materialize_with_metrics(
            self._blocks(self.rows), n_parts=F.max("n_parts")
        )
        if (metrics["n_parts"] or 1) <= DIRECT_PARTS:
            return self._links_in(self._open_tiles(blocks))
        split_blocks = blocks.filter("n_parts > 1")
        # A group can span several anchors, so connect their trees through the root blocks.
        tree_links = self._links_in(
            _assign_tree_tiles(split_blocks).union(
                self._open_tiles(split_blocks.filter("block.part = 0"))
            )
        )
        members = (
            tree_links.filter("n_links > 0")
            .groupBy("row", "digest", "node")
            .agg(F.sum("n_links").alias("n_links"))
        )
        members = members.join(
            prepare_lookup(connected_components(tree_links)), "node", "left"
        )
        members = checkpointed(members.withColumn("root", F.coalesce("root", "node")))
        blocks = self._blocks(self._in_crowds(members))
        return members.unionByName(
            self._links_in(self._open_tiles(blocks, close_crowds=True))
        )

    def _in_crowds(self, members: DataFrame) -> DataFrame:
        """Regroup the rows: `members` (row, root) with the same root form a cluster if they exceed one block."""
        clusters = members.groupBy("root").agg(
            F.min("row").alias("crowd"), F.count("*").alias("n_rows")
        )
        members = members.join(
            prepare_lookup(clusters.filter(F.col("n_rows") > self.block_rows)), "root"
        )
        rows = self.rows.drop("crowd").join(
            with_merge_hint(members.select("row", "crowd")), "row", "left"
        )
        return checkpointed(
            rows.withColumn("anchor", F.coalesce("crowd", "anchor")).fillna(
                {"crowd": _NO_CLUSTER}
            )
        )

    def _blocks(self, rows: DataFrame) -> DataFrame:
        """Hash-partition each anchor's rows and return (row, block, n_parts); n_parts is null for a single block."""
        group_keys = ["crowd", "anchor"]
        n_parts = F.ceil(
            F.greatest(F.count("*") / self.block_rows, F.sum("size") / BLOCK_ENTRIES)
        )
        oversized_groups = prepare_lookup(
            rows.groupBy(group_keys).agg(n_parts.alias("n_parts")).filter("n_parts > 1")
        )
        block = F.struct(
            *group_keys,
            F.zeroifnull(F.pmod(F.xxhash64("row"), F.col("n_parts"))).alias("part"),
        )
        return rows.join(oversized_groups, group_keys, "left").select(
            "row", block.alias("block"), "n_parts"
        )

    def _open_tiles(self, blocks: DataFrame, close_crowds: bool = False) -> DataFrame:
        """Assign each row to the tiles where it may have a match; `close_crowds` prunes intra-cluster tiles."""
        prefixes = self.leading.drop("anchor").join(
            with_merge_hint(blocks.select("row", "block")), "row"
        )
        prefixes = checkpointed(prefixes).withColumn("crowd", F.col("block.crowd"))
        join_keys = ["column"]
        size_ranges = prefixes.groupBy("column", F.col("block").alias("other"))
        size_ranges = size_ranges.agg(
            F.min("size").alias("smallest"), F.max("size").alias("largest")
        )
        if close_crowds:
            # Filter per cluster before the join, so a row is never paired with blocks from its own cluster.
            join_keys = ["column", "crowd"]
            size_ranges = size_ranges.join(
                prepare_lookup(prefixes.select(join_keys).distinct()), "column"
            )
            size_ranges = size_ranges.filter(
                (F.col("crowd") == _NO_CLUSTER)
                | (F.col("crowd") != F.col("other.crowd"))
            )
        p, q = self.least.as_integer_ratio()
        length_filter = f"size * {q} >= smallest * {p} AND largest * {q} >= size * {p}"
        return _assign_tiles(
            prefixes.join(prepare_lookup(size_ranges), join_keys).filter(length_filter)
        ).distinct()

    def _links_in(self, tiles: DataFrame) -> DataFrame:
        min_similarity = self.least
        output_schema = f"{TILE_SUMMARY_SCHEMA}, row bigint, digest binary"
        rows_by_tile = tiles.join(with_merge_hint(self.matrix), "row").groupBy("tile")
        return checkpointed(
            rows_by_tile.applyInArrow(
                lambda tile: _multiply_tile(min_similarity, tile), output_schema
            )
        )


def _assign_tiles(block_pairs: DataFrame) -> DataFrame:
    """Return (row, tile, on_left, on_right) for each row of a `block` paired with an `other` block."""
    return block_pairs.selectExpr(
        "row",
        "struct(least(block, other) AS left, greatest(block, other) AS right) AS tile",
        "block <= other AS on_left",
        "block >= other AS on_right",
    )


def _assign_tree_tiles(blocks: DataFrame) -> DataFrame:
    """Assign rows to the tiles that pair each of an anchor's blocks with its parent, about two per row on average."""
    part = F.col("block.part")
    adjacent_parts = F.array_append(
        F.sequence(part * FAN_OUT + 1, (part + 1) * FAN_OUT),
        F.floor((part - 1) / FAN_OUT),
    )
    block_pairs = blocks.withColumn("kin", F.explode(adjacent_parts)).filter(
        "kin BETWEEN 0 AND n_parts - 1"
    )
    return _assign_tiles(
        block_pairs.withColumn("other", F.col("block").withField("part", F.col("kin")))
    )


def _multiply_tile(least: Fraction, tile: pa.Table) -> pa.Table:
    """Compute one tile of the product and reduce it to link counts and component roots."""
    size, on_left, on_right = (
        tile[name].to_numpy() for name in ("size", "on_left", "on_right")
    )
    overlap = _count_overlaps(
        *unnest(tile["columns"].combine_chunks()), on_left, on_right
    )
    union = size[on_left, None] + size[on_right] - overlap
    is_linked = overlap * least.denominator >= union * least.numerator
    side_indices = np.flatnonzero(on_left), np.flatnonzero(on_right)
    summary = summarise_tile(
        tile["node"].to_numpy(), tile["copies"].to_numpy(), *side_indices, is_linked
    )
    return summary.append_column("row", tile["row"]).append_column(
        "digest", tile["digest"]
    )


def _count_overlaps(
    row: np.ndarray, shingles: pa.Array, on_left: np.ndarray, on_right: np.ndarray
) -> np.ndarray:
    """Count the columns that each left row shares with each right row, accumulating over chunks of columns."""
    order = np.argsort(shingles.to_numpy())
    run_offsets = find_run_offsets(shingles.to_numpy()[order])
    overlap = np.zeros((on_left.sum(), on_right.sum()), np.int64)
    for start in range(0, len(run_offsets) - 1, STEP_COLUMNS):
        bounds = run_offsets[start : start + STEP_COLUMNS + 1]
        chunk = np.zeros((len(on_left), len(bounds) - 1), np.float32)
        chunk[
            row[order[bounds[0] : bounds[-1]]],
            np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)),
        ] = 1
        overlap += (chunk[on_left] @ chunk[on_right].T).astype(np.int64)
    return overlap
