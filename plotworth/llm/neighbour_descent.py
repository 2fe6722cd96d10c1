"""Find near-duplicate embeddings by NN-descent (Dong, Charikar and Li, 2011).

Identical vectors are deduplicated first. Each vector then keeps a short list of its nearest known neighbours.
Every round compares the vectors within each neighbourhood, since a neighbour's neighbour is likely a neighbour.
Fresh random projections add candidates, which initialises the search and helps it escape local optima.

A link is a pair whose cosine similarity meets the threshold. A list containing only links grows to hold more.
If it fills up at its maximum size, it is saturated and the vector belongs to a dense cluster. All links among
such vectors, including across clusters, are computed exactly in tiles instead of being listed, and the clusters
they connect are merged.

Recall is audited against a brute-force search for a sample of the vectors. Iteration continues until, outside
the dense clusters, the recall target is met and few new links are found.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plotworth.llm.components import (
    TILE_SUMMARY_SCHEMA,
    connected_components,
    summarise_tile,
)
from plotworth.llm.words import combine_hashes, find_run_offsets
from plotworth.session import ship_package
from plotworth.staging import (
    checkpointed,
    prepare_lookup,
    materialize_with_metrics,
    with_merge_hint,
)

# Maximum number of vectors compared at once: per candidate window, and per side of a tile.
WINDOW_SIZE = 128
TILE_SIZE = 512
# Approximate number of audited vectors compared against all others in one scan.
AUDIT_BLOCK = 4096

# Neighbour lists are ordered by rank: the cosine similarity, or for a link this value plus a random fraction.
# Preferring the closest links would let two adjacent tight clusters fill their lists internally and never connect.
_LINK_RANK = 2
# In radians; exceeds the floating-point error in the angles that decide whether two blocks are compared.
_ANGLE_TOLERANCE = 1e-5
_BLOCK_ARROW_TYPE = pa.struct({"root": pa.int64(), "part": pa.int64()})
_CANDIDATES_SCHEMA = "node bigint, neighbour bigint, rank float"
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DescentConfig:
    """Settings for the NN-descent search and its brute-force recall audit.

    The audit samples every vec_id divisible by `audit_every`, plus `audit_size` vectors chosen by hash regardless of id.
    """

    list_size: int = 6
    max_list_size: int = 24
    n_projections: int = 4
    min_recall: float = 0.98
    max_rounds: int = 12
    audit_size: int = 2000
    seed: int = 0
    audit_every: int = 100


class NearDuplicateResult(NamedTuple):
    """Per-vector results, and the mean link recall over the audited vectors that have links.

    `recall` is None if no audited vector has a link.
    """

    vectors: DataFrame
    recall: float | None


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    descent: DescentConfig = DescentConfig(),
) -> NearDuplicateResult:
    """Link vectors (vec_id, embedding, label) of equal label and dimension with cosine similarity >= `threshold`.

    Similarities are computed in double precision, and no pair below the threshold is linked. Rows with a null id
    or label are never linked, nor are vectors that are null, zero or contain a null or non-finite component.

    `vectors` has one row per input row: vec_id, n_links (other directly linked rows, including identical vectors
    and duplicate rows), component_id (the smallest vec_id in the connected component) and kept (vec_id equals
    component_id). Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    ship_package(embeddings.sparkSession)
    rows = _add_vector_keys(embeddings)
    first_values = (F.first(name).alias(name) for name in ("space", "vector"))
    vectors = rows.dropna(subset="digest").groupBy("digest")
    audited = F.bool_or(F.col("vec_id") % descent.audit_every == 0).alias("audited")
    vectors = vectors.agg(
        F.min("vec_id").alias("first_id"),
        F.count("*").alias("copies"),
        audited,
        *first_values,
    )
    vectors = checkpointed(vectors.withColumn("node", F.monotonically_increasing_id()))

    ground_truth = _brute_force_sample(vectors, threshold, descent.audit_size)
    nodes = _count_links(
        vectors, _descend(vectors, ground_truth, threshold, descent), threshold
    )
    recall = _compute_recall(
        ground_truth, nodes, F.col("n_links") / F.col("true_links")
    )
    if recall is not None and recall < descent.min_recall:
        _log.warning(
            "the audited recall is only %.3f; allow more rounds, projections or longer lists",
            recall,
        )

    component_ids = prepare_lookup(
        nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    nodes = nodes.join(component_ids, "root").selectExpr(
        "digest", "component_id", "n_links + copies - 1 AS n_links"
    )
    component = F.coalesce("component_id", "vec_id")
    linked = (
        rows.select("vec_id", "digest")
        .join(prepare_lookup(nodes), "digest", "left")
        .select(
            "vec_id",
            F.zeroifnull("n_links").alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
    )
    return NearDuplicateResult(linked, recall)


def _add_vector_keys(embeddings: DataFrame) -> DataFrame:
    """Add the blocking key `space` and the deduplication key `digest`, which is null for rows that cannot link."""
    is_valid = F.expr(
        """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
    )
    digest = F.struct(
        F.xxhash64("label", "embedding"), F.xxhash64("embedding", "label")
    )
    return embeddings.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").alias("vector"),
        F.xxhash64("label", F.size("embedding")).alias("space"),
        F.when(is_valid, digest).alias("digest"),
    )


def _descend(
    vectors: DataFrame,
    ground_truth: DataFrame,
    threshold: float,
    descent: DescentConfig,
) -> DataFrame:
    """Run NN-descent and return (node, partners, saturated) for vectors with links in their final neighbour lists."""
    neighbours, capacity = None, descent.max_list_size
    for step in range(descent.max_rounds):
        project = partial(_project, descent.n_projections, (descent.seed, step))
        projected = vectors.select("space", "node", "vector").mapInArrow(
            project, _projected_schema(vectors)
        )
        if neighbours is None:
            candidates = _compare_within_groups(
                projected, threshold, descent.list_size, capacity
            )
            candidates = candidates.withColumn("since", F.lit(step))
        else:
            neighbourhoods = _build_neighbourhoods(neighbours).join(
                with_merge_hint(vectors.select("node", "vector")), "node"
            )
            candidates = _compare_within_groups(
                projected.unionByName(neighbourhoods), threshold, 2, capacity
            )
            candidates = candidates.withColumn("since", F.lit(step)).unionByName(
                neighbours.drop("saturated")
            )

        ranked = candidates.groupBy("node", "neighbour").agg(
            F.max("rank").alias("rank"), F.min("since").alias("since")
        )
        node_window = Window.partitionBy("node")
        rank_window = node_window.orderBy(F.desc("rank"), "neighbour")
        ranked = ranked.withColumn("place", F.row_number().over(rank_window))
        is_link = F.col("rank") >= _LINK_RANK
        position = F.col("place")
        top_k = ranked.filter(position <= capacity).filter(
            is_link | (position <= descent.list_size)
        )
        top_k = top_k.drop("place").withColumn(
            "saturated", F.count_if(is_link).over(node_window) == capacity
        )
        is_sparse_link = is_link & ~F.col("saturated")
        is_new = F.col("since") == step
        neighbours, metrics = materialize_with_metrics(
            top_k,
            n_new=F.count_if(is_sparse_link & is_new),
            n_known=F.count_if(is_sparse_link & ~is_new),
        )

        links = (
            neighbours.filter(is_link)
            .groupBy("node", "saturated")
            .agg(F.collect_list("neighbour").alias("partners"))
        )
        if step > 0 and metrics["n_new"] <= 0.01 * metrics["n_known"]:
            unsaturated = ground_truth.join(
                with_merge_hint(links.filter("saturated")), "node", "left_anti"
            )
            recall = _compute_recall(
                unsaturated, links, F.array_size("partners") / F.col("true_partners")
            )
            if recall is None or recall >= descent.min_recall:
                break
    return checkpointed(links)


def _projected_schema(vectors: DataFrame) -> str:
    return f"group bigint, code bigint, node bigint, vector {vectors.schema['vector'].dataType.simpleString()}"


def _build_neighbourhoods(neighbours: DataFrame) -> DataFrame:
    """Return (group, code, node) for each vector's forward and reverse neighbours; `code` is a random sort key."""
    symmetric_edges = F.expr(
        "inline(array(struct(node AS group, neighbour AS node), struct(neighbour AS group, node)))"
    )
    return neighbours.select(symmetric_edges).withColumn(
        "code", F.xxhash64("group", "node")
    )


def _compare_within_groups(
    members: DataFrame, threshold: float, n_nearest: int, n_links: int
) -> DataFrame:
    """Generate candidate neighbours within windows of each group.

    Range partitioning, unlike hash partitioning, can split a skewed group across partitions.
    """
    sort_keys = "group", "code", "node"
    sorted_members = (
        members.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("code")
    )
    return sorted_members.mapInArrow(
        partial(_generate_candidates, threshold, n_nearest, n_links), _CANDIDATES_SCHEMA
    )


def _count_links(vectors: DataFrame, links: DataFrame, threshold: float) -> DataFrame:
    """Return linked or duplicated vectors with their component `root` and `n_links`, the sum of their partners' copies."""
    edges = links.select("node", F.explode("partners").alias("root"))
    components = connected_components(edges)
    members = vectors.join(with_merge_hint(components), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )

    # An unsaturated list holds all of its vector's links, so only links between saturated vectors are missing.
    sparse_links = links.filter("NOT saturated").select(
        "node", F.explode("partners").alias("partner")
    )
    sparse_links = sparse_links.union(sparse_links.select("partner", "node")).distinct()
    copy_counts = with_merge_hint(
        vectors.selectExpr("node AS partner", "copies AS n_links")
    )
    dense_vectors = checkpointed(
        members.join(with_merge_hint(links.filter("saturated")), "node", "left_semi")
    )
    tile_summaries = _link_in_tiles(dense_vectors, threshold)
    counts = (
        sparse_links.join(copy_counts, "partner")
        .select("node", "n_links")
        .union(tile_summaries.select("member", "n_links"))
    )
    counts = with_merge_hint(
        counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    )
    members = (
        members.drop("space", "vector")
        .join(counts, "node", "left")
        .fillna({"n_links": 0})
    )

    merged_roots = prepare_lookup(
        connected_components(tile_summaries).selectExpr(
            "node AS root", "root AS merged"
        )
    )
    members = members.filter("n_links + copies > 1").join(merged_roots, "root", "left")
    return checkpointed(
        members.withColumn("root", F.coalesce("merged", "root")).drop("merged")
    )


def _link_in_tiles(dense_vectors: DataFrame, threshold: float) -> DataFrame:
    """Find all links among `dense_vectors` in bounded tiles, returning a `TILE_SUMMARY_SCHEMA` row per tile `member`.

    `node` is the member's current root, so the summaries connect whole clusters.
    """
    n_parts = prepare_lookup(
        dense_vectors.groupBy("root").agg(
            F.ceil(F.count("*") / TILE_SIZE).alias("n_parts")
        )
    )
    block = F.struct("root", F.pmod(F.xxhash64("node"), F.col("n_parts")).alias("part"))
    blocks = dense_vectors.join(n_parts, "root").select(
        "space", block.alias("block"), "root", "node", "copies", "vector"
    )
    tiles = blocks.join(
        prepare_lookup(_find_candidate_block_pairs(blocks, threshold)), "block"
    ).selectExpr(
        "struct(least(block, other) AS left, greatest(block, other) AS right) AS tile",
        "block <= other AS on_left",
        "block >= other AS on_right",
        "root",
        "node",
        "copies",
        "vector",
    )

    def link_tile(tile: pa.Table) -> pa.Table:
        unit_vectors = _normalize_vectors(tile["vector"].combine_chunks())
        left, right = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("on_left", "on_right")
        )
        linked = unit_vectors[left] @ unit_vectors[right].T >= threshold
        summary = summarise_tile(
            tile["root"].to_numpy(), tile["copies"].to_numpy(), left, right, linked
        )
        return summary.append_column("member", tile["node"]).filter(
            pc.field("n_links") > 0
        )

    return checkpointed(
        tiles.groupBy("tile").applyInArrow(
            link_tile, f"{TILE_SUMMARY_SCHEMA}, member bigint"
        )
    )


def _find_candidate_block_pairs(blocks: DataFrame, threshold: float) -> DataFrame:
    """Return the (block, other) pairs in each space that could contain a link, in both orders and with self-pairs.

    Pairs are pruned by the triangle inequality: two blocks cannot be linked if the angle between their centres
    exceeds the sum of their radii and the maximum link angle. The centres are themselves compared in tiles.
    """
    block_type = blocks.schema["block"].dataType.simpleString()
    max_angle = np.arccos(threshold) + _ANGLE_TOLERANCE

    def compute_bounding_ball(rows: pa.Table) -> pa.Table:
        unit_vectors = _normalize_vectors(rows["vector"].combine_chunks())
        total = unit_vectors.sum(0)
        centre = (
            total / norm if (norm := np.linalg.norm(total)) > 0.5 else unit_vectors[0]
        )
        ball = {"centre": [centre], "radius": [_angles(unit_vectors @ centre).max()]}
        return pa.table(
            {
                "space": rows["space"][:1],
                "block": rows["block"][:1].cast(_BLOCK_ARROW_TYPE),
                **ball,
            }
        )

    def find_nearby_blocks(tile: pa.Table) -> pa.Table:
        centre = _normalize_vectors(tile["centre"])
        radius = tile["radius"].to_numpy()
        part = tile["part"].to_numpy()
        is_close = _angles(centre @ centre.T) <= radius[:, None] + radius + max_angle
        i, j = np.nonzero(
            (is_close | is_close.T)
            & ((part[:, None] != part) | tile["diagonal"][0].as_py())
        )
        return pa.table(
            {
                "block": tile["block"].cast(_BLOCK_ARROW_TYPE).take(i),
                "other": tile["block"].cast(_BLOCK_ARROW_TYPE).take(j),
            }
        )

    ball_schema = (
        f"space bigint, block {block_type}, centre array<double>, radius double"
    )
    balls = checkpointed(
        blocks.select("space", "block", "vector")
        .groupBy("block")
        .applyInArrow(compute_bounding_ball, ball_schema)
    )
    n_parts = prepare_lookup(
        balls.groupBy("space").agg(F.ceil(F.count("*") / TILE_SIZE).alias("n_parts"))
    )
    parts = balls.join(n_parts, "space").withColumn(
        "part", F.pmod(F.xxhash64("block"), F.col("n_parts"))
    )
    replicated = parts.withColumn("other", F.expr("explode(sequence(0, n_parts - 1))"))
    tile_key = "struct(space, least(part, other), greatest(part, other)) AS tile"
    tiles = replicated.selectExpr(
        tile_key, "part = other AS diagonal", "part", "block", "centre", "radius"
    )
    return tiles.groupBy("tile").applyInArrow(
        find_nearby_blocks, f"block {block_type}, other {block_type}"
    )


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _brute_force_sample(
    vectors: DataFrame, threshold: float, sample_size: int
) -> DataFrame:
    """Return (node, true_partners, true_links) for the `audited` vectors and `sample_size` chosen by hash.

    Vectors without links are omitted.
    """
    hash_sample = vectors.orderBy("digest").limit(sample_size).filter("NOT audited")
    sample = (
        vectors.filter("audited").union(hash_sample).select("space", "node", "vector")
    )
    sample, metrics = materialize_with_metrics(sample, n_vectors=F.count("*"))
    n_blocks = metrics["n_vectors"] // AUDIT_BLOCK + 1
    blocks = (
        sample.filter(F.pmod(F.xxhash64("node"), n_blocks) == block).toArrow()
        for block in range(n_blocks)
    )
    return reduce(
        DataFrame.union, (_brute_force(vectors, block, threshold) for block in blocks)
    )


def _brute_force(vectors: DataFrame, sample: pa.Table, threshold: float) -> DataFrame:
    queries = {
        space: (rows["node"].to_numpy(), _normalize_vectors(rows["vector"]))
        for space, rows in _group_by_space(sample)
    }
    queries_bc = vectors.sparkSession.sparkContext.broadcast(queries)

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for space, rows in (
            space_group
            for batch in batches
            for space_group in _group_by_space(batch)
            if space_group[0] in queries_bc.value
        ):
            nodes, query_vectors = queries_bc.value[space]
            for offset in range(0, len(rows), TILE_SIZE):
                chunk = rows.slice(offset, TILE_SIZE)
                linked = (
                    query_vectors @ _normalize_vectors(chunk["vector"]).T >= threshold
                ) & (nodes[:, None] != chunk["node"].to_numpy())
                counts = {
                    "node": nodes,
                    "partners": linked.sum(1),
                    "links": linked @ chunk["copies"].to_numpy(),
                }
                yield pa.record_batch(counts).filter(linked.any(1))

    counts = vectors.select("space", "node", "copies", "vector")
    counts = counts.mapInArrow(
        count_matches, "node bigint, partners bigint, links bigint"
    )
    counts = counts.groupBy("node").agg(
        F.sum("partners").alias("true_partners"), F.sum("links").alias("true_links")
    )
    counts = checkpointed(counts)
    queries_bc.unpersist()
    return counts


def _compute_recall(
    ground_truth: DataFrame, results: DataFrame, node_recall: Column
) -> float | None:
    """Return the mean `node_recall` over audited vectors (0 if missing from `results`), or None if there are none."""
    return (
        ground_truth.join(with_merge_hint(results), "node", "left")
        .agg(F.avg(F.zeroifnull(node_recall)))
        .first()[0]
    )


def _group_by_space(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, pa.RecordBatch | pa.Table]]:
    rows = rows.sort_by("space")
    spaces = rows["space"].to_numpy()
    return (
        (int(spaces[start]), rows[start:end])
        for start, end in pairwise(find_run_offsets(spaces).tolist())
    )


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with L2-normalized rows."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _project(
    n_projections: int, seed: tuple[int, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each vector once per projection, with its 64-bit random-hyperplane LSH signature as `code`."""
    get_hyperplanes = cache(
        lambda dim: np.random.default_rng(seed).standard_normal(
            (dim, 64 * n_projections)
        )
    )
    for space, rows in (
        space_group for batch in batches for space_group in _group_by_space(batch)
    ):
        unit_vectors = _normalize_vectors(rows["vector"])
        codes = (
            np.packbits(unit_vectors @ get_hyperplanes(unit_vectors.shape[1]) > 0)
            .view(">i8")
            .astype(np.int64)
        )
        row_indices, projection_ids = np.divmod(np.arange(len(codes)), n_projections)
        group = combine_hashes(np.full(len(codes), space), projection_ids).view(
            np.int64
        )
        repeated = rows.take(row_indices)
        yield pa.record_batch(
            {
                "group": group,
                "code": codes,
                "node": repeated["node"],
                "vector": repeated["vector"],
            }
        )


def _generate_candidates(
    threshold: float, n_nearest: int, n_links: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each vector's `n_nearest` top-ranked neighbours in its window, and up to `n_links` linked neighbours."""
    for batch in batches:
        candidates = []
        all_nodes = batch["node"].to_numpy()
        for start, end in pairwise(
            find_run_offsets(batch["group"].to_numpy()).tolist()
        ):
            for offset in range(start, end, WINDOW_SIZE):
                window = slice(offset, min(offset + WINDOW_SIZE, end))
                nodes, unique_indices = np.unique(all_nodes[window], return_index=True)
                unit_vectors = _normalize_vectors(batch["vector"][window])[
                    unique_indices
                ]
                rank = unit_vectors @ unit_vectors.T
                np.fill_diagonal(rank, -np.inf)
                i, j = np.nonzero(rank >= threshold)
                if len(i):
                    rank[i, j] = (
                        _LINK_RANK + combine_hashes(nodes[i], nodes[j]) / 2.0**64
                    )
                top_indices = np.argsort(-rank, axis=1)[
                    :, : min(len(nodes) - 1, max(n_nearest, n_links))
                ]
                rank = np.take_along_axis(rank, top_indices, axis=1)
                i, position = np.nonzero(
                    (rank >= _LINK_RANK) | (np.arange(top_indices.shape[1]) < n_nearest)
                )
                candidates.append(
                    (
                        nodes[i],
                        nodes[top_indices[i, position]],
                        rank[i, position].astype(np.float32),
                    )
                )
        yield pa.record_batch(
            list(map(np.concatenate, zip(*candidates))), ["node", "neighbour", "rank"]
        )
