"""Drop lines whose template recurs across documents, using a fixed-depth log parsing tree (He et al., 2017).

A line is routed to a leaf by its token count and leading tokens; tokens containing a digit or `@` are masked
as variable fields first. Within a leaf, a token's support is the number of documents that contain it at the
same position. A line's highest-support tokens are the constants of its template and the rest are wildcards, so
"Posted by ann in the news section" and "Posted by bob in the news section" share a template.

Templates therefore depend on counts rather than input order, and a leaf's lines are never collected in one place.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from plotworth.functions.batches import nest, unnest
from plotworth.llm.blocks import BLOCK_BYTES, Blocks
from plotworth.llm.words import (
    combine_hashes,
    count_index_pairs,
    factorize_hashes,
    hash_strings,
    split_words,
    sum_segments,
)
from plotworth.staging import (
    checkpointed,
    prepare_lookup,
    materialize_with_metrics,
    stage_with_cleanup,
    staged,
)

_LINES_SCHEMA = "block bigint, line int, template bigint, n_constants int, document struct<doc_id: bigint, digest: bigint>"
_MAX_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class TemplateTree:
    """Parse tree settings: the number of leading tokens to route by, and the minimum ratio and count of constants."""

    depth: int = 2
    similarity: float = 0.7
    min_constants: int = 4


def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    min_documents: int = 2,
    min_repeated_tokens: int = 16,
    keep_first: bool = True,
    near_copies: Callable[[DataFrame], DataFrame] | None = None,
    block_bytes: int = BLOCK_BYTES,
    count_copies: bool = False,
) -> DataFrame:
    """Remove recurring lines from every row of `docs` (doc_id, text, ...), listing their numbers in `dropped_lines`.

    A template recurs if at least `min_documents` distinct texts contain it and repeats of its constants total at
    least `min_repeated_tokens` tokens: short lines can match by chance, so they need more documents. Exact duplicate
    texts and rows count as one text and are treated identically. With `keep_first`, the text with the smallest doc_id
    (nulls last) keeps the lines, so no content is lost from the corpus. With `count_copies`, an exact duplicate with
    a different doc_id counts as a separate text, so later duplicates lose their lines too.

    `near_copies` groups near duplicates like `jaccard_groups`. If set, a text also keeps lines that first occur in
    its own group, both before and after line removal, because a near duplicate is better dropped whole than in part.
    Only the result of `near_copies` is retained; its input texts and checkpoints may be deleted afterwards.

    Lines are split on line feeds and numbered from 1. Blank lines, null texts and all other columns are
    unchanged, except that an existing dropped_lines column is overwritten.
    """
    docs = docs.drop("dropped_lines")
    # Group first, so that its copy of the corpus is cleaned up before the next one is created.
    groups = None if near_copies is None else _near_duplicate_groups(near_copies(docs))
    blocks = Blocks(docs, block_bytes)
    support = blocks.corpus_counts(partial(_token_support, tree))
    lines = checkpointed(
        blocks.with_counts([support], partial(_extract_templates, tree), _LINES_SCHEMA)
    )

    key_suffix = "" if count_copies else ".digest"
    template_docs = lines.groupBy(
        "template", F.col(f"document{key_suffix}").alias("holder")
    ).agg(
        F.min("document").alias("document"), F.max("n_constants").alias("n_constants")
    )
    is_recurring = (F.count("*") >= min_documents) & (
        (F.count("*") - 1) * F.max("n_constants") >= min_repeated_tokens
    )
    templates = template_docs.groupBy("template").agg(
        F.min("document").alias("first"), is_recurring.alias("recurs")
    )
    lines_to_drop = lines.join(
        prepare_lookup(templates.filter("recurs").drop("recurs")), "template"
    )
    if keep_first:
        lines_to_drop = lines_to_drop.filter(
            f"document{key_suffix} != first{key_suffix}"
        )

    output_schema = StructType(
        [*docs.schema, StructField("dropped_lines", ArrayType(IntegerType()))]
    )

    def regroup(members: DataFrame, dropped_lines: DataFrame) -> DataFrame:
        # Filter to the members within each block; a join would unpack and shuffle every text.
        member_ids = (
            lines.select("block", "document.doc_id")
            .distinct()
            .join(members, "doc_id", "left_semi")
        )
        block_edits = dropped_lines.select("block", "line").unionByName(
            member_ids, allowMissingColumns=True
        )
        texts = blocks.apply(block_edits, _remove_lines_from_selected, output_schema)
        n_tasks = blocks.table.rdd.getNumPartitions()
        # Checkpoint in between, or each task would need two Python workers: one to remove lines and one to group.
        return _near_duplicate_groups(
            stage_with_cleanup(
                lambda: near_copies(checkpointed(texts).coalesce(n_tasks))
            )
        )

    if groups is not None:
        lines_to_drop = _exclude_same_group_lines(lines_to_drop, groups, regroup)
    return blocks.apply(
        lines_to_drop.select("block", "line"), _remove_lines, output_schema
    )


def _near_duplicate_groups(components: DataFrame) -> DataFrame:
    return prepare_lookup(
        components.filter("linked")
        .groupBy("doc_id")
        .agg(F.min("component_id").alias("group"))
    )


def _exclude_same_group_lines(
    recurring_lines: DataFrame,
    groups: DataFrame,
    regroup: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Exclude lines whose document shares one of the `groups` (doc_id, group) with the template's first document.

    Dropping lines can split a group, which would leave its exempted lines in the corpus permanently. To avoid this,
    `regroup(members, dropped_lines)` regroups the members without the dropped lines until none loses another line.
    """
    lines = recurring_lines.selectExpr(
        "block", "line", "document.doc_id", "first.doc_id AS first_id", "true AS spared"
    )
    while True:
        lines = lines.join(groups, "doc_id", "left").join(
            groups.toDF("first_id", "first_group"), "first_id", "left"
        )
        lines = lines.selectExpr(
            "block",
            "line",
            "doc_id",
            "first_id",
            "spared AND group IS NOT NULL AS in_member",
            "spared AND (group = first_group) IS TRUE AS spared",
        )
        lines, metrics = materialize_with_metrics(
            lines, staged, before=F.count_if("in_member"), after=F.count_if("spared")
        )
        dropped_lines = lines.filter("NOT spared")
        if metrics["after"] in (0, metrics["before"]):
            return dropped_lines
        groups = regroup(groups, dropped_lines)


class _ParsedLines:
    """The tokenized lines of a block, with each token keyed by a hash of its leaf, position and value."""

    def __init__(self, tree: TemplateTree, docs: pa.RecordBatch):
        self.row, lines = unnest(pc.split_pattern(docs["text"], "\n"))
        self.tokens = tokens = split_words(lines)
        is_variable = tokens.containing(b"0123456789@")
        # A line that is mostly variable fields is data, such as a table row, so it is left unmasked.
        is_variable &= (2 * sum_segments(is_variable, tokens.offsets) <= tokens.sizes)[
            tokens.owner
        ]
        positional_hashes = combine_hashes(
            np.where(is_variable, 1, tokens.hashes), tokens.position
        )
        leaf_hashes = combine_hashes(
            sum_segments(
                positional_hashes * (tokens.position < tree.depth), tokens.offsets
            ),
            tokens.sizes,
        )
        self.keys, self.key_of_token = factorize_hashes(
            combine_hashes(leaf_hashes[tokens.owner], positional_hashes)
        )


def _token_support(
    tree: TemplateTree, docs: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    parsed = _ParsedLines(tree, docs)
    _, key_idx, _ = count_index_pairs(
        parsed.row[parsed.tokens.owner], parsed.key_of_token
    )
    return parsed.keys, np.bincount(key_idx)


def _extract_templates(
    tree: TemplateTree, block: pa.Scalar, docs: pa.RecordBatch, support: np.ndarray
) -> pa.Table:
    parsed = _ParsedLines(tree, docs)
    tokens = parsed.tokens
    support = support[parsed.key_of_token]
    line_idx = np.flatnonzero(tokens.sizes)
    n_tokens = tokens.sizes[line_idx]
    row_idx = parsed.row[line_idx]

    # Find the support cutoff that gives each line enough constants; tokens tied at the cutoff are constants too.
    n_required = np.minimum(
        n_tokens,
        np.maximum(
            np.ceil(n_tokens * tree.similarity - 1e-9), max(tree.min_constants, 1)
        ),
    )
    radix = support.max(initial=0) + 1
    sorted_keys = np.sort(tokens.owner * radix + support)
    min_support = (
        sorted_keys[tokens.offsets[line_idx + 1] - n_required.astype(np.int64)] % radix
    )
    is_constant = support >= np.repeat(min_support, n_tokens)

    document = {
        "doc_id": docs["doc_id"].cast(pa.int64()).fill_null(_MAX_ID),
        "digest": hash_strings(docs["text"]).view(np.int64),
    }
    return pa.table(
        {
            "block": pa.repeat(block, len(line_idx)),
            "line": line_idx.astype(np.int32),
            "template": sum_segments(
                parsed.keys[parsed.key_of_token] * is_constant, tokens.offsets
            )[line_idx].view(np.int64),
            "n_constants": sum_segments(is_constant, tokens.offsets)[line_idx].astype(
                np.int32
            ),
            "document": pa.record_batch(document).to_struct_array().take(row_idx),
        }
    )


def _remove_lines(_: pa.Scalar, docs: pa.RecordBatch, notes: pa.Table) -> pa.Table:
    row_idx, lines = unnest(pc.split_pattern(docs["text"], "\n"))
    drop_mask = np.zeros(len(lines), bool)
    drop_mask[notes["line"].to_numpy()] = True
    text = pc.binary_join(
        nest(row_idx[~drop_mask], lines.filter(~drop_mask), len(docs)),
        pa.scalar("\n", lines.type),
    )
    text = pc.if_else(docs["text"].is_valid(), text, docs["text"])
    line_numbers = (
        np.flatnonzero(drop_mask) - np.searchsorted(row_idx, row_idx[drop_mask]) + 1
    )
    docs = docs.set_column(
        docs.schema.get_field_index("text"), docs.field("text"), text
    )
    return pa.table(
        docs.append_column(
            "dropped_lines",
            nest(row_idx[drop_mask], pa.array(line_numbers, pa.int32()), len(docs)),
        )
    )


def _remove_lines_from_selected(
    block: pa.Scalar, docs: pa.RecordBatch, notes: pa.Table
) -> pa.Table:
    """Apply `_remove_lines`, where each row of `notes` holds either a `line` to drop or a `doc_id` to return."""
    is_selected = pc.is_in(docs["doc_id"].cast(pa.int64()), notes["doc_id"].drop_null())
    return _remove_lines(block, docs, notes.select(["line"]).drop_null()).filter(
        is_selected
    )
