"""Mix sources to target weights by pivotal dependent rounding (Deville and Tillé, 1998), in DataFrame functions only.

A document's expected number of copies is target / source size. The integer part is guaranteed, and the
fractional part is the probability of one extra copy. Each pivotal step takes two undecided documents and
randomly transfers probability between them, without bias, until one is decided, preserving their combined
expected word count. The undecided one is paired with the next document, and the last one in each group moves
up a reduction tree. Each document therefore keeps its inclusion probability, and a source misses its target
by at most half the size of the document left at the root.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plotworth.staging import checkpointed, prepare_lookup, materialize_with_metrics

# Mean number of documents per node of the reduction tree.
FAN_IN = 64

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_INITIAL_PIVOTAL_STATE = """named_struct('open', named_struct('unit', 0L, 'words', 0D, 'mass', 0D),
    'winners', CAST(array() AS array<bigint>))"""


def measure_documents(docs: DataFrame) -> DataFrame:
    """Return a checkpointed (doc_id, source, size, unit) row for each row of `docs` (doc_id, source, text).

    `size` is the number of words delimited by ASCII whitespace, or 0 for null text. Rows that match on all three
    input columns share a sampling `unit`, and so get the same number of copies.
    """
    size = F.zeroifnull(F.regexp_count("text", F.lit(_WORD_PATTERN))).cast("bigint")
    return checkpointed(
        docs.select(
            "doc_id", "source", size.alias("size"), _sampling_unit_id().alias("unit")
        )
    )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning `weights` round-robin to the sources in code point order, nulls last."""
    order = F.asc_nulls_last("source")
    sources = (
        docs.select("source")
        .distinct()
        .repartitionByRange(order)
        .withColumn("range", F.spark_partition_id())
    )
    sources = checkpointed(sources)
    # Collects only one row per partition, regardless of the number of sources.
    counts = dict(sources.groupBy("range").count().collect())
    offsets = list(
        accumulate(
            (
                counts.get(partition_id, 0)
                for partition_id in range(max(counts, default=0))
            ),
            initial=0,
        )
    )
    rank = (
        F.get(F.lit(offsets), "range")
        + F.row_number().over(Window.partitionBy("range").orderBy(order))
        - 1
    )
    weight = F.get(
        F.lit([float(w) for w in weights]), (rank % len(weights)).cast("int")
    )
    return sources.select("source", weight.alias("weight"))


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float = 1.0, max_repeats: int = 3
) -> DataFrame:
    """Return (source, source_size, n_documents, target), allocating `share` of the total word count by weight.

    Each target is capped at `max_repeats` times its source's size, and the excess is redistributed by weight until
    all caps are met. A source without a positive weight gets a target of 0, and duplicate weight rows are summed.
    """
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_documents")
    )
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = _join_on_source(sources, weights).withColumn(
        "weight", F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    )
    sources, metrics = materialize_with_metrics(
        sources, n_words=F.sum("source_size"), weight=F.sum("weight")
    )

    word_budget = share * (metrics["n_words"] or 0)
    cap = F.col("source_size") * max_repeats
    words_per_weight = 0.0
    capped_words = 0
    uncapped_weight = metrics["weight"]
    while (
        uncapped_weight
        and (next_words_per_weight := (word_budget - capped_words) / uncapped_weight)
        > words_per_weight
    ):
        words_per_weight = next_words_per_weight
        is_capped = cap <= F.col("weight") * words_per_weight
        sums = F.zeroifnull(F.sum(F.when(is_capped, cap))), F.sum(
            F.when(~is_capped, F.col("weight"))
        )
        capped_words, uncapped_weight = sources.agg(*sums).first()
    return sources.withColumn(
        "target", F.least(cap, F.col("weight") * words_per_weight)
    ).drop("weight")


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many whole copies of each `measure_documents` row to include in the mix.

    Returns doc_id, size, source_size, target (per source, see `compute_source_targets`), taken (copies times size),
    copies, source and unit. Null is treated as a regular source, and documents without words get no copies.
    The result is deterministic for given rows and seed, regardless of row order or partitioning.
    """
    if share < 0 or max_repeats < 1 or fan_in < 2:
        raise ValueError(
            "share must not be negative, max_repeats must be at least 1 and fan_in at least 2"
        )
    targets = compute_source_targets(sizes, weights, share, max_repeats)
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0.0
    )
    doc_rates = _join_on_source(sizes, targets).withColumn("rate", rate)

    units = doc_rates.filter("rate > floor(rate)").groupBy(
        "source", "n_documents", "rate", "unit"
    )
    units = units.agg(F.sum("size").cast("double").alias("words"))
    units = units.withColumn("mass", F.col("rate") % 1 * F.col("words"))
    max_source_docs = targets.agg(F.max("n_documents")).first()[0] or 0
    selected = _pivotal_sample(units, max_source_docs, seed, fan_in).withColumn(
        "extra", F.lit(1)
    )

    copies = F.floor("rate") + F.zeroifnull("extra")
    plan = doc_rates.join(prepare_lookup(selected), "unit", "left").withColumns(
        {"taken": copies * F.col("size"), "copies": copies}
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source", "unit"
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of `docs` according to `plan_mix`, adding or replacing a 1-based `copy` column."""
    rows = docs.drop("copy").select(
        F.struct("*").alias("row"), _sampling_unit_id().alias("unit")
    )
    copy_counts = prepare_lookup(
        plan.filter("copies > 0").select("unit", "copies").distinct()
    )
    return rows.join(copy_counts, "unit").select(
        "row.*", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    )


def _sampling_unit_id() -> Column:
    return F.xxhash64("doc_id", F.isnull("source"), "source", "text")


def _join_on_source(df: DataFrame, sources: DataFrame) -> DataFrame:
    lookup = prepare_lookup(sources.withColumnRenamed("source", "key"))
    return df.join(lookup, F.col("source").eqNullSafe(F.col("key")), "left").drop("key")


def _pivotal_sample(
    units: DataFrame, max_source_docs: int, seed: int, fan_in: int
) -> DataFrame:
    """Select the units that get an extra copy, given each unit's `words` and `mass` (expected extra words)."""
    selected_by_level, span = [], 1
    while span < max_source_docs:
        span *= fan_in
        draw = F.xxhash64("unit", F.lit(seed), F.lit(span))
        node = F.pmod(draw, F.ceil(F.col("n_documents") / span))
        queue = F.sort_array(
            F.collect_list(F.struct(draw.alias("draw"), "unit", "words", "mass"))
        )
        final_state = F.aggregate(
            queue, F.expr(_INITIAL_PIVOTAL_STATE), _pivotal_step
        ).alias("end")
        nodes = checkpointed(
            units.groupBy("source", "n_documents", node.alias("node")).agg(final_state)
        )
        selected_by_level.append(nodes.select(F.explode("end.winners").alias("unit")))
        units = nodes.select("source", "n_documents", "end.open.*")
    return reduce(
        DataFrame.union,
        selected_by_level,
        units.filter("2 * mass >= words").select("unit"),
    )


def _pivotal_step(state: Column, entrant: Column) -> Column:
    """Apply one pivotal step to a node's undecided unit and the next unit, `entrant`.

    The first unit is paired with a zero-word placeholder, so it stays undecided.
    """
    current = state["open"]
    total_mass = current["mass"] + entrant["mass"]
    max_mass = F.least(current["words"], total_mass)
    min_mass = F.greatest(total_mass - entrant["words"], F.lit(0.0))
    uniform_draw = F.shiftrightunsigned(F.xxhash64(entrant["draw"]), 11) / float(
        1 << 53
    )
    current_gains_mass = (
        uniform_draw * (max_mass - min_mass) < current["mass"] - min_mass
    )

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        def build_state(
            undecided: Column, remaining_mass: Column, selected: Column
        ) -> Column:
            fields = (
                undecided["unit"].alias("unit"),
                undecided["words"].alias("words"),
                remaining_mass.alias("mass"),
            )
            return F.struct(F.struct(*fields).alias("open"), selected.alias("winners"))

        state_if_selected = build_state(
            donor,
            total_mass - recipient["words"],
            F.array_append(state["winners"], recipient["unit"]),
        )
        return F.when(total_mass >= recipient["words"], state_if_selected).otherwise(
            build_state(recipient, total_mass, state["winners"])
        )

    return F.when(current_gains_mass, transfer_mass(current, entrant)).otherwise(
        transfer_mass(entrant, current)
    )
