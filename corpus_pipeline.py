"""Build a training mix from raw documents, removing toxic text, recurring lines, near duplicates and benchmark leaks.

Each stage takes (spark, docs, sf_dir), where sf_dir contains the documents, labels and benchmark tables.
All stages except the last preserve the input columns. Null and empty texts pass through to the mixing stage,
which excludes documents with no words.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotworth.llm import decontamination, jaccard, line_templates, mixing, toxicity
from plotworth.llm.queries import read_table, plan_weighted_mix
from plotworth.staging import staged

# Shared by line and document deduplication, so lines are exempted by the same rule that later removes their documents.
NEAR_DUPLICATE_PARAMS = {"shingle_words": 5, "threshold": 0.8}


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove recurring lines, drop documents left blank as a result, and recompute `n_chars`.

    A line is kept only in the first document that contains it and in that document's near duplicates,
    which `remove_near_duplicates` drops later.
    """
    packed_df = docs.select(
        "doc_id",
        "text",
        F.struct(*(docs[name] for name in docs.drop("text").columns)).alias("rest"),
    )
    cleaned_df = line_templates.drop_recurring_lines(
        packed_df, near_copies=partial(jaccard.jaccard_groups, **NEAR_DUPLICATE_PARAMS)
    )
    filtered_df = cleaned_df.filter(
        (F.size("dropped_lines") == 0) | F.col("text").rlike(r"\S")
    ).select("text", "rest.*")
    return filtered_df.withColumn("n_chars", F.length("text").cast("bigint")).select(
        docs.columns
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold of 0.8 on 5-word shingles)."""
    return jaccard.drop_near_duplicates(docs, **NEAR_DUPLICATE_PARAMS)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights; `copy` indexes each document's copies."""
    return mixing.apply_mix(docs, plan_weighted_mix(docs))


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_recurring_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
