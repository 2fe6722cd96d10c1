"""Queries that run each operator with production parameters on the full NAME.parquet tables in a folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plotworth.llm import (
    backoff,
    decontamination,
    jaccard,
    language,
    line_templates,
    main_text,
    mixing,
    neighbour_descent,
    toxicity,
    url_rules,
)
from plotworth.sources.tables import input_path

# Mixing weights, assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = 5, 2, 1
# Site rules as (verdict, host, path) tuples.
SITE_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table: documents, labels, benchmark, pages or embeddings."""
    return spark.read.parquet(input_path(folder, name))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents with Jaccard similarity >= 0.85 on 4-word shingles, and count links per document."""
    return jaccard.jaccard_join(
        read_table(spark, folder, "documents"), shingle_words=4, threshold=0.85
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model."""
    return backoff.compute_backoff_scores(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, holding out 20% of the labels for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(0, of=5)
    model = toxicity.fit_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    scores = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding 25% of the documents out of the references for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, of=4)
    references = language.fit_references(docs.filter(~held_out))
    docs = docs.select("doc_id", held_out.alias("held_out"), "text")
    return language.identify_languages(docs, references).drop("text")


def texts_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines with recurring templates from each document and report the dropped line numbers."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    cleaned = line_templates.drop_recurring_lines(docs, count_copies=True)
    return cleaned.withColumns(
        {
            "n_dropped": F.size("dropped_lines"),
            "n_chars": F.length("text").cast("bigint"),
        }
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages whose markup identifies the main content."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    texts = main_text.extract_main_text(pages, main_text.fit_weights(pages))
    return texts.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        "region_score",
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster same-label embeddings with cosine similarity >= 0.98, and report the audited recall."""
    vectors, recall = neighbour_descent.link_embeddings(
        read_table(spark, folder, "embeddings")
    )
    return vectors.withColumn(
        "audited_recall", F.round(F.lit(recall).cast("double"), 6)
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix weighted by `SOURCE_WEIGHTS`."""
    return plan_weighted_mix(read_table(spark, folder, "documents")).drop("unit")


def plan_weighted_mix(docs: DataFrame) -> DataFrame:
    """Build the mixing plan for `docs` using `SOURCE_WEIGHTS`."""
    sizes = mixing.measure_documents(docs)
    return mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag contaminated documents and list the matching benchmark items, allowing edits to 20% of an item's words."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    results = decontamination.find_benchmark_items(
        docs, read_table(spark, folder, "benchmark")
    )
    return results.select(
        "doc_id", "contaminated", F.size("matches").alias("n_items"), "matches"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL using the site rules, falling back to the blocked URL patterns."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    sites = _create_literal_df(spark, SITE_RULES, "verdict", "host", "path")
    patterns = _create_literal_df(
        spark,
        [("block", pattern) for pattern in url_rules.BLOCKED_URL_PATTERNS],
        "verdict",
        "pattern",
    )
    return url_rules.filter_urls(pages, sites, patterns).drop("url")


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], *names: str
) -> DataFrame:
    return spark.tvf.inline(
        F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    ).toDF(*names)
