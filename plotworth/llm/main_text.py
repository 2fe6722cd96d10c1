"""Extract a page's main text as its maximum-scoring subsequence (Pasternack and Roth, 2009).

Words score positive and tags negative, and one linear scan finds the contiguous region with the highest sum.
Scores are learned from labelled pages: a word scores the fraction of words with the same feature that were
content, and a tag's penalty grows with how often its feature occurred outside the content. Features are
hierarchical: token kind, then whether the token is inside the page's landmark (if any), then CSS class. Each
level is smoothed towards the coarser one, so pages without landmarks benefit from those that have them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotworth.llm.markup import (
    INLINE_TAGS,
    NO_LANDMARK,
    Token,
    tokenize_page,
    count_words_by_landmark,
)
from plotworth.llm.words import apply_text_udf
from plotworth.session import ship_package

# Penalty for a tag that is never content, relative to a score of 1 for a word that always is.
TAG_COST = 3.25
# Smoothing strength: the coarser estimate acts as a prior worth this many pages.
PRIOR_PAGES = 2
# An article element with less than this fraction of a page's prose is treated as a teaser, not a landmark.
LANDMARK_SHARE = 0.1
# Tags common in article bodies, which are assumed to be content unless the labelled pages show otherwise.
PROSE_TAGS = frozenset(
    f"<{name}>"
    for name in (INLINE_TAGS - {"a"})
    | {*"p br h1 h2 h3 h4 h5 h6 blockquote pre".split()}
)

_EXTRACTION_SCHEMA = "struct<text: string, region_score: double>"

# Maps each feature to (number of pages containing it, sum of its per-page content fractions).
Weights = Mapping[str, tuple[int, float]]


def fit_weights(
    pages: DataFrame, main_text: Column | None = None, max_features: int = 20_000
) -> Weights:
    """Fit feature weights on the labelled `pages` (html), keeping the `max_features` most frequent features.

    A page is labelled by `main_text` if that column is given and not null. Otherwise its markup provides the
    label: the content is the article or main element with the most words. Unlabelled pages are ignored.
    """
    ship_package(pages.sparkSession)
    known_text = (
        F.lit(None).cast("string")
        if main_text is None
        else F.make_valid_utf8(main_text)
    )
    labelled = pages.select(
        F.make_valid_utf8("html").alias("html"), known_text.alias("known")
    )
    counts = labelled.mapInArrow(
        _count_features, "feature string, n_pages bigint, content double"
    ).groupBy("feature")
    counts = counts.agg(
        F.sum("n_pages").alias("n_pages"), F.round(F.sum("content"), 3).alias("content")
    )
    top_features = counts.orderBy(F.desc("n_pages"), "feature").limit(max_features)
    return {row.feature: (row.n_pages, row.content) for row in top_features.collect()}


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Add `text` and `region_score` to every row of `pages` (html, ...), replacing columns of those names.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are excluded,
    even inside the region. Character references are decoded, and whitespace within and between blocks collapses
    to one space. A null page, or one without words, yields empty text. Ties resolve to the first region.
    """
    weights_bc = pages.sparkSession.sparkContext.broadcast(dict(weights))
    extracted = pages.withColumn(
        "text",
        apply_text_udf(
            lambda batch: _extract_batch(weights_bc.value, batch),
            _EXTRACTION_SCHEMA,
            "html",
        ),
    )
    return extracted.withColumns(
        {name: F.col("text")[name] for name in ("text", "region_score")}
    )


def find_max_subarray(scores: Sequence[float]) -> tuple[float, slice]:
    """Return the maximum subarray's sum and slice (Kadane's algorithm); the slice is empty if no score is positive."""
    best_sum = 0.0
    region = slice(0, 0)
    running_sum = 0.0
    start = 0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum > best_sum:
            best_sum, region = running_sum, slice(start, end)
        elif running_sum <= 0:
            running_sum, start = 0.0, end
    return best_sum, region


def _find_main_landmark(tokens: Sequence[Token]) -> tuple[int, int]:
    """Return the highest-ranked landmark that meets `LANDMARK_SHARE`, breaking ties by word count."""
    word_counts = count_words_by_landmark(tokens)
    min_words = LANDMARK_SHARE * word_counts.total()
    candidates = (
        landmark for landmark, n_words in word_counts.items() if n_words >= min_words
    )
    return max(
        candidates,
        key=lambda landmark: (landmark[0], word_counts[landmark]),
        default=(NO_LANDMARK, 0),
    )


def _extract_features(tokens: Sequence[Token]) -> list[tuple[str, str, str]]:
    """Return each token's (kind, zone, style) feature, ordered from coarse to fine."""
    rank, _ = _find_main_landmark(tokens)
    inside_zone = "unmarked" if rank == NO_LANDMARK else "inside"
    return [
        (
            token.kind,
            inside_zone if token.landmark[0] >= rank else "outside",
            token.style,
        )
        for token in tokens
    ]


def _find_labelled_region(
    tokens: Sequence[Token], known_text: str | None
) -> range | None:
    """Return the token indices from the first to the last content word, or None for an unlabelled page."""
    if known_text is not None:
        known_text = " ".join(known_text.split())
        match_scores = [
            token.n_words * (1 if " ".join(token.text.split()) in known_text else -0.25)
            for token in tokens
        ]
        return range(len(tokens))[find_max_subarray(match_scores)[1]]
    landmark = _find_main_landmark(tokens)
    if landmark[0] == NO_LANDMARK:
        return None
    indices = [
        index for index, token in enumerate(tokens) if token.landmark == landmark
    ]
    return range(indices[0], indices[-1] + 1)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_pages, fraction_sums = Counter(), Counter()
        for page, known_text in zip(batch["html"], batch["known"]):
            tokens = tokenize_page(page.as_py())
            if (region := _find_labelled_region(tokens, known_text.as_py())) is None:
                continue
            feature_counts, total_counts, content_counts = (
                Counter(),
                Counter(),
                Counter(),
            )
            for index, (token, feature) in enumerate(
                zip(tokens, _extract_features(tokens))
            ):
                feature_counts[feature, index in region] += token.amount
            for (feature, is_content), count in (+feature_counts).items():
                for prefix in _feature_prefixes(feature):
                    total_counts[prefix] += count
                    content_counts[prefix] += count * is_content
            n_pages.update(total_counts.keys())
            fraction_sums.update(
                {
                    prefix: content_counts[prefix] / count
                    for prefix, count in total_counts.items()
                }
            )
        if n_pages:
            columns = (
                list(n_pages),
                list(n_pages.values()),
                [fraction_sums[prefix] for prefix in n_pages],
            )
            yield pa.record_batch(list(columns), ["feature", "n_pages", "content"])


def _feature_prefixes(feature: tuple[str, ...]) -> list[str]:
    return ["/".join(feature[:length]) for length in range(1, len(feature) + 1)]


def _feature_weight(weights: Weights, feature: tuple[str, str, str]) -> float:
    """Return the score of a single tag or word with this feature."""
    kind, zone, _ = feature
    is_tag = kind.startswith("<")
    content_prob = 0.9 if kind in PROSE_TAGS or not (is_tag or kind == "a") else 0.1
    for level, prefix in enumerate(_feature_prefixes(feature)):
        if level == 1 and zone != "unmarked":
            content_prob = 0.95 * (zone == "inside") + 0.05 * content_prob
        n_pages, fraction_sum = weights.get(prefix, (0, 0.0))
        content_prob = (fraction_sum + PRIOR_PAGES * content_prob) / (
            n_pages + PRIOR_PAGES
        )
    content_prob = min(max(content_prob, 0.001), 0.999)
    return TAG_COST * (content_prob - 1) if is_tag else content_prob


def _extract_batch(weights: Weights, pages: pa.Array) -> pa.Array:
    get_weight = cache(partial(_feature_weight, weights))
    results = []
    for page in pages.to_pylist():
        tokens = tokenize_page(page)
        scores = [
            get_weight(feature) * token.amount
            for token, feature in zip(tokens, _extract_features(tokens))
        ]
        region_score, region = find_max_subarray(scores)
        results.append(
            {
                "text": " ".join(
                    "".join(token.text for token in tokens[region]).split()
                ),
                "region_score": region_score,
            }
        )
    return pa.array(results)
