"""Synthetic text generators and helpers for the corpus operator tests."""

import random

from tests.support.rows import make_df

# Disable automatic broadcast joins and spread even small inputs across multiple partitions and Arrow batches.
FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}


def random_words(seed, n_words, n_syllables=3):
    """Generate a list of synthetic words. Different seeds produce lists with almost no overlap."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    return ["".join(rng.choices(syllables, k=n_syllables)) for _ in range(n_words)]


def random_text(seed, n_words):
    """Return the output of `random_words` as a space-separated string."""
    return " ".join(random_words(seed, n_words))


def make_documents_df(spark, texts):
    """Create a (doc_id, text) DataFrame from texts, numbered from 0, or from explicit (doc_id, text) pairs."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, "doc_id bigint, text string", rows)


def smallest_reachable(n_nodes, get_neighbors):
    """Label each node with the smallest ID in its connected component, using DFS over `get_neighbors(node)`."""
    component = {}
    for root in range(n_nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component:
                component[node] = root
                stack += get_neighbors(node)
    return [component[node] for node in range(n_nodes)]
