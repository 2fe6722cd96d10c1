"""Natural breaks price classes that minimise the within-class squared error of log prices (Fisher 1958)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plotworth.operators.quantiles import count_sales_by_price
from plotworth.session import ship_package
from plotworth.staging import prepare_lookup

N_CLASSES = 5


def find_optimal_breaks(
    values: np.ndarray, weights: np.ndarray, n_classes: int
) -> list[int]:
    """Find the start index of each class after the first by dynamic programming. `values` must be ascending."""
    size = len(values)
    centred = values - np.average(values, weights=weights)
    cum_weight, cum_sum, cum_squares = (
        np.concatenate([[0], np.cumsum(weights * centred**power)]) for power in range(3)
    )

    def compute_cost(start, stop):
        return (
            cum_squares[stop]
            - cum_squares[start]
            - (cum_sum[stop] - cum_sum[start]) ** 2
            / (cum_weight[stop] - cum_weight[start])
        )

    min_costs = np.concatenate([[0], compute_cost(0, np.arange(1, size + 1))])
    backpointers = []
    for class_index in range(1, min(n_classes, size)):
        next_costs = np.zeros(size + 1)
        best_starts = np.zeros(size + 1, int)
        # The last class's optimal start is non-decreasing in its end index, so divide and conquer applies.
        stack = [(class_index + 1, size, class_index, size - 1)]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                stop = (low + high) // 2
                starts = np.arange(min_start, min(max_start, stop - 1) + 1)
                costs = min_costs[starts] + compute_cost(starts, stop)
                next_costs[stop], best_starts[stop] = (
                    costs.min(),
                    starts[costs.argmin()],
                )
                stack += [
                    (low, stop - 1, min_start, best_starts[stop]),
                    (stop + 1, high, best_starts[stop], max_start),
                ]
        min_costs = next_costs
        backpointers.append(best_starts)

    breaks = [size]
    for best_starts in reversed(backpointers):
        breaks.insert(0, best_starts[breaks[0]])
    return breaks[:-1]


def classify_prices(prices: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Add `price_class`, numbered from 1 by ascending `price_m2` within each `level`, and its geometric mean price.

    Classes are fitted on a histogram of whole-euro prices, which has under 50,000 rows for any number of areas.
    """

    def classify_level(counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("price_m2")
        values = np.log(counts["price_m2"].to_numpy())
        weights = counts["n"].to_numpy()
        class_ids = np.searchsorted(
            find_optimal_breaks(values, weights, n_classes),
            np.arange(len(values)),
            "right",
        )
        means = np.exp(
            np.bincount(class_ids, weights * values) / np.bincount(class_ids, weights)
        )
        classes = {
            "price_class": (class_ids + 1).astype(np.int32),
            "class_price_m2": means[class_ids],
        }
        return pa.table(
            {"level": counts["level"], "price_m2": counts["price_m2"], **classes}
        )

    ship_package(prices.sparkSession)
    schema = "level string, price_m2 int, price_class int, class_price_m2 double"
    classes = (
        count_sales_by_price(prices, ["level"])
        .groupBy("level")
        .applyInArrow(classify_level, schema)
    )
    classified = prices.join(prepare_lookup(classes), ["level", "price_m2"])
    return classified.select(*prices.columns, "price_class", "class_price_m2")
