import random
import statistics

import pytest

from plotworth.operators.numbering import assign_row_ids
from plotworth.operators.quantiles import (
    compute_medians_by_type,
    compute_median_ratio,
    compute_medians_over_units,
)
from tests.support.rows import to_multiset, make_df, index_by_key, collect_dicts

UNIT_PRICE_SCHEMA = "unit int, property_type string, price_m2 int, n bigint"


@pytest.mark.parametrize("block_bits", [17, 4])
def test_row_ids_are_dense_and_ordered_for_sparse_keys(spark, block_bits):
    keys = sorted(
        [-(2**63), 2**63 - 1, *random.Random(1).sample(range(-3000, 3000), 400)]
    )
    df = make_df(
        spark,
        "half int, key bigint",
        [(half, key) for half in (0, 1) for key in keys[half::2]],
    )
    rows_by_key = index_by_key(
        assign_row_ids(df.repartition(5), "key", "number", ["half"], block_bits), "key"
    )
    assert [rows_by_key[key]["number"] for key in keys] == [
        i // 2 + 1 for i in range(len(keys))
    ]


def test_medians_average_middle_values_and_are_null_for_missing_type(spark):
    rows = [
        (None, "Maison", 4708, 3),
        (None, "Maison", 4709, 2),
        (None, "Maison", 9000, 1),
    ]
    sales_df = make_df(
        spark, "name string, property_type string, price_m2 int, n bigint", rows
    )
    (row,) = collect_dicts(compute_medians_by_type(sales_df, ["name"]))
    assert list(row.values()) == [None, 6, 4708.5, 4708.5, None]


def test_median_ratio_is_exact(spark):
    rng = random.Random(2)
    groups = [[(1.5, 1)], [(0.5, 2), (90.0, 2)], [(1 + i * 1e-9, 1) for i in range(6)]]
    groups += [
        [(rng.lognormvariate(0, 0.01), rng.randint(1, 3)) for _ in range(size)]
        for size in range(2, 40)
    ]
    rows = [
        (group_id, *pair) for group_id, group in enumerate(groups) for pair in group
    ]
    actual = index_by_key(
        compute_median_ratio(
            make_df(spark, "id int, ratio double, n bigint", rows), ["id"], "ratio", "m"
        ),
        "id",
    )
    expected = [
        statistics.median(value for value, n in group for _ in range(n))
        for group in groups
    ]
    assert [actual[group_id]["m"] for group_id in range(len(groups))] == expected


def test_medians_over_units_match_direct_join_for_small_and_large_groups(spark):
    rng = random.Random(3)
    prices = [(None, "Maison", 500, 9), (0, None, 700, 2), (1, "Maison", None, 5)]
    for unit, size in enumerate([1, 2, 3, 9] * 10 + [60, 130, 256, 257, 300] * 3):
        property_types = rng.choice(
            [["Maison"], ["Appartement"], ["Maison", "Appartement"]]
        )
        price_range = rng.choice(
            [range(100, 50_001), range(870, 1200), range(1900, 4200)]
        )
        prices += [
            (unit, rng.choice(property_types), price, rng.randint(1, 2))
            for price in rng.sample(price_range, size)
        ]
    # The two middle prices across these units fall in different price buckets.
    prices += [
        (unit, "Maison", 200 * unit + i, 1) for unit in (100, 200) for i in range(150)
    ]
    members = [
        (group_id, unit)
        for group_id in range(400)
        for unit in rng.sample(range(55), 1 + group_id % 12)
    ]
    members += [
        (400, 100),
        (400, 200),
        (401, 2),
        (401, 2),
        (401, 3),
        (402, None),
        (403, 999),
    ]
    members = make_df(spark, "id int, unit int", members)
    prices = make_df(spark, UNIT_PRICE_SCHEMA, prices)
    expected_df = compute_medians_by_type(
        members.join(prices, "unit").dropna(subset="price_m2"), ["id"]
    )
    assert to_multiset(
        compute_medians_over_units(members, prices, "id")
    ) == to_multiset(expected_df)
    assert compute_medians_over_units(members, prices.limit(0), "id").count() == 0


def test_small_groups_are_not_reshuffled_for_each_bucket_width(spark, shuffled_by):
    prices_df = make_df(
        spark,
        UNIT_PRICE_SCHEMA,
        [(i // 5, "Maison", 100 + 1777 * i % 9000, 1) for i in range(5000)],
    )
    members_df = make_df(
        spark, "id int, unit int", [(unit % 100, unit) for unit in range(1000)]
    )
    assert (
        0
        < shuffled_by(lambda: compute_medians_over_units(members_df, prices_df, "id"))[
            "rows"
        ]
        < 6 * 5000
    )


def test_skewed_unit_does_not_fan_out_all_prices_to_every_group(spark, shuffled_by):
    prices_df = make_df(
        spark, UNIT_PRICE_SCHEMA, [(0, "Maison", 100 + i, 1) for i in range(5000)]
    )
    members_df = make_df(
        spark, "id int, unit int", [(group_id, 0) for group_id in range(200)]
    )
    assert (
        0
        < shuffled_by(lambda: compute_medians_over_units(members_df, prices_df, "id"))[
            "rows"
        ]
        < 200 * 5000 / 10
    )
