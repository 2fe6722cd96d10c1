"""Tests for query plan properties that only matter on a cluster: pushdown, single evaluation and skew handling."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from plotworth import staging
from plotworth.operators import surface
from plotworth.operators.skew import SaltedLookup, join_micro_batch
from plotworth.plans import land
from plotworth.plans.steps import InputTables

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def hot_sales(spark):
    """Return a skewed DataFrame in which a third of the rows share one join key."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "id", "string(if(id % 3 = 0, 0, id % 5000)) AS parcel_id"
    )


@pytest.fixture
def points(spark):
    return spark.range(5000).selectExpr("string(id) AS parcel_id", "1.0D AS lon")


def test_filters_are_pushed_down_and_strings_are_parsed_once(
    spark, data_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_executed_plan(
        InputTables(spark, data_dir).located_sales().select("price_m2", "lon")
    )
    assert (
        "EqualTo(nature_mutation,Vente)" in plan and "EqualTo(geom_srid,2154)" in plan
    )
    assert "voie" not in plan and "surface_terrain" not in plan
    assert plan.count("substring_index(valeur_fonciere") == 1
    assert plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "job",
    [land.check_polygon_validity, land.repair_polygons, land.measure_parcel_areas],
)
def test_per_geometry_jobs_use_one_arrow_eval_and_no_shuffle(spark, data_dir, job):
    plan = get_executed_plan(job(spark, data_dir))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_surface_uses_one_shuffle_and_no_python_udfs(spark, data_dir):
    plan = get_executed_plan(InputTables(spark, data_dir).surface())
    assert "Python" not in plan and len(re.findall(r"\bExchange", plan)) == 1


def test_broadcast_uses_measured_size_instead_of_estimate(spark, hot_sales, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    for n_copies, join_strategy in (10, "BroadcastHashJoin"), (10_000, "SortMergeJoin"):
        exploded_df = spark.range(1).selectExpr(
            f"explode(array_repeat('0', {n_copies})) AS parcel_id"
        )
        assert join_strategy in get_executed_plan(
            hot_sales.join(staging.prepare_lookup(exploded_df), "parcel_id")
        )


def test_prefilter_applies_only_when_no_shuffle_is_needed(hot_sales, points, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    for n_sales, expected_count in (3, 3), (3000, 5000):
        keys_df = hot_sales.filter(F.col("id") < n_sales).select("parcel_id")
        filtered_df = staging.prefilter_by_keys(points, F.col("parcel_id"), keys_df)
        assert (
            filtered_df.count() == expected_count
            and "hashpartitioning" not in get_executed_plan(filtered_df)
        )


def test_skew_join_splits_hot_key_across_tasks(hot_sales, points, configure):
    configure(SKEW_JOIN_CONF)
    aggregated_df = staging.prepare_lookup(points.groupBy("parcel_id").count())
    for joined_df in surface.join_sales_parcels(hot_sales, points), hot_sales.join(
        aggregated_df, "parcel_id", "left"
    ):
        totals_df = joined_df.agg(F.count("*"), F.sum("id"))
        assert totals_df.collect()[0][0] == 60_000
        assert "skew=true" in get_executed_plan(totals_df)


def test_salting_balances_join_partitions_without_aqe(hot_sales, points, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    joined_df = SaltedLookup(points, ["parcel_id"], hot_sales).join(hot_sales)
    partition_sizes = [
        row[1] for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 15_000


def test_micro_batch_join_does_not_shuffle_large_table(hot_sales, points, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    joined_df = join_micro_batch(hot_sales.filter("id < 30"), points, "parcel_id")
    assert len(
        joined_df.collect()
    ) == 30 and "hashpartitioning" not in get_executed_plan(joined_df)


def test_staging_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        staging.get_staging_dir(SimpleNamespace(sparkContext=cluster_context, conf={}))
