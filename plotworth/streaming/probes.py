"""Streaming jobs for map probes, the points where users request a price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotworth.functions.prices import ESTIMATE_COLUMNS
from plotworth.operators.areas import AREA_KEY
from plotworth.operators.map_lookup import find_containing_areas, index_visible_areas
from plotworth.operators.skew import deduplicate_skewed_stream
from plotworth.staging import prepare_lookup
from plotworth.streaming.job import ForeachBatchJob

_MICROS_PER_HOUR = 3_600_000_000


class PriceLookupsJob(ForeachBatchJob):
    """Store the area and prices shown for each probe. `result` aggregates them into hourly counts."""

    source = "map_probes"
    schema = """level string, fid bigint, probe_id bigint, probed_at timestamp, name string,
        price_estimate double, price_estimate_appartement double"""

    def __init__(self, spark: SparkSession, out_dir: str, estimates: DataFrame):
        super().__init__(spark, out_dir)
        self.visible = index_visible_areas(estimates)
        self.shown = prepare_lookup(
            estimates.select(*AREA_KEY, "name", *ESTIMATE_COLUMNS.values())
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_skewed_stream(stream, ["probe_id"])

    def process(self, batch_df: DataFrame) -> DataFrame:
        return find_containing_areas(batch_df, self.visible, ["probed_at"]).join(
            self.shown, AREA_KEY, "left"
        )

    def answers(self) -> DataFrame:
        """Return one row per processed probe, with null area columns for unmatched probes."""
        return super().result()

    def result(self) -> DataFrame:
        micros = F.unix_micros("probed_at")
        price_cols = list(ESTIMATE_COLUMNS.values())
        hour = F.timestamp_micros(
            micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR))
        ).alias("hour_start")
        matched_df = self.answers().filter("fid IS NOT NULL AND probed_at IS NOT NULL")
        counts_df = matched_df.groupBy(hour, *AREA_KEY, "name", *price_cols).agg(
            F.count("*").alias("n_probes")
        )
        return counts_df.select(
            "hour_start", *AREA_KEY, "name", "n_probes", *price_cols
        )
