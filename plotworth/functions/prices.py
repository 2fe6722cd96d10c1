"""Constants, time-decay weights and mean aggregates for the price model."""

from __future__ import annotations

import datetime
import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUSE, APARTMENT = "Maison", "Appartement"
PROPERTY_TYPES = (HOUSE, APARTMENT)
# Maps each property type to its estimate column in a priced layer.
ESTIMATE_COLUMNS = {HOUSE: "price_estimate", APARTMENT: "price_estimate_appartement"}

RUN_DATE = datetime.date(2026, 1, 1)
# Daily exponential decay rate: a sale's weight has a half-life of two years.
DECAY_RATE = 0.00095

_CALENDAR_DAYS = datetime.date.max.toordinal()
_DAYS_BEFORE_1970 = datetime.date(1970, 1, 1).toordinal()
# Weights within an era lie between exp(-600) and exp(600), so they can be summed without overflow.
_ERA_EXPONENTS = 1200


def decay_weight(
    sale_date: Column | str, run_date: datetime.date, rate: float = DECAY_RATE
) -> Column:
    """Return a sale's weight: 1 on the run date, lower before it and higher after. For sums, see `RecencyWeighting`."""
    return F.exp(F.datediff(sale_date, F.lit(run_date)) * rate)


@dataclass(frozen=True)
class RecencyWeighting:
    """Means weighted by `decay_weight` that are numerically stable for any dates and need no run date.

    Weights for the years 1 to 9999 exceed the range of a double, so the calendar is split into a few eras.
    Weights are relative to their era's midpoint, and the per-era sums are combined using log-sum-exp.
    """

    rate: float = DECAY_RATE

    @property
    def n_eras(self) -> int:
        return int(_CALENDAR_DAYS * self.rate / _ERA_EXPONENTS) + 1

    @property
    def era_days(self) -> int:
        return _CALENDAR_DAYS // self.n_eras + 1

    def of_day(self, sale_date: Column | str) -> tuple[Column, Column]:
        """Return a date's era index and its weight within that era."""
        ordinal = F.unix_date(sale_date) + _DAYS_BEFORE_1970
        return (ordinal / self.era_days).cast("int"), F.exp(
            (ordinal % self.era_days - self.era_days // 2) * self.rate
        )

    def mean(self, value: Column, era: Column, weight: Column) -> Column:
        """Compute the weighted mean across all eras."""
        log_totals = self._log_totals(era, weight)
        era_weights = [
            F.exp(log_weight - _greatest(log_totals)) for log_weight in log_totals
        ]
        era_means = (
            weighted_mean(value, F.when(era == era_index, weight))
            for era_index in range(self.n_eras)
        )
        return _null_safe_sum(
            map(operator.mul, era_weights, era_means)
        ) / _null_safe_sum(era_weights)

    def log_total(self, era: Column, weight: Column) -> Column:
        """Compute the log of the total weight, which allows partial means to be merged later."""
        log_totals = self._log_totals(era, weight)
        return _greatest(log_totals) + F.ln(
            _null_safe_sum(
                F.exp(log_weight - _greatest(log_totals)) for log_weight in log_totals
            )
        )

    def _log_totals(self, era: Column, weight: Column) -> list[Column]:
        log_offset_per_era = self.era_days * self.rate
        return [
            F.ln(F.sum(F.when(era == era_index, weight)))
            + era_index * log_offset_per_era
            for era_index in range(self.n_eras)
        ]


def _greatest(values: list[Column]) -> Column:
    return reduce(F.greatest, values)


def _null_safe_sum(values: Iterable[Column]) -> Column:
    return reduce(operator.add, (F.coalesce(value, F.lit(0.0)) for value in values))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Compute the weighted mean over rows with a non-null weight; null if there are none."""
    return F.try_divide(F.sum(value * weight), F.sum(weight))


def geometric_mean(value: Column | str, weight: Column | None = None) -> Column:
    """Compute the geometric mean of positive values, which is less sensitive to high-priced outliers."""
    return F.exp(
        F.avg(F.ln(value)) if weight is None else weighted_mean(F.ln(value), weight)
    )


def when_property_type(property_type: str, value: Column) -> Column:
    """Return `value` for rows of the given property type and null otherwise, for conditional aggregation."""
    return F.when(F.col("property_type") == property_type, value)
