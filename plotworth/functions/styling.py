"""Map styling for prices: fill colour, opacity and popup text."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

CHANNELS = ("red", "green", "blue", "alpha")
# Fill colour by price per square metre: transparent, green, yellow, red.
COLOR_STOPS = {
    0: (0, 0, 0, 0),
    1000: (34, 139, 34, 1),
    3500: (255, 255, 0, 1),
    7000: (255, 0, 0, 1),
}
# Fill opacity by zoom level.
OPACITY_STOPS = {8: 0.7, 14: 0.3}


def interpolate(x: Column, stops: Mapping[float, float]) -> Column:
    """Interpolate linearly between ascending stops, clamping to the first and last."""
    points = list(stops.items())
    value = F.when(x <= points[0][0], float(points[0][1]))
    for (x0, y0), (x1, y1) in pairwise(points):
        value = value.when(x < x1, (x - x0) / (x1 - x0) * (y1 - y0) + y0)
    return value.otherwise(float(points[-1][1]))


def fill_channels(price: Column | str) -> dict[str, Column]:
    """Return the unrounded RGBA channels for a price. Areas with a null price are transparent."""
    price_or_zero = F.coalesce(price, F.lit(0.0))
    return {
        channel: interpolate(
            price_or_zero, {stop: color[index] for stop, color in COLOR_STOPS.items()}
        )
        for index, channel in enumerate(CHANNELS)
    }


def hex_color(red: Column | str, green: Column | str, blue: Column | str) -> Column:
    """Format a colour as '#RRGGBB', rounding each channel to the nearest integer."""
    return F.format_string(
        "#%02X%02X%02X",
        *(F.rint(channel).cast("int") for channel in (red, green, blue)),
    )


def format_price_label(price: Column) -> Column:
    """Format a price in whole euros with French digit grouping, or 'N/A' if it is null or zero."""
    formatted = F.translate(
        F.format_number(F.round(price), 0), ",", "\N{NARROW NO-BREAK SPACE}"
    )
    return F.when(price != 0, F.concat(formatted, F.lit(" €"))).otherwise("N/A")
