"""Rating validity and epoch conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the range
# a timestamp column can hold.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def in_timestamp_range(epoch: Column) -> Column:
    return epoch.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def epoch_to_timestamp(epoch: Column) -> Column:
    """UTC instant of epoch seconds; null outside years 1 to 9999."""
    return F.when(in_timestamp_range(epoch), F.timestamp_seconds(epoch))


def on_grid(value: Column, step: float) -> Column:
    scaled = value / F.lit(step)
    return scaled == F.floor(scaled)


def is_valid_rating(rating: Column, low: float = 0.0, high: float = 5.0, step: float = 0.5) -> Column:
    """Non-null, not NaN, within [low, high] and a multiple of ``step``."""
    return F.coalesce(
        rating.isNotNull() & ~F.isnan(rating) & rating.between(low, high) & on_grid(rating, step),
        F.lit(False))
