"""Mean speed, speed class and clear-or-congested verdict."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLEAR = "clear"
CONGESTED = "congested"


def mean_speed(speed_sum: Column, vehicle_count: Column) -> Column:
    """Mean speed of a bucket in double precision; null for a zero count."""
    return F.try_divide(speed_sum.cast("double"), vehicle_count.cast("double"))


def speed_class(avg_speed: Column, class_width: float = 10.0, num_classes: int = 7) -> Column:
    """floor(mean / width) capped at the top class; null stays null."""
    capped = F.least(F.floor(avg_speed / F.lit(float(class_width))), F.lit(num_classes - 1))
    return F.when(avg_speed.isNotNull(), capped).cast("int")


def verdict(cls: Column, clear_above: int = 3) -> Column:
    """'clear' above the threshold class, 'congested' otherwise, null for null."""
    return F.when(cls > clear_above, F.lit(CLEAR)).when(cls.isNotNull(), F.lit(CONGESTED))


def is_clear(cls: Column, clear_above: int = 3) -> Column:
    return cls > clear_above
