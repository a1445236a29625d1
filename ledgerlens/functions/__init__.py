"""Reusable column expressions and DataFrame building blocks."""

from ledgerlens.functions.timeseries import (
    as_of_lookup,
    bucket,
    ceil_bucket,
    moving_average,
    running_total,
    spine,
    spine_state,
)
from ledgerlens.functions.units import (
    ZERO_ADDRESS,
    exact_running_sum,
    exact_sub,
    exact_sum,
    scale,
    zero_address,
)

__all__ = [
    "ZERO_ADDRESS", "as_of_lookup", "bucket", "ceil_bucket", "exact_running_sum",
    "exact_sub", "exact_sum", "moving_average", "running_total",
    "scale", "spine", "spine_state", "zero_address",
]
