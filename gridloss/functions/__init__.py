"""Column-level building blocks: numbers, energies, months, rounding, CSV fields."""

from gridloss.functions.energy import (
    curtailed_energy,
    interval_energy,
    is_flagged,
    month_bucket,
    num,
    reference_power,
    rnd,
    safe_ratio,
)
from gridloss.functions.delimited import split_fields, strip_line

__all__ = [
    "curtailed_energy",
    "interval_energy",
    "is_flagged",
    "month_bucket",
    "num",
    "reference_power",
    "rnd",
    "safe_ratio",
    "split_fields",
    "strip_line",
]
