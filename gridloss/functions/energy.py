"""Energy arithmetic on the raw, all-string feed columns.

Feed values are MWmed (mean MW over a sample) held as text, so every measure goes
through :func:`num` first.  All helpers return ``Column`` expressions built from
Spark built-ins, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Exact type for per-sample MWmed values in aggregations: feed values carry at most a
# few decimals (twelve fit, and sixteen digits before them), so sums taken in this type are exact and do not depend on the order
# in which partitions are combined (double sums would, and 3-decimal rounding of a
# half-hourly sum lands on a tie often enough for that to show).
EXACT_MW = "decimal(28,12)"

# A finite decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), an optional exponent, surrounding white space allowed.  Anything else
# (NULL, '', 'n/d', '1,5', 'NaN', 'Infinity', '1d', '0x1p3', '1_000') is unparseable.
NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

# Sample timestamps are written 'YYYY-MM-DD HH:MM:SS' without a zone.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

_MAX_DOUBLE = 1.7976931348623157e308


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _hours(hours: float | Column, exact: bool = False) -> Column:
    if isinstance(hours, Column):
        return hours.cast("decimal(9,6)") if exact else hours
    return F.lit(Decimal(repr(float(hours)))) if exact else F.lit(float(hours))


def _zero(exact: bool) -> Column:
    return F.lit(Decimal("0")).cast(EXACT_MW) if exact else F.lit(0.0)


def num(c: ColumnOrName, exact: bool = False) -> Column:
    """Text read as a finite number, or NULL when it is not such a number.

    A double by default; with ``exact`` the decimal :data:`EXACT_MW`, read straight
    from the text (values beyond its range count as unparseable).
    """
    core = F.regexp_extract(_col(c), NUMBER_PATTERN, 1)
    if exact:
        return F.when(core != "", core.try_cast(EXACT_MW))
    value = F.when(core != "", core.cast("double"))
    # '1e400' matches the pattern but overflows to infinity: not finite, so NULL.
    return F.when(F.abs(value) <= F.lit(_MAX_DOUBLE), value)


def interval_energy(value: ColumnOrName, hours: float | Column, exact: bool = False) -> Column:
    """MWmed text -> MWh over one sample; unparseable text counts as 0, negatives pass."""
    return F.coalesce(num(value, exact), _zero(exact)) * _hours(hours, exact)


def reference_power(final: ColumnOrName, provisional: ColumnOrName, exact: bool = False) -> Column:
    """Final reference if numeric, else the provisional one if numeric, else 0."""
    return F.coalesce(num(final, exact), num(provisional, exact), _zero(exact))


def is_flagged(reason: ColumnOrName) -> Column:
    """A sample is restricted when it carries any non-empty reason text (no trimming)."""
    r = _col(reason)
    return r.isNotNull() & (r != F.lit(""))


def curtailed_energy(
    hours: float | Column,
    generation: ColumnOrName = "val_geracao",
    reference: ColumnOrName = "val_geracaoreferencia",
    final_reference: ColumnOrName = "val_geracaoreferenciafinal",
    reason: ColumnOrName = "cod_razaorestricao",
    gated: bool = True,
    exact: bool = False,
) -> Column:
    """Curtailed MWh of one sample: max(0, reference - generation) x hours.

    With ``gated`` the energy counts only for flagged samples; the clamp applies per
    sample, before any sum.  Never NULL and never negative.  ``exact`` computes in
    decimals, for sums.
    """
    gap = reference_power(final_reference, reference, exact) - F.coalesce(num(generation, exact), _zero(exact))
    energy = F.greatest(_zero(exact), gap) * _hours(hours, exact)
    if not gated:
        return energy
    return F.when(is_flagged(reason), energy).otherwise(_zero(exact))


def curtailed_from_numbers(
    generation: Column, reference: Column, final_reference: Column, reason: ColumnOrName, hours: float | Column,
    exact: bool = False, gated: bool = True,
) -> Column:
    """:func:`curtailed_energy` over values already read with :func:`num`."""
    zero = _zero(exact)
    gap = F.coalesce(final_reference, reference, zero) - F.coalesce(generation, zero)
    energy = F.greatest(zero, gap) * _hours(hours, exact)
    return F.when(is_flagged(reason), energy).otherwise(zero) if gated else energy


def energy_from_number(value: Column, hours: float | Column, exact: bool = False) -> Column:
    """:func:`interval_energy` over a value already read with :func:`num`."""
    return F.coalesce(value, _zero(exact)) * _hours(hours, exact)


def month_bucket(ts: ColumnOrName) -> Column:
    """'YYYY-MM' of a 'YYYY-MM-DD HH:MM:SS' text; NULL stays NULL, anything else fails.

    The month comes from the sample's own timestamp, never from its file period.  A
    malformed non-NULL timestamp raises at run time instead of forming a bogus group.
    """
    t = _col(ts)
    valid = t.rlike(TIMESTAMP_SHAPE) & F.try_to_timestamp(t, F.lit(TIMESTAMP_FORMAT)).isNotNull()
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(valid, F.substring(t, 1, 7))
        .otherwise(F.raise_error(F.concat(F.lit("malformed sample timestamp: "), t)).cast("string"))
    )


def rnd(c: ColumnOrName, digits: int) -> Column:
    """Round half away from zero on the scaled binary value.

    ``round(x * 10^d) / 10^d`` rounds the double actually stored, so 1.005 (stored as
    1.00499...) gives 1.0, as SQL engines that round doubles arithmetically do; Spark's
    own ``round(x, d)`` would round the decimal text and give 1.01.
    """
    scale = float(10**digits)
    return F.round(_col(c) * F.lit(scale), 0) / F.lit(scale)


def round_exact(c: ColumnOrName, digits: int) -> Column:
    """An exact decimal rounded half away from zero, as a double."""
    return F.round(_col(c), digits).cast("double")


def percent(rate: ColumnOrName) -> Column:
    """A rate with 4 decimals as percent with 1, half away from zero.

    Taken in decimals: as a double, 0.0055 times 100 lies just below 0.55.
    """
    return F.round(_col(rate).cast("decimal(10,4)") * 100, 1).cast("double")


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """numerator / denominator when the denominator is > 0, else NULL."""
    n, d = _col(numerator), _col(denominator)
    return F.when(d > F.lit(0.0), n / d)
