"""Quality checks on the mart, evaluated together in one scan.

Each check yields ``(name, ok, detail, observed)``; ``observed`` counts the violating
rows.  A NULL value never violates a check.  :func:`quality_gate` evaluates all six
before deciding and raises one error naming every failure, so nothing downstream is
published from a bad mart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECK_SCHEMA = "name string, ok boolean, detail string, observed long"

MONTH_SHAPE = r"\A[0-9]{4}-[0-9]{2}\z"


class DataQualityError(AssertionError):
    """The mart failed one or more checks (or is missing)."""


def _count(condition: Column) -> Column:
    return F.count_if(F.coalesce(condition, F.lit(False))).cast("long")


# name -> (observed count over the mart, detail suffix); the order is the report order.
def _checks() -> list[tuple[str, Column, str]]:
    rate, mwh, ident, month, source = (F.col(c) for c in ("curtailment_rate", "curtailed_mwh", "id_ons", "month", "source"))
    return [
        ("non_empty", F.count(F.lit(1)).cast("long"), "rows"),
        ("rate_in_0_1", _count((rate < 0) | (rate > 1)), "rows out of range"),
        ("curtailed_non_negative", _count(mwh < 0), "negative rows"),
        ("id_ons_present", _count(ident.isNull() | (ident == "")), "null ids"),
        ("month_format", _count(~month.rlike(MONTH_SHAPE)), "malformed months"),
        ("source_valid", _count(~source.isin("wind", "solar")), "invalid sources"),
    ]


CHECK_NAMES = ("non_empty", "rate_in_0_1", "curtailed_non_negative", "id_ons_present", "month_format", "source_valid")


def quality_checks(mart: DataFrame) -> DataFrame:
    """The six check rows, computed in a single aggregation over the mart."""
    checks = _checks()
    counts = mart.agg(*[observed.alias(name) for name, observed, _ in checks])
    rows = []
    for name, _, suffix in checks:
        observed = F.col(name)
        ok = observed > 0 if name == "non_empty" else observed == 0
        rows.append(
            F.struct(
                F.lit(name).alias("name"),
                ok.alias("ok"),
                F.concat(observed.cast("string"), F.lit(" " + suffix)).alias("detail"),
                observed.alias("observed"),
            )
        )
    return counts.select(F.inline(F.array(*rows)))


def check(mart: DataFrame, name: str) -> DataFrame:
    """One named check's row."""
    if name not in CHECK_NAMES:
        raise KeyError(f"unknown check {name!r}; known: {', '.join(CHECK_NAMES)}")
    return quality_checks(mart).filter(F.col("name") == F.lit(name))


def quality_gate(mart: DataFrame | None) -> DataFrame:
    """Evaluate all six checks; raise :class:`DataQualityError` naming every failure.

    Returns the check rows (as a small local DataFrame) when all pass.  A missing mart
    (None) is an error before any check runs.
    """
    if mart is None:
        raise DataQualityError("mart is missing: build the plant-month mart first")
    rows = quality_checks(mart).collect()
    broken = [f"{r.name} ({r.detail})" for r in rows if not r.ok]
    if broken:
        raise DataQualityError("the mart may not be published; it breaks " + ", ".join(broken))
    return mart.sparkSession.createDataFrame([tuple(r) for r in rows], CHECK_SCHEMA)
