"""SQL text fragments for the SQL statements kept beside each operator.

Each operator module holds a plain SQL statement (DuckDB dialect, over views named
after the input tables) stating what the operator returns; the tests run it and
compare.  These helpers spell the shared rules once so the statements read like the
operator code: the number rule, the month rule, half-away rounding and the feeds.
"""

from __future__ import annotations

# The finite-number rule of gridloss.functions.energy.NUMBER_PATTERN, in RE2 syntax.
NUMBER_RE = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


# Exact per-sample values for sums, as in gridloss.functions.energy.EXACT_MW.
EXACT = "DECIMAL(28,12)"


def num(col: str, exact: bool = False) -> str:
    core = f"regexp_extract({col}, '{NUMBER_RE}', 1)"
    if exact:
        return f"TRY_CAST(NULLIF({core}, '') AS {EXACT})"
    value = f"TRY_CAST(NULLIF({core}, '') AS DOUBLE)"
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def _zero(exact: bool) -> str:
    return f"CAST(0 AS {EXACT})" if exact else "0.0"


def _hours(hours: float, exact: bool) -> str:
    return f"CAST({float(hours)!r} AS DECIMAL(9,6))" if exact else repr(float(hours))


def energy(col: str, hours: float, exact: bool = False) -> str:
    return f"(COALESCE({num(col, exact)}, {_zero(exact)}) * {_hours(hours, exact)})"


def reference(
    final: str = "val_geracaoreferenciafinal", provisional: str = "val_geracaoreferencia", exact: bool = False
) -> str:
    return f"COALESCE({num(final, exact)}, {num(provisional, exact)}, {_zero(exact)})"


def flagged(reason: str = "cod_razaorestricao") -> str:
    return f"({reason} IS NOT NULL AND {reason} <> '')"


def curtailed(hours: float = 0.5, exact: bool = False) -> str:
    z = _zero(exact)
    gap = f"GREATEST({z}, {reference(exact=exact)} - COALESCE({num('val_geracao', exact)}, {z})) * {_hours(hours, exact)}"
    return f"(CASE WHEN {flagged()} THEN {gap} ELSE {z} END)"


def month(col: str = "din_instante") -> str:
    return f"strftime(strptime({col}, '%Y-%m-%d %H:%M:%S'), '%Y-%m')"


def rnd(expr: str, digits: int) -> str:
    return f"ROUND({expr}, {digits})"


# Both curtailment feeds stacked by name with a source tag, repeats kept.
UNION_SOURCES = (
    "(SELECT 'wind' AS source, * FROM curtailment_wind "
    "UNION ALL BY NAME SELECT 'solar' AS source, * FROM curtailment_solar)"
)
