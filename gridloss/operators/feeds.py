"""Operators over the staged half-hourly curtailment feeds.

Staged rows are all strings.  The wind and the solar feed share one layout; they are
stacked by column name with a ``source`` tag.  Every operator here is a narrow
transformation (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloss.functions.energy import (
    curtailed_energy,
    interval_energy,
    is_flagged,
    month_bucket,
    reference_power,
)
from gridloss.sources.tables import CURTAILMENT_COLUMNS

# Both curtailment feeds deliver one sample per half hour.
HALF_HOUR = 0.5

UNION_COLUMNS = ("source",) + CURTAILMENT_COLUMNS


class NoCurtailmentData(RuntimeError):
    """Neither curtailment feed has staged data."""


def _aligned(df: DataFrame, source: str) -> DataFrame:
    cols = []
    present = set(df.columns)
    for name in CURTAILMENT_COLUMNS:
        cols.append(F.col(name) if name in present else F.lit(None).cast("string").alias(name))
    return df.select(F.lit(source).alias("source"), *cols)


def union_sources(wind: DataFrame | None, solar: DataFrame | None) -> DataFrame:
    """Wind rows tagged 'wind' and solar rows tagged 'solar', stacked by name, repeats kept.

    Either feed may be None (absent); with neither, :class:`NoCurtailmentData` is raised.
    Columns missing from a feed come out NULL.
    """
    arms = [_aligned(df, tag) for df, tag in ((wind, "wind"), (solar, "solar")) if df is not None]
    if not arms:
        raise NoCurtailmentData("no curtailment staging data: stage the wind or the solar feed first")
    out = arms[0]
    for arm in arms[1:]:
        out = out.unionByName(arm)
    return out


def has_plant_id(id_col: str = "id_ons") -> Column:
    c = F.col(id_col)
    return c.isNotNull() & (c != F.lit(""))


def valid_plant_filter(samples: DataFrame) -> DataFrame:
    """Rows whose plant id is neither NULL nor '' (no trimming: an id of spaces stays)."""
    return samples.filter(has_plant_id())


def flagged_intervals(samples: DataFrame) -> DataFrame:
    """Rows carrying a restriction reason (any non-empty text), with the energy inputs."""
    return samples.filter(is_flagged("cod_razaorestricao")).select(
        "source",
        "id_ons",
        "din_instante",
        "cod_razaorestricao",
        "val_geracao",
        "val_geracaoreferencia",
        "val_geracaoreferenciafinal",
    )


def with_interval_energy(samples: DataFrame, hours: float = HALF_HOUR) -> DataFrame:
    """Each sample's own generation as MWh (``observed_mwh``)."""
    return samples.select(
        "source", "id_ons", "ceg", "din_instante", interval_energy("val_geracao", hours).alias("observed_mwh")
    )


def with_reference_power(samples: DataFrame) -> DataFrame:
    """Each sample's reference power (``ref_mw``): final, else provisional, else 0."""
    return samples.select(
        "source",
        "id_ons",
        "ceg",
        "din_instante",
        reference_power("val_geracaoreferenciafinal", "val_geracaoreferencia").alias("ref_mw"),
    )


def with_curtailed_energy(samples: DataFrame, hours: float = HALF_HOUR) -> DataFrame:
    """Each sample's curtailed MWh, counted only for flagged samples."""
    return samples.select(
        "source",
        "id_ons",
        "ceg",
        "din_instante",
        "cod_razaorestricao",
        curtailed_energy(hours).alias("curtailed_mwh"),
    )


def with_month(samples: DataFrame) -> DataFrame:
    """Each sample's calendar month from its own timestamp; ``period`` kept for contrast."""
    return samples.select("source", "id_ons", "ceg", "din_instante", "period", month_bucket("din_instante").alias("month"))
