"""The plant x source x month curtailment mart.

Plan shape, chosen for very large fact tables:

* curtailment samples are reduced in two hash aggregations.  The first groups by the
  mart key plus the six raw attribute values and sums the energies (numeric buffers
  only, so it runs as a ``HashAggregate`` with map-side partial aggregation; a hot
  plant is combined inside each task before any shuffle).  The second reduces those
  few rows per key to one, picking the attributes with ``min``/``max``.  Aggregating
  strings directly would force a sort of the whole fact table.
* generation is aggregated to (plant, month) before the join: the two feeds have
  different cadences, and the join then sees two small monthly tables.  Adaptive
  execution turns it into a broadcast join when the generation side is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloss.functions.energy import (
    curtailed_from_numbers,
    energy_from_number,
    month_bucket,
    num,
    rnd,
    round_exact,
    safe_ratio,
)
from gridloss.operators.feeds import HALF_HOUR, valid_plant_filter

# Generation samples are hourly.
ONE_HOUR = 1.0

KEY = ("id_ons", "source", "month")

# (staged column, mart column, pick) for the descriptive attributes of a group.
ATTRIBUTES = (
    ("ceg", "ceg", F.max),
    ("nom_usina", "plant_name", F.min),
    ("id_subsistema", "subsystem", F.min),
    ("nom_subsistema", "subsystem_name", F.min),
    ("id_estado", "uf", F.min),
    ("nom_estado", "uf_name", F.min),
)

MART_COLUMNS = (
    "id_ons",
    "ceg",
    "plant_name",
    "source",
    "subsystem",
    "subsystem_name",
    "uf",
    "uf_name",
    "month",
    "curtailed_mwh",
    "gen_observed_mwh",
    "generation_mwh",
    "curtailment_rate",
)


def sample_energies(samples: DataFrame, hours: float | Column, *keep: Column | str) -> DataFrame:
    """``keep`` and the energies of each sample, ready to be summed; each value is parsed once.

    ``curtailed_mwh`` and ``gen_observed_mwh`` are exact decimals.  A sample with a value
    beyond their range counts in ``curtailed_mwh_large`` and ``gen_observed_mwh_large``
    instead, as doubles; these are NULL for all others.
    """
    names = {"g": "val_geracao", "r": "val_geracaoreferencia", "f": "val_geracaoreferenciafinal"}
    parsed = samples.select(*keep, F.col("cod_razaorestricao").alias("_reason"), F.col("source").alias("_source"),
                            *names.values(), *[num(c, exact=True).alias(f"_{k}") for k, c in names.items()])
    parsed = parsed.withColumns({f"_{k}_large": F.when(F.col(f"_{k}").isNull(), num(c)) for k, c in names.items()})
    g, r, f = (F.col(f"_{k}") for k in names)
    any_large = F.coalesce(*[F.col(f"_{k}_large") for k in names]).isNotNull()
    large = [F.coalesce(F.col(f"_{k}_large"), F.col(f"_{k}").cast("double")) for k in names]
    kept = [c for c in parsed.columns if not c.startswith("_") and c not in names.values()]
    if isinstance(hours, Column):
        parsed = parsed.withColumn("source", F.col("_source"))
    return parsed.select(
        *kept,
        F.when(~any_large, curtailed_from_numbers(g, r, f, "_reason", hours, exact=True)).alias("curtailed_mwh"),
        F.when(~any_large, energy_from_number(g, hours, exact=True)).alias("gen_observed_mwh"),
        F.when(any_large, curtailed_from_numbers(*large, "_reason", hours)).alias("curtailed_mwh_large"),
        F.when(any_large, energy_from_number(large[0], hours)).alias("gen_observed_mwh_large"),
    )


def add_up(*names: str) -> list[Column]:
    """Sums of energies, their exact and their large parts apart."""
    return [F.sum(c).alias(c) for name in names for c in (name, f"{name}_large")]


def total(name: str, digits: int | None = None) -> Column:
    """A summed energy as one double, rounded to ``digits`` decimals if given."""
    exact, large = F.col(name), F.col(f"{name}_large")
    whole = F.coalesce(exact.cast("double"), F.lit(0.0)) + large
    if digits is None:
        return F.coalesce(whole, exact.cast("double"))
    # Doubles have no decimals left to round from about 1e15 on.
    return F.when(large.isNull(), round_exact(exact, digits)).when(F.abs(whole) < 1e15, rnd(whole, digits)).otherwise(whole)


ENERGIES = ("curtailed_mwh", "gen_observed_mwh")


def curtailment_monthly(samples: DataFrame, hours: float | Column = HALF_HOUR) -> DataFrame:
    """Unrounded curtailed and observed MWh per (id_ons, source, month); :func:`total` reads them.

    ``samples`` is the stacked feed (source + staged columns).  Rows without a plant id
    are dropped; repeats count each time; a NULL timestamp forms a NULL-month group.
    """
    month = month_bucket("din_instante").alias("month")
    return sample_energies(valid_plant_filter(samples), hours, "id_ons", "source", month).groupBy(*KEY).agg(*add_up(*ENERGIES))


def plant_attributes(samples: DataFrame) -> DataFrame:
    """Per (id_ons, source, month): greatest ceg and one non-NULL value of each name."""
    raw = [raw for raw, _, _ in ATTRIBUTES]
    # Spark leaves out a plain distinct() before min and max, and then sorts all samples; a count keeps it.
    distinct_values = (
        valid_plant_filter(samples)
        .select("id_ons", "source", month_bucket("din_instante").alias("month"), *raw)
        .groupBy(*KEY, *raw)
        .agg(F.count(F.lit(1)).alias("samples"))
        .where("samples > 0")
    )
    return distinct_values.groupBy(*KEY).agg(*[pick(r).alias(name) for r, name, pick in ATTRIBUTES])


def sample_sums(samples: DataFrame, hours: float | Column = HALF_HOUR, *more: str) -> DataFrame:
    """Energies per mart key, attribute values and ``more`` columns: the feed reduced once for several uses."""
    raw = [raw for raw, _, _ in ATTRIBUTES]
    keys = [*KEY, *raw, *more]
    columns = [month_bucket("din_instante").alias("month") if c == "month" else c for c in keys]
    return sample_energies(samples, hours, *columns).groupBy(*keys).agg(*add_up(*ENERGIES))


def plant_groups(sums: DataFrame) -> DataFrame:
    """Energies (unrounded) and attributes per mart key, from :func:`sample_sums`."""
    return valid_plant_filter(sums).groupBy(*KEY).agg(*add_up(*ENERGIES), *[pick(r).alias(name) for r, name, pick in ATTRIBUTES])


def generation_monthly(generation: DataFrame, hours: float = ONE_HOUR, *more: str) -> DataFrame:
    """Generated MWh per (id_ons, month) and ``more`` columns from the hourly feed; no id filter, unrounded."""
    exact = num("val_geracao", exact=True)
    return (
        generation.select(
            "id_ons",
            month_bucket("din_instante").alias("month"),
            *more,
            energy_from_number(exact, hours, exact=True).alias("generation_mwh"),
            (F.when(exact.isNull(), num("val_geracao")) * hours).alias("generation_mwh_large"),
        )
        .groupBy("id_ons", "month", *more)
        .agg(*add_up("generation_mwh"))
    )


def attach_generation(monthly: DataFrame, generation_by_month: DataFrame | None) -> DataFrame:
    """Left join of plant-month rows to monthly generation on (id_ons, month), ignoring source.

    NULL keys never match; unmatched rows get NULL.  With no generation feed the column
    is all NULL.
    """
    if generation_by_month is None:
        absent = F.lit(None).cast("double")
        return monthly.withColumns({"generation_mwh": absent, "generation_mwh_large": absent})
    return monthly.join(generation_by_month, ["id_ons", "month"], "left")


def curtailment_rate(curtailed: Column | str, observed: Column | str) -> Column:
    """curtailed / (observed + curtailed) to 4 decimals; NULL unless the denominator > 0.

    The sums come in exact; the ratio is taken in doubles.
    """
    c = (F.col(curtailed) if isinstance(curtailed, str) else curtailed).cast("double")
    o = (F.col(observed) if isinstance(observed, str) else observed).cast("double")
    return rnd(safe_ratio(c, o + c), 4)


def as_double(columns: tuple[str, ...]) -> list[Column]:
    return [total(c).alias(c) for c in columns]


def finish_mart(groups: DataFrame) -> DataFrame:
    """Unrounded plant-month groups (with generation attached) -> the 13 mart columns."""
    return groups.select(
        "id_ons",
        "ceg",
        "plant_name",
        "source",
        "subsystem",
        "subsystem_name",
        "uf",
        "uf_name",
        "month",
        *[total(c, 3).alias(c) for c in (*ENERGIES, "generation_mwh")],
        curtailment_rate(*map(total, ENERGIES)).alias("curtailment_rate"),
    )


def mart_of_sums(sums: DataFrame, generation_by_month: DataFrame | None) -> DataFrame:
    """The mart from :func:`sample_sums` and, if there is any, :func:`generation_monthly`."""
    return finish_mart(attach_generation(plant_groups(sums), generation_by_month))


def plant_monthly_mart(
    samples: DataFrame,
    generation: DataFrame | None,
    hours: float | Column = HALF_HOUR,
    generation_hours: float = ONE_HOUR,
) -> DataFrame:
    """Stacked curtailment samples (+ optional hourly generation) -> the 13-column mart."""
    gen = generation_monthly(generation, generation_hours) if generation is not None else None
    return mart_of_sums(sample_sums(valid_plant_filter(samples), hours), gen)
