"""What curtailment means to lenders: company shares, lost revenue, plants restricted together.

Ownership and prices come as tables of their own, so that a register of owners or a market's
price series can be put in.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gridloss.functions.energy import is_flagged, month_bucket, safe_ratio
from gridloss.operators import sqltext as sql
from gridloss.operators.feeds import valid_plant_filter
from gridloss.operators.marts import ENERGIES, KEY, add_up, sample_energies, total
from gridloss.operators.timeline import HALF_HOUR_SECONDS, instant_seconds

# Plants compared with each other in one task: at most two blocks of about this many.
PLANTS_PER_BLOCK = 512
# Half-hours multiplied at once in such a task.
SLOTS_AT_ONCE = 8192


@F.pandas_udf(StringType())
def _plain_name(names: pd.Series) -> pd.Series:
    """Names without differences of case, outer spaces or Unicode form."""
    return names.map(lambda name: unicodedata.normalize("NFC", name.strip(" ").lower()), na_action="ignore")


def unit_code(ceg: Column) -> Column:
    """The regulator's unit code in upper case; NULL when it is empty."""
    return F.upper(F.when(ceg != "", ceg))


def company_exposure(samples: DataFrame, ownership: DataFrame, hours: float | Column) -> DataFrame:
    """Energies per owning company and month, by ownership share.

    ``ownership`` has a row per (code, company) with the company's share, between 0 and 1.  A
    sample without a unit code takes the code of its plant's unit of the same name, if there is
    exactly one.  Units that the table does not list count in full for company NULL.
    """
    rows = sample_energies(
        valid_plant_filter(samples), hours, "id_ons", month_bucket("din_instante").alias("month"), "nom_usina", unit_code(F.col("ceg")).alias("code")
    )
    # From here on there is a row per unit and month, however many samples there are.
    units = rows.groupBy("id_ons", "month", "nom_usina", "code").agg(*add_up(*ENERGIES)).withColumn("name", _plain_name("nom_usina"))
    same_unit = Window.partitionBy("id_ons", "name")
    only = F.when(F.col("name").isNotNull() & (F.min("code").over(same_unit) == F.max("code").over(same_unit)), F.min("code").over(same_unit))
    coded = units.select("id_ons", "month", F.coalesce("code", only).alias("code"), *[total(c).alias(c) for c in ENERGIES])
    share = F.coalesce(F.col("share"), F.lit(1.0))
    curtailed, observed = (F.sum(F.col(c) * share) for c in ENERGIES)
    return coded.join(ownership.select("code", "company", "share"), "code", "left").groupBy("company", "month").agg(
        F.count_distinct("id_ons").alias("plants"), curtailed.alias("curtailed_mwh"), observed.alias("observed_mwh"),
        safe_ratio(curtailed, curtailed + observed).alias("curtailment_rate"),
    )


def half_hour(instant: Column) -> Column:
    """The start of the half-hour that holds a 'YYYY-MM-DD HH:MM:SS' text, in the same form."""
    return F.concat(F.substring(instant, 1, 14), F.when(F.substring(instant, 15, 2) < "30", "00:00").otherwise("30:00"))


def lost_revenue(samples: DataFrame, prices: DataFrame, hours: float | Column) -> DataFrame:
    """Generated and curtailed energy per plant, source and month at the price of region and half-hour.

    ``prices`` has one row per (id_subsistema, half_hour) at most, with its price per MWh.
    Curtailed energy without a price is summed apart, never valued at 0 or a neighbour's price.
    """
    energies = sample_energies(
        valid_plant_filter(samples), hours, "id_ons", "source", month_bucket("din_instante").alias("month"), "id_subsistema",
        half_hour(F.col("din_instante")).alias("half_hour"),
    )
    priced = energies.join(prices.select("id_subsistema", "half_hour", "price"), ["id_subsistema", "half_hour"], "left")
    curtailed, observed = (total(c) for c in ENERGIES)
    value = lambda energy: F.coalesce(F.sum(energy * F.col("price")), F.lit(0.0))
    return priced.groupBy(*KEY).agg(
        value(observed).alias("revenue"), value(curtailed).alias("lost_revenue"),
        F.coalesce(F.sum(F.when(F.col("price").isNull(), curtailed)), F.lit(0.0)).alias("unpriced_mwh"),
    )


def restricted_half_hours(samples: DataFrame) -> DataFrame:
    """Per plant restricted at least once: the half-hours in which any of its samples is, as ``slots``.

    A list is as long as the calendar at most: 17,520 half-hours a year.
    """
    flagged = valid_plant_filter(samples).where(F.col("din_instante").isNotNull() & is_flagged("cod_razaorestricao"))
    slot = F.floor(instant_seconds(F.col("din_instante")) / HALF_HOUR_SECONDS).cast("int").alias("slot")
    return flagged.select("id_ons", slot).distinct().groupBy("id_ons").agg(F.collect_list("slot").alias("slots"))


def _shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Half-hours that each plant of ``left`` shares with each of ``right``."""
    slots = np.unique(np.concatenate(left + right))
    shared = np.zeros((len(left), len(right)), dtype=np.int64)
    for start in range(0, len(slots), SLOTS_AT_ONCE):
        some = slots[start : start + SLOTS_AT_ONCE]
        a, b = (np.stack([np.isin(some, own) for own in side]).astype(np.float32) for side in (left, right))
        shared += (a @ b.T).astype(np.int64)
    return shared


def _best_partners(pair: tuple, plants: pd.DataFrame) -> pd.DataFrame:
    """Each plant's best partner in the other block (or its own, where both are the same)."""
    plants = plants.sort_values("id_ons", ignore_index=True)
    sides = [plants[plants["block"] == block] for block in pair[:2]]
    found = []
    if all(len(side) for side in sides):
        shared = _shared_counts(*[[np.asarray(s) for s in side["slots"]] for side in sides])
        ids = [side["id_ons"].to_numpy() for side in sides]
        sizes = [side["slots"].map(len).to_numpy() for side in sides]
        overlap = shared / (sizes[0][:, None] + sizes[1][None, :] - shared)
        overlap[ids[0][:, None] == ids[1][None, :]] = 0
        for own, other, o, n in ((ids[0], ids[1], overlap, shared), (ids[1], ids[0], overlap.T, shared.T)):
            # The first of equals is the least id, as ids are in order.
            best, row = o.argmax(axis=1), np.arange(len(own))
            found.append(pd.DataFrame({"id_ons": own, "partner": other[best], "shared": n[row, best], "overlap": o[row, best]}))
    columns = ["id_ons", "partner", "shared", "overlap"]
    best = pd.concat(found) if found else pd.DataFrame(columns=columns)
    return best.loc[best["overlap"] > 0, columns]


def shared_restrictions(plants: DataFrame) -> DataFrame:
    """For each plant of :func:`restricted_half_hours` the one most often restricted at the same times.

    The overlap is the share of half-hours with both restricted among those with either; the
    least id wins ties.  Blocks of plants meet in pairs, each pair as one matrix product, and
    only a plant's best partner leaves a pair.  ``plants`` is read several times: store it first.
    """
    blocks = max(1, -(-plants.count() // PLANTS_PER_BLOCK))
    block = F.pmod(F.xxhash64("id_ons"), F.lit(blocks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    sent = plants.select("id_ons", "slots", block.alias("block")).select("*", other.alias("other"))
    pairs = sent.groupBy(F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))
    candidates = pairs.applyInPandas(_best_partners, "id_ons string, partner string, shared long, overlap double")
    best = candidates.groupBy("id_ons").agg(F.min(F.struct((-F.col("overlap")).alias("order"), "partner", "shared", "overlap")).alias("best"))
    return plants.select("id_ons", F.size("slots").cast("long").alias("half_hours")).join(best, "id_ons", "left").select(
        "id_ons", "half_hours", "best.partner", F.coalesce("best.shared", F.lit(0)).cast("long").alias("shared"),
        F.coalesce("best.overlap", F.lit(0.0)).alias("overlap"),
    )


SHARED_RESTRICTIONS_SQL = f"""
WITH r AS (
  SELECT DISTINCT id_ons, time_bucket(INTERVAL 30 MINUTE, strptime(din_instante, '%Y-%m-%d %H:%M:%S')) AS slot
  FROM {sql.UNION_SOURCES} u WHERE din_instante IS NOT NULL AND id_ons IS NOT NULL AND id_ons <> '' AND {sql.flagged()}),
n AS (SELECT id_ons, count(*) AS half_hours FROM r GROUP BY id_ons),
p AS (SELECT a.id_ons, b.id_ons AS partner, count(*) AS shared FROM r a JOIN r b ON a.slot = b.slot AND a.id_ons <> b.id_ons GROUP BY ALL),
o AS (SELECT p.*, shared / (n.half_hours + m.half_hours - shared) AS overlap
      FROM p JOIN n ON n.id_ons = p.id_ons JOIN n m ON m.id_ons = p.partner)
SELECT n.id_ons, any_value(half_hours) AS half_hours, arg_min(partner, (-overlap, partner)) AS partner,
       COALESCE(arg_min(shared, (-overlap, partner)), 0) AS shared, COALESCE(max(overlap), 0) AS overlap
FROM n LEFT JOIN o ON o.id_ons = n.id_ons GROUP BY n.id_ons
"""
