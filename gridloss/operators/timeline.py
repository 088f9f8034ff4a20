"""Half-hours of plants: stretches without samples, and unbroken restrictions.

Samples are first reduced to distinct half-hours per plant and month, in hash aggregations.
Only these are put in order, a month at a time, however many samples a plant has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloss.functions.energy import is_flagged, month_bucket
from gridloss.operators import sqltext as sql
from gridloss.operators.feeds import valid_plant_filter

HALF_HOUR_SECONDS = 1800
PLANT = ("source", "id_ons")


def instant_seconds(text: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' as seconds since 1970, without any time zone."""
    part = lambda at: F.substring(text, at, 2).cast("long")
    days = F.datediff(F.substring(text, 1, 10).cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + part(12) * 3600 + part(15) * 60 + part(18)


def instant_text(seconds: Column) -> Column:
    """The inverse of :func:`instant_seconds`."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86400).cast("int"))
    rest = F.pmod(seconds, F.lit(86400))
    text = F.format_string("%s %02d:%02d:%02d", day.cast("string"), F.floor(rest / 3600), F.floor(rest / 60) % 60, rest % 60)
    return F.when(seconds.isNotNull(), text)


def _timed(samples: DataFrame) -> DataFrame:
    """Samples with a plant and a time, with their month and second."""
    known = valid_plant_filter(samples).where("din_instante is not null")
    return known.withColumns({"month": month_bucket("din_instante"), "second": instant_seconds(F.col("din_instante"))})


def sample_gaps(samples: DataFrame) -> DataFrame:
    """Every stretch of over half an hour between a plant's neighbouring samples.

    ``missing`` counts its half-hours, a started one in full.  The last sample of each month
    is compared with the first of the plant's next month.
    """
    instants = _timed(samples).select(*PLANT, "month", "second").distinct()
    inside = Window.partitionBy(*PLANT, "month").orderBy("second")
    pairs = instants.select(*PLANT, F.lag("second").over(inside).alias("before"), "second")
    months = instants.groupBy(*PLANT, "month").agg(F.min("second").alias("second"), F.max("second").alias("last"))
    across = Window.partitionBy(*PLANT).orderBy("month")
    borders = months.select(*PLANT, F.lag("last").over(across).alias("before"), "second")
    start = F.col("before") + HALF_HOUR_SECONDS
    return pairs.unionByName(borders).where(F.col("second") > start).select(
        *PLANT, instant_text(start).alias("gap_start"), instant_text(F.col("second")).alias("gap_end"),
        F.ceil((F.col("second") - start) / HALF_HOUR_SECONDS).cast("long").alias("missing"),
    )


def curtailment_streaks(samples: DataFrame) -> DataFrame:
    """Per plant, source and month: the longest unbroken run of restricted half-hours and its start.

    A half-hour is restricted when any of the plant's samples in it is; the earliest run wins ties.
    """
    keys = ["id_ons", "source", "month"]
    slots = _timed(samples).groupBy(*keys, F.floor(F.col("second") / HALF_HOUR_SECONDS).alias("slot")).agg(
        F.max(is_flagged("cod_razaorestricao")).alias("flagged")
    )
    # Consecutive slots keep their distance to their rank: each run has one value of it.
    rank = F.row_number().over(Window.partitionBy(*keys, "flagged").orderBy("slot"))
    runs = slots.withColumn("run", F.col("slot") - rank).groupBy(*keys, "flagged", "run").agg(
        F.count(F.lit(1)).alias("n"), F.min("slot").alias("slot")
    )
    best = runs.groupBy(*keys).agg(F.max(F.when(F.col("flagged"), F.struct("n", (-F.col("slot")).alias("slot")))).alias("best"))
    return best.select(
        *keys, F.coalesce("best.n", F.lit(0)).cast("long").alias("longest"),
        instant_text(-F.col("best.slot") * HALF_HOUR_SECONDS).alias("started_at"),
    )


_TIMED_SQL = f"""
SELECT source, id_ons, strptime(din_instante, '%Y-%m-%d %H:%M:%S') AS t, {sql.flagged()} AS flagged
FROM {sql.UNION_SOURCES} u WHERE din_instante IS NOT NULL AND id_ons IS NOT NULL AND id_ons <> ''
"""

SAMPLE_GAPS_SQL = f"""
SELECT source, id_ons, strftime(p + INTERVAL 30 MINUTE, '%Y-%m-%d %H:%M:%S') AS gap_start,
       strftime(t, '%Y-%m-%d %H:%M:%S') AS gap_end, CAST(ceil((epoch(t) - epoch(p) - 1800) / 1800.0) AS BIGINT) AS missing
FROM (SELECT source, id_ons, t, lag(t) OVER (PARTITION BY source, id_ons ORDER BY t) AS p
      FROM (SELECT DISTINCT source, id_ons, t FROM ({_TIMED_SQL})))
WHERE t > p + INTERVAL 30 MINUTE
"""

CURTAILMENT_STREAKS_SQL = f"""
WITH slots AS (
  SELECT id_ons, source, strftime(t, '%Y-%m') AS month, time_bucket(INTERVAL 30 MINUTE, t) AS slot, bool_or(flagged) AS flagged
  FROM ({_TIMED_SQL}) GROUP BY ALL),
runs AS (
  SELECT id_ons, source, month, min(slot) AS start, count(*) AS n FROM (
    SELECT *, slot - INTERVAL 30 MINUTE * row_number() OVER (PARTITION BY id_ons, source, month ORDER BY slot) AS run
    FROM slots WHERE flagged) GROUP BY id_ons, source, month, run)
SELECT g.id_ons, g.source, g.month, CAST(COALESCE(max(n), 0) AS BIGINT) AS longest,
       strftime(arg_min(start, (-n, start)), '%Y-%m-%d %H:%M:%S') AS started_at
FROM (SELECT DISTINCT id_ons, source, month FROM slots) g LEFT JOIN runs r USING (id_ons, source, month) GROUP BY ALL
"""
