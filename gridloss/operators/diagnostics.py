"""Data-health and breakdown queries over the staged feeds and the mart.

All are aggregations with map-side partial aggregation; none gathers a group's rows
in one place, so a plant holding a large share of the samples costs no more than
its share of the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloss.functions.energy import curtailed_energy, is_flagged, month_bucket, rnd, round_exact
from gridloss.operators import sqltext as sql
from gridloss.operators.feeds import HALF_HOUR, UNION_COLUMNS, has_plant_id
from gridloss.operators.marts import curtailment_rate

UNKNOWN = "?"


def duplicate_samples(samples: DataFrame) -> DataFrame:
    """Per (source, id_ons, month): rows beyond the first of each exact repeat.

    Rows are compared on every column, NULL equal to NULL but not to ''.  First equal rows
    are counted by a SHA-256 of the whole row, so long notes are not shuffled and a hot
    plant spreads over many tasks; then the counts are rolled up to the plant-month.
    """
    # JSON leaves NULL fields out and writes '' as text.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*UNION_COLUMNS)), 256))
    counted = (
        samples.select("source", "id_ons", month_bucket("din_instante").alias("month"), digest.alias("digest"))
        .groupBy("source", "id_ons", "month", "digest")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )
    return (
        counted.groupBy("source", "id_ons", "month")
        .agg(
            F.sum(F.col("n") - F.lit(1)).cast("long").alias("duplicate_rows"),
            F.count(F.lit(1)).cast("long").alias("duplicated_samples"),
        )
    )


def late_samples(samples: DataFrame) -> DataFrame:
    """Samples staged under a file period other than their own month, per (source, period, month)."""
    dated = samples.filter(F.col("din_instante").isNotNull()).select(
        "source", "period", month_bucket("din_instante").alias("month"), "id_ons"
    )
    late = dated.filter(F.col("period") != F.col("month"))
    return late.groupBy("source", "period", "month").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct(F.when(has_plant_id(), F.col("id_ons"))).cast("long").alias("plants"),
    )


def generation_crosscheck(mart: DataFrame) -> DataFrame:
    """Mart rows with generation: the curtailment feed's own generation against it."""
    matched = mart.filter(F.col("generation_mwh").isNotNull())
    gap = rnd(F.col("gen_observed_mwh") - F.col("generation_mwh"), 3)
    ratio = F.when(F.col("generation_mwh") != 0, rnd(F.col("gen_observed_mwh") / F.col("generation_mwh"), 4))
    return matched.select(
        "id_ons", "source", "month", "gen_observed_mwh", "generation_mwh", gap.alias("gap_mwh"), ratio.alias("ratio")
    )


def reason_monthly_breakdown(flagged: DataFrame, hours: float | Column = HALF_HOUR) -> DataFrame:
    """Flagged samples and curtailed MWh per (reason code, month, source)."""
    return (
        flagged.select(
            F.col("cod_razaorestricao").alias("code"),
            month_bucket("din_instante").alias("month"),
            "source",
            curtailed_energy(hours, gated=False, exact=True).alias("mwh"),
        )
        .groupBy("code", "month", "source")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"), round_exact(F.sum("mwh"), 3).alias("curtailed_mwh"))
    )


def state_monthly_breakdown(mart: DataFrame) -> DataFrame:
    """Curtailed and observed MWh and rate per (state, month, source) from the mart.

    The mart's 3-decimal values are added exactly (as decimals), then rounded.
    """
    exact = "decimal(28,3)"
    grouped = mart.groupBy(
        F.coalesce(F.col("uf"), F.lit(UNKNOWN)).alias("uf"), "month", "source"
    ).agg(
        F.sum(F.col("curtailed_mwh").cast(exact)).alias("c"),
        F.sum(F.col("gen_observed_mwh").cast(exact)).alias("o"),
        F.count(F.lit(1)).cast("long").alias("plants"),
    )
    return grouped.select(
        "uf",
        "month",
        "source",
        round_exact("c", 3).alias("curtailed_mwh"),
        round_exact("o", 3).alias("gen_observed_mwh"),
        curtailment_rate("c", "o").alias("curtailment_rate"),
        "plants",
    )


def reason_share_by_region(samples: DataFrame, code_labels: DataFrame, hours: float | Column = HALF_HOUR) -> DataFrame:
    """Curtailed GWh per (grid region, month, reason code) and its share of the region's month.

    A region without a label is named by its code.  ``share`` is NULL where nothing was
    curtailed in the region's month.
    """
    totals = (
        samples.filter(is_flagged("cod_razaorestricao")).select(
            F.col("id_subsistema").alias("region"),
            month_bucket("din_instante").alias("month"),
            F.col("cod_razaorestricao").alias("code"),
            curtailed_energy(hours, gated=False, exact=True).alias("mwh"),
        )
        .groupBy("region", "month", "code")
        .agg(F.sum("mwh").cast("double").alias("mwh"))
    )
    names = code_labels.where("kind = 'subsystem'").groupBy(F.col("code").alias("region")).agg(F.min("label").alias("name"))
    # A handful of codes per region and month: the window runs over a tiny result.
    total = F.sum("mwh").over(Window.partitionBy("region", "month"))
    return totals.withColumn("share", F.when(total > 0, F.col("mwh") / total)).join(names, "region", "left").select(
        "region", F.coalesce("name", "region").alias("region_name"), "month", "code",
        (F.col("mwh") / 1000).alias("curtailed_gwh"), "share",
    )


def hourly_profile(flagged: DataFrame, hours: float | Column = HALF_HOUR) -> DataFrame:
    """Curtailment by hour of day: flagged samples and curtailed MWh per (source, hour).

    ``share`` is the hour's part of its source's curtailed energy (4 decimals, NULL
    when the source curtailed nothing).  Samples without a timestamp are left out.
    """
    by_hour = (
        flagged.filter(F.col("din_instante").isNotNull())
        .select(
            "source",
            # month_bucket validates the timestamp (and fails on a malformed one).
            F.when(month_bucket("din_instante").isNotNull(), F.substring("din_instante", 12, 2).cast("int")).alias("hour"),
            curtailed_energy(hours, gated=False, exact=True).alias("mwh"),
        )
        .groupBy("source", "hour")
        .agg(F.count(F.lit(1)).cast("long").alias("samples"), F.sum("mwh").alias("mwh"))
    )
    # 24 rows per source: the per-source total is a window over a tiny result.
    total = F.sum("mwh").over(Window.partitionBy("source"))
    return by_hour.select(
        "source",
        "hour",
        "samples",
        round_exact("mwh", 3).alias("curtailed_mwh"),
        rnd(F.when(total > 0, F.col("mwh").cast("double") / total.cast("double")), 4).alias("share"),
    )


def top_plants_by_month(mart: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most curtailed plant-source rows of every month (ties broken by id, source).

    The rank filter lets Spark limit each month to ``k`` rows inside every map task
    (a group limit before the shuffle), so only k rows per task and month move.
    """
    order = Window.partitionBy("month").orderBy(F.desc("curtailed_mwh"), F.asc("id_ons"), F.asc("source"))
    ranked = mart.filter(F.col("month").isNotNull()).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select(
        "month", "rank", "id_ons", "source", "plant_name", "curtailed_mwh", "curtailment_rate"
    )


def approx_distinct_plants(samples: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct plants per (source, month), HyperLogLog++ sketches merged per group."""
    return (
        samples.filter(has_plant_id())
        .select("source", month_bucket("din_instante").alias("month"), "id_ons")
        .groupBy("source", "month")
        .agg(F.approx_count_distinct("id_ons", relative_error).cast("double").alias("plants"))
    )


def approx_rate_quantiles(mart: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of plant curtailment rates per (source, month).

    ``percentile_approx`` keeps a mergeable sketch per group; with ``accuracy`` 10,000
    the rank error is at most n / 10,000.
    """
    rated = mart.filter(F.col("curtailment_rate").isNotNull())
    q = F.percentile_approx("curtailment_rate", [0.5, 0.9, 0.99], accuracy)
    return (
        rated.groupBy("source", "month")
        .agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("q"))
        .select("source", "month", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


# These queries stated in SQL (DuckDB) over the input tables; mart-based ones over mart_plant_monthly.
DUPLICATE_SAMPLES_SQL = f"""
SELECT source, id_ons, {sql.month()} AS month,
       CAST(SUM(n - 1) AS BIGINT) AS duplicate_rows, CAST(count(*) AS BIGINT) AS duplicated_samples
FROM (SELECT *, count(*) AS n FROM {sql.UNION_SOURCES} u GROUP BY ALL HAVING count(*) > 1)
GROUP BY ALL
"""

LATE_SAMPLES_SQL = f"""
SELECT source, period, month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT CASE WHEN id_ons IS NOT NULL AND id_ons <> '' THEN id_ons END) AS BIGINT) AS plants
FROM (SELECT source, period, id_ons, {sql.month()} AS month FROM {sql.UNION_SOURCES} u WHERE din_instante IS NOT NULL)
WHERE period <> month
GROUP BY ALL
"""

REASON_MONTHLY_BREAKDOWN_SQL = f"""
SELECT cod_razaorestricao AS code, {sql.month()} AS month, source, CAST(count(*) AS BIGINT) AS rows,
       CAST(ROUND(SUM({sql.curtailed(HALF_HOUR, exact=True)}), 3) AS DOUBLE) AS curtailed_mwh
FROM {sql.UNION_SOURCES} u WHERE {sql.flagged()}
GROUP BY ALL
"""

HOURLY_PROFILE_SQL = f"""
SELECT source, hour, samples, CAST(ROUND(mwh, 3) AS DOUBLE) AS curtailed_mwh,
       CASE WHEN SUM(mwh) OVER (PARTITION BY source) > 0
            THEN ROUND(CAST(mwh AS DOUBLE) / CAST(SUM(mwh) OVER (PARTITION BY source) AS DOUBLE), 4) END AS share
FROM (SELECT source, CAST(substr(din_instante, 12, 2) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS samples,
             SUM({sql.curtailed(HALF_HOUR, exact=True)}) AS mwh
      FROM {sql.UNION_SOURCES} u WHERE {sql.flagged()} AND din_instante IS NOT NULL GROUP BY ALL)
"""
