"""What the warehouse holds, seen across its tables: plants, staged months, files and their log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloss.functions.energy import is_flagged, month_bucket, num, reference_power
from gridloss.operators import sqltext as sql
from gridloss.operators.feeds import has_plant_id, valid_plant_filter
from gridloss.operators.marts import ENERGIES, add_up, sample_energies, total
from gridloss.operators.staging import delimiter_of
from gridloss.sources.rawfiles import STAGED_COLUMNS, csv_scan, fingerprint_columns, with_contract

_NAMES = {"name": "nom_usina", "uf": "id_estado", "subsystem": "id_subsistema"}


def plant_dimension(samples: DataFrame, generation: DataFrame) -> DataFrame:
    """One row per plant id of any feed: its commonest name, state and region, its unit codes and feeds.

    Ties go to the least value.  Rows are counted per combination of values first, so that the
    commonest values are picked from few rows.
    """
    hourly = generation.select(F.lit("generation").alias("source"), "id_ons", "nom_usina", "id_estado", "ceg")
    raw = ["id_ons", *_NAMES.values(), "ceg", "source"]
    rows = valid_plant_filter(samples.select(*raw).unionByName(hourly, allowMissingColumns=True))
    counted = rows.groupBy(*raw).agg(F.count(F.lit(1)).alias("n"))
    values = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(c).alias("value")) for k, c in _NAMES.items()]))
    by_value = counted.select("id_ons", "n", values.alias("v")).where("v.value is not null").groupBy("id_ons", "v").agg(F.sum("n").alias("n"))
    first = lambda kind: F.min(F.when(F.col("v.kind") == kind, F.struct(-F.col("n"), F.col("v.value").alias("value"))))["value"]
    common = by_value.groupBy("id_ons").agg(*[first(k).alias(k) for k in _NAMES])
    sets = counted.groupBy("id_ons").agg(
        F.sort_array(F.collect_set(F.upper(F.when(F.col("ceg") != "", F.col("ceg"))))).alias("cegs"),
        F.sort_array(F.collect_set("source")).alias("feeds"),
    )
    return sets.join(common, "id_ons", "left").select("id_ons", *_NAMES, "cegs", "feeds")


def staged_quality(samples: DataFrame, generation: DataFrame) -> DataFrame:
    """Per source and file month: rows, rows that lack something, and plants unknown to the generation feed."""
    count = lambda condition: F.count_if(condition).alias
    missing_reference = num("val_geracaoreferenciafinal").isNull() & num("val_geracaoreferencia").isNull()
    by_plant = samples.groupBy("source", "period", "id_ons").agg(
        F.count(F.lit(1)).alias("rows"), count(~has_plant_id())("missing_ids"), count(F.col("din_instante").isNull())("missing_times"),
        count(num("val_geracao").isNull())("unreadable_generation"), count(missing_reference)("missing_reference"),
    )
    known = generation.select("id_ons").distinct().withColumn("known", F.lit(True))
    counts = ["rows", "missing_ids", "missing_times", "unreadable_generation", "missing_reference"]
    return by_plant.join(known, "id_ons", "left").groupBy("source", "period").agg(
        *[F.sum(c).alias(c) for c in counts], count(has_plant_id())("plants"),
        count(has_plant_id() & F.col("known").isNull())("unresolved_plants"),
    )


def plant_availability(samples: DataFrame) -> DataFrame:
    """Per plant, source and month: samples in which the plant stood still though it could generate.

    Such samples are curtailed when they carry a restriction reason, and outages otherwise.
    """
    stopped = (reference_power("val_geracaoreferenciafinal", "val_geracaoreferencia") > 0) & F.coalesce(num("val_geracao") == 0, F.lit(False))
    flags = valid_plant_filter(samples).select(
        "id_ons", "source", month_bucket("din_instante").alias("month"), stopped.alias("stopped"), is_flagged("cod_razaorestricao").alias("flagged")
    )
    counted = flags.groupBy("id_ons", "source", "month").agg(
        F.count(F.lit(1)).alias("samples"), F.count_if("stopped").alias("stopped"),
        F.count_if(F.col("stopped") & F.col("flagged")).alias("curtailed"), F.count_if(F.col("stopped") & ~F.col("flagged")).alias("outages"),
    )
    return counted.withColumns({"stopped_share": F.col("stopped") / F.col("samples"), "outage_share": F.col("outages") / F.col("samples")})


def provenance_audit(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per feed-month and content: landed files, log records, and records that misstate the content's size."""
    keys = ["source", "period", "sha256"]
    landed = files.select("source", "period", *fingerprint_columns(F.col("content"))).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("files"), F.max("bytes").alias("bytes"), F.max("rows").alias("rows")
    )
    logged = manifest.groupBy(*keys, "bytes", "rows").agg(F.count(F.lit(1)).alias("records"))
    both = landed.alias("f").join(logged.alias("m"), F.expr(" AND ".join(f"f.{k} <=> m.{k}" for k in keys)), "full")
    wrong = F.expr("f.files IS NOT NULL AND NOT (f.bytes <=> m.bytes AND f.rows <=> m.rows)")
    return both.groupBy(*[F.coalesce(f"f.{k}", f"m.{k}").alias(k) for k in keys]).agg(
        F.coalesce(F.max("files"), F.lit(0)).cast("long").alias("files"), F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("records"),
        F.when(F.max("files").isNotNull(), F.coalesce(F.sum(F.when(wrong, F.col("records"))), F.lit(0))).cast("long").alias("misstated"),
    )


def revision_impact(files: DataFrame, catalog: DataFrame, hours: Column) -> DataFrame:
    """What each valid file version changed against the valid version before it.

    A record counts for its own version and against the next one; what is left over was added
    or removed.  The order of records and of columns makes no difference.  ``hours`` is the
    sample length by ``source``.  Energies are those of the whole versions.
    """
    delimiter = delimiter_of(catalog)
    valid = with_contract(files, catalog, delimiter).where("valid")
    order = Window.partitionBy("source", "period").orderBy("landed_at", "file_id")
    chain = valid.select("source", "period", "landed_at", "file_id").select(
        "source", "period", "file_id", F.lag("file_id").over(order).alias("previous"), F.lead("file_id").over(order).alias("next")
    )
    records = csv_scan(valid.select("file_id", "source", "content"), delimiter)
    sides = F.explode(F.array(
        F.struct(F.when(F.col("previous").isNotNull(), F.col("file_id")).alias("of"), F.lit(1).alias("n")),
        F.struct(F.col("next").alias("of"), F.lit(-1).alias("n")),
    ))
    compared = records.join(chain.select("file_id", "previous", "next"), "file_id").select(*STAGED_COLUMNS, sides.alias("s"))
    left = compared.where("s.of is not null").groupBy(F.col("s.of").alias("file_id"), *STAGED_COLUMNS).agg(F.sum("s.n").alias("n"))
    changes = left.groupBy("file_id").agg(
        F.sum(F.greatest("n", F.lit(0))).alias("rows_added"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("rows_removed")
    )
    sums = sample_energies(records, hours, "file_id").groupBy("file_id").agg(*add_up(*ENERGIES))
    energy = lambda when: sums.select(F.col("file_id").alias(f"_{when}"), *[total(c).alias(f"{n}_{when}") for c, n in zip(ENERGIES, ("curtailed", "generated"))])
    joined = chain.where("previous is not null").join(changes, "file_id", "left")
    joined = joined.join(energy("before"), F.col("previous") == F.col("_before"), "left").join(energy("after"), F.col("file_id") == F.col("_after"), "left")
    none = lambda c, zero: F.coalesce(c, F.lit(zero)).alias(c)
    return joined.select(
        "source", "period", "file_id", F.col("previous").alias("previous_file_id"), none("rows_added", 0), none("rows_removed", 0),
        *[none(f"{n}_{when}", 0.0) for n in ("curtailed", "generated") for when in ("before", "after")],
    )


_HAS_ID = "id_ons IS NOT NULL AND id_ons <> ''"

STAGED_QUALITY_SQL = f"""
SELECT source, period, count(*) AS rows, count(*) FILTER (WHERE NOT COALESCE({_HAS_ID}, false)) AS missing_ids,
       count(*) FILTER (WHERE din_instante IS NULL) AS missing_times,
       count(*) FILTER (WHERE {sql.num('val_geracao')} IS NULL) AS unreadable_generation,
       count(*) FILTER (WHERE COALESCE({sql.num('val_geracaoreferenciafinal')}, {sql.num('val_geracaoreferencia')}) IS NULL) AS missing_reference,
       count(DISTINCT CASE WHEN {_HAS_ID} THEN id_ons END) AS plants,
       count(DISTINCT CASE WHEN {_HAS_ID} AND id_ons NOT IN (SELECT id_ons FROM generation_hourly WHERE id_ons IS NOT NULL) THEN id_ons END) AS unresolved_plants
FROM {sql.UNION_SOURCES} u GROUP BY source, period
"""

PLANT_AVAILABILITY_SQL = f"""
WITH s AS (SELECT id_ons, source, {sql.month()} AS month, {sql.flagged()} AS flagged,
                  COALESCE({sql.reference()} > 0 AND {sql.num('val_geracao')} = 0, false) AS stopped
           FROM (SELECT * FROM {sql.UNION_SOURCES} UNION ALL BY NAME SELECT * FROM curtailment_history) u WHERE {_HAS_ID})
SELECT id_ons, source, month, count(*) AS samples, count(*) FILTER (WHERE stopped) AS stopped,
       count(*) FILTER (WHERE stopped AND flagged) AS curtailed, count(*) FILTER (WHERE stopped AND NOT flagged) AS outages,
       count(*) FILTER (WHERE stopped) / count(*) AS stopped_share, count(*) FILTER (WHERE stopped AND NOT flagged) / count(*) AS outage_share
FROM s GROUP BY id_ons, source, month
"""

PROVENANCE_AUDIT_SQL = """
WITH f AS (SELECT source, period, sha256(content) AS sha256, count(*) AS files, max(octet_length(content)) AS bytes,
                  max(list_count(list_filter(regexp_extract_all(hex(content), '..'), lambda b: b = '0A'))) AS lines
           FROM raw_files GROUP BY ALL)
SELECT COALESCE(f.source, m.source) AS source, COALESCE(f.period, m.period) AS period, COALESCE(f.sha256, m.sha256) AS sha256,
       COALESCE(max(files), 0) AS files, count(m.seq) AS records,
       CASE WHEN max(files) > 0 THEN count(m.seq) FILTER (WHERE m.bytes <> f.bytes OR m.rows <> f.lines) END AS misstated
FROM f FULL JOIN manifest_log m ON m.source = f.source AND m.period = f.period AND m.sha256 = f.sha256 GROUP BY 1, 2, 3
"""

_PLANT_ROWS_SQL = f"""
(SELECT source, id_ons, nom_usina, id_estado, id_subsistema, ceg FROM {sql.UNION_SOURCES}
 UNION ALL SELECT 'generation', id_ons, nom_usina, id_estado, NULL, ceg FROM generation_hourly)
"""


def _commonest(column: str) -> str:
    return f"""(SELECT id_ons, arg_min(v, (-n, v)) AS v FROM (
      SELECT id_ons, {column} AS v, count(*) AS n FROM {_PLANT_ROWS_SQL} WHERE {column} IS NOT NULL GROUP BY ALL) GROUP BY id_ons)"""


PLANT_DIMENSION_SQL = f"""
SELECT p.id_ons, n.v AS name, u.v AS uf, s.v AS subsystem, p.cegs, p.feeds
FROM (SELECT id_ons, COALESCE(list_sort(list_distinct(list(upper(ceg)) FILTER (WHERE ceg <> ''))), []) AS cegs,
             list_sort(list_distinct(list(source))) AS feeds FROM {_PLANT_ROWS_SQL} WHERE {_HAS_ID} GROUP BY id_ons) p
LEFT JOIN {_commonest('nom_usina')} n USING (id_ons) LEFT JOIN {_commonest('id_estado')} u USING (id_ons)
LEFT JOIN {_commonest('id_subsistema')} s USING (id_ons)
"""
