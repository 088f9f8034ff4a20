"""One job per query: each takes a session and the folder holding the tables.

These are the entry points a scheduler or an analyst calls.  Each reads the tables
it needs from ``root`` (``<root>/<table>.parquet``), applies the operators and returns
a lazy DataFrame; jobs that write tables do so under a fresh run folder of the
session's work area (see :mod:`gridloss.plans.workspace`) and return what they read
back.  The SQL constants beside them state the same results in plain SQL over the
input tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloss.operators import audits, diagnostics, exposure, feeds, ingest, marts, quality, reports, staging, timeline
from gridloss.operators import sqltext as sql
from gridloss.plans import warehouse as wh
from gridloss.plans.inputs import Inputs
from gridloss.plans.restage import restage_report, stage_raw_zone
from gridloss.plans.workspace import new_run_folder
from gridloss.sources import catalog, manifest, rawfiles
from gridloss.sources.rawzone import write_files
from gridloss.sources.tables import CURTAILMENT_COLUMNS, read_optional, string_schema, table_path


# ---------------------------------------------------------------- per-sample views


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    """Wind and solar staged rows, tagged and stacked by name."""
    return Inputs(spark, root).samples


UNION_SOURCES_SQL = f"SELECT * FROM {sql.UNION_SOURCES} u"


def valid_plant_filter(spark: SparkSession, root: str) -> DataFrame:
    """Stacked samples whose plant id is neither NULL nor empty."""
    return feeds.valid_plant_filter(Inputs(spark, root).samples)


VALID_PLANT_FILTER_SQL = f"SELECT * FROM {sql.UNION_SOURCES} u WHERE id_ons IS NOT NULL AND id_ons <> ''"


def flagged_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Stacked samples that carry a restriction reason."""
    return Inputs(spark, root).flagged


FLAGGED_INTERVALS_SQL = f"""
SELECT source, id_ons, din_instante, cod_razaorestricao, val_geracao, val_geracaoreferencia,
       val_geracaoreferenciafinal
FROM {sql.UNION_SOURCES} u WHERE {sql.flagged()}
"""


def interval_energy(spark: SparkSession, root: str) -> DataFrame:
    """Each sample's generation in MWh."""
    inputs = Inputs(spark, root)
    return feeds.with_interval_energy(inputs.samples, inputs.curtailment_hours)


INTERVAL_ENERGY_SQL = f"""
SELECT source, id_ons, ceg, din_instante, {sql.energy('val_geracao', 0.5)} AS observed_mwh
FROM {sql.UNION_SOURCES} u
"""


def reference_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Each sample's reference power."""
    return feeds.with_reference_power(Inputs(spark, root).samples)


REFERENCE_FALLBACK_SQL = f"""
SELECT source, id_ons, ceg, din_instante, {sql.reference()} AS ref_mw FROM {sql.UNION_SOURCES} u
"""


def curtailed_energy(spark: SparkSession, root: str) -> DataFrame:
    """Each sample's curtailed MWh."""
    inputs = Inputs(spark, root)
    return feeds.with_curtailed_energy(inputs.samples, inputs.curtailment_hours)


CURTAILED_ENERGY_SQL = f"""
SELECT source, id_ons, ceg, din_instante, cod_razaorestricao, {sql.curtailed(0.5)} AS curtailed_mwh
FROM {sql.UNION_SOURCES} u
"""


def month_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Each sample's calendar month from its own timestamp."""
    return feeds.with_month(Inputs(spark, root).samples)


MONTH_BUCKET_SQL = f"""
SELECT source, id_ons, ceg, din_instante, period, {sql.month()} AS month FROM {sql.UNION_SOURCES} u
"""


# ---------------------------------------------------------------- the mart


def curtailment_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded curtailed and observed MWh per plant, source and month."""
    inputs = Inputs(spark, root)
    monthly = marts.curtailment_monthly(inputs.samples, inputs.curtailment_hours)
    return monthly.select(*marts.KEY, *marts.as_double(("curtailed_mwh", "gen_observed_mwh")))


def plant_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Regulator code, name, region and state of each plant-source-month group."""
    return marts.plant_attributes(Inputs(spark, root).samples)


def generation_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Generated MWh per plant and month from the hourly feed."""
    inputs = Inputs(spark, root)
    monthly = marts.generation_monthly(inputs.generation_or_empty, inputs.generation_hours)
    return monthly.select("id_ons", "month", *marts.as_double(("generation_mwh",)))


def attach_generation(spark: SparkSession, root: str) -> DataFrame:
    """Monthly curtailment rows with the plant's monthly generation attached."""
    inputs = Inputs(spark, root)
    monthly = marts.curtailment_monthly(inputs.samples, inputs.curtailment_hours)
    attached = marts.attach_generation(monthly, marts.generation_monthly(inputs.generation_or_empty, inputs.generation_hours))
    return attached.select(*marts.KEY, *marts.as_double(("curtailed_mwh", "gen_observed_mwh", "generation_mwh")))


def curtailment_rate(spark: SparkSession, root: str) -> DataFrame:
    """Curtailment rate per plant, source and month from unrounded sums."""
    inputs = Inputs(spark, root)
    monthly = marts.curtailment_monthly(inputs.samples, inputs.curtailment_hours)
    return monthly.select(*marts.KEY, marts.curtailment_rate(*map(marts.total, marts.ENERGIES)).alias("curtailment_rate"))


def plant_monthly_mart(spark: SparkSession, root: str) -> DataFrame:
    """Build the plant x source x month mart, store it partitioned by month, read it back."""
    path = f"{new_run_folder(spark, 'plant_monthly_mart')}/mart"
    wh.write_mart(Inputs(spark, root).mart, path)
    return wh.read_mart(spark, path)


# ---------------------------------------------------------------- rollups


def latest_month(spark: SparkSession, root: str) -> DataFrame:
    """Mart rows of the latest month."""
    return reports.latest_month(Inputs(spark, root).mart)


def top_curtailed_plants(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most curtailed plant-source rows of the latest month."""
    return reports.top_curtailed_plants(Inputs(spark, root).mart)


def report_units(spark: SparkSession, root: str) -> DataFrame:
    """Mart rows in GWh and percent."""
    return reports.report_units(Inputs(spark, root).mart)


def kpi_totals(spark: SparkSession, root: str) -> DataFrame:
    """Headline curtailed GWh for wind, solar and both."""
    return reports.kpi_totals(Inputs(spark, root).mart)


def overall_rate(spark: SparkSession, root: str) -> DataFrame:
    """Fleet-wide curtailment percent."""
    return reports.overall_rate(Inputs(spark, root).mart)


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Wind and solar curtailed GWh per month."""
    return reports.monthly_trend(Inputs(spark, root).mart)


def subsystem_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Wind and solar curtailed GWh per region."""
    return reports.subsystem_breakdown(Inputs(spark, root).mart)


def top_states(spark: SparkSession, root: str) -> DataFrame:
    """The ten most curtailed states."""
    return reports.top_states(Inputs(spark, root).mart)


def coverage_range(spark: SparkSession, root: str) -> DataFrame:
    """First and last mart month and the number of months."""
    return reports.coverage_range(Inputs(spark, root).mart)


def reason_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Wind and solar curtailed GWh per reason code, from the staged samples."""
    inputs = Inputs(spark, root)
    return reports.reason_breakdown(inputs.flagged, inputs.curtailment_hours)


def reason_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total curtailed GWh per reason with its label."""
    inputs = Inputs(spark, root)
    return reports.reason_totals(reports.reason_breakdown(inputs.flagged, inputs.curtailment_hours), inputs.code_labels)


def label_codes(spark: SparkSession, root: str) -> DataFrame:
    """Display label of every reason code that occurs."""
    inputs = Inputs(spark, root)
    return reports.label_codes(inputs.flagged, inputs.code_labels)


# ---------------------------------------------------------------- checks


def _check_job(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return quality.check(Inputs(spark, root).mart, name)

    job.__name__ = f"check_{name}"
    job.__doc__ = f"The '{name}' check over the mart."
    return job


check_non_empty = _check_job("non_empty")
check_rate_in_0_1 = _check_job("rate_in_0_1")
check_curtailed_non_negative = _check_job("curtailed_non_negative")
check_id_ons_present = _check_job("id_ons_present")
check_month_format = _check_job("month_format")
check_source_valid = _check_job("source_valid")


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """All six checks; raises naming every failed check."""
    return quality.quality_gate(Inputs(spark, root).mart)


# ---------------------------------------------------------------- data health


def duplicate_samples(spark: SparkSession, root: str) -> DataFrame:
    """Samples staged more than once, per plant, source and month."""
    return diagnostics.duplicate_samples(Inputs(spark, root).samples)


def late_samples(spark: SparkSession, root: str) -> DataFrame:
    """Samples staged under a period other than their own month."""
    return diagnostics.late_samples(Inputs(spark, root).samples)


def generation_crosscheck(spark: SparkSession, root: str) -> DataFrame:
    """Curtailment-feed generation against the hourly generation feed."""
    return diagnostics.generation_crosscheck(Inputs(spark, root).mart)


def reason_monthly_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Flagged samples and curtailed MWh per reason, month and source."""
    inputs = Inputs(spark, root)
    return diagnostics.reason_monthly_breakdown(inputs.flagged, inputs.curtailment_hours)


def state_monthly_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Curtailed and observed MWh and rate per state, month and source."""
    return diagnostics.state_monthly_breakdown(Inputs(spark, root).mart)


def reason_share_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Share of each restriction reason in the curtailed energy of every grid region and month."""
    inputs = Inputs(spark, root)
    return diagnostics.reason_share_by_region(inputs.samples, inputs.code_labels, inputs.curtailment_hours)


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Curtailed MWh and flagged samples per source and hour of day."""
    inputs = Inputs(spark, root)
    return diagnostics.hourly_profile(inputs.flagged, inputs.curtailment_hours)


def top_plants_by_month(spark: SparkSession, root: str) -> DataFrame:
    """The five most curtailed plant-source rows of every month."""
    return diagnostics.top_plants_by_month(Inputs(spark, root).mart)


def approx_distinct_plants(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of reporting plants per source and month."""
    return diagnostics.approx_distinct_plants(Inputs(spark, root).samples)


def approx_rate_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of plant curtailment rates per source and month."""
    return diagnostics.approx_rate_quantiles(Inputs(spark, root).mart)


def sample_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of missing half-hourly samples, per plant."""
    return timeline.sample_gaps(Inputs(spark, root).samples)


def curtailment_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest unbroken restriction of every plant and month."""
    return timeline.curtailment_streaks(Inputs(spark, root).samples)


def plant_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One descriptive row per plant over all feeds."""
    inputs = Inputs(spark, root)
    return audits.plant_dimension(inputs.samples, inputs.table("generation_hourly"))


def staged_quality(spark: SparkSession, root: str) -> DataFrame:
    """Completeness of every staged curtailment file month."""
    inputs = Inputs(spark, root)
    return audits.staged_quality(inputs.samples, inputs.generation_or_empty)


def plant_availability(spark: SparkSession, root: str) -> DataFrame:
    """Samples in which plants stood still, over the current feeds and the history."""
    inputs = Inputs(spark, root)
    return audits.plant_availability(inputs.samples.unionByName(inputs.table("curtailment_history")))


def shared_restrictions(spark: SparkSession, root: str) -> DataFrame:
    """For each plant the one most often restricted at the same times."""
    path = f"{new_run_folder(spark, 'shared_restrictions')}/plants"
    exposure.restricted_half_hours(Inputs(spark, root).samples).write.parquet(path)
    return exposure.shared_restrictions(spark.read.parquet(path))


def provenance_audit(spark: SparkSession, root: str) -> DataFrame:
    """The provenance log against the landed files."""
    inputs = Inputs(spark, root)
    return audits.provenance_audit(inputs.raw_files, inputs.manifest_log)


def revision_impact(spark: SparkSession, root: str) -> DataFrame:
    """Records and energies that each republished file changed."""
    inputs = Inputs(spark, root)
    hours = F.lit(None).cast("double")
    for spec in inputs.specs.values():
        hours = F.when(F.col("source") == spec.source, F.lit(spec.interval_hours)).otherwise(hours)
    return audits.revision_impact(inputs.raw_files, inputs.specs_table, hours)


# ---------------------------------------------------------------- results stated in SQL

SAMPLE_GAPS_SQL = timeline.SAMPLE_GAPS_SQL
SHARED_RESTRICTIONS_SQL = exposure.SHARED_RESTRICTIONS_SQL
CURTAILMENT_STREAKS_SQL = timeline.CURTAILMENT_STREAKS_SQL
PLANT_DIMENSION_SQL = audits.PLANT_DIMENSION_SQL
STAGED_QUALITY_SQL = audits.STAGED_QUALITY_SQL
PLANT_AVAILABILITY_SQL = audits.PLANT_AVAILABILITY_SQL
PROVENANCE_AUDIT_SQL = audits.PROVENANCE_AUDIT_SQL
REASON_BREAKDOWN_SQL = reports.REASON_BREAKDOWN_SQL
REASON_TOTALS_SQL = reports.REASON_TOTALS_SQL
LABEL_CODES_SQL = reports.LABEL_CODES_SQL
DUPLICATE_SAMPLES_SQL = diagnostics.DUPLICATE_SAMPLES_SQL
LATE_SAMPLES_SQL = diagnostics.LATE_SAMPLES_SQL
REASON_MONTHLY_BREAKDOWN_SQL = diagnostics.REASON_MONTHLY_BREAKDOWN_SQL
HOURLY_PROFILE_SQL = diagnostics.HOURLY_PROFILE_SQL
# Exact distinct plants: the estimate must lie within 5% of it.
APPROX_DISTINCT_PLANTS_SQL = f"""
SELECT source, {sql.month()} AS month, CAST(count(DISTINCT id_ons) AS DOUBLE) AS plants
FROM {sql.UNION_SOURCES} u WHERE id_ons IS NOT NULL AND id_ons <> '' GROUP BY ALL
"""


# ---------------------------------------------------------------- catalog and files

# Plan window of the ingest queries: the twelve months ending December 2025.
PLAN_END = "2025-12"
PLAN_MONTHS = 12


def _clock() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def source_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every registered feed with its contract."""
    return catalog.source_catalog(Inputs(spark, root).specs_table)


def load_plan(spark: SparkSession, root: str) -> DataFrame:
    """Planned files of every feed for the three months ending December 2025."""
    return catalog.load_plan(spark, Inputs(spark, root).specs_table, PLAN_END, 3).select("source", "period", "url", "raw_path")


def file_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """SHA-256, bytes and newlines of every landed version."""
    return rawfiles.file_fingerprint(Inputs(spark, root).raw_files)


def header_scan(spark: SparkSession, root: str) -> DataFrame:
    """Header names of every landed version."""
    inputs = Inputs(spark, root)
    return rawfiles.header_scan(inputs.raw_files, staging.delimiter_of(inputs.specs_table))


def schema_contract(spark: SparkSession, root: str) -> DataFrame:
    """Required columns each landed version misses."""
    inputs = Inputs(spark, root)
    return rawfiles.schema_contract(inputs.raw_files, inputs.specs_table, staging.delimiter_of(inputs.specs_table))


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Records of every contract-valid version, bound by column name."""
    inputs = Inputs(spark, root)
    files, specs = inputs.raw_files, inputs.specs_table
    delimiter = staging.delimiter_of(specs)
    return rawfiles.csv_scan(rawfiles.valid_files(files, specs, delimiter).select("file_id", "source", "content"), delimiter).drop("source")


def dropped_records(spark: SparkSession, root: str) -> DataFrame:
    """Records read, kept and dropped per contract-valid version."""
    inputs = Inputs(spark, root)
    files, specs = inputs.raw_files, inputs.specs_table
    delimiter = staging.delimiter_of(specs)
    return rawfiles.dropped_records(rawfiles.valid_files(files, specs, delimiter), delimiter)


def header_drift(spark: SparkSession, root: str) -> DataFrame:
    """Column names carried by each feed's landed versions."""
    inputs = Inputs(spark, root)
    return rawfiles.header_drift(inputs.raw_files, inputs.specs_table, staging.delimiter_of(inputs.specs_table))


def revision_history(spark: SparkSession, root: str) -> DataFrame:
    """Publication history of every feed-month."""
    return staging.revision_history(Inputs(spark, root).raw_files)


def quarantine_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every contract-breaking version to a quarantine table; return it read back."""
    inputs = Inputs(spark, root)
    entries = staging.quarantine_files(inputs.raw_files, inputs.specs_table)
    path = new_run_folder(spark, "quarantine")
    entries.write.parquet(path)
    return spark.read.parquet(path)


def stage_landed(files: DataFrame, specs: DataFrame, folder: str) -> None:
    """Stage every pair's newest valid version in ``folder``/staging.

    Pairs without a valid version keep what was staged before.
    """
    spark = files.sparkSession
    chosen = new_run_folder(spark, "staged_versions")
    staging.staged_versions(staging.contract_report(files, specs)).write.parquet(chosen)
    wh.write_staging(files, spark.read.parquet(chosen), specs, f"{folder}/staging")


def stage_write(spark: SparkSession, root: str) -> DataFrame:
    """Stage every pair's newest valid version into a staging table; return its rows."""
    inputs = Inputs(spark, root)
    folder = new_run_folder(spark, "stage_write")
    stage_landed(inputs.raw_files, inputs.specs_table, folder)
    return wh.read_staging(spark, f"{folder}/staging").select(*staging.STAGE_COLUMNS)


def stage_tally(spark: SparkSession, root: str) -> DataFrame:
    """Versions staged and quarantined and rows staged, per feed."""
    inputs = Inputs(spark, root)
    files, specs = inputs.raw_files, inputs.specs_table
    return staging.stage_tally(files, specs, staging.stage_write_rows(files, specs))


def stage_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Staging run: write staged rows and quarantine entries; report every version."""
    inputs = Inputs(spark, root)
    files, specs = inputs.raw_files, inputs.specs_table
    folder = new_run_folder(spark, "stage_feeds")
    stage_landed(files, specs, folder)
    staging.quarantine_files(files, specs).write.parquet(f"{folder}/quarantine")
    return staging.stage_report(files, specs)


def staging_scan(spark: SparkSession, root: str, feed: str = "curtailment_wind") -> DataFrame:
    """Every staged row of one curtailment feed, columns aligned by name.

    A feed with nothing stored is absent: no rows and no error.
    """
    staged = read_optional(spark, table_path(root, feed))
    if staged is None:
        return spark.createDataFrame([], string_schema(CURTAILMENT_COLUMNS))
    return feeds.union_sources(staged, None).drop("source")


# ---------------------------------------------------------------- provenance


def _plan(inputs: Inputs) -> DataFrame:
    return catalog.load_plan(inputs.spark, inputs.specs_table, PLAN_END, PLAN_MONTHS)


def change_detection(spark: SparkSession, root: str) -> DataFrame:
    """New-or-changed, unchanged or unpublished, per planned feed-month."""
    inputs = Inputs(spark, root)
    return ingest.change_detection(_plan(inputs), inputs.raw_files, inputs.manifest_log)


def ingest_tally(spark: SparkSession, root: str) -> DataFrame:
    """Counts of ok, skipped and absent files per feed."""
    inputs = Inputs(spark, root)
    decisions = ingest.change_detection(_plan(inputs), inputs.raw_files, inputs.manifest_log)
    return ingest.ingest_tally(decisions, inputs.specs_table)


def manifest_append(spark: SparkSession, root: str) -> DataFrame:
    """Stage or quarantine the files landed by this run, then record them in a copy of the manifest.

    Returns the records added.
    """
    inputs = Inputs(spark, root)
    plan, specs = _plan(inputs), inputs.specs_table
    folder = new_run_folder(spark, "manifest_append")
    ingest.change_detection(plan, inputs.raw_files, inputs.manifest_log).write.parquet(f"{folder}/decisions")
    decisions = spark.read.parquet(f"{folder}/decisions")
    landed = staging.pick_versions(inputs.raw_files, decisions.where("status = 'ok'").select("file_id"))
    stage_landed(landed, specs, folder)
    staging.quarantine_files(landed, specs).write.parquet(f"{folder}/quarantine")
    manifest.append_manifest(inputs.manifest_log, f"{folder}/manifest")
    records = ingest.manifest_records(decisions, plan, inputs.raw_files, inputs.manifest_log, _clock())
    manifest.append_manifest(records, f"{folder}/manifest")
    # Only records of this kind carry the version they describe.
    return manifest.read_manifest(spark, f"{folder}/manifest").where("file_id is not null").select(*manifest.RECORD_COLUMNS)


def rebuild_from_raw(spark: SparkSession, root: str) -> DataFrame:
    """Land the newest version of every feed-month as a file and stage from these files alone."""
    inputs = Inputs(spark, root)
    folder, files = new_run_folder(spark, "rebuild_from_raw"), inputs.raw_files
    newest = staging.newest_version(files.select("source", "period", "file_id", "landed_at"))
    newest.write.parquet(f"{folder}/newest")
    landed = staging.pick_versions(files, spark.read.parquet(f"{folder}/newest").select("file_id"))
    write_files(landed.withColumn("raw_path", catalog.raw_path("source", "period")), folder)
    return restage_report(stage_raw_zone(spark, folder, inputs.specs_table))


def manifest_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest provenance record per feed-month."""
    latest = manifest.manifest_latest(Inputs(spark, root).manifest_log)
    return latest.select("source", "period", "seq", "url", "sha256", "bytes", "rows", "status", "fetched_at")


def manifest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Provenance overview per feed-month."""
    return manifest.manifest_summary(Inputs(spark, root).manifest_log)


def ingest_landing(spark: SparkSession, root: str) -> DataFrame:
    """Ingest run: land ok files in a raw zone, record them; return the decisions."""
    inputs = Inputs(spark, root)
    plan = _plan(inputs)
    files = inputs.raw_files
    decisions = ingest.change_detection(plan, files, inputs.manifest_log)
    folder = new_run_folder(spark, "ingest_landing")
    decisions.write.parquet(f"{folder}/decisions")
    decisions = spark.read.parquet(f"{folder}/decisions")
    ok = decisions.filter(F.col("status") == "ok").select("file_id", "source", "period")
    landed = staging.pick_versions(files, ok.select("file_id")).join(
        plan.select("source", "period", "raw_path"), ["source", "period"]
    )
    write_files(landed, folder)
    manifest.append_manifest(inputs.manifest_log, f"{folder}/manifest")
    manifest.append_manifest(
        ingest.manifest_records(decisions, plan, files, inputs.manifest_log, _clock()), f"{folder}/manifest"
    )
    return decisions.select(*ingest.DECISION_COLUMNS)


# ---------------------------------------------------------------- sinks and refresh


def mart_write(spark: SparkSession, root: str) -> DataFrame:
    """Replace a stored mart with a fresh build; one row with the count read back."""
    path = f"{new_run_folder(spark, 'mart_write')}/mart"
    rows = wh.write_mart(Inputs(spark, root).mart, path)
    return spark.createDataFrame([(rows,)], "rows long")


def bootstrap_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Load a new warehouse feed by feed; the mart after each load, with the number of the step."""
    inputs, folder = Inputs(spark, root), new_run_folder(spark, "bootstrap_warehouse")
    for step, name in enumerate(("curtailment_solar", "curtailment_wind", "generation_hourly"), 1):
        inputs.table(name).write.parquet(table_path(folder, name))
        loaded = Inputs(spark, folder)
        mart = marts.plant_monthly_mart(loaded.samples, loaded.generation, inputs.curtailment_hours, inputs.generation_hours)
        wh.write_mart(mart, f"{folder}/mart")
        wh.read_mart(spark, f"{folder}/mart").withColumn("step", F.lit(step)).write.mode("append").parquet(f"{folder}/steps")
    return spark.read.parquet(f"{folder}/steps").select("step", *marts.MART_COLUMNS)


def report_payload(spark: SparkSession, root: str) -> DataFrame:
    """The nested report document, stamped with the current time.

    The samples are read once: their sums are stored, and the mart and the reasons come from these.
    """
    inputs, folder = Inputs(spark, root), new_run_folder(spark, "report_payload")
    marts.sample_sums(inputs.samples, inputs.curtailment_hours, "cod_razaorestricao").write.parquet(f"{folder}/sums")
    sums = spark.read.parquet(f"{folder}/sums")
    generation = marts.generation_monthly(inputs.generation_or_empty, inputs.generation_hours)
    wh.write_mart(marts.mart_of_sums(sums, generation), f"{folder}/mart")
    return reports.report_document(wh.read_mart(spark, f"{folder}/mart"), sums, _clock())


def report_json_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write the report document as one JSON file; return it read back."""
    path = f"{new_run_folder(spark, 'report')}/report"
    return wh.write_report(report_payload(spark, root), path)


def _refresh(spark: SparkSession, root: str, warehouse: wh.Warehouse, landing: DataFrame, **kw) -> DataFrame:
    inputs = Inputs(spark, root)
    return wh.refresh(
        spark,
        warehouse,
        landing,
        inputs.specs_table,
        end=PLAN_END,
        months=PLAN_MONTHS,
        seed_manifest=inputs.manifest_log,
        **kw,
    )


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """End-to-end refresh of a new warehouse from every landed version."""
    warehouse = wh.Warehouse(new_run_folder(spark, "warehouse"))
    return _refresh(spark, root, warehouse, Inputs(spark, root).raw_files, clock=_clock())


def _cut_instant(files: DataFrame):
    """The median landing time: the first run sees the older half of the versions."""
    return files.agg(F.percentile_approx("landed_at", 0.5)).first()[0]


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh over the versions landed up to a cut instant, then over the rest."""
    files = Inputs(spark, root).raw_files
    cut = _cut_instant(files)
    warehouse = wh.Warehouse(new_run_folder(spark, "warehouse"))
    clock = _clock()
    if cut is not None:
        _refresh(spark, root, warehouse, files.filter(F.col("landed_at") <= F.lit(cut)), clock=clock)
    return _refresh(spark, root, warehouse, files, clock=clock + dt.timedelta(seconds=1))


def refresh_restart(spark: SparkSession, root: str) -> DataFrame:
    """A refresh stopped after staging and started again with the same clock."""
    files = Inputs(spark, root).raw_files
    warehouse = wh.Warehouse(new_run_folder(spark, "warehouse"))
    clock = _clock()
    try:
        _refresh(spark, root, warehouse, files, clock=clock, stop_after="staging")
    except wh.RefreshStopped:
        pass
    return _refresh(spark, root, warehouse, files, clock=clock)

# The catalog, file and provenance queries stated in SQL (plan window as above).
SOURCE_CATALOG_SQL = """
SELECT source, folder, file_prefix, cadence, delimiter, source_label, interval_hours, required_columns, base_url
FROM dataset_specs
"""

_PLAN_SQL = """
SELECT s.source,
       CASE WHEN s.cadence = 'annual' THEN strftime(m.d, '%Y') ELSE strftime(m.d, '%Y-%m') END AS period,
       s.base_url || '/' || s.folder || '/' || s.file_prefix ||
       CASE WHEN s.cadence = 'annual' THEN strftime(m.d, '_%Y.csv') ELSE strftime(m.d, '_%Y_%m.csv') END AS url,
       'raw/' || s.source || '/' ||
       (CASE WHEN s.cadence = 'annual' THEN strftime(m.d, '%Y') ELSE strftime(m.d, '%Y-%m') END) || '.csv' AS raw_path
FROM dataset_specs s,
     (SELECT DATE '{end}-01' - to_months(CAST(i AS INTEGER)) AS d FROM range({months}) t(i)) m
"""

LOAD_PLAN_SQL = f"SELECT DISTINCT * FROM ({_PLAN_SQL.format(end=PLAN_END, months=3)})"

FILE_FINGERPRINT_SQL = """
SELECT file_id, sha256(content) AS sha256, CAST(octet_length(content) AS BIGINT) AS bytes,
       CAST(list_count(list_filter(regexp_extract_all(hex(content), '..'), lambda b: b = '0A')) AS BIGINT) AS rows
FROM raw_files
"""

MANIFEST_LATEST_SQL = """
SELECT source, period, max(seq) AS seq, arg_max(url, seq) AS url, arg_max(sha256, seq) AS sha256,
       arg_max(bytes, seq) AS bytes, arg_max(rows, seq) AS rows, arg_max(status, seq) AS status,
       arg_max(fetched_at, seq) AS fetched_at
FROM manifest_log GROUP BY source, period
"""

MANIFEST_SUMMARY_SQL = f"""
SELECT source, period, rows, ROUND(bytes / 1000000.0, 1) AS mb, fetched_at, sha256
FROM ({MANIFEST_LATEST_SQL}) ORDER BY source, period
"""

CHANGE_DETECTION_SQL = f"""
WITH plan AS (SELECT DISTINCT source, period FROM ({_PLAN_SQL.format(end=PLAN_END, months=PLAN_MONTHS)})),
landing AS (
  SELECT source, period, arg_max(file_id, (landed_at, file_id)) AS file_id FROM raw_files GROUP BY source, period),
latest AS (SELECT source, period, arg_max(sha256, seq) AS sha FROM manifest_log GROUP BY source, period)
SELECT p.source, p.period,
       CASE WHEN l.file_id IS NULL THEN 'absent' WHEN m.sha = sha256(f.content) THEN 'skipped' ELSE 'ok' END AS status,
       l.file_id, CASE WHEN l.file_id IS NOT NULL THEN sha256(f.content) END AS sha256
FROM plan p
LEFT JOIN landing l ON l.source = p.source AND l.period = p.period
LEFT JOIN raw_files f ON f.file_id = l.file_id
LEFT JOIN latest m ON m.source = p.source AND m.period = p.period
"""

INGEST_TALLY_SQL = f"""
SELECT s.source,
       CAST(count(*) FILTER (WHERE d.status = 'ok') AS BIGINT) AS ok,
       CAST(count(*) FILTER (WHERE d.status = 'skipped') AS BIGINT) AS skipped,
       CAST(count(*) FILTER (WHERE d.status = 'absent') AS BIGINT) AS absent
FROM dataset_specs s LEFT JOIN ({CHANGE_DETECTION_SQL}) d ON d.source = s.source
GROUP BY s.source
"""

REVISION_HISTORY_SQL = """
WITH v AS (
  SELECT source, period, file_id, landed_at, sha256(content) AS h,
         lag(sha256(content)) OVER (PARTITION BY source, period ORDER BY landed_at, file_id) AS prev
  FROM raw_files),
runs AS (
  SELECT source, period, h, count(*) FILTER (WHERE prev IS NULL OR prev <> h) AS starts FROM v GROUP BY ALL)
SELECT v.source, v.period, CAST(count(*) AS BIGINT) AS versions, CAST(count(DISTINCT v.h) AS BIGINT) AS distinct_contents,
       min(v.landed_at) AS first_landed, max(v.landed_at) AS last_landed,
       (SELECT max(r.starts) > 1 FROM runs r WHERE r.source = v.source AND r.period = v.period) AS reverted
FROM v GROUP BY v.source, v.period
"""
