"""The feed catalog: which feeds exist, how their files are named and what they must hold.

The catalog is a fixed, tiny table (one row per registered feed), so it is safe to
collect it to the driver and to broadcast it into joins with file tables.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CATALOG_COLUMNS = (
    "source",
    "folder",
    "file_prefix",
    "cadence",
    "delimiter",
    "source_label",
    "interval_hours",
    "required_columns",
    "base_url",
)


class UnknownSourceError(KeyError):
    """A requested feed id is not in the catalog."""


@dataclass(frozen=True)
class FeedSpec:
    source: str
    folder: str
    file_prefix: str
    cadence: str
    delimiter: str
    source_label: str | None
    interval_hours: float
    required_columns: tuple[str, ...]
    base_url: str


def source_catalog(specs: DataFrame, sources: Iterable[str] | None = None) -> DataFrame:
    """Rows of the catalog for the requested ids (default all); unknown ids raise.

    Ids match exactly; a repeated request gives one row.
    """
    catalog = specs.select(*CATALOG_COLUMNS)
    if sources is None:
        return catalog
    wanted = sorted(set(sources))
    known = {r.source for r in catalog.select("source").collect()}
    missing = [s for s in wanted if s not in known]
    if missing:
        raise UnknownSourceError(f"unknown source(s): {', '.join(missing)}; known: {', '.join(sorted(known))}")
    return catalog.filter(F.col("source").isin(wanted))


def feed_specs(specs: DataFrame, sources: Iterable[str] | None = None) -> dict[str, FeedSpec]:
    """The catalog as driver-side specs keyed by source id."""
    rows = source_catalog(specs, sources).collect()
    return {
        r.source: FeedSpec(
            source=r.source,
            folder=r.folder,
            file_prefix=r.file_prefix,
            cadence=r.cadence,
            delimiter=r.delimiter,
            source_label=r.source_label,
            interval_hours=float(r.interval_hours),
            required_columns=tuple(r.required_columns),
            base_url=r.base_url,
        )
        for r in rows
    }


def feed_by_label(specs: dict[str, FeedSpec], label: str | None) -> FeedSpec | None:
    """The feed whose ``source_label`` is ``label`` (None finds the unlabelled feed)."""
    for spec in specs.values():
        if spec.source_label == label:
            return spec
    return None


def raw_path(source: Column | str, period: Column | str) -> Column:
    """Where a file stands in the raw zone, from the warehouse's root."""
    return F.format_string("raw/%s/%s.csv", source, period)


def load_plan(
    spark: SparkSession,
    specs: DataFrame,
    end: str = "2025-12",
    months: int = 3,
    sources: Iterable[str] | None = None,
) -> DataFrame:
    """Feeds x months -> planned files: period key, download address and raw-zone path.

    A monthly feed plans one file per month ('YYYY-MM', '<prefix>_YYYY_MM.csv'); an
    annual feed one per distinct year ('YYYY', '<prefix>_YYYY.csv').
    """
    catalog = source_catalog(specs, sources)
    count = max(int(months), 0)
    if count == 0:
        return catalog.select("source").limit(0).select(
            "source", *[F.lit(None).cast("string").alias(c) for c in ("period", "url", "raw_path")]
        )
    # Each feed row expands to its months: back = 0 is ``end``, counting back in time.
    month_start = F.add_months(F.to_date(F.lit(f"{end}-01")), -F.col("back"))
    months_of = catalog.select("*", F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("back")).select(
        "*", F.year(month_start).alias("year"), F.month(month_start).alias("month")
    )
    annual = F.col("cadence") == F.lit("annual")
    period = F.when(annual, F.format_string("%04d", "year")).otherwise(F.format_string("%04d-%02d", "year", "month"))
    stem = F.when(annual, F.format_string("%s_%04d.csv", "file_prefix", "year")).otherwise(
        F.format_string("%s_%04d_%02d.csv", "file_prefix", "year", "month")
    )
    plan = months_of.select(
        "source",
        period.alias("period"),
        F.concat_ws("/", "base_url", "folder", stem).alias("url"),
        raw_path("source", period).alias("raw_path"),
    )
    return plan.dropDuplicates(["source", "period"])


def curtailment_hours(specs: dict[str, FeedSpec]) -> float | Column:
    """Sample length of the curtailment feeds: one number, or a column by ``source`` if they differ."""
    feeds = [feed_by_label(specs, label) for label in ("wind", "solar")]
    hours = {f.source_label: f.interval_hours for f in feeds if f is not None}
    if len(set(hours.values())) <= 1:
        return next(iter(hours.values()), 0.5)
    return F.when(F.col("source") == "wind", F.lit(hours["wind"])).otherwise(F.lit(hours["solar"]))
