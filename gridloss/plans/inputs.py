"""The warehouse's input tables under one root folder, read lazily once per job."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from gridloss.operators.feeds import flagged_intervals, union_sources
from gridloss.operators.marts import plant_monthly_mart
from gridloss.sources.catalog import FeedSpec, curtailment_hours, feed_by_label, feed_specs
from gridloss.sources.tables import read_optional, read_table, table_path


class Inputs:
    """Lazy handles on the tables of one warehouse root.

    The curtailment feeds, the hourly generation feed, the landing table of file
    versions, the manifest log, the feed catalog and the code labels.  Intervals come
    from the catalog rather than being assumed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def specs_table(self) -> DataFrame:
        return self.table("dataset_specs")

    @cached_property
    def specs(self) -> dict[str, FeedSpec]:
        return feed_specs(self.specs_table)

    def _spec(self, label: str | None) -> FeedSpec | None:
        return feed_by_label(self.specs, label)

    def _feed(self, name: str) -> DataFrame | None:
        """A feed's table, or None in a warehouse that has not received it yet."""
        return read_optional(self.spark, table_path(self.root, name))

    @cached_property
    def wind(self) -> DataFrame | None:
        return self._feed("curtailment_wind")

    @cached_property
    def solar(self) -> DataFrame | None:
        return self._feed("curtailment_solar")

    @cached_property
    def generation(self) -> DataFrame | None:
        return self._feed("generation_hourly")

    @property
    def generation_or_empty(self) -> DataFrame:
        """The generation feed, without rows when it is absent."""
        if self.generation is not None:
            return self.generation
        return self.spark.createDataFrame([], "id_ons string, din_instante string, val_geracao string")

    @cached_property
    def raw_files(self) -> DataFrame:
        return self.table("raw_files")

    @property
    def manifest_log(self) -> DataFrame:
        return self.table("manifest_log")

    @property
    def code_labels(self) -> DataFrame:
        return self.table("code_labels")

    @cached_property
    def curtailment_hours(self) -> float | Column:
        """Sample length of the curtailment feeds: one number, or a per-source column."""
        return curtailment_hours(self.specs)

    @cached_property
    def generation_hours(self) -> float:
        gen = self._spec(None)
        return gen.interval_hours if gen is not None else 1.0

    @cached_property
    def samples(self) -> DataFrame:
        return union_sources(self.wind, self.solar)

    @property
    def flagged(self) -> DataFrame:
        return flagged_intervals(self.samples)

    @property
    def mart(self) -> DataFrame:
        return plant_monthly_mart(self.samples, self.generation, self.curtailment_hours, self.generation_hours)
