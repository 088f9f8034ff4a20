"""Made-up landing tables for file, manifest and refresh tests (all content invented)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridloss.sources.tables import CURTAILMENT_REQUIRED

BASE = "https://example.invalid/dataset"
WIND = "ons.curtailment_wind"
SOLAR = "ons.curtailment_solar"
GEN = "ons.generation"

FILES_SCHEMA = "file_id long, source string, period string, file_name string, landed_at timestamp, content binary"
SPEC_SCHEMA = (
    "source string, folder string, file_prefix string, cadence string, delimiter string, source_label string, "
    "interval_hours double, required_columns array<string>, base_url string"
)
PREFIX = {WIND: "RESTRICAO_COFF_EOLICA", SOLAR: "RESTRICAO_COFF_FOTOVOLTAICA", GEN: "GERACAO_USINA-2"}


def specs(spark: SparkSession) -> DataFrame:
    req = list(CURTAILMENT_REQUIRED)
    return spark.createDataFrame(
        [
            (WIND, "restricao_coff_eolica_tm", PREFIX[WIND], "monthly", ";", "wind", 0.5, req, BASE),
            (SOLAR, "restricao_coff_fotovoltaica_tm", PREFIX[SOLAR], "monthly", ";", "solar", 0.5, req, BASE),
            (GEN, "geracao_usina_2_ho", PREFIX[GEN], "monthly", ";", None, 1.0, ["din_instante", "id_ons", "nom_usina", "val_geracao"], BASE),
        ],
        SPEC_SCHEMA,
    )


HEADER = ";".join(CURTAILMENT_REQUIRED) + ";dsc_restricao"


def curtailment_line(plant: str, ts: str, g: str, ref: str, reason: str = "ENE", note: str = "") -> str:
    return f"NE;NORDESTE;BA;BAHIA;Usina {plant};{plant};EOL.{plant};{ts};{g};{ref};;{reason};{note}"


def curtailment_file(lines: list[str], header: str = HEADER, newline: str = "\n") -> bytes:
    return (newline.join([header, *lines]) + newline).encode("utf-8")


def generation_file(lines: list[str]) -> bytes:
    return ("\n".join(["din_instante;id_ons;nom_usina;val_geracao", *lines]) + "\n").encode("utf-8")


def version(file_id: int, source: str, period: str, day: int, content: bytes, hour: int = 0) -> tuple:
    y, m = period.split("-")
    landed = dt.datetime(2026, 1, 1) + dt.timedelta(days=day, hours=hour)
    return (file_id, source, period, f"{PREFIX[source]}_{y}_{m}.csv", landed, bytearray(content))


def files(spark: SparkSession, versions: list[tuple]) -> DataFrame:
    return spark.createDataFrame(versions, FILES_SCHEMA)
