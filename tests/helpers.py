"""Small helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession

from gridloss.sources.tables import CURTAILMENT_COLUMNS

GENERATION = ("din_instante", "id_ons", "nom_usina", "val_geracao", "nom_tipousina", "ceg", "id_estado", "period")


def norm(v, digits: int = 6):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows(df_or_rows, digits: int = 6) -> list[tuple]:
    data = df_or_rows.collect() if isinstance(df_or_rows, DataFrame) else df_or_rows
    return [tuple(norm(x, digits) for x in r) for r in data]


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def same_rows(a, b, digits: int = 6) -> bool:
    return sorted(rows(a, digits), key=_key) == sorted(rows(b, digits), key=_key)


def feed(spark: SparkSession, records: list[dict]) -> DataFrame:
    """A curtailment feed (all strings) from dicts; absent keys are NULL."""
    data = [tuple(r.get(c) for c in CURTAILMENT_COLUMNS) for r in records]
    schema = ", ".join(f"{c} string" for c in CURTAILMENT_COLUMNS)
    return spark.createDataFrame(data, schema)


def generation(spark: SparkSession, records: list[dict]) -> DataFrame:
    data = [tuple(r.get(c) for c in GENERATION) for r in records]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in GENERATION))
