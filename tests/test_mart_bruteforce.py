"""The mart against a plain-Python computation on generated rows with a hot plant.

Rows are made up for the test: one plant holds 40% of all samples, values include
unparseable text, negatives, blanks and NULLs, and some rows repeat.
"""

import random
from decimal import ROUND_HALF_UP, Decimal

from gridloss.operators.feeds import union_sources
from gridloss.operators.marts import plant_monthly_mart
from tests.helpers import feed, generation

VALUES = ["10", "3.5", "0", "-0.02", "", None, "n/d", "1,5", "NaN", "12.125", " 7 ", "1e2"]
REASONS = [None, None, None, "", "ENE", "CNF", " ", "ene", "OUT"]


def _num(text):
    if text is None:
        return None
    t = text.strip()
    try:
        value = Decimal(t)
    except Exception:
        return None
    if not value.is_finite() or "," in t or t.lower() in ("nan", "inf", "infinity"):
        return None
    return value


def _rows(seed=7, n=3000):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        plant = "HOT" if rnd.random() < 0.4 else rnd.choice(["A", "B", "C", "", None])
        day = rnd.randint(1, 28)
        month = rnd.choice([1, 2, 3])
        ts = None if rnd.random() < 0.01 else f"2025-{month:02d}-{day:02d} {rnd.randint(0, 23):02d}:{rnd.choice(['00', '30'])}:00"
        row = dict(
            id_ons=plant, din_instante=ts, nom_usina=rnd.choice(["Usina", "USINA", None]), ceg=rnd.choice(["c.1", "C.2", None]),
            id_subsistema="NE", nom_subsistema=rnd.choice(["NORDESTE", None]), id_estado="BA", nom_estado="BAHIA",
            val_geracao=rnd.choice(VALUES), val_geracaoreferencia=rnd.choice(VALUES),
            val_geracaoreferenciafinal=rnd.choice(VALUES + [None, None]), cod_razaorestricao=rnd.choice(REASONS),
            period=f"2025-{month:02d}",
        )
        out.append(row)
        if rnd.random() < 0.02:
            out.append(dict(row))
    return out


def _expected(wind_rows, gen_rows):
    half = Decimal("0.5")
    groups = {}
    for r in wind_rows:
        if not r["id_ons"]:
            continue
        key = (r["id_ons"], "wind", r["din_instante"][:7] if r["din_instante"] else None)
        g = _num(r["val_geracao"]) or Decimal(0)
        ref = _num(r["val_geracaoreferenciafinal"])
        ref = ref if ref is not None else (_num(r["val_geracaoreferencia"]) or Decimal(0))
        flagged = r["cod_razaorestricao"] not in (None, "")
        c = max(Decimal(0), ref - g) * half if flagged else Decimal(0)
        acc = groups.setdefault(key, [Decimal(0), Decimal(0)])
        acc[0] += c
        acc[1] += g * half
    gen = {}
    for r in gen_rows:
        key = (r["id_ons"], r["din_instante"][:7])
        gen[key] = gen.get(key, Decimal(0)) + (_num(r["val_geracao"]) or Decimal(0))
    q = Decimal("0.001")
    out = {}
    for (plant, source, month), (c, o) in groups.items():
        g = gen.get((plant, month)) if month is not None else None
        rate = None
        if float(o) + float(c) > 0:
            rate = round(float(c) / (float(o) + float(c)) * 10000) / 10000
        out[(plant, source, month)] = (
            float(c.quantize(q, ROUND_HALF_UP)),
            float(o.quantize(q, ROUND_HALF_UP)),
            None if g is None else float(g.quantize(q, ROUND_HALF_UP)),
            rate,
        )
    return out


def test_mart_matches_plain_python_with_a_hot_plant(spark):
    wind_rows = _rows()
    gen_rows = [
        dict(din_instante=f"2025-0{m}-0{d} 00:00:00", id_ons=p, val_geracao=v)
        for m in (1, 2) for d in (1, 2) for p, v in (("HOT", "5.5"), ("A", "n/d"), (None, "3"))
    ]
    mart = plant_monthly_mart(union_sources(feed(spark, wind_rows).repartition(6), None), generation(spark, gen_rows))
    got = {
        (r.id_ons, r.source, r.month): (r.curtailed_mwh, r.gen_observed_mwh, r.generation_mwh, r.curtailment_rate)
        for r in mart.collect()
    }
    expected = _expected(wind_rows, gen_rows)
    assert set(got) == set(expected)
    for key, values in expected.items():
        g = got[key]
        assert g[:3] == values[:3], key
        assert (g[3] is None and values[3] is None) or abs(g[3] - values[3]) < 1e-12, key
