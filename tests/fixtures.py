"""A small end-to-end warehouse with hand-worked results (plants W1, W2, S1, S2)."""

from tests.helpers import feed, generation

PLANTS = {
    "W1": dict(ceg="EOL.1", nom_usina="Vento Um", id_subsistema="NE", nom_subsistema="NORDESTE", id_estado="BA", nom_estado="BAHIA"),
    "W2": dict(ceg="EOL.2", nom_usina="Vento Dois", id_subsistema="S", nom_subsistema="SUL", id_estado="SC", nom_estado="SANTA CATARINA"),
    "S1": dict(ceg="UFV.1", nom_usina="Sol Um", id_subsistema="SE", nom_subsistema="SUDESTE/CENTRO-OESTE", id_estado="MG", nom_estado="MINAS GERAIS"),
    "S2": dict(ceg="UFV.2", nom_usina="Sol Dois"),
}


def _sample(plant, ts, g, ref, fin, reason, period="2026-03"):
    attrs = PLANTS.get(plant, {})
    return dict(
        attrs,
        id_ons=plant,
        din_instante=ts,
        val_geracao=g,
        val_geracaoreferencia=ref,
        val_geracaoreferenciafinal=fin,
        cod_razaorestricao=reason,
        period=period,
    )


WIND = [
    _sample("W1", "2026-02-28 23:30:00", "1000", "3000", "", "ENE", period="2026-02"),
    _sample("W1", "2026-03-01 00:00:00", "1000", "3000", "5000", "CNF"),
    _sample("W1", "2026-03-01 00:30:00", "4000", "3000", "", "ENE"),
    _sample("W1", "2026-03-01 01:00:00", "1000", "3000", "", ""),
    _sample("W2", "2026-03-01 00:00:00", "0", "0", "", None),
    _sample("", "2026-03-01 00:00:00", "0", "800", "", "REL"),
]

SOLAR = [
    _sample("S1", "2026-03-01 12:00:00", "2000", "7000", "n/d", "ENE"),
    _sample("S2", "2026-03-01 12:00:00", "", "600", "", "PAR"),
]

GENERATION = [
    dict(din_instante="2026-03-01 00:00:00", id_ons="W1", nom_usina="Vento Um", val_geracao="2500", period="2026-03"),
    dict(din_instante="2026-03-01 01:00:00", id_ons="W1", nom_usina="Vento Um", val_geracao="n/d", period="2026-03"),
    dict(din_instante="2026-03-01 00:00:00", id_ons="H1", nom_usina="Hidro Um", val_geracao="9000", period="2026-03"),
]

# (id_ons, source, month, curtailed_mwh, gen_observed_mwh, generation_mwh, curtailment_rate)
EXPECTED_MART = [
    ("S1", "solar", "2026-03", 2500.0, 1000.0, None, 0.7143),
    ("W1", "wind", "2026-03", 2000.0, 3000.0, 2500.0, 0.4),
    ("W1", "wind", "2026-02", 1000.0, 500.0, None, 0.6667),
    ("S2", "solar", "2026-03", 300.0, 0.0, None, 1.0),
    ("W2", "wind", "2026-03", 0.0, 0.0, None, None),
]


def tables(spark):
    return feed(spark, WIND), feed(spark, SOLAR), generation(spark, GENERATION)
