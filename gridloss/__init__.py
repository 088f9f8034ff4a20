"""gridloss: a Spark warehouse for wind and solar curtailment.

Curtailment is the energy a plant could have generated but was ordered not to.
The package turns semicolon-delimited feed files into staged string tables, builds
a plant x source x month mart of curtailed energy, gates it on quality checks and
publishes report rollups.  Everything is a lazy DataFrame plan; I/O sits at the
edges in :mod:`gridloss.plans`.
"""

__version__ = "0.1.0"
