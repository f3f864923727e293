"""repolens: a Spark-native warehouse for monthly snapshots of code-repository metadata.

Raw JSON snapshots of repository metadata are staged into a monthly history, reduced to the
current state of every repository, summarised into marts (health, popularity ranking, language,
owner and topic summaries, monthly trends, headline KPIs) and published as CSV releases guarded
by data checks, export contracts and release audits.

Every job is a composition of DataFrame operations; see the README for the module map.
"""

__version__ = "0.1.0"
