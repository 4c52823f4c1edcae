"""adlens: campaign analytics and observational causal inference on Spark.

The package is organised by role:

- ``adlens.sources``: declared-schema readers of the landed exports and the
  reference lists, the raw-table load and its partition-level reloads.
- ``adlens.operators``: ``DataFrame -> DataFrame`` building blocks (staging,
  calendar, marts, quality checks, tests, bootstrap, models, estimators).
- ``adlens.functions``: column expressions and small NumPy helpers that run on
  already-aggregated rows (distribution tails, hashing).
- ``adlens.plans``: whole jobs composed from the operators.
- ``adlens.streaming``: continuous versions of the load and the quality and
  monthly marts.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
