"""Per-treatment findings tables, replacing only the treatments that were rerun.

Each table is partitioned by ``treatment`` and written with dynamic partition
overwrite: specification, the five estimates, the caliper sweep, the placebo runs and
the E-value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import estimators, features
from adlens.operators.matching import nearest_match
from adlens.plans import study as studies
from adlens.session import cut_lineage, overwrite_partitions


def _write(spark: SparkSession, table: str, rows: DataFrame) -> None:
    if not spark.catalog.tableExists(table):
        rows.write.partitionBy("treatment").format("parquet").saveAsTable(table)
        return
    overwrite_partitions(rows, table)


def export_findings(
    spark: SparkSession, enriched: DataFrame, database: str, treatments: list[str] | None = None,
    k: int = 5, seed: int = 7,
) -> DataFrame:
    """Run and write the findings of ``treatments`` (default all); returns the index of
    written tables with their row counts for the rerun treatments."""
    names = treatments or list(features.TREATMENTS)
    study = cut_lineage(features.model_rows(enriched))
    flags = features.treatment_flags(study)
    evalues = cut_lineage(studies.e_values(flags))
    with_placebos, placebos = studies.placebo_trials(study)
    runs = studies.cross_fit_trials(with_placebos, studies.standard_trials(names, k, seed) + placebos)
    placebo = cut_lineage(studies.placebo_estimates([runs[p.name] for p in placebos]))
    for name in names:
        t, scored = features.TREATMENTS[name], runs[name].fit.scored
        pairs = cut_lineage(nearest_match(scored))
        spec = spark.createDataFrame(
            [(name, "confounder", c) for c in t.confounders()] + [(name, "outcome", features.OUTCOME), (name, "folds", str(k)), (name, "seed", str(seed))],
            "treatment string, item string, value string",
        )
        tag = F.lit(name).alias("treatment")
        _write(spark, f"{database}.findings_specification", spec)
        _write(spark, f"{database}.findings_estimates", studies.estimates_of(scored, seed, pairs).select("*", tag))
        _write(spark, f"{database}.findings_caliper_sweep", estimators.caliper_sweep(pairs).select("*", tag))
        _write(spark, f"{database}.findings_placebo", placebo.select("*", tag))
        _write(spark, f"{database}.findings_e_value", evalues.filter(F.col("treatment") == name))
    tables = ["findings_specification", "findings_estimates", "findings_caliper_sweep", "findings_placebo", "findings_e_value"]
    rows = []
    for tbl in tables:
        spark.catalog.refreshTable(f"{database}.{tbl}")
        counts = spark.table(f"{database}.{tbl}").filter(F.col("treatment").isin(names)).groupBy("treatment").count().collect()
        rows += [(tbl, r["treatment"], r["count"]) for r in counts]
    return spark.createDataFrame(rows, "table_name string, treatment string, n_rows bigint")
