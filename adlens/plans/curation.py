"""One clean row per campaign, and the marts over these rows.

Invalid lines go to quarantine before versions are compared, so a broken restatement never
replaces a valid line.  A campaign is known by brand, id and launch date: an export restated
with revised results is a new version of it, while an id used again for another launch is a
campaign of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import labels, marts, quality
from adlens.operators.calendar import calendar_days
from adlens.operators.enrich import ENRICH_ADDED, enrich_campaigns
from adlens.operators.staging import DERIVED_COLUMNS, STAGED_COLUMNS, STAGED_FIELDS, stage_campaigns
from adlens.plans.warehouse import ensure_database
from adlens.session import cut_lineage

CAMPAIGN_KEY = ["brand", "campaign_id", "campaign_date"]
CURATED_MARTS = {"curated_mart_funnel": marts.FUNNEL, "curated_mart_brand_monthly": marts.BRAND_MONTHLY, "curated_mart_audience_channel": marts.AUDIENCE_CHANNEL}


def curate_campaigns(raw: DataFrame, calendar: DataFrame, calendar_rows: int | None = None) -> tuple[DataFrame, DataFrame]:
    """``(quarantine, curated)`` of the raw lines.

    Curated rows are enriched campaigns with one spelling per label and ``n_versions``, the
    number of valid lines of the campaign.  The line that landed last stands for it, of
    several the one with the largest ``record_id``.  Spellings are chosen over all raw lines.
    """
    texts = cut_lineage(labels.harmonized_texts(raw))
    quarantine, valid = quality.split_invalid(stage_campaigns(raw, keep=("loaded_at",)))
    landed = [name for _, name, _ in STAGED_FIELDS]
    latest = F.max_by(F.struct(*landed), F.struct("loaded_at", "record_id"))
    campaigns = valid.groupBy(*CAMPAIGN_KEY).agg(latest.alias("line"), F.count("*").alias("n_versions")).select("line.*", "n_versions")
    # Rows are dealt by brand, as they will be stored, before they get their derived columns.
    relabelled = labels.relabel(campaigns.hint("rebalance", "brand"), texts)
    derived = [F.expr(sql).alias(name) for name, sql in DERIVED_COLUMNS.items()]
    enriched = enrich_campaigns(relabelled.select(*landed, *derived, "n_versions"), calendar, calendar_rows)
    return quarantine, enriched.select(*STAGED_COLUMNS, *ENRICH_ADDED, "n_versions")


def store_curated(spark: SparkSession, raw: DataFrame, calendar: DataFrame) -> DataFrame:
    """Write quarantine, curated campaigns and their three marts, replacing earlier ones; returns the curated table."""
    db = ensure_database(spark)
    quarantine, curated = curate_campaigns(cut_lineage(raw), calendar, calendar_days())
    quarantine.write.mode("overwrite").format("parquet").saveAsTable(f"{db}.curated_quarantine")
    table = f"{db}.campaigns_curated"
    curated.write.mode("overwrite").partitionBy("brand").format("parquet").saveAsTable(table)
    stored = spark.table(table).select(*curated.columns)
    for name, mart in CURATED_MARTS.items():
        mart.over(stored).write.mode("overwrite").format("parquet").saveAsTable(f"{db}.{name}")
    return stored
