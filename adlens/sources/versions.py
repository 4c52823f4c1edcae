"""Current-state campaign table from restated exports.

A brand may export a campaign again with revised results.  The stored versions table
holds every distinct landed line (one per ``record_id``), partitioned by brand; merging
a batch appends its new lines and rewrites the current rows of only the brands it touches,
so re-applying a batch changes nothing.  The current table keeps, per ``(brand, Campaign_ID)``, the line with
the latest ``loaded_at`` (ties: larger ``record_id``) and counts the versions; lines
without an id cannot be merged and are each kept.  The choice is an aggregate
(``max_by``), so a campaign id repeated on a third of all lines is combined map-side
rather than sent whole to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.session import broadcast_if_small, cut_lineage, overwrite_partitions
from adlens.sources.ingest import one_line_per_id
from adlens.sources.tables import RAW_COLUMNS


def current_versions(lines: DataFrame) -> DataFrame:
    """One row per merged campaign key (or per id-less line) with ``n_versions``.

    ``lines`` must hold each ``record_id`` once.
    """
    keyed = lines.filter(F.col("Campaign_ID").isNotNull())
    latest = keyed.groupBy("brand", "Campaign_ID").agg(
        F.max_by(F.struct(*RAW_COLUMNS), F.struct("loaded_at", "record_id")).alias("row"),
        F.count("record_id").alias("n_versions"),
    ).select("row.*", "n_versions")
    loose = lines.filter(F.col("Campaign_ID").isNull()).select(*RAW_COLUMNS, F.lit(1).cast("bigint").alias("n_versions"))
    return latest.select(*RAW_COLUMNS, "n_versions").unionByName(loose)


def merge_batch(spark: SparkSession, batch: DataFrame, versions_table: str, current_table: str) -> DataFrame:
    """Merge raw lines into the stored versions and current tables; returns the current table."""
    batch = one_line_per_id(batch.select(*RAW_COLUMNS))
    affected = None
    if spark.catalog.tableExists(versions_table):
        affected = [r.brand for r in batch.select("brand").distinct().collect()]
        stored = spark.table(versions_table).filter(F.col("brand").isin(affected)).select("record_id")
        known = cut_lineage(batch.select("record_id").join(stored, "record_id", "left_semi"))
        fresh = batch.join(broadcast_if_small(known), "record_id", "left_anti")
        fresh.select(*spark.table(versions_table).columns).write.insertInto(versions_table)
        spark.catalog.refreshTable(versions_table)
    else:
        batch.write.partitionBy("brand").format("parquet").saveAsTable(versions_table)
    lines = spark.table(versions_table).select(*RAW_COLUMNS)
    current = current_versions(lines if affected is None else lines.filter(F.col("brand").isin(affected)))
    if spark.catalog.tableExists(current_table):
        overwrite_partitions(current, current_table)
    else:
        current.write.partitionBy("brand").format("parquet").saveAsTable(current_table)
    return spark.table(current_table).select(*RAW_COLUMNS, "n_versions")
