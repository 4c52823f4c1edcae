"""Landing to raw: tag, de-duplicate and parse the brand exports; check and reload them.

The raw table ``campaigns_raw`` holds one row per landed line (``record_id``) of a
registered brand, with the export's values as landed except ``Date``, which is parsed
day-first.  It is stored partitioned by ``brand`` so that one brand can be reloaded by
replacing only its partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.dates import parse_day_first
from adlens.session import broadcast_if_small, cut_lineage, overwrite_partitions
from adlens.sources.tables import RAW_COLUMNS


#: Most ids of lines landed twice that are sent to every executor.
REPEATED_ID_LIMIT = 2_000_000


class MissingBrandExport(RuntimeError):
    """A registered brand has no landed lines, so a load would be incomplete."""


def registered_lines(landing: DataFrame, registry: DataFrame) -> DataFrame:
    """Landed lines whose brand tag is registered (exact text), copies included."""
    brands = broadcast_if_small(registry.select("brand").distinct())
    return landing.join(brands, "brand", "left_semi")


def one_line_per_id(lines: DataFrame) -> DataFrame:
    """One of the lines of every ``record_id``.

    Lines landed twice are few, so their ids are looked for first, and only these lines are
    shuffled to be compared.  With more than ``REPEATED_ID_LIMIT`` such ids all lines are.
    """
    counts = lines.groupBy("record_id").agg(F.count("*").alias("n"))
    repeated = cut_lineage(counts.filter("n > 1 AND record_id IS NOT NULL").select(F.col("record_id").alias("__repeated")))
    if repeated.count() > REPEATED_ID_LIMIT:
        return lines.dropDuplicates(["record_id"])
    marked = lines.join(F.broadcast(repeated), F.col("record_id") == F.col("__repeated"), "left")
    single = F.col("record_id").isNotNull() & F.col("__repeated").isNull()
    return marked.filter(single).unionByName(marked.filter(~single).dropDuplicates(["record_id"])).drop("__repeated")


def ingest_brand_files(landing: DataFrame, registry: DataFrame) -> DataFrame:
    """The raw campaign table: one row per ``record_id`` of a registered brand.

    A line landed twice by a restarted load has the same ``record_id`` and identical
    values, so keeping one row per id drops only such copies; restated exports have
    new ids and stay.  Only the columns that a query needs are read.
    """
    lines = one_line_per_id(registered_lines(landing, registry))
    return lines.withColumn("Date", parse_day_first("Date")).select(*RAW_COLUMNS)


def brand_file_check(landing: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registered brand: distinct lines, files and first/last load time, and presence.

    Landed brands that are not registered are not reported.  The landing side is
    aggregated per brand before the join, so only one row per brand is shuffled.
    """
    per_brand = (
        landing.groupBy("brand")
        .agg(
            F.count_distinct("record_id").alias("n_lines"),
            F.count_distinct("source_file").alias("n_files"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    reg = registry.select("brand", "source_file")
    out = reg.join(per_brand, "brand", "left")
    return out.select(
        "brand",
        "source_file",
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
        "first_loaded_at",
        "last_loaded_at",
        (F.coalesce("n_lines", F.lit(0)) > 0).alias("present"),
    )


def require_all_brands_present(landing: DataFrame, registry: DataFrame) -> None:
    """Raise ``MissingBrandExport`` naming every registered brand without landed lines."""
    check = brand_file_check(landing, registry)
    missing = [r["brand"] for r in check.filter(~F.col("present")).select("brand").collect()]
    if missing:
        raise MissingBrandExport(f"registered brands with no landed lines: {sorted(missing)}")


def write_raw_table(raw: DataFrame, table: str) -> None:
    """Store the raw table, replacing any earlier load, partitioned by brand.

    Rows are dealt by brand into tasks of about equal size, so small brands get one file
    each and a large one is still written by many tasks.
    """
    raw.select(*RAW_COLUMNS).hint("rebalance", "brand").write.mode("overwrite").partitionBy("brand").format("parquet").saveAsTable(table)


def reload_brand_export(
    spark: SparkSession, landing: DataFrame, registry: DataFrame, table: str, brand: str
) -> DataFrame:
    """Replace only ``brand``'s partition of the stored raw table with a fresh load.

    The brand must be registered and have landed lines; otherwise an error is raised
    before anything is written, leaving the table unchanged.  Other brands' partitions
    are not touched (dynamic partition overwrite).  Returns the whole table afterwards.
    """
    registered = registry.filter(F.col("brand") == F.lit(brand)).limit(1).count() > 0
    if not registered:
        raise ValueError(f"brand {brand!r} is not registered")
    fresh = ingest_brand_files(landing.filter(F.col("brand") == F.lit(brand)), registry)
    fresh = cut_lineage(fresh)
    if fresh.limit(1).count() == 0:
        raise MissingBrandExport(f"brand {brand!r} has no landed lines")
    overwrite_partitions(fresh, table)
    return spark.table(table).select(*RAW_COLUMNS)


# DuckDB statement of the landing check per registered brand, used by the tests.
BRAND_FILE_CHECK_SQL = """
WITH per_brand AS (
  SELECT brand, count(DISTINCT record_id) AS n_lines, count(DISTINCT source_file) AS n_files,
         min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
  FROM campaign_landing GROUP BY brand
)
SELECT r.brand, r.source_file, CAST(coalesce(p.n_lines, 0) AS BIGINT) AS n_lines,
       CAST(coalesce(p.n_files, 0) AS BIGINT) AS n_files, p.first_loaded_at, p.last_loaded_at,
       coalesce(p.n_lines, 0) > 0 AS present
FROM brand_registry r LEFT JOIN per_brand p ON r.brand = p.brand"""
