"""A lasting warehouse loaded from the brands' CSV exports.

A load writes its tables to folders of their own and only then points the warehouse's
names at them.  A load that fails, for a missing export or halfway through writing, leaves
the earlier one as it was.  The names, folders and view queries of every load are kept
beside the tables, so a session whose catalog does not outlive its application opens the
warehouse again with ``open_warehouse``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.dates import parse_day_first
from adlens.operators.calendar import build_calendar
from adlens.plans.warehouse import CALENDAR_TABLE, RAW_TABLE, define_views, view_statements
from adlens.session import shared_dir
from adlens.sources.exports import read_exports_by_header

CSV_DATABASE = "campaign_exports"

_OBJECTS = "name string, folder string, query string"


def _home(spark: SparkSession, database: str) -> str:
    return f"{shared_dir(spark)}/adlens/stored/{database}"


def load_csv_warehouse(spark: SparkSession, folder: str, registry: DataFrame, events: DataFrame, database: str = CSV_DATABASE) -> DataFrame:
    """Load every registered brand's export under ``folder``; returns the enriched campaigns.

    Raises ``MissingBrandExport``, naming the files, if a registered brand has none.  One
    row is kept per export line, also where lines are equal.
    """
    lines = read_exports_by_header(spark, folder, registry)
    tables = {
        RAW_TABLE: lines.withColumn("Date", parse_day_first("Date")).hint("rebalance", "brand"),
        CALENDAR_TABLE: build_calendar(spark, events),
    }
    load = spark.range(1).select(F.date_format(F.current_timestamp(), "yyyyMMddHHmmssSSSSSS"), F.uuid()).first()
    home = f"{_home(spark, database)}/{load[0]}-{load[1]}"
    objects = []
    for name, rows in tables.items():
        rows.write.parquet(f"{home}/{name}")
        objects.append((name, f"{home}/{name}", None))
    objects += [(name, None, query) for name, query in view_statements(database, lines.columns).items()]
    spark.createDataFrame(objects, _OBJECTS).coalesce(1).write.parquet(f"{_home(spark, database)}/loads/load={load[0]}-{load[1]}")
    return open_warehouse(spark, database)


def open_warehouse(spark: SparkSession, database: str = CSV_DATABASE) -> DataFrame:
    """Make the tables and views of the latest complete load known by name; returns the enriched campaigns."""
    loads = spark.read.schema(f"{_OBJECTS}, load string").parquet(f"{_home(spark, database)}/loads")
    objects = loads.join(loads.agg(F.max("load").alias("load")), "load").collect()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{_home(spark, database)}/catalog'")
    for table in (o for o in objects if o.folder):
        # Queries that already run keep reading the folder they started with.
        if spark.catalog.tableExists(f"{database}.{table.name}"):
            spark.sql(f"ALTER TABLE {database}.{table.name} SET LOCATION '{table.folder}'")
            spark.catalog.refreshTable(f"{database}.{table.name}")
        else:
            spark.catalog.createTable(f"{database}.{table.name}", table.folder, "parquet")
    queries = {o.name: o.query for o in objects if o.query}
    define_views(spark, database, {name: queries[name] for name in view_statements(database, []) if name in queries})
    return spark.table(f"{database}.campaigns_enriched")
