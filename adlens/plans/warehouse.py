"""The warehouse load job and its catalog report.

``load_warehouse`` lands every registered brand's export into the ``campaigns_raw``
table, writes the ``dim_calendar`` table, and defines the staged, enriched and mart
views on top of the stored tables in dependency order, so analysts can query them by
name with ``spark.sql``, in other sessions too.  Tables live in a catalog database whose location is in the
cluster's shared folder; a reload replaces them, never appends.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.operators.calendar import DEFAULT_END, DEFAULT_START, build_calendar
from adlens.operators.enrich import enrichment_statement
from adlens.operators.marts import AUDIENCE_CHANNEL, BRAND_MONTHLY, FUNNEL
from adlens.operators.staging import staging_statement
from adlens.session import shared_dir
from adlens.sources.ingest import ingest_brand_files, require_all_brands_present, write_raw_table
from adlens.sources.tables import RAW_COLUMNS, read_events, read_landing, read_registry

DEFAULT_DATABASE = "campaign_wh"

RAW_TABLE = "campaigns_raw"
CALENDAR_TABLE = "dim_calendar"
CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("n_rows", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Inputs:
    """The three warehouse inputs read with declared schemas."""

    landing: DataFrame
    registry: DataFrame
    events: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Inputs":
        return cls(read_landing(spark, data_dir), read_registry(spark, data_dir), read_events(spark, data_dir))


def ensure_database(spark: SparkSession, database: str = DEFAULT_DATABASE) -> str:
    """Create the warehouse database in the shared folder if it does not exist.

    With a persistent (Hive) catalog the database has one fixed location.  An
    in-memory catalog forgets its tables when the application ends while their files
    remain, so there each application gets its own location and never meets files of
    an earlier one.
    """
    base = f"{shared_dir(spark)}/adlens/warehouse"
    if spark.conf.get("spark.sql.catalogImplementation", "in-memory") != "hive":
        base = f"{base}/{spark.sparkContext.applicationId}"
    location = f"{base}/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    return database


def view_statements(database: str, raw_columns: list[str]) -> dict[str, str]:
    """The queries of the staged, enriched and mart views, each after those it reads."""
    raw, calendar, staged, enriched = (f"{database}.{name}" for name in (RAW_TABLE, CALENDAR_TABLE, "stg_campaigns", "campaigns_enriched"))
    return {
        "stg_campaigns": staging_statement(raw, raw_columns),
        "campaigns_enriched": enrichment_statement(staged, calendar),
        "mart_funnel_by_type_channel_audience": FUNNEL.statement(enriched),
        "mart_brand_monthly": BRAND_MONTHLY.statement(enriched),
        "mart_audience_channel_matrix": AUDIENCE_CHANNEL.statement(enriched),
    }


def define_views(spark: SparkSession, database: str, statements: dict[str, str]) -> None:
    """Store the views in the database, where every session of its catalog finds them."""
    for name, statement in statements.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {statement}")


def load_warehouse(
    spark: SparkSession,
    inputs: Inputs,
    database: str = DEFAULT_DATABASE,
    start: str | dt.date = DEFAULT_START,
    end: str | dt.date = DEFAULT_END,
) -> DataFrame:
    """Land, store, define and count; returns ``catalog_row_counts`` of the result."""
    require_all_brands_present(inputs.landing, inputs.registry)
    db = ensure_database(spark, database)
    write_raw_table(ingest_brand_files(inputs.landing, inputs.registry), f"{db}.{RAW_TABLE}")
    build_calendar(spark, inputs.events, start, end).write.mode("overwrite").format("parquet").saveAsTable(f"{db}.{CALENDAR_TABLE}")
    define_views(spark, db, view_statements(db, RAW_COLUMNS))
    return catalog_row_counts(spark, db)


def catalog_row_counts(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Name, kind and row count of the warehouse's stored tables and views; an object that is missing
    or fails to count is reported with its error, and the others are still counted.  Ordered by name."""
    objects = [(name, "table") for name in (RAW_TABLE, CALENDAR_TABLE)] + [(name, "view") for name in view_statements(database, RAW_COLUMNS)]
    rows = []
    for name, kind in objects:
        try:
            rows.append((name, kind, spark.table(f"{database}.{name}").count(), None))
        except Exception as exc:
            rows.append((name, kind, None, f"{type(exc).__name__}: {exc}"))
    return spark.createDataFrame(rows, CATALOG_SCHEMA).orderBy("name")
