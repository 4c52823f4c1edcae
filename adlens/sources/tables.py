"""Declared schemas and readers of the three warehouse inputs.

Every input is read with an explicit schema, so a changed export never silently
changes column types, and Parquet column pruning and filter pushdown apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Landed brand export lines: landing metadata, then the export's own header.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType(), False),
        T.StructField("brand", T.StringType(), False),
        T.StructField("source_file", T.StringType(), False),
        T.StructField("loaded_at", T.TimestampType(), False),
        T.StructField("Campaign_ID", T.StringType()),
        T.StructField("Campaign_Type", T.StringType()),
        T.StructField("Target_Audience", T.StringType()),
        T.StructField("Customer_Segment", T.StringType()),
        T.StructField("Channel_Used", T.StringType()),
        T.StructField("Language", T.StringType()),
        T.StructField("Duration", T.IntegerType()),
        T.StructField("Date", T.StringType()),
        T.StructField("Impressions", T.LongType()),
        T.StructField("Clicks", T.LongType()),
        T.StructField("Leads", T.LongType()),
        T.StructField("Conversions", T.LongType()),
        T.StructField("Revenue", T.DoubleType()),
        T.StructField("Acquisition_Cost", T.DoubleType()),
        T.StructField("ROI", T.DoubleType()),
        T.StructField("Engagement_Score", T.DoubleType()),
    ]
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("brand", T.StringType(), False),
        T.StructField("display_name", T.StringType(), False),
        T.StructField("source_file", T.StringType(), False),
        T.StructField("onboarded_on", T.DateType(), False),
    ]
)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("list_pos", T.IntegerType(), False),
        T.StructField("event_date", T.DateType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("event_type", T.StringType(), False),
        T.StructField("lead_days", T.IntegerType(), False),
        T.StructField("trail_days", T.IntegerType(), False),
    ]
)

# Columns of the raw campaign table, in table order.
RAW_COLUMNS = [
    "record_id", "brand", "loaded_at", "Campaign_ID", "Campaign_Type", "Target_Audience",
    "Customer_Segment", "Channel_Used", "Language", "Duration", "Date", "Impressions",
    "Clicks", "Leads", "Conversions", "Revenue", "Acquisition_Cost", "ROI", "Engagement_Score",
]


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed export lines of every brand, as landed (copies included)."""
    return _read(spark, f"{data_dir}/campaign_landing.parquet", LANDING_SCHEMA)


def read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registered brands and their export file names."""
    return _read(spark, f"{data_dir}/brand_registry.parquet", REGISTRY_SCHEMA)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered calendar event list; ``list_pos`` is the priority."""
    return _read(spark, f"{data_dir}/calendar_events.parquet", EVENTS_SCHEMA)
