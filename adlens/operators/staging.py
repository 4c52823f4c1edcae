"""Staging: typed, snake-case campaign rows with per-campaign funnel rates and flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Raw export column -> staged name and type.
STAGED_FIELDS = [
    ("record_id", "record_id", "bigint"),
    ("Campaign_ID", "campaign_id", "string"),
    ("brand", "brand", "string"),
    ("Campaign_Type", "campaign_type", "string"),
    ("Target_Audience", "target_audience", "string"),
    ("Customer_Segment", "customer_segment", "string"),
    ("Channel_Used", "channel_used", "string"),
    ("Language", "language", "string"),
    ("Duration", "duration_days", "int"),
    ("Date", "campaign_date", "date"),
    ("Impressions", "impressions", "bigint"),
    ("Clicks", "clicks", "bigint"),
    ("Leads", "leads", "bigint"),
    ("Conversions", "conversions", "bigint"),
    ("Revenue", "revenue", "double"),
    ("Acquisition_Cost", "acquisition_cost", "double"),
    ("ROI", "roi_reported", "double"),
    ("Engagement_Score", "engagement_score", "double"),
]

# Rates of a campaign: null unless the denominator is positive.
CAMPAIGN_RATES = {
    "ctr": ("clicks", "impressions"),
    "click_to_lead": ("leads", "clicks"),
    "lead_to_conv": ("conversions", "leads"),
    "imp_to_conv": ("conversions", "impressions"),
    "revenue_per_conv": ("revenue", "conversions"),
    "conv_rate": ("conversions", "impressions"),
    "roi_rev_over_cost": ("revenue", "acquisition_cost"),
    "roi_net_over_cost": ("(revenue - acquisition_cost)", "acquisition_cost"),
}

# SQL of the columns that staging derives.  A list of channels has a comma; a missing list
# counts as a single channel, and a missing ROI as no loss.
DERIVED_COLUMNS = {name: f"if({below} > 0, double({above}) / {below}, NULL)" for name, (above, below) in CAMPAIGN_RATES.items()} | {
    "channel_mode": "if(contains(channel_used, ','), 'multi', 'single')",
    "is_loss_making": "if(roi_reported < 1, 1, 0)",
}

STAGED_COLUMNS = [name for _, name, _ in STAGED_FIELDS] + list(DERIVED_COLUMNS)


def stage_campaigns(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename and type the raw columns, then add funnel rates, ROI formulas and flags.

    Raw columns named in ``keep`` stay as they are beside the staged ones.
    """
    typed = raw.select(*[F.col(src).cast(t).alias(dst) for src, dst, t in STAGED_FIELDS], *keep)
    return typed.select("*", *[F.expr(sql).alias(name) for name, sql in DERIVED_COLUMNS.items()])


def staging_statement(source: str, columns: list[str]) -> str:
    """The query that ``stage_campaigns`` stands for, over the table ``source`` with these columns."""
    typed = ", ".join(f"CAST({src} AS {t}) AS {dst}" for src, dst, t in STAGED_FIELDS if src in columns)
    return f"SELECT *, {', '.join(f'{sql} AS {name}' for name, sql in DERIVED_COLUMNS.items())} FROM (SELECT {typed} FROM {source})"


# DuckDB statement of the raw rows over the landing and registry tables, used by the tests
# as an independent statement of what ingest returns.
RAW_CTE = """
raw AS (
  SELECT record_id, brand, loaded_at, Campaign_ID, Campaign_Type, Target_Audience,
         Customer_Segment, Channel_Used, Language, Duration,
         CASE WHEN regexp_matches(Date, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$')
              THEN CAST(try_strptime(Date, '%d-%m-%Y') AS DATE) END AS Date,
         Impressions, Clicks, Leads, Conversions, Revenue, Acquisition_Cost, ROI, Engagement_Score
  FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY loaded_at) AS copy_no
    FROM campaign_landing
    WHERE brand IN (SELECT brand FROM brand_registry)
  ) WHERE copy_no = 1
)"""

# Statements over staged rows read them from a view of that name.
STAGED_CTE = RAW_CTE + ",\nstaged AS (SELECT * FROM staged_campaigns)"

RAW_CAMPAIGNS_SQL = "WITH " + RAW_CTE + "\nSELECT * FROM raw"
