"""Attach the calendar attributes of each campaign's launch day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.session import BROADCAST_ROW_LIMIT

# Columns that a campaign takes from the calendar, by their names there.
FROM_CALENDAR = {
    "dow": "dow", "is_weekend": "is_weekend", "month": "month", "quarter": "quarter", "year": "year", "iso_week": "iso_week",
    "festival_name": "launched_on_festival", "festival_window_name": "in_festival_window_name", "in_festival_window": "in_festival_window",
}
ENRICH_ADDED = list(FROM_CALENDAR.values())


def enrich_campaigns(staged: DataFrame, calendar: DataFrame, calendar_rows: int | None = None) -> DataFrame:
    """Left join of staged campaigns to the calendar on the launch date.

    The calendar has one row per day, so the row count never changes.  When the
    number of calendar rows is known (it is fixed by the date range) and small, the
    calendar is broadcast and the campaign side is never shuffled.
    """
    cal = calendar.select(F.col("date").alias("campaign_date"), *[F.col(name).alias(to) for name, to in FROM_CALENDAR.items()])
    if calendar_rows is not None and calendar_rows <= BROADCAST_ROW_LIMIT:
        cal = F.broadcast(cal)
    return staged.join(cal, "campaign_date", "left").select(*staged.columns, *ENRICH_ADDED)


def enrichment_statement(staged: str, calendar: str) -> str:
    """The query that ``enrich_campaigns`` stands for, over these two relations."""
    added = ", ".join(f"launch_day.{name} AS {to}" for name, to in FROM_CALENDAR.items())
    return f"SELECT campaign.*, {added} FROM {staged} AS campaign LEFT JOIN {calendar} AS launch_day ON campaign_date = launch_day.date"


# Start of DuckDB statements over the enriched rows, read from a view of that name.
ENRICHED_CTES = "WITH enriched AS (SELECT * FROM enriched_campaigns)"
