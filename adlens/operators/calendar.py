"""Day calendar dimension with event anchors and event windows.

An event covers ``event_date - lead_days`` to ``event_date + trail_days``.  Rather than a
range join of days against events, each event's window is expanded into its days (an
event list is short and windows are days long), so both lookups become equi-joins on
the date.  Overlaps are settled by list position: the first-listed covering event
names the window, the last-listed event on an anchor day names the day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_START = "2024-07-01"
DEFAULT_END = "2025-06-30"

CALENDAR_COLUMNS = [
    "date", "dow", "dow_num", "month", "quarter", "year", "iso_week", "is_weekend",
    "festival_name", "festival_type", "in_festival_window", "festival_window_name",
]


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def date_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive with weekday and week fields."""
    s, e = _as_date(start), _as_date(end)
    if s > e:
        raise ValueError(f"calendar start {s} is after end {e}")
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(s), F.lit(e), F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    dow_num = F.weekday("date")
    return days.select(
        "date",
        F.date_format("date", "EEEE").alias("dow"),
        dow_num.alias("dow_num"),
        F.month("date").alias("month"),
        F.quarter("date").alias("quarter"),
        F.year("date").alias("year"),
        F.weekofyear("date").alias("iso_week"),
        (dow_num >= 5).alias("is_weekend"),
    )


def event_window_days(events: DataFrame) -> DataFrame:
    """Each event's window expanded to one row per covered day, with its list position."""
    lo = F.date_sub("event_date", F.col("lead_days"))
    hi = F.date_add("event_date", F.col("trail_days"))
    return events.select(
        "list_pos", "name", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).alias("date")
    )


def build_calendar(
    spark: SparkSession,
    events: DataFrame,
    start: str | dt.date = DEFAULT_START,
    end: str | dt.date = DEFAULT_END,
) -> DataFrame:
    """The ``dim_calendar`` rows for ``start`` to ``end`` from the ordered event list."""
    days = date_spine(spark, start, end)
    windows = (
        event_window_days(events)
        .groupBy("date")
        .agg(F.min_by("name", "list_pos").alias("festival_window_name"))
    )
    anchors = events.groupBy(F.col("event_date").alias("date")).agg(
        F.max_by(F.struct("name", "event_type"), "list_pos").alias("anchor")
    )
    cal = days.join(windows, "date", "left").join(anchors, "date", "left")
    return cal.select(
        "date", "dow", "dow_num", "month", "quarter", "year", "iso_week", "is_weekend",
        F.col("anchor.name").alias("festival_name"),
        F.col("anchor.event_type").alias("festival_type"),
        F.col("festival_window_name").isNotNull().alias("in_festival_window"),
        "festival_window_name",
    )


def calendar_summary(calendar: DataFrame) -> DataFrame:
    """Days, event-window days, weekend days and the sorted list of anchor days."""
    return calendar.agg(
        F.count("*").alias("n_days"),
        F.count_if("in_festival_window").alias("window_days"),
        F.count_if("is_weekend").alias("weekend_days"),
        F.count("festival_name").alias("anchor_days"),
        F.sort_array(F.collect_list(F.when(F.col("festival_name").isNotNull(), F.col("date")))).alias(
            "anchor_dates"
        ),
    )


def calendar_days(start: str | dt.date = DEFAULT_START, end: str | dt.date = DEFAULT_END) -> int:
    """Number of calendar rows for a range; it bounds the size of the dimension."""
    return (_as_date(end) - _as_date(start)).days + 1


# DuckDB statement of the default-range calendar over the event list, used by the tests.
CALENDAR_CTE = """
days AS (
  SELECT CAST(d AS DATE) AS date
  FROM generate_series(TIMESTAMP '2024-07-01', TIMESTAMP '2025-06-30', INTERVAL 1 DAY) AS g(d)
),
window_names AS (
  SELECT days.date, arg_min(e.name, e.list_pos) AS festival_window_name
  FROM days JOIN calendar_events e
    ON days.date BETWEEN e.event_date - e.lead_days AND e.event_date + e.trail_days
  GROUP BY days.date
),
anchors AS (
  SELECT event_date AS date, arg_max(name, list_pos) AS festival_name,
         arg_max(event_type, list_pos) AS festival_type
  FROM calendar_events GROUP BY event_date
),
cal AS (
  SELECT days.date, dayname(days.date) AS dow, CAST(isodow(days.date) - 1 AS INTEGER) AS dow_num,
         CAST(month(days.date) AS INTEGER) AS month, CAST(quarter(days.date) AS INTEGER) AS quarter,
         CAST(year(days.date) AS INTEGER) AS year, CAST(weekofyear(days.date) AS INTEGER) AS iso_week,
         isodow(days.date) >= 6 AS is_weekend, a.festival_name, a.festival_type,
         w.festival_window_name IS NOT NULL AS in_festival_window, w.festival_window_name
  FROM days LEFT JOIN window_names w ON days.date = w.date LEFT JOIN anchors a ON days.date = a.date
)"""

CALENDAR_SQL = "WITH " + CALENDAR_CTE + "\nSELECT * FROM cal"

CALENDAR_SUMMARY_SQL = "WITH " + CALENDAR_CTE + """
SELECT CAST(count(*) AS BIGINT) AS n_days,
       CAST(count(*) FILTER (WHERE in_festival_window) AS BIGINT) AS window_days,
       CAST(count(*) FILTER (WHERE is_weekend) AS BIGINT) AS weekend_days,
       CAST(count(festival_name) AS BIGINT) AS anchor_days,
       list(date ORDER BY date) FILTER (WHERE festival_name IS NOT NULL) AS anchor_dates
FROM cal"""
