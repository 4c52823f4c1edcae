"""Campaigns in market, and what they spend and bring in, on every calendar day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.calendar import CALENDAR_CTE
from adlens.operators.staging import RAW_CTE
from adlens.session import broadcast_if_small

SHARES = {"spend": "Acquisition_Cost", "revenue": "Revenue", "conversions": "Conversions"}


def daily_in_market(campaigns: DataFrame, brands: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per brand and calendar day the campaigns launched and running, with equal daily shares of their totals.

    ``campaigns`` holds current campaign lines.  One runs for ``Duration`` days from ``Date``;
    lines without a date or with a shorter duration than a day are left out.  Of a campaign
    that begins before the calendar or ends after it, the days inside count.

    Campaigns are summed up per span of days before spans are spread over their days, so
    the spread rows depend on the calendar's length and not on the number of campaigns.
    """
    limits = calendar.agg(F.min("date").alias("opening"), F.max("date").alias("closing"))
    # The length is cut to what the calendar holds first, as a date far ahead could overflow.
    length = F.least(F.col("Duration") - 1, F.date_diff("closing", "Date"))
    spans = campaigns.filter("Date IS NOT NULL AND Duration >= 1").crossJoin(F.broadcast(limits)).select(
        "brand", F.greatest("Date", "opening").alias("first"), F.date_add("Date", length).alias("last"), (F.col("Date") >= F.col("opening")).alias("starts"),
        *[(F.col(total).cast("double") / F.col("Duration")).alias(name) for name, total in SHARES.items()],
    ).filter("first <= last")
    per_span = spans.groupBy("brand", "first", "last", "starts").agg(F.count("*").alias("n"), *[F.sum(name).alias(name) for name in SHARES])
    days = per_span.withColumn("date", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))))
    launched = F.sum(F.when(F.col("starts") & (F.col("date") == F.col("first")), F.col("n")))
    sums = days.groupBy("brand", "date").agg(launched.alias("launched"), F.sum("n").alias("running"), *[F.sum(name).alias(name) for name in SHARES])
    every_day = brands.select("brand").distinct().crossJoin(broadcast_if_small(calendar.select("date", "in_festival_window")))
    return every_day.join(sums, ["brand", "date"], "left").select(
        "brand", "date", "in_festival_window",
        *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("launched", "running")],
        *[F.coalesce(name, F.lit(0.0)).alias(name) for name in SHARES],
    )


# DuckDB statement that looks at every pair of a day and a campaign, used by the tests.
DAILY_IN_MARKET_SQL = "WITH " + RAW_CTE + ",\n" + CALENDAR_CTE + """,
versions AS (SELECT *, row_number() OVER (PARTITION BY brand, Campaign_ID ORDER BY loaded_at DESC, record_id DESC) AS age FROM raw),
live AS (SELECT * FROM versions WHERE (age = 1 OR Campaign_ID IS NULL) AND Date IS NOT NULL AND Duration >= 1)
SELECT b.brand, d.date, d.in_festival_window,
       count(*) FILTER (WHERE l.Date = d.date) AS launched, count(l.record_id) AS running,
       coalesce(sum(l.Acquisition_Cost / l.Duration), 0) AS spend, coalesce(sum(l.Revenue / l.Duration), 0) AS revenue,
       CAST(coalesce(sum(l.Conversions / l.Duration), 0) AS DOUBLE) AS conversions
FROM brand_registry b CROSS JOIN cal d
LEFT JOIN live l ON l.brand = b.brand AND date_diff('day', l.Date, d.date) BETWEEN 0 AND l.Duration - 1
GROUP BY ALL"""
