"""How a brand's monthly totals changed as late and restated exports arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.operators.staging import RAW_CTE


def _utc_month(moment: str) -> Column:
    """The first day of a timestamp's month in UTC, in any session time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int")), "month")


def month_as_reported(raw: DataFrame) -> DataFrame:
    """Per report month, brand and launch month the totals as they stood at the report month's end.

    Of a campaign's lines only the latest so far counts, whatever its date; lines without a
    campaign id all count.  Report months run from the first to the last month in which any
    line landed.  Lines without a launch date are left out.

    Within a month only a campaign's last line can stand at its end, so lines are first
    reduced to one per campaign and month; each of these is valid until the month of the
    next.  Totals are summed per span of validity before spans are spread over months.
    """
    lines = raw.select(
        "brand", "Campaign_ID", _utc_month("loaded_at").alias("since"), F.struct("loaded_at", "record_id").alias("version"),
        F.struct(F.trunc("Date", "month").alias("month_start"), F.col("Conversions").alias("conversions"), F.col("Revenue").alias("revenue"), F.col("Acquisition_Cost").alias("cost")).alias("line"),
    )
    months = lines.agg(F.min("since").alias("first"), F.max("since").alias("last"))
    keyed = lines.filter("Campaign_ID IS NOT NULL").groupBy("brand", "Campaign_ID", "since").agg(F.max_by("line", "version").alias("line"))
    spans = keyed.withColumn("until", F.expr("lead(since) OVER (PARTITION BY brand, Campaign_ID ORDER BY since)"))
    loose = lines.filter("Campaign_ID IS NULL").select("brand", "since", "line", F.lit(None).cast("date").alias("until"))
    totals = spans.select("brand", "since", "line", "until").union(loose).filter("line.month_start IS NOT NULL").groupBy(
        "brand", "line.month_start", "since", "until"
    ).agg(
        F.count("*").alias("n_campaigns"), F.sum("line.conversions").alias("conversions"), F.sum("line.revenue").alias("revenue"), F.sum("line.cost").alias("cost")
    )
    end = F.coalesce(F.add_months("until", -1), "last")
    spread = totals.crossJoin(F.broadcast(months)).withColumn("report_month", F.explode(F.sequence("since", end, F.expr("INTERVAL 1 MONTH"))))
    return spread.groupBy("report_month", "brand", "month_start").agg(*[F.sum(c).alias(c) for c in ("n_campaigns", "conversions", "revenue", "cost")])


# DuckDB statement that builds the state of every month end from all lines landed before it, used by the tests.
MONTH_AS_REPORTED_SQL = "WITH " + RAW_CTE + """,
ends AS (
  SELECT CAST(m AS DATE) AS report_month, m + INTERVAL 1 MONTH AS month_end
  FROM generate_series((SELECT date_trunc('month', min(loaded_at)::TIMESTAMP) FROM raw), (SELECT max(loaded_at)::TIMESTAMP FROM raw), INTERVAL 1 MONTH) AS g(m)
),
standing AS (
  SELECT *, row_number() OVER (PARTITION BY report_month, brand, Campaign_ID ORDER BY loaded_at DESC, record_id DESC) AS age
  FROM ends JOIN raw ON loaded_at::TIMESTAMP < month_end
)
SELECT report_month, brand, CAST(date_trunc('month', Date) AS DATE) AS month_start, CAST(count(*) AS BIGINT) AS n_campaigns,
       CAST(sum(Conversions) AS BIGINT) AS conversions, sum(Revenue) AS revenue, sum(Acquisition_Cost) AS cost
FROM standing WHERE (age = 1 OR Campaign_ID IS NULL) AND Date IS NOT NULL GROUP BY ALL"""
